"""Test that streaming results are independent of batch boundaries, arrival order, and restarts."""

from __future__ import annotations

import os
from collections.abc import Callable
from datetime import datetime
from pathlib import Path
from random import Random

import pytest

from matchmill.plans.ingest.quarantine import QUARANTINE
from matchmill.plans.marts.game_statistics import game_statistics
from matchmill.plans.marts.matches import build_mart_rows
from matchmill.session import BATCH_BYTES, scoped_setting
from matchmill.sources.files import Bucket
from matchmill.sources.layout import Table
from matchmill.sources.tables import (
    VERSIONED_PARTICIPANT_COLUMNS,
    HISTORY_BLOBS,
    MATCH_BLOBS,
    RAW_MATCHES,
    RAW_PLAYERS,
)
from matchmill.sources.warehouse import Warehouse
from matchmill.statements import load_statement
from matchmill.streaming.champions import (
    LATE_GAMES,
    SEEN_PICKS,
    follow_champion_windows,
)
from matchmill.streaming.documents import (
    FETCH_TRACKING,
    follow_fetches,
    follow_match_blobs,
)
from matchmill.streaming.gathering import ingest_new_files, build_lake_inventory
from matchmill.streaming.ladder import STANDINGS, follow_ladders
from matchmill.streaming.marts import (
    COUNTED_VERSIONS,
    LIVE_GAME_STATISTICS,
    LIVE_MATCHES,
    follow_game_statistics,
    follow_matches,
)
from matchmill.streaming.runner import (
    process_available_batches,
    replay,
    read_parquet_stream,
    read_table_stream,
)
from matchmill.streaming.sessions import SEEN_GAMES, SESSIONS, follow_sessions
from tests.building import (
    at,
    copy,
    make_dataframe,
    make_history_blob_name,
    make_match_blob,
    write_rows,
)
from tests.comparing import assert_matches_sql, assert_same_rows, run_query
from tests.measuring import NAME_BYTES, make_large_match_rows, measure_shuffle_bytes
from tests.stopping import stopped


class LandingDirectory:
    """A directory where tests write Parquet input files for a streaming job."""

    def __init__(self, warehouse: Warehouse, table: Table):
        self._warehouse, self._table = warehouse, table
        self._folder = Path(warehouse.root).with_name(table.name)
        self._folder.mkdir()

    def land(self, rows: list[dict]) -> Path:
        file_path = self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
        write_rows(file_path, self._table, rows)
        return file_path

    def stream(self):
        return read_parquet_stream(
            self._warehouse.spark, str(self._folder), self._table.schema
        )


def _stream_with_restarts(
    warehouse: Warehouse, run_job: Callable, table: Table, rows: list[dict]
) -> None:
    """Stream the rows in three batches, interrupting the job just after the first commit and just before the second."""
    landing_dir = LandingDirectory(warehouse, table)
    batch_size = len(rows) // 3
    for stop_point, batch in (
        ("after", rows[:batch_size]),
        ("before", rows[batch_size : 2 * batch_size]),
    ):
        landing_dir.land(batch)
        with stopped(stop_point):
            run_job(warehouse, landing_dir.stream())
    landing_dir.land(rows[2 * batch_size :])
    run_job(warehouse, landing_dir.stream())
    run_job(warehouse, landing_dir.stream())
    assert warehouse.current().number == 3


def _shuffle_rows(rows: list[dict]) -> list[dict]:
    return Random(0).sample(rows, len(rows))


def _sort_by_retrieve_time(rows: list[dict]) -> list[dict]:
    return sorted(rows, key=lambda row: row["retrieve_time"])


def test_matches_mart_is_order_independent(warehouse, awkward_rows, awkward_dir):
    _stream_with_restarts(
        warehouse, follow_matches, RAW_MATCHES, _shuffle_rows(awkward_rows[RAW_MATCHES])
    )

    assert_matches_sql(
        warehouse.read(LIVE_MATCHES).select(VERSIONED_PARTICIPANT_COLUMNS),
        load_statement("stream_matches_mart"),
        awkward_dir,
    )


def test_game_statistics_are_order_independent(warehouse, awkward_rows, awkward_dir):
    _stream_with_restarts(
        warehouse,
        follow_game_statistics,
        RAW_MATCHES,
        _shuffle_rows(awkward_rows[RAW_MATCHES]),
    )

    assert_matches_sql(
        warehouse.read(LIVE_GAME_STATISTICS),
        load_statement("stream_game_statistics"),
        awkward_dir,
    )


def test_standings_are_order_independent(warehouse, awkward_rows, awkward_dir):
    _stream_with_restarts(
        warehouse, follow_ladders, RAW_PLAYERS, _shuffle_rows(awkward_rows[RAW_PLAYERS])
    )

    assert_matches_sql(
        warehouse.read(STANDINGS), load_statement("stream_ladder_state"), awkward_dir
    )


def test_match_ingestion_is_order_independent(warehouse, awkward_rows, awkward_dir):
    _stream_with_restarts(
        warehouse,
        follow_match_blobs,
        MATCH_BLOBS,
        _shuffle_rows(awkward_rows[MATCH_BLOBS]),
    )

    assert_matches_sql(
        warehouse.read(RAW_MATCHES).select(VERSIONED_PARTICIPANT_COLUMNS),
        load_statement("stream_match_ingest"),
        awkward_dir,
    )
    quarantined_df = warehouse.read(QUARANTINE).select(
        "document_key", "landed_at", "reason"
    )
    assert_same_rows(
        quarantined_df, run_query(awkward_dir, "FROM {{match_quarantine}}")
    )


@pytest.mark.parametrize(
    "order", [(HISTORY_BLOBS, MATCH_BLOBS), (MATCH_BLOBS, HISTORY_BLOBS)]
)
def test_fetch_tracking_is_independent_of_stream_order(
    warehouse, awkward_rows, awkward_dir, order
):
    landing_dirs = {
        table: LandingDirectory(warehouse, table)
        for table in (HISTORY_BLOBS, MATCH_BLOBS)
    }
    streams = [landing_dir.stream() for landing_dir in landing_dirs.values()]
    for offset, stop_point in enumerate(("after", "before")):
        for table in order:
            landing_dirs[table].land(awkward_rows[table][offset::2])
            with stopped(stop_point):
                follow_fetches(warehouse, *streams)
    follow_fetches(warehouse, *streams)

    tracked_df = warehouse.read(FETCH_TRACKING).filter("status is not null")
    assert_matches_sql(tracked_df, load_statement("stream_fetch_tracking"), awkward_dir)


def test_statistics_match_full_recompute_after_each_upsert(spark, warehouse):
    landing_dir = LandingDirectory(warehouse, RAW_MATCHES)
    landed_rows = []
    outlier_row = copy("a", "M1", gold=10**15, duration_min=0.07)
    updated_row = copy(
        "a", "M1", lane="JUNGLE", game_start_time=at(15), retrieve_time=at(48)
    )
    for batch in (
        [outlier_row, copy("b", "M2"), copy("b", "M3", game_start_time=None)],
        [updated_row],
        [outlier_row],
    ):
        landing_dir.land(batch)
        landed_rows += batch
        follow_game_statistics(warehouse, landing_dir.stream())

        expected_df = game_statistics(
            build_mart_rows(make_dataframe(spark, RAW_MATCHES, landed_rows))
        )
        assert_same_rows(warehouse.read(LIVE_GAME_STATISTICS), expected_df)


def test_late_arriving_game_merges_sessions_across_midnight(warehouse):
    landing_dir = LandingDirectory(warehouse, RAW_MATCHES)
    for hours, expected_session_count in (((22.5, 25.5), 2), ((24,), 1)):
        landing_dir.land(
            [copy("a", f"M{hour}", game_start_time=at(hour)) for hour in hours]
        )
        follow_sessions(warehouse, landing_dir.stream())
        assert warehouse.read(SESSIONS).count() == expected_session_count

    assert_same_rows(warehouse.read(SESSIONS), [("a", at(22.5), at(25.5), 3, 3, 90.0)])


def test_backlog_of_new_matches_is_processed_in_batches_without_rewrites(
    spark, warehouse
):
    landing_dir = LandingDirectory(warehouse, RAW_MATCHES)
    for match_id in ("M1", "M2"):
        landing_dir.land([copy("a", match_id)])
    with scoped_setting(spark, BATCH_BYTES, 1):
        follow_matches(warehouse, landing_dir.stream())

    assert warehouse.current().last_batch("matches") == 1
    assert warehouse.read(LIVE_MATCHES).count() == 2 and not warehouse.unlisted_folders(
        LIVE_MATCHES
    )


def test_upsert_shuffles_batch_once_without_shuffling_existing_rows(spark, warehouse):
    landing_dir = LandingDirectory(warehouse, RAW_MATCHES)
    existing_rows = make_large_match_rows(range(200))
    batch = [
        *make_large_match_rows(range(200, 300)),
        copy("a", "M7", kills=99, retrieve_time=at(96)),
    ]
    landing_dir.land(existing_rows)
    follow_matches(warehouse, landing_dir.stream())
    landing_dir.land(batch)

    shuffle_bytes = measure_shuffle_bytes(
        spark, lambda: follow_matches(warehouse, landing_dir.stream())
    )

    assert 0.8 < shuffle_bytes / (len(batch) * NAME_BYTES) < 1.3
    expected_df = build_mart_rows(
        make_dataframe(spark, RAW_MATCHES, existing_rows + batch)
    )
    assert_same_rows(
        warehouse.read(LIVE_MATCHES).select(*expected_df.columns), expected_df
    )


def test_new_file_with_old_modification_time_is_processed(warehouse):
    landing_dir = LandingDirectory(warehouse, RAW_MATCHES)
    landing_dir.land([copy("a", "M1")])
    follow_matches(warehouse, landing_dir.stream())

    os.utime(landing_dir.land([copy("a", "M2")]), (1e9, 1e9))
    follow_matches(warehouse, landing_dir.stream())

    assert warehouse.read(LIVE_MATCHES).count() == 2


def test_replay_preserves_arrival_order_regardless_of_batch_size(spark, warehouse):
    matches_df = make_dataframe(
        spark,
        RAW_MATCHES,
        [copy("a", "M", kills=hour, retrieve_time=at(hour)) for hour in range(9)],
    )
    batches = []
    with scoped_setting(spark, BATCH_BYTES, 1):
        for stream in replay(matches_df.repartition(4), "retrieve_time"):
            process_available_batches(
                warehouse,
                "job",
                stream,
                lambda _, batch_df: batches.append(batch_df.select("kills").collect()),
            )

    assert [sorted(row.kills for row in batch) for batch in batches] == [
        [0, 1, 2],
        [3, 4, 5],
        [6, 7, 8],
    ]


def test_each_bucket_file_is_ingested_exactly_once(warehouse, tmp_path):
    (tmp_path / "matches").mkdir()
    blobs = [make_match_blob("M1", "a"), make_match_blob("M2", "b")]
    for blob, mtime in zip(blobs, (1.7e9, 1e9)):
        (tmp_path / blob["blob_name"]).write_text(blob["payload"])
        os.utime(tmp_path / blob["blob_name"], (mtime, mtime))
        ingest_new_files(warehouse, Bucket(str(tmp_path)))

    ingested_df = warehouse.read(MATCH_BLOBS).select("blob_name", "payload")
    assert_same_rows(
        ingested_df, [(blob["blob_name"], blob["payload"]) for blob in blobs]
    )


def test_ingestion_includes_files_spark_treats_as_hidden(warehouse, tmp_path):
    bucket_dir = tmp_path / "a bucket"
    (bucket_dir / "match-history").mkdir(parents=True)
    files = {
        make_history_blob_name(puuid, at(0), at(24)): f'["{puuid}"]'
        for puuid in ("a", "_b é%20", ".c", "_d=e")
    }
    for name, payload in files.items():
        (bucket_dir / name).write_text(payload, encoding="utf-8")
        os.utime(bucket_dir / name, (1e9, 1e9))

    for _ in range(2):
        ingest_new_files(warehouse, Bucket(str(bucket_dir)))

    landed_at = datetime(2001, 9, 9, 1, 46, 40)
    assert_same_rows(
        warehouse.read(HISTORY_BLOBS),
        [(name, landed_at, payload) for name, payload in files.items()],
    )


def test_legacy_bucket_ingestion_normalizes_names_across_restarts(warehouse, tmp_path):
    (tmp_path / "match-history").mkdir()
    legacy_name = (
        "match-history/a-b-ranked-03-01-2024_00:00:00-03-02-2024_01:30:00.json"
    )
    files = {
        legacy_name: '["M1"]',
        "match-history/empty.json": "",
        f"{legacy_name}.tmp": "[",
        "match-history/x.json": "é",
    }
    for name, payload in files.items():
        (tmp_path / name).write_text(payload, encoding="utf-8")

    for stop_point in ("before", "after"):
        with stopped(stop_point):
            ingest_new_files(warehouse, Bucket(str(tmp_path)))
    ingest_new_files(warehouse, Bucket(str(tmp_path)))

    normalized_names = {legacy_name: make_history_blob_name("a-b", at(0), at(25.5))}
    expected_rows = [
        (normalized_names.get(name, name), name, len(payload.encode()))
        for name, payload in files.items()
    ]
    assert_same_rows(
        build_lake_inventory(warehouse).select(
            "blob_name", "old_name", "payload_bytes"
        ),
        expected_rows,
    )


def test_live_table_excludes_aborted_appends(spark, warehouse):
    def append_match(match_id: str) -> None:
        with warehouse.draft() as draft:
            draft.append(
                RAW_MATCHES, make_dataframe(spark, RAW_MATCHES, [copy("a", match_id)])
            )

    for committed_ids in ([], ["first"], ["first", "second"]):
        for match_id in committed_ids[-1:]:
            append_match(match_id)
        with stopped():
            append_match("aborted")
        follow_matches(warehouse, read_table_stream(warehouse, RAW_MATCHES))

        assert (
            sorted(row.match_id for row in warehouse.read(LIVE_MATCHES).collect())
            == committed_ids
        )


@pytest.mark.parametrize(
    ("follow", "state"),
    [
        (follow_matches, LIVE_MATCHES),
        (follow_game_statistics, COUNTED_VERSIONS),
        (follow_champion_windows, SEEN_PICKS),
        (follow_sessions, SEEN_GAMES),
    ],
)
def test_new_and_late_matches_read_only_affected_state_buckets(
    warehouse, follow, state
):
    landing_dir = LandingDirectory(warehouse, RAW_MATCHES)
    landing_dir.land(
        [copy("a", f"M_{leading_digit}000000") for leading_digit in (1, 2, 3)]
    )
    follow(warehouse, landing_dir.stream())
    (unaffected_bucket,) = (
        warehouse.current()
        .scan(state)
        .filter("match_id = 'M_2000000'")
        .select("bucket")
        .first()
    )
    (file_path,) = Path(warehouse.root, state.folder).rglob(
        f"bucket={unaffected_bucket}/*.parquet"
    )
    original_bytes = file_path.read_bytes()
    file_path.write_text(
        "Deliberately corrupted for the test: opening this file would fail."
    )

    landing_dir.land(
        [copy("a", "M_1000000"), copy("a", "M_1000001"), copy("a", "M_4000000")]
    )
    follow(warehouse, landing_dir.stream())

    file_path.write_bytes(original_bytes)
    assert warehouse.read(state).select("match_id").distinct().count() == 5


def test_stream_raises_when_checkpoint_is_missing(warehouse):
    landing_dir = LandingDirectory(warehouse, RAW_MATCHES)
    landing_dir.land([copy("a", "M1")])
    with warehouse.draft() as draft:
        draft.finish_batch("matches", 0)

    with pytest.raises(FileNotFoundError, match="checkpoint"):
        follow_matches(warehouse, landing_dir.stream())
