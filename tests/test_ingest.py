"""Tests for the ingest jobs' output, idempotency and failure recovery."""

from __future__ import annotations

import json
import re
from datetime import timedelta

import pytest

from matchmill.plans.ingest.accounts import resolve_and_cache_accounts
from matchmill.plans.ingest.backfill import backfill, refresh_from_lake
from matchmill.plans.ingest.daily import execute_runs, ingest
from matchmill.plans.ingest.histories import INCOMPLETE_HISTORIES, land_histories
from matchmill.plans.ingest.lake import Lake
from matchmill.plans.ingest.matches import append_player_matches
from matchmill.plans.ingest.players import ENTRY_RESOLUTION, append_ladders
from matchmill.plans.ingest.quarantine import (
    DOCUMENT_TABLES,
    MATCH_DOCUMENTS,
    QUARANTINE,
    route_match_blobs,
)
from matchmill.plans.ingest.requests import find_open_requests
from matchmill.plans.ingest.retention import expire_blobs
from matchmill.plans.marts.matches import MATCHES
from matchmill.sources import tables
from matchmill.sources.warehouse import Warehouse
from tests.building import (
    make_account_json,
    at,
    make_blob,
    copy,
    make_dataframe,
    make_history_blob_name,
    make_ladder_json,
    make_match_blob,
    make_player_row,
)
from tests.comparing import assert_same_rows, get_physical_plan
from tests.stopping import stopped

# Synthetic, intentionally malformed JSON.
TRUNCATED_JSON = '{"metadata": {"mat'


def _populate_warehouse(warehouse: Warehouse, rows_by_table: dict) -> None:
    with warehouse.draft() as draft:
        for table, rows in rows_by_table.items():
            draft.append(table, make_dataframe(warehouse.spark, table, rows))


def _make_lookup_row(
    lookup_id: int, lookup_by: str, lookup_key: str, puuid: str, status: int = 200
) -> dict:
    request = {
        "lookup_id": lookup_id,
        "lookup_by": lookup_by,
        "lookup_key": lookup_key,
        "fetched_at": at(lookup_id),
    }
    return request | {"http_status": status, "payload": make_account_json(puuid)}


@pytest.fixture
def with_landed_run(warehouse):
    ladder_json = make_ladder_json(("Ann", "1"), ("Bob", "2"), ("Gone", "3"))
    histories = {"ann": ["M1", "M2", "M3"], "bob": ["M1"], "stranger": ["M4"]}
    _populate_warehouse(
        warehouse,
        {
            tables.INGEST_RUNS: [
                {"run_id": 7, "leauge": "top", "queue": "solo", "run_time": at(24)}
            ],
            tables.LADDER_DOCS: [
                {"doc_id": 1, "run_id": 7, "http_status": 200, "payload": ladder_json}
            ],
            tables.PLAYER_BLOBS: [
                make_blob("players/Ann_1.json", make_account_json("ann"))
            ],
            tables.SUMMONER_LOOKUPS: [_make_lookup_row(1, "id", "2", "bob")],
            tables.HISTORY_BLOBS: [
                make_blob(
                    make_history_blob_name(puuid, at(0), at(24)), json.dumps(match_ids)
                )
                for puuid, match_ids in histories.items()
            ],
            tables.MATCH_BLOBS: [
                make_match_blob("M1", "ann", "bob", "other"),
                make_blob("matches/M2.json", TRUNCATED_JSON),
                make_match_blob("M4", "stranger"),
            ],
        },
    )


@pytest.mark.usefixtures("with_landed_run")
@pytest.mark.parametrize("when", ["before", "after"])
def test_interrupted_run_resumes_without_duplicates(warehouse, when):
    with stopped(when):
        ingest(warehouse, "top", "solo", run_time=at(24))
    run_log_df = ingest(warehouse, "top", "solo", run_time=at(24))

    assert_same_rows(run_log_df, [(7, at(0), at(24), "ok", 2, 3, 1, 3)])
    release = warehouse.current()
    assert_same_rows(
        release.read(tables.RAW_PLAYERS).select("summonerpuuid"), [("ann",), ("bob",)]
    )
    assert_same_rows(
        release.read(tables.RAW_MATCHES).select("match_id", "run_id"), [("M1", 7)] * 3
    )
    assert release.partitions(tables.RAW_PLAYERS) == {"2024-03-02"}
    assert release.partitions(tables.RAW_MATCHES) == {"2024-03-01T12"}
    assert_same_rows(release.read(ENTRY_RESOLUTION), [(7, 3, 2)])
    assert_same_rows(
        release.read(QUARANTINE),
        [("match_blobs", "matches/M2.json", at(24), "not_json", TRUNCATED_JSON)],
    )


@pytest.mark.usefixtures("with_landed_run")
def test_ladders_and_player_matches_can_be_appended_independently(
    spark, warehouse, caplog
):
    _populate_warehouse(
        warehouse,
        {
            tables.RAW_PLAYERS: [make_player_row("earlier", at(0))],
            tables.RAW_MATCHES: [copy("ann", "earlier")],
        },
    )
    lake = Lake.at(spark, warehouse.root)
    runs_df = warehouse.read(tables.INGEST_RUNS)

    with caplog.at_level("INFO", "matchmill"):
        append_ladders(warehouse, lake, runs_df)
    append_player_matches(
        warehouse, lake, spark.createDataFrame([("stranger",)] * 2), runs_df
    )

    assert_same_rows(
        warehouse.read(tables.RAW_PLAYERS).select("summonerpuuid"),
        [("ann",), ("bob",), ("earlier",)],
    )
    assert_same_rows(
        warehouse.read(tables.RAW_MATCHES).select("match_id"), [("M4",), ("earlier",)]
    )
    assert "Resolved 2 of 3 ladder entries" in caplog.messages


@pytest.mark.usefixtures("with_landed_run", "as_if_huge")
def test_run_skips_unrelated_documents_and_does_not_shuffle_payloads(
    spark, warehouse, monkeypatch
):
    unrelated_rows = [make_blob("players/Stranger_9.json", TRUNCATED_JSON)], [
        _make_lookup_row(2, "name", "Stranger", "x", status=404)
    ]
    _populate_warehouse(
        warehouse,
        dict(zip([tables.PLAYER_BLOBS, tables.SUMMONER_LOOKUPS], unrelated_rows)),
    )
    lake = Lake(
        **{
            tables.get_export_name(table): warehouse.read(table)
            for table in DOCUMENT_TABLES
        }
    )
    runs_df = warehouse.read(tables.INGEST_RUNS)
    plans = []
    original_checkpoint = type(runs_df).checkpoint

    def explain_and_checkpoint(df):
        plans.append(get_physical_plan(df, "formatted"))
        return original_checkpoint(df)

    monkeypatch.setattr(type(runs_df), "checkpoint", explain_and_checkpoint)
    run_log_df = execute_runs(warehouse, lake, runs_df)

    assert run_log_df.first()[3:] == ("ok", 2, 3, 1, 3)
    assert_same_rows(
        warehouse.read(QUARANTINE).select("document_key"), [("matches/M2.json",)]
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", "".join(plans))
    assert shuffle_inputs and not any(
        "payload#" in columns for columns in shuffle_inputs
    )


@pytest.mark.usefixtures("with_landed_run")
def test_requests_and_runs_respect_match_type(spark, warehouse):
    _populate_warehouse(
        warehouse,
        {
            tables.HISTORY_BLOBS: [
                make_blob(
                    make_history_blob_name("ann", at(0), at(24), "normal"),
                    '["M4", "M5", "M5"]',
                )
            ]
        },
    )
    lake = Lake.at(spark, warehouse.root)
    runs_df = warehouse.read(tables.INGEST_RUNS)

    requests = find_open_requests(lake, runs_df, "normal", page_size=20).collect()
    run_log_df = ingest(warehouse, "top", "solo", run_time=at(24), match_type="normal")

    assert sorted(
        [value for value in row if value is not None] for row in requests
    ) == [
        ["account", "players/Gone_3.json", 1, 7, "Gone", "3"],
        [
            "history",
            make_history_blob_name("bob", at(0), at(24), "normal"),
            1,
            7,
            "bob",
            "normal",
            at(0),
            at(24),
            20,
        ],
        ["match", "matches/M5.json", 1, 7, "M5"],
    ]
    assert run_log_df.first()[3:] == ("ok", 2, 2, 1, 1)


def test_run_without_players_fails_and_appends_nothing(warehouse):
    (log_row,) = ingest(
        warehouse, "top", "solo", at(3), at(9), run_time=at(24)
    ).collect()

    assert log_row[1:] == (at(3), at(9), "failed", 0, 0, 0, 0)
    assert (
        warehouse.read(tables.RAW_PLAYERS).isEmpty()
        and warehouse.read(tables.RAW_MATCHES).isEmpty()
    )


def test_resolves_accounts_by_cache_then_name_then_id_and_caches_results(
    spark, warehouse
):
    valid_blob = make_blob("players/cached_1.json", make_account_json("from cache"))
    _populate_warehouse(
        warehouse,
        {
            tables.PLAYER_BLOBS: [
                valid_blob,
                make_blob("players/taken_3.json", TRUNCATED_JSON),
            ]
        },
    )
    name_id_pairs = [("cached", "1"), ("renamed", "2"), ("taken", "3"), ("gone", "4")]
    entries_df = spark.createDataFrame(
        name_id_pairs * 2, "summoner_name string, summoner_id string"
    )
    responses = [
        ("name", "cached", "ignored"),
        ("id", "2", "by id"),
        ("name", "taken", "outdated"),
        ("name", "taken", "by name"),
        ("name", "taken", "failed", 503),
        ("id", "3", "loses to the name"),
    ]
    lookups_df = make_dataframe(
        spark,
        tables.SUMMONER_LOOKUPS,
        [
            _make_lookup_row(lookup_id, *response)
            for lookup_id, response in enumerate(responses)
        ],
    )

    def resolve() -> list[tuple]:
        with warehouse.draft() as draft:
            return (
                resolve_and_cache_accounts(draft, entries_df, lookups_df)
                .orderBy("summoner_id")
                .select("source", "puuid")
                .collect()
            )

    assert resolve() == [
        ("cache", "from cache"),
        ("id", "by id"),
        ("name", "by name"),
        ("none", None),
    ]
    assert resolve() == [
        ("cache", "from cache"),
        ("cache", "by id"),
        ("cache", "by name"),
        ("none", None),
    ]
    cached_blobs = [
        row.asDict() for row in warehouse.read(tables.PLAYER_BLOBS).collect()
    ]
    assert len(cached_blobs) == 3 and valid_blob in cached_blobs


def test_incomplete_history_is_flagged_until_replaced_by_complete_history(
    spark, warehouse
):
    request = {
        "puuid": "ann",
        "match_type": "ranked",
        "start_time": at(0),
        "end_time": at(24),
        "fetched_at": at(25),
    }
    blob_name = make_history_blob_name("ann", at(0), at(24))
    match_ids = [f"M{i}" for i in range(102)]

    def land_pages(second_page_status: int) -> dict[str, list[str]]:
        pages = [
            request
            | {
                "page_id": offset,
                "page_start": offset,
                "http_status": status,
                "match_ids": match_ids[offset:][:100],
            }
            for offset, status in ((0, 200), (100, second_page_status))
        ]
        with warehouse.draft() as draft:
            land_histories(draft, make_dataframe(spark, tables.HISTORY_PAGES, pages))
        return {
            row.blob_name: json.loads(row.payload)
            for row in warehouse.read(tables.HISTORY_BLOBS).collect()
        }

    assert land_pages(second_page_status=503) == {blob_name: match_ids[:100]}
    assert_same_rows(warehouse.read(INCOMPLETE_HISTORIES), [(blob_name, 1)])
    assert land_pages(second_page_status=200) == {blob_name: match_ids}
    assert (
        warehouse.read(tables.HISTORY_BLOBS).count() == 1
        and warehouse.read(INCOMPLETE_HISTORIES).isEmpty()
    )


def test_every_blob_is_accepted_or_quarantined_once(spark, warehouse):
    blobs_df = make_dataframe(
        spark,
        tables.MATCH_BLOBS,
        [make_match_blob("M1", "ann"), make_blob("matches/M2.json", TRUNCATED_JSON)],
    )
    for _ in range(2):
        route_match_blobs(warehouse, blobs_df)

    assert_same_rows(
        warehouse.read(MATCH_DOCUMENTS).select("document.info.participants.puuid"),
        [(["ann"],)],
    )
    assert_same_rows(
        warehouse.read(QUARANTINE).select("reason", "payload"),
        [("not_json", TRUNCATED_JSON)],
    )


def test_backfill_is_idempotent(spark, warehouse):
    _populate_warehouse(warehouse, {tables.RAW_MATCHES: [copy("ann", "M1", lane="")]})
    blobs_df = make_dataframe(
        spark,
        tables.MATCH_BLOBS,
        [make_match_blob("M1", "ann", "bob"), make_match_blob("M2", "ann", "bob")],
    )

    assert [row.match_id for row in backfill(warehouse, blobs_df).collect()] == [
        "M2",
        "M2",
    ]
    assert backfill(warehouse, blobs_df).isEmpty()
    assert warehouse.read(tables.RAW_MATCHES).count() == 3


def test_refresh_interrupted_between_stages_loads_each_document_once(spark, warehouse):
    _populate_warehouse(
        warehouse,
        {tables.RAW_MATCHES: [copy("ann", "M1", kills=99, retrieve_time=at(24))]},
    )
    blobs_df = make_dataframe(
        spark, tables.MATCH_BLOBS, [make_match_blob("M1", "ann", landed_at=at(24))]
    )

    with stopped(release=2):
        refresh_from_lake(warehouse, blobs_df)
    refresh_from_lake(warehouse, blobs_df)

    assert warehouse.read(tables.RAW_MATCHES).count() == 2
    assert [row.kills for row in warehouse.read(MATCHES).collect()] == [1]


def test_retention_deletes_expired_blobs_and_keeps_the_rest(spark, warehouse):
    blobs = [
        make_blob(f"matches/{hour}.json", "é", at(hour)) for hour in (0, 30, 30.5, 60)
    ]
    lookups = [_make_lookup_row(hour, "id", "1", "ann") for hour in (30, 31)]
    _populate_warehouse(
        warehouse, {tables.MATCH_BLOBS: blobs, tables.SUMMONER_LOOKUPS: lookups}
    )
    run_time, max_age = at(30 + 48), timedelta(days=2)

    first_run_totals, second_run_totals = (
        expire_blobs(warehouse, run_time, max_age).groupBy().sum().first()
        for _ in range(2)
    )

    assert (tuple(first_run_totals), tuple(second_run_totals)) == (
        (2, 2, 4, 4),
        (0, 2, 0, 4),
    )
    assert [
        row.lookup_id for row in warehouse.read(tables.SUMMONER_LOOKUPS).collect()
    ] == [31]
    on_disk_df = spark.read.option("recursiveFileLookup", True).parquet(
        f"{warehouse.root}/{tables.MATCH_BLOBS.folder}"
    )
    for actual_df in (warehouse.read(tables.MATCH_BLOBS), on_disk_df):
        assert_same_rows(
            actual_df, make_dataframe(spark, tables.MATCH_BLOBS, blobs[2:])
        )
