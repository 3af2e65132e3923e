"""Test warehouse table layout, commits, and file cleanup."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlsplit

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from matchmill.plans.ingest.upkeep import register_raw_views
from matchmill.session import CHECKPOINT_DIR, new_scratch_path, get_checkpoint_dir
from matchmill.sources.compaction import compact
from matchmill.sources.folders import HadoopFileSystem
from matchmill.sources.layout import UNSORTED
from matchmill.sources.tables import RAW_MATCHES, RAW_PLAYERS
from matchmill.sources.warehouse import Warehouse
from tests.building import at, copy, make_dataframe, make_player_row
from tests.comparing import assert_same_rows, get_physical_plan
from tests.stopping import stopped


def _append_matches(warehouse: Warehouse, *hours: float) -> None:
    rows = [copy("a", f"M{hour}", game_start_time=at(hour)) for hour in hours]
    with warehouse.draft() as draft:
        draft.append(RAW_MATCHES, make_dataframe(warehouse.spark, RAW_MATCHES, rows))


def _collect_match_ids(df) -> list[str]:
    return sorted(row.match_id for row in df.collect())


def test_append_preserves_existing_rows_and_partitions_by_hour(warehouse):
    _append_matches(warehouse, 1, 2)
    _append_matches(warehouse, 2.5, 25)

    assert _collect_match_ids(warehouse.read(RAW_MATCHES)) == [
        "M1",
        "M2",
        "M2.5",
        "M25",
    ]
    assert warehouse.current().partitions(RAW_MATCHES) == {
        "2024-03-01T01",
        "2024-03-01T02",
        "2024-03-02T01",
    }
    assert _collect_match_ids(warehouse.read(RAW_MATCHES, {"2024-03-01T02"})) == [
        "M2",
        "M2.5",
    ]


def test_files_are_sorted_by_lane_and_champion(spark, warehouse):
    picks = [("TOP", "Oak"), ("JUNGLE", "Oak"), ("TOP", "Ash"), ("BOTTOM", "Elm")]
    matches_df = make_dataframe(
        spark,
        RAW_MATCHES,
        [copy("a", "M", lane=lane, champion=champion) for lane, champion in picks],
    )
    with warehouse.draft() as draft:
        draft.append(RAW_MATCHES, matches_df.repartition(3))

    (file_uri,) = warehouse.read(RAW_MATCHES).inputFiles()
    stored_rows = pq.ParquetFile(unquote(urlsplit(file_uri).path)).read().to_pylist()
    assert [(row["lane"], row["champion"]) for row in stored_rows] == sorted(picks)


def test_failed_job_commits_no_writes(spark, warehouse):
    _append_matches(warehouse, 1)
    players_df = make_dataframe(spark, RAW_PLAYERS, [make_player_row("a", at(0))])

    with pytest.raises(AnalysisException, match="wins"), warehouse.draft() as draft:
        draft.replace(RAW_MATCHES, make_dataframe(spark, RAW_MATCHES, []))
        draft.append(RAW_PLAYERS, players_df.drop("wins"))

    assert _collect_match_ids(warehouse.read(RAW_MATCHES)) == ["M1"]
    assert not warehouse.current().has(RAW_PLAYERS)


def test_conform_rejects_column_type_mismatch(spark):
    players_df = make_dataframe(spark, RAW_PLAYERS, [make_player_row("a", at(0))])

    with pytest.raises(AnalysisException, match="wins"):
        RAW_PLAYERS.conform(players_df.withColumn("wins", players_df.summonerid))


def test_second_concurrent_commit_fails(warehouse):
    with pytest.raises(FileExistsError), warehouse.draft():
        _append_matches(warehouse, 1)

    assert _collect_match_ids(warehouse.read(RAW_MATCHES)) == ["M1"]


def test_compaction_merges_files_without_affecting_existing_readers(warehouse):
    _append_matches(warehouse, 1, 2)
    _append_matches(warehouse, 2.5)
    pre_compaction_df = warehouse.read(RAW_MATCHES)

    compact(warehouse, RAW_MATCHES, {"2024-03-01T02"})

    assert len(warehouse.read(RAW_MATCHES).inputFiles()) == 2
    assert_same_rows(warehouse.read(RAW_MATCHES), pre_compaction_df)


def test_compaction_is_restartable_and_rewrites_only_fragmented_partitions(warehouse):
    _append_matches(warehouse, 1, 2)
    _append_matches(warehouse, 2)
    unaffected_files = warehouse.read(RAW_MATCHES, {"2024-03-01T01"}).inputFiles()
    compact(warehouse, RAW_MATCHES, target_bytes=100)
    assert warehouse.current().number == 2

    with stopped():
        compact(warehouse, RAW_MATCHES)
    for _ in range(2):
        compact(warehouse, RAW_MATCHES)

    assert warehouse.current().number == 3
    assert (
        warehouse.read(RAW_MATCHES, {"2024-03-01T01"}).inputFiles() == unaffected_files
    )
    assert _collect_match_ids(warehouse.current().scan(RAW_MATCHES)) == [
        "M1",
        "M2",
        "M2",
    ]


def test_latest_version_is_found_without_directory_listing(warehouse, monkeypatch):
    monkeypatch.delattr(HadoopFileSystem, "children")
    for version in range(20):
        assert warehouse.current().number == version
        with warehouse.draft():
            pass


def test_compaction_moves_unsorted_rows_to_hourly_partitions(spark, warehouse):
    with warehouse.draft() as draft:
        draft.append_unsorted(
            RAW_MATCHES, make_dataframe(spark, RAW_MATCHES, [copy("a", "M")])
        )
    assert _collect_match_ids(warehouse.read(RAW_MATCHES)) == ["M"]

    compact(warehouse, RAW_MATCHES, {UNSORTED})

    assert warehouse.current().partitions(RAW_MATCHES) == {"2024-03-01T12"}


def test_cleanup_deletes_only_unreferenced_directories_from_current_run(
    spark, warehouse
):
    _append_matches(Warehouse(spark, warehouse.root), 1)
    (other_run_path,) = warehouse.current().paths(RAW_MATCHES)
    _append_matches(warehouse, 1.5, 2)
    compact(warehouse, RAW_MATCHES, {"2024-03-01T01"})
    assert len(warehouse.unlisted_folders(RAW_MATCHES)) == 2

    warehouse.delete_own_unlisted(RAW_MATCHES)

    assert warehouse.unlisted_folders(RAW_MATCHES) == [other_run_path]
    assert Path(other_run_path).exists()
    assert _collect_match_ids(warehouse.read(RAW_MATCHES)) == ["M1", "M1.5", "M2"]


def test_views_return_current_rows_and_support_partition_pruning(spark, warehouse):
    register_raw_views(warehouse, "raw_views")
    _append_matches(warehouse, 1, 2)
    assert _collect_match_ids(spark.table("raw_views.matches")) == ["M1", "M2"]

    with stopped():
        _append_matches(warehouse, 2.2)
    _append_matches(Warehouse(spark, warehouse.root), 2.5)
    compact(warehouse, RAW_MATCHES)
    warehouse.delete_own_unlisted(RAW_MATCHES)

    assert_same_rows(
        spark.table("raw_views.matches").drop("hour"), warehouse.read(RAW_MATCHES)
    )
    partition_df = spark.sql(
        "SELECT * FROM raw_views.matches WHERE hour = '2024-03-01T02'"
    )
    assert _collect_match_ids(partition_df) == ["M2", "M2.5"]
    assert "PartitionFilters: []" not in get_physical_plan(partition_df)
    assert spark.table("raw_views.players").isEmpty()


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "test").startswith(
        spark.conf.get(CHECKPOINT_DIR) + "/"
    )


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)

    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
