"""Tests for physical plan properties that determine how the jobs perform at scale."""

from __future__ import annotations

import re

import pytest

from matchmill.plans.ladder.snapshots import prefilter_member_matches
from matchmill.plans.marts.game_statistics import hourly_match_distribution
from matchmill.plans.marts.matches import build_mart_rows
from matchmill.plans.marts.players import latest_snapshot
from matchmill.reports import REPORTS
from matchmill.session import BROADCAST_BYTES, scoped_setting
from matchmill.sources.tables import RAW_MATCHES, load
from tests.comparing import get_physical_plan


def _get_scanned_columns(spark, report: str, data_dir: str) -> list[set[str]]:
    with scoped_setting(spark, "spark.sql.maxMetadataStringLength", 10_000):
        schemas = re.findall(
            r"ReadSchema: struct<(.*)>",
            get_physical_plan(REPORTS[report](spark, data_dir)),
        )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_deduplication_and_match_aggregation_share_one_shuffle(spark, sample_dir):
    plan = get_physical_plan(hourly_match_distribution(spark, sample_dir))

    assert plan.count("Exchange hashpartitioning(match_id") == 1
    assert "PushedFilters: [IsNotNull(lane), Not(EqualTo(lane,))]" in plan


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_match_is_partially_deduplicated_before_first_shuffle(
    spark, awkward_dir
):
    pre_shuffle_plan = get_physical_plan(
        hourly_match_distribution(spark, awkward_dir)
    ).rpartition("Exchange")[2]

    assert re.search(r"WindowGroupLimit .*Partial", pre_shuffle_plan)


def test_reports_prune_unused_columns(spark, sample_dir):
    dedup_columns = {"summoner_puuid", "match_id", "lane", "retrieve_time", "from_lake"}

    assert _get_scanned_columns(spark, "hourly_match_distribution", sample_dir) == [
        dedup_columns | {"game_start_time"}
    ]
    assert {"blob_name"} in _get_scanned_columns(spark, "pending_match_ids", sample_dir)


@pytest.mark.parametrize("report", ["ladder_entries", "landed_participants"])
def test_documents_in_many_splits_are_flattened_in_jvm_without_shuffle(
    spark, sample_dir, report
):
    with scoped_setting(spark, "spark.sql.files.maxPartitionBytes", 100):
        assert not re.search(
            "Exchange|Python|Arrow",
            get_physical_plan(REPORTS[report](spark, sample_dir)),
        )


def test_small_ladder_prefilters_raw_matches_before_first_shuffle(spark, sample_dir):
    raw_df = load(spark, sample_dir, RAW_MATCHES)
    snapshot_df = latest_snapshot(spark, sample_dir)

    assert (
        "LeftSemi"
        in get_physical_plan(
            build_mart_rows(prefilter_member_matches(raw_df, snapshot_df))
        ).rpartition("Exchange hashpartitioning")[2]
    )
    with scoped_setting(spark, BROADCAST_BYTES, 100):
        assert prefilter_member_matches(raw_df, snapshot_df) is raw_df
