"""Ladder rank changes, membership periods and turnover."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    max_by,
    min_by,
    row_number,
    when,
)

from matchmill.operators.checkpoints import materialize
from matchmill.operators.hot_keys import repartition_unless_skewed
from matchmill.operators.joins import adaptive_join
from matchmill.operators.ranks import medians, value_ranks
from matchmill.plans.ladder.snapshots import (
    LADDER_KEY,
    MEMBER_KEY,
    SNAPSHOT_KEY,
    deduplicate_members,
    build_snapshot_calendar,
)
from matchmill.sources.tables import RAW_PLAYERS, load


def _get_members_with_calendar(raw_players: DataFrame, *columns: str) -> DataFrame:
    members = deduplicate_members(
        repartition_unless_skewed(raw_players, "summonerid"), "leaguepoints", *columns
    )
    return adaptive_join(members, build_snapshot_calendar(raw_players), SNAPSHOT_KEY)


def _member_window() -> WindowSpec:
    return Window.partitionBy("summonerid", *LADDER_KEY).orderBy("retrivetime")


def _snapshots_since_last_seen() -> Column:
    """Return the gap in snapshots: 1 for a retained member, more for a returning one, null for a new one."""
    return col("snapshot_number") - lag("snapshot_number").over(_member_window())


def compute_rank_changes(raw_players: DataFrame) -> DataFrame:
    """Rank each snapshot's members, with deltas for those who were also in the ladder's previous snapshot."""
    members = materialize(
        _get_members_with_calendar(raw_players, "totalgames").drop("next_snapshot")
    )
    rank = col("rows_in_group") - col("rows_below") - col("rows_at") + 1
    ranks = value_ranks(members, SNAPSHOT_KEY, "leaguepoints").select(
        *SNAPSHOT_KEY, "leaguepoints", rank.alias("ladder_rank")
    )

    def compute_delta(column: str) -> Column:
        return when(
            _snapshots_since_last_seen() == 1,
            col(column) - lag(column).over(_member_window()),
        )

    return adaptive_join(members, ranks, [*SNAPSHOT_KEY, "leaguepoints"]).select(
        "summonerid",
        "retrivetime",
        *LADDER_KEY,
        "leaguepoints",
        "ladder_rank",
        (-compute_delta("ladder_rank")).alias("rank_change"),
        compute_delta("leaguepoints").alias("points_change"),
        compute_delta("totalgames").alias("games_change"),
    )


def compute_membership_periods(raw_players: DataFrame) -> DataFrame:
    """Return one row per continuous period of ladder membership. Days without a snapshot don't end a period."""
    missed_snapshots = col("snapshot_number") - row_number().over(_member_window())
    return (
        _get_members_with_calendar(raw_players)
        .withColumn("missed", missed_snapshots)
        .groupBy(*MEMBER_KEY, "missed")
        .agg(
            F.min("retrivetime").alias("first_seen"),
            F.max("retrivetime").alias("last_seen"),
            max_by("next_snapshot", "retrivetime").alias("left_at"),
            row_number()
            .over(Window.partitionBy(*MEMBER_KEY).orderBy("missed"))
            .cast("long")
            .alias("spell_number"),
            count("*").alias("snapshots"),
            min_by("leaguepoints", "retrivetime").alias("entry_points"),
            F.max("leaguepoints").alias("peak_points"),
        )
        .drop("missed")
    )


def compute_turnover(raw_players: DataFrame) -> DataFrame:
    """Compute each snapshot's size, points statistics, member turnover and number of duplicate accounts."""
    members = _get_members_with_calendar(raw_players, "summonerpuuid").withColumn(
        "absence", _snapshots_since_last_seen()
    )
    members = materialize(
        members.select(*SNAPSHOT_KEY, "summonerpuuid", "leaguepoints", "absence")
    )
    ladder_window = Window.partitionBy(*LADDER_KEY).orderBy("retrivetime")
    counts = (
        members.groupBy(*SNAPSHOT_KEY)
        .agg(
            count("*").alias("members"),
            F.min("leaguepoints").alias("cutoff_points"),
            F.max("leaguepoints").alias("top_points"),
            count_if(col("absence").isNull()).alias("newcomers"),
            count_if(col("absence") > 1).alias("returners"),
            count_if(col("absence") == 1).alias("stayers"),
        )
        .withColumn(
            "leavers", lag("members", 1, 0).over(ladder_window) - col("stayers")
        )
    )
    puuid_counts = members.groupBy(*SNAPSHOT_KEY, "summonerpuuid").count()
    duplicate_counts = puuid_counts.groupBy(*SNAPSHOT_KEY).agg(
        count_if(col("count") > 1).alias("shared_puuids")
    )
    points_columns = "cutoff_points", "top_points", "median_points"
    return (
        counts.join(
            medians(members, SNAPSHOT_KEY, "leaguepoints", "median_points"),
            SNAPSHOT_KEY,
        )
        .join(duplicate_counts, SNAPSHOT_KEY)
        .select(
            *SNAPSHOT_KEY,
            "members",
            *points_columns,
            "newcomers",
            "returners",
            "leavers",
            "shared_puuids",
        )
    )


def ladder_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank every ladder snapshot and report each member's change since the previous one."""
    return compute_rank_changes(load(spark, data_dir, RAW_PLAYERS))


def ladder_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert snapshots into membership periods."""
    return compute_membership_periods(load(spark, data_dir, RAW_PLAYERS))


def ladder_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each ladder snapshot: size, points cutoff, and new, returning and departed members."""
    return compute_turnover(load(spark, data_dir, RAW_PLAYERS))
