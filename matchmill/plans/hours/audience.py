"""Approximate distinct player counts, using sketches to avoid shuffling player ids.

Duplicates do not affect a sketch, so these plans read the raw rows without deduplicating them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lead,
    least,
    lit,
    sequence,
    spark_partition_id,
    theta_difference,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    unix_date,
    when,
    xxhash64,
)

from matchmill.functions.clock import date_of
from matchmill.functions.game import start_hour
from matchmill.operators.checkpoints import materialize
from matchmill.plans.marts.matches import has_lane
from matchmill.sources.layout import Table
from matchmill.sources.tables import RAW_MATCHES, load
from matchmill.sources.warehouse import Warehouse

DAILY_PLAYER_SKETCHES = Table(
    "marts.daily_player_sketches",
    "One HyperLogLog sketch of the active players per date. Any period is the union of its dates.",
    "game_date date, sketch binary",
    clustering=("game_date",),
)

# 2^15 registers or entries per sketch give a standard error of about 0.6 %.
_HLL_PRECISION = 15
_TASKS_PER_MERGE = 1_000


def _build_sketches(
    raw_matches: DataFrame,
    key: Column,
    sketch_agg: Callable[[Column, int], Column],
    union_agg: Callable[[str], Column],
) -> DataFrame:
    """Build one player ``sketch`` per ``key``, merging in two stages because there are few keys and many scan tasks."""
    return (
        raw_matches.filter(has_lane())
        .select(key.alias("key"), xxhash64("summoner_puuid").alias("player"))
        .withColumn("branch", floor(spark_partition_id() / _TASKS_PER_MERGE))
        .groupBy("key", "branch")
        .agg(sketch_agg(col("player"), _HLL_PRECISION).alias("sketch"))
        .groupBy("key")
        .agg(union_agg("sketch").alias("sketch"))
    )


def build_daily_sketches(raw_matches: DataFrame) -> DataFrame:
    """Build the rows of ``DAILY_PLAYER_SKETCHES``."""
    sketches = _build_sketches(
        raw_matches, date_of("game_start_time"), hll_sketch_agg, hll_union_agg
    )
    return sketches.toDF("game_date", "sketch")


def _estimate_distinct_players(sketch: Column) -> Column:
    return hll_sketch_estimate(hll_union_agg(sketch, allowDifferentLgConfigK=True))


def estimate_active_players(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct ``players`` active from ``start_date`` to ``end_date``, inclusive."""
    return sketches.filter(col("game_date").between(start_date, end_date)).agg(
        _estimate_distinct_players(col("sketch")).alias("players")
    )


def estimate_rolling_active_players(
    sketches: DataFrame, periods: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Estimate active players over trailing windows of ``periods`` days, for every date in the sketches' range."""
    day = unix_date("game_date")
    # The unpartitioned windows process only one row per date.
    date_ranges = sketches.select(
        "sketch",
        day.alias("played"),
        coalesce(lead(day).over(Window.orderBy("game_date")) - 1, day).alias("gap_end"),
        least(day + max(periods) - 1, F.max(day).over(Window.partitionBy())).alias(
            "reach_end"
        ),
    )
    estimates = (
        date_ranges.withColumn("day", explode(sequence("played", "reach_end")))
        .withColumn("period", explode(lit(list(periods))))
        .filter(col("day") - col("played") < col("period"))
        .repartition("day")
        .groupBy("day", "period")
        .agg(_estimate_distinct_players(col("sketch")).alias("players"))
    )
    date_spine = date_ranges.select(explode(sequence("played", "gap_end")).alias("day"))
    period_columns = (
        when(col("period") == days, col("players")).otherwise(0) for days in periods
    )
    return (
        estimates.unionByName(date_spine, allowMissingColumns=True)
        .groupBy(date_from_unix_date("day").alias("game_date"))
        .agg(
            *(
                F.max(column).alias(f"players_{days}d")
                for days, column in zip(periods, period_columns)
            )
        )
    )


def estimate_hourly_player_overlap(raw_matches: DataFrame) -> DataFrame:
    """Estimate the union size and Jaccard similarity of the player sets for each pair of hours of the day."""
    union_agg = partial(theta_union_agg, lgNomEntries=_HLL_PRECISION)
    hourly_sketches = materialize(
        _build_sketches(raw_matches, start_hour(), theta_sketch_agg, union_agg)
    )
    union_size = theta_sketch_estimate(theta_union("a", "b", _HLL_PRECISION))
    overlap = theta_sketch_estimate(theta_intersection("a", "b"))
    # Both set differences are sampled at the same threshold as the intersection, so most of the error cancels.
    symmetric_diff = sum(
        theta_sketch_estimate(theta_difference(*pair))
        for pair in (("a", "b"), ("b", "a"))
    )
    # The join is bounded: 24 fixed-size sketches produce 276 pairs.
    return (
        hourly_sketches.toDF("hour_a", "a")
        .filter(col("hour_a") < 23)
        .withColumn("hour_b", explode(sequence(col("hour_a") + 1, lit(23))))
        .join(broadcast(hourly_sketches.toDF("hour_b", "b")), "hour_b")
        .select(
            "hour_a",
            "hour_b",
            union_size.alias("players_either"),
            (overlap / (overlap + symmetric_diff)).alias("jaccard"),
        )
    )


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per date and use them to estimate daily, weekly and monthly active players."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as txn:
        txn.replace(
            DAILY_PLAYER_SKETCHES,
            build_daily_sketches(load(spark, data_dir, RAW_MATCHES)),
        )
    return estimate_rolling_active_players(warehouse.read(DAILY_PLAYER_SKETCHES))


def approx_hour_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the player overlap between hours of the day."""
    return estimate_hourly_player_overlap(load(spark, data_dir, RAW_MATCHES))
