"""Significance tests comparing night games (midnight to 08:00) with day games."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count_if,
    date_from_unix_date,
    explode,
    lead,
    sequence,
    try_divide,
    var_samp,
    when,
)

from matchmill.functions.clock import epoch_days, is_night
from matchmill.functions.game import RATE_COUNTERS, explode_metric_rates
from matchmill.functions.stats import SampleStats, two_proportion_z, welch_test
from matchmill.plans.marts.groupings import aggregate_by_match
from matchmill.plans.marts.matches import load_matches


def _summarize_sample(condition: Column) -> SampleStats:
    value = when(condition, col("rate"))
    is_constant = (F.count(value) > 1) & (F.min(value) == F.max(value))
    return SampleStats(
        F.count(value), avg(value), when(is_constant, 0.0).otherwise(var_samp(value))
    )


def compare_night_and_day(matches: DataFrame) -> DataFrame:
    """Run Welch's t-test on night versus day games for each lane and per-minute ``metric``."""
    rates = explode_metric_rates(
        {"kills_min": "kills", "deaths_min": "deaths"} | RATE_COUNTERS
    )
    night_stats = _summarize_sample(col("night"))
    day_stats = _summarize_sample(~col("night"))
    t_value, degrees_of_freedom = welch_test(night_stats, day_stats)
    return (
        matches.filter(col("duration_min") > 0)
        .withColumn("night", is_night("game_start_time"))
        .select("lane", "night", rates)
        .groupBy("lane", "metric")
        .agg(
            night_stats.size.alias("n_night"),
            day_stats.size.alias("n_day"),
            night_stats.mean.alias("mean_night"),
            day_stats.mean.alias("mean_day"),
            t_value.alias("t_value"),
            degrees_of_freedom.alias("degrees_of_freedom"),
        )
    )


def compute_surrender_trend(matches: DataFrame) -> DataFrame:
    """Compute cumulative night and day surrender rates and their two-proportion z-score for every date."""
    is_night_game = is_night("game_start_time")
    counts = {
        "night_matches": count_if(is_night_game),
        "day_matches": count_if(~is_night_game),
        "night_surrenders": count_if(is_night_game & col("surrender")),
        "day_surrenders": count_if(~is_night_game & col("surrender")),
    }
    z_value = two_proportion_z(
        *map(
            col, ("night_surrenders", "night_matches", "day_surrenders", "day_matches")
        )
    )
    # The unpartitioned window processes only one row per date.
    date_window = Window.orderBy("day")
    return (
        aggregate_by_match(matches)
        .groupBy(epoch_days("game_start_time").alias("day"))
        .agg(*(count.alias(name) for name, count in counts.items()))
        .withColumns({name: F.sum(name).over(date_window) for name in counts})
        .withColumn(
            "holds_until", coalesce(lead("day").over(date_window) - 1, col("day"))
        )
        .withColumn("day", explode(sequence("day", "holds_until")))
        .select(
            date_from_unix_date("day").alias("game_date"),
            "night_matches",
            "day_matches",
            try_divide("night_surrenders", "night_matches").alias("night_rate"),
            try_divide("day_surrenders", "day_matches").alias("day_rate"),
            z_value.alias("z_value"),
        )
    )


def night_vs_day_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test, per lane and metric, whether night games differ from the rest of the day."""
    return compare_night_and_day(load_matches(spark, data_dir))


def night_effect_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track by date whether the higher surrender rate of night games persists."""
    return compute_surrender_trend(load_matches(spark, data_dir, by_match=True))
