"""Percentile ranks and outlier detection for single-game performances."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from matchmill.functions.game import has_champion, per_minute
from matchmill.operators.checkpoints import materialize, materialize_with_metrics
from matchmill.operators.joins import JoinStrategy, adaptive_join, estimate_size_bytes
from matchmill.operators.ranks import medians, percent_ranks
from matchmill.plans.marts.matches import load_matches
from matchmill.sources.tables import PARTICIPANT_KEY

_PERCENTILE_COLUMNS = {
    "cs_percentile": "cs",
    "gold_percentile": "gold",
    "damage_percentile": "damage_dealt",
}
# Scales the median absolute deviation (MAD) so that scores are comparable to standard normal z-scores.
_MAD_TO_SIGMA = 0.6745


def compute_percentile_ranks(matches: DataFrame) -> DataFrame:
    """Compute each row's exact percentile rank within its lane for CS, gold and damage per minute."""
    rates = (
        per_minute(stat_col).alias(output_col)
        for output_col, stat_col in _PERCENTILE_COLUMNS.items()
    )
    rates_df = matches.filter(col("duration_min") > 0).select(
        *PARTICIPANT_KEY, "lane", *rates
    )
    return percent_ranks(rates_df, ["lane"], list(_PERCENTILE_COLUMNS))


def detect_outliers(
    matches: DataFrame,
    threshold: float = 3.5,
    min_minutes: float = 10,
    min_games: int = 10,
) -> DataFrame:
    """Return games whose deaths per minute have a robust z-score above ``threshold`` for their lane and champion.

    The median and median absolute deviation are exact and are computed from value counts.
    """
    group_keys = ["lane", "champion"]
    eligible_games = matches.filter(
        has_champion() & (col("duration_min") >= min_minutes)
    )
    death_rates = materialize(
        eligible_games.select(
            *PARTICIPANT_KEY, *group_keys, per_minute("deaths").alias("deaths_min")
        )
    )
    counts = materialize(death_rates.groupBy(*group_keys, "deaths_min").count())
    median_df = medians(
        counts, group_keys, "deaths_min", "group_median", weight="count"
    )
    median_df, metrics = materialize_with_metrics(
        median_df.filter(col("rows_in_group") >= min_games),
        size=estimate_size_bytes(median_df),
    )
    residual = col("deaths_min") - col("group_median")
    deviations = JoinStrategy(counts, group_keys, metrics["size"])(
        counts, median_df
    ).withColumn("deviation", F.abs(residual))
    mad_df = medians(
        deviations,
        [*group_keys, "group_median"],
        "deviation",
        "group_mad",
        weight="count",
    )
    return (
        adaptive_join(death_rates, mad_df.filter(col("group_mad") > 0), group_keys)
        .select(*death_rates.columns, "group_median", "group_mad")
        .withColumn("score", _MAD_TO_SIGMA * residual / col("group_mad"))
        .filter(col("score") > threshold)
    )


def lane_percentile_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact percentile rank of every performance among all games in the same lane."""
    return compute_percentile_ranks(load_matches(spark, data_dir))


def unusual_performances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag games in which a player's death rate is unusually high for the champion and lane."""
    return detect_outliers(load_matches(spark, data_dir))
