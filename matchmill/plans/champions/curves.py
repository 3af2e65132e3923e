"""Champion performance by game duration and by player experience."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, length, lit, when

from matchmill.functions.game import has_champion, kda_ratio, per_minute, takedowns
from matchmill.functions.stats import fraction_where
from matchmill.operators.ordered import OrderedGroups
from matchmill.plans.marts.groupings import is_short_game
from matchmill.plans.marts.matches import load_matches


def compute_power_curves(
    matches: DataFrame, mid_game_start: float = 25, late_game_start: float = 35
) -> DataFrame:
    """Compute each champion's win rate by the ``phase`` in which games ended, and its ``edge`` over its overall rate.

    ``mid_game_start`` and ``late_game_start`` are in minutes. Abandoned games are excluded.
    """
    duration = col("duration_min")
    champion_window = Window.partitionBy("champion")
    phase = (
        when(duration < mid_game_start, "early")
        .when(duration < late_game_start, "mid")
        .otherwise("late")
    )
    return (
        matches.filter(has_champion() & ~is_short_game())
        .groupBy("champion", phase.alias("phase"))
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
        .withColumn("win_rate", col("wins") / col("games"))
        .withColumn(
            "edge",
            col("win_rate")
            - F.sum("wins").over(champion_window)
            / F.sum("games").over(champion_window),
        )
    )


def compute_learning_curves(matches: DataFrame) -> DataFrame:
    """Aggregate each champion's results by the player's game number on it, in log2 buckets (1, 2-3, 4-7, ...)."""
    order_by = ["game_start_time", "match_id"]
    stat_cols = (
        "win",
        "deaths",
        takedowns().alias("takedowns"),
        per_minute("cs").alias("cs_min"),
    )
    games = matches.filter(has_champion()).select(
        "summoner_puuid", "champion", *order_by, *stat_cols
    )
    log2_bucket = length(F.bin(col("earlier_games") + 1)) - 1
    return (
        OrderedGroups(games, ["summoner_puuid", "champion"], order_by)
        .scan(sums={"earlier_games": lit(1)})
        .groupBy("champion", F.pow(2, log2_bucket).cast("long").alias("from_game"))
        .agg(
            count("*").alias("games"),
            fraction_where("win").alias("win_rate"),
            kda_ratio(F.sum("takedowns"), F.sum("deaths")).alias("kda"),
            avg("cs_min").alias("avg_cs_min"),
        )
    )


def champion_power_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each champion's win rate by game duration."""
    return compute_power_curves(load_matches(spark, data_dir))


def champion_learning_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how performance on each champion changes with player experience."""
    return compute_learning_curves(load_matches(spark, data_dir))
