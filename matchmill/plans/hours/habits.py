"""Player statistics by time of day: each player's best time to play and hourly off-lane rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    row_number,
    try_divide,
    when,
)

from matchmill.functions.game import start_hour
from matchmill.functions.stats import mode_sort_key, wilson_lower_bound
from matchmill.plans.marts.groupings import is_short_game
from matchmill.plans.marts.matches import load_matches


def find_best_play_times(
    matches: DataFrame, bucket_hours: int = 4, min_games: int = 20
) -> DataFrame:
    """Return the best time-of-day bucket for each player with at least ``min_games`` full-length games.

    Buckets are ranked by the Wilson lower bound of their win rate, so small samples do not dominate.
    """
    hour = F.hour("game_start_time").cast("long")
    # Each window partition has one row per bucket, regardless of the player's game count.
    player_window = Window.partitionBy("summoner_puuid")
    return (
        matches.filter(~is_short_game())
        .groupBy("summoner_puuid", (hour - hour % bucket_hours).alias("from_hour"))
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
        .withColumn("win_rate", col("wins") / col("games"))
        .withColumn("win_rate_low", wilson_lower_bound(col("wins"), col("games")))
        .withColumn("all_games", F.sum("games").over(player_window))
        .withColumn(
            "overall_win_rate", F.sum("wins").over(player_window) / col("all_games")
        )
        .withColumn(
            "place",
            row_number().over(player_window.orderBy(desc("win_rate_low"), "from_hour")),
        )
        .filter((col("place") == 1) & (col("all_games") >= min_games))
        .drop("place")
    )


def compute_off_lane_stats(matches: DataFrame) -> DataFrame:
    """Count participants outside their most played lane per hour, and compute main-lane and off-lane win rates."""
    # Each window partition has one row per lane and hour, regardless of the player's game count.
    player_window = Window.partitionBy("summoner_puuid")
    lane_games = F.sum("games").over(Window.partitionBy("summoner_puuid", "lane"))
    main_lane = F.min(mode_sort_key(col("lane_games"), col("lane"))).over(
        player_window
    )["value"]
    off_lane_games, off_lane_wins = (
        F.sum(when(col("is_off"), col(name)).otherwise(0)) for name in ("games", "wins")
    )
    return (
        matches.groupBy("summoner_puuid", "lane", start_hour())
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
        .repartition("summoner_puuid")
        .withColumn("lane_games", lane_games)
        .withColumn("is_off", col("lane") != main_lane)
        .groupBy("game_start_hour")
        .agg(
            F.sum("games").alias("player_rows"),
            off_lane_games.alias("off_lane_rows"),
            (off_lane_games / F.sum("games")).alias("off_lane_share"),
            try_divide(
                F.sum("wins") - off_lane_wins, F.sum("games") - off_lane_games
            ).alias("main_lane_win_rate"),
            try_divide(off_lane_wins, off_lane_games).alias("off_lane_win_rate"),
        )
    )


def player_best_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the time of day with the highest win rate lower bound for each regular player."""
    return find_best_play_times(load_matches(spark, data_dir))


def hourly_off_lane_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the hourly share of off-lane play, with main-lane and off-lane win rates."""
    return compute_off_lane_stats(load_matches(spark, data_dir))
