"""Champion pick and win rates. All windows run over rows already aggregated by champion, so they stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    explode,
    rank,
    row_number,
    unix_date,
)

from matchmill.functions.clock import week_start
from matchmill.functions.game import has_champion, kda_ratio, takedowns
from matchmill.functions.stats import fraction_where, wilson_lower_bound
from matchmill.operators.checkpoints import materialize
from matchmill.plans.marts.matches import load_matches


def build_tier_list(matches: DataFrame) -> DataFrame:
    """Rank each lane's champions by the Wilson lower bound of their win rate, so small samples don't top the list."""
    lane_window = Window.partitionBy("lane")
    rank_window = lane_window.orderBy(desc("win_rate_low"), desc("games"), "champion")
    games, wins = col("games"), col("wins")
    return (
        matches.filter(has_champion())
        .groupBy("lane", "champion")
        .agg(
            count("*").alias("games"),
            count_if("win").alias("wins"),
            kda_ratio(F.sum(takedowns()), F.sum("deaths")).alias("kda"),
        )
        .select(
            "lane",
            "champion",
            games,
            wins,
            (wins / games).alias("win_rate"),
            (games / F.sum(games).over(lane_window)).alias("pick_share"),
            "kda",
            wilson_lower_bound(wins, games).alias("win_rate_low"),
        )
        .withColumn("lane_rank", row_number().over(rank_window).cast("long"))
    )


def compute_weekly_trend(matches: DataFrame) -> DataFrame:
    """Compute each champion's game count, pick share, win rate and previous-week share for every week with games."""
    weekly_stats = materialize(
        matches.filter(has_champion())
        .groupBy(week_start("game_start_time").alias("week_start"), "champion")
        .agg(count("*").alias("games"), fraction_where("win").alias("win_rate"))
    )
    weeks = weekly_stats.agg(collect_set("week_start")).scalar()
    champions = weekly_stats.select("champion").distinct().withColumn("weeks", weeks)
    champion_weeks = champions.select(explode("weeks").alias("week_start"), "champion")
    week_window = Window.partitionBy("week_start")
    previous_week_window = (
        Window.partitionBy("champion")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return (
        champion_weeks.join(weekly_stats, ["week_start", "champion"], "left")
        .fillna({"games": 0})
        .withColumn("pick_share", col("games") / F.sum("games").over(week_window))
        .withColumn(
            "pick_rank", rank().over(week_window.orderBy(desc("games"))).cast("long")
        )
        .withColumn("previous_share", F.max("pick_share").over(previous_week_window))
        .select(
            "week_start",
            "champion",
            "games",
            "pick_share",
            "win_rate",
            "previous_share",
            "pick_rank",
        )
    )


def champion_tier_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the champions in each lane by the lower confidence bound of their win rate."""
    return build_tier_list(load_matches(spark, data_dir))


def champion_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each champion's popularity and win rate week by week."""
    return compute_weekly_trend(load_matches(spark, data_dir))
