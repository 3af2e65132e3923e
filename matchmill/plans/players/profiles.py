"""Player career summaries and champion pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    desc,
    log2,
    size,
    struct,
    when,
)

from matchmill.functions.clock import is_night
from matchmill.functions.game import has_champion, kda_ratio, takedowns
from matchmill.functions.stats import fraction_where
from matchmill.operators.top import top_n_per_group
from matchmill.plans.marts.matches import load_matches
from matchmill.sources.tables import RAW_PLAYERS, load


def build_profiles(matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Return one row per player in ``matches`` with career totals, latest known name and peak LP (null if never on a ladder)."""
    name_record = when(
        col("summoner_name") != "",
        struct("game_start_time", "match_id", "summoner_name"),
    )
    # collect_set is bounded by the number of champions and avoids the second shuffle that countDistinct needs.
    career_stats = matches.groupBy("summoner_puuid").agg(
        F.max(name_record)["summoner_name"].alias("latest_name"),
        count("*").alias("games"),
        count_if("win").alias("wins"),
        F.min("game_start_time").alias("first_game"),
        F.max("game_start_time").alias("last_game"),
        size(collect_set("champion")).cast("long").alias("champions"),
        (F.sum("duration_min") / 60).alias("hours_played"),
        kda_ratio(F.sum(takedowns()), F.sum("deaths")).alias("kda"),
        fraction_where(is_night("game_start_time")).alias("night_share"),
    )
    peak_lp = (
        raw_players.groupBy("summonerpuuid")
        .agg(F.max("leaguepoints"))
        .toDF("summoner_puuid", "peak_lp")
    )
    return career_stats.join(peak_lp, "summoner_puuid", "left")


def compute_champion_pools(matches: DataFrame, top_n: int = 3) -> DataFrame:
    """Return each player's ``top_n`` most played champions and the entropy, in bits, of their full pick distribution."""
    # Each window partition has one row per champion, regardless of how many games the player has.
    player_window = Window.partitionBy("summoner_puuid")
    pick_stats = (
        matches.filter(has_champion())
        .groupBy("summoner_puuid", "champion")
        .agg(
            count("*").alias("games"),
            fraction_where("win").alias("win_rate"),
            F.max("game_start_time").alias("last_played"),
        )
        .withColumn("share", col("games") / F.sum("games").over(player_window))
        .withColumn(
            "pool_entropy",
            F.sum(col("share") * log2(1 / col("share"))).over(player_window),
        )
    )
    return top_n_per_group(
        pick_stats, ["summoner_puuid"], [desc("games"), "champion"], top_n, "pool_rank"
    ).select(
        "summoner_puuid",
        "pool_rank",
        "champion",
        "games",
        "share",
        "win_rate",
        "last_played",
        "pool_entropy",
    )


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a career profile for every player who appears in a match."""
    return build_profiles(
        load_matches(spark, data_dir), load(spark, data_dir, RAW_PLAYERS)
    )


def player_champion_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each player's three most played champions and the entropy of their picks."""
    return compute_champion_pools(load_matches(spark, data_dir))
