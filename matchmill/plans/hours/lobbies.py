"""Lobby strength and matchmaking balance by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lead, least, lit, when

from matchmill.functions.clock import interval_literal
from matchmill.functions.game import start_hour
from matchmill.operators.checkpoints import materialize, materialize_with_metrics
from matchmill.operators.intervals import interval_join
from matchmill.operators.joins import JoinStrategy, estimate_size_bytes
from matchmill.plans.ladder.snapshots import is_solo_queue
from matchmill.plans.marts.matches import load_matches
from matchmill.sources.tables import RAW_PLAYERS, load

STANDING_VALID_DAYS = 7


def _build_standing_intervals(raw_players: DataFrame) -> DataFrame:
    """Build validity intervals for each account's solo-queue ``points``, ending at the next snapshot or on expiry."""
    next_valid_from = lead("valid_from").over(
        Window.partitionBy("summoner_puuid").orderBy("valid_from")
    )
    expires_at = col("valid_from") + interval_literal(
        days=STANDING_VALID_DAYS, microseconds=1
    )
    return (
        raw_players.filter(is_solo_queue())
        .groupBy(
            col("summonerpuuid").alias("summoner_puuid"),
            col("retrivetime").alias("valid_from"),
        )
        .agg(F.max("leaguepoints").alias("points"))
        .withColumn("valid_to", least(next_valid_from, expires_at))
    )


def compute_lobby_strength(matches: DataFrame, raw_players: DataFrame) -> DataFrame:
    """Compute players' mean ladder points as of match start, and the mean within-match range, for each hour."""
    participants = materialize(
        matches.select("match_id", "summoner_puuid", "game_start_time")
    )
    start_time = F.max("game_start_time").alias("game_start_time")
    match_starts = participants.groupBy("match_id").agg(
        start_time, count("*").alias("players")
    )
    match_starts, metrics = materialize_with_metrics(
        match_starts, size=estimate_size_bytes(match_starts)
    )
    participant_starts = JoinStrategy(participants, ["match_id"], metrics["size"])(
        participants.drop("game_start_time"), match_starts.drop("players")
    )
    ratings = (
        interval_join(
            participant_starts,
            _build_standing_intervals(raw_players),
            ["summoner_puuid"],
            "game_start_time",
        )
        .groupBy("match_id", "game_start_time")
        .agg(
            count("*").alias("rated"),
            F.sum("points").alias("points"),
            (F.max("points") - F.min("points")).alias("spread"),
        )
    )
    return (
        match_starts.unionByName(ratings, allowMissingColumns=True)
        .groupBy(start_hour())
        .agg(
            count("players").alias("matches"),
            F.sum("players").alias("player_rows"),
            coalesce(F.sum("rated"), lit(0)).alias("rated_rows"),
            (F.sum("points") / F.sum("rated")).alias("avg_points"),
            avg(when(col("rated") > 1, col("spread"))).alias("avg_spread"),
        )
    )


def hourly_lobby_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lobby strength and matchmaking balance for each hour."""
    return compute_lobby_strength(
        load_matches(spark, data_dir, by_match=True), load(spark, data_dir, RAW_PLAYERS)
    )
