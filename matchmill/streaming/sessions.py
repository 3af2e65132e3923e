"""Sessionize players' games from a stream of raw rows in load order, using each game's first loaded version."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from matchmill.functions.clock import date_of, epoch_hours
from matchmill.operators.checkpoints import collect_at_most, materialize
from matchmill.plans.marts.matches import has_lane
from matchmill.sources.layout import Table, partition_by_day, partition_by_id_range
from matchmill.sources.tables import RAW_MATCHES, load
from matchmill.sources.upsert import MAX_PARTITIONS, get_target_partitions
from matchmill.sources.warehouse import Transaction, Warehouse
from matchmill.streaming.first_sightings import deduplicate_across_batches
from matchmill.streaming.runner import process_available_batches, replay

SESSIONS = Table(
    "live.sessions",
    "Each player's sittings: games that start soon after one another.",
    """summoner_puuid string, first_start timestamp_ntz, last_start timestamp_ntz,
    games bigint, wins bigint, minutes_played double""",
    partition_by_day("last_start"),
    ("summoner_puuid",),
)
SESSION_PARTITION_BOUNDS = Table(
    "live.session_reach",
    "For each partition of the sessions, the first and last day on which a game could extend one of them.",
    "label string, first_day string, last_day string",
)
SEEN_GAMES = Table(
    "live.seen_games",
    "The participants that the sessions already count.",
    "match_id string, summoner_puuid string",
    partition_by_id_range("match_id"),
    ("match_id",),
)

SESSION_GAP = timedelta(minutes=90)

_INPUT_COLUMNS = [
    "match_id",
    "summoner_puuid",
    "retrieve_time",
    "lane",
    "game_start_time",
    "win",
    "duration_min",
]


def _to_sessions(games: DataFrame) -> DataFrame:
    return games.selectExpr(
        "summoner_puuid",
        "game_start_time as first_start",
        "game_start_time as last_start",
        "1 as games",
        "int(win) as wins",
        "duration_min as minutes_played",
    )


def _aggregate_sessions(sessions: DataFrame, group_key: Column) -> DataFrame:
    """Merge each player's sessions that share the same ``group_key``."""
    return (
        sessions.groupBy("summoner_puuid", group_key.alias("part"))
        .agg(
            F.min("first_start").alias("first_start"),
            F.max("last_start").alias("last_start"),
            *(F.sum(name).alias(name) for name in ("games", "wins", "minutes_played")),
        )
        .drop("part")
    )


def _merge_adjacent_sessions(sessions: DataFrame) -> DataFrame:
    """Merge each player's sessions that overlap or are within ``SESSION_GAP`` of each other."""
    window = Window.partitionBy("summoner_puuid").orderBy("first_start", "last_start")
    gap_cutoff = F.max("last_start").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    ) + lit(SESSION_GAP)
    flagged_df = sessions.withColumn("opens", col("first_start") > gap_cutoff)
    return _aggregate_sessions(
        flagged_df.withColumn("number", count_if("opens").over(window)), col("number")
    )


def _find_affected_partitions(txn: Transaction, days: set[str]) -> set[str]:
    """Return the partitions containing a session that a game on any of ``days`` could extend."""
    bounds = collect_at_most(txn.read(SESSION_PARTITION_BOUNDS), MAX_PARTITIONS, "days")
    return {
        partition
        for partition, first_day, last_day in bounds
        if any(first_day <= day <= last_day for day in days)
    }


def _replace_sessions(
    txn: Transaction, sessions: DataFrame, partitions: set[str]
) -> None:
    sessions = materialize(sessions)
    gap = lit(SESSION_GAP)
    bounds = sessions.dropna(subset="last_start").select(
        SESSIONS.partitioning.label.alias("label"),
        date_of(col("first_start") - gap).cast("string").alias("first_day"),
        date_of(col("last_start") + gap).cast("string").alias("last_day"),
    )
    bounds = bounds.union(
        txn.read(SESSION_PARTITION_BOUNDS).filter(~col("label").isin(*partitions))
    )
    min_max_exprs = F.min("first_day").alias("first_day"), F.max("last_day").alias(
        "last_day"
    )
    txn.replace(SESSIONS, sessions, partitions)
    txn.replace(SESSION_PARTITION_BOUNDS, bounds.groupBy("label").agg(*min_max_exprs))


def follow_sessions(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Add newly landed games to player sessions. A late-arriving game may extend a session or merge two."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        single_game_sessions = _to_sessions(
            deduplicate_across_batches(txn, SEEN_GAMES, batch_df, "retrieve_time")
        )
        if days := get_target_partitions(SESSIONS, single_game_sessions):
            partitions = _find_affected_partitions(txn, days)
            # A player's games in the same clock hour always share a session. Pre-aggregating them
            # before the shuffle leaves at most 24 rows per day to sort, even for the busiest account.
            hourly_df = _aggregate_sessions(
                single_game_sessions, epoch_hours("first_start")
            )
            _replace_sessions(
                txn,
                _merge_adjacent_sessions(
                    txn.read(SESSIONS, partitions).unionByName(hourly_df)
                ),
                partitions,
            )

    process_available_batches(
        warehouse,
        "sessions",
        raw_matches.filter(has_lane()).select(*_INPUT_COLUMNS).drop("lane"),
        process_batch,
    )


def stream_player_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into a new player sessions table and return it."""
    warehouse = Warehouse.scratch(spark)
    for stream in replay(
        load(spark, data_dir, RAW_MATCHES).select(*_INPUT_COLUMNS), "retrieve_time"
    ):
        follow_sessions(warehouse, stream)
    return warehouse.read(SESSIONS)
