"""Rolling pick and win counts per champion, from a stream of raw rows in load order.

Only a game's first load is counted and later corrections are ignored, so published counts never decrease.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, lit, sequence

from matchmill.functions.clock import epoch_days, interval_literal, from_epoch_hours
from matchmill.functions.game import has_champion
from matchmill.plans.marts.matches import has_lane
from matchmill.sources.layout import Table, partition_by_id_range
from matchmill.sources.tables import RAW_MATCHES, load
from matchmill.sources.warehouse import Transaction, Warehouse
from matchmill.streaming.first_sightings import deduplicate_across_batches
from matchmill.streaming.runner import process_available_batches, replay

CHAMPION_WINDOWS = Table(
    "live.champion_windows",
    "Games and wins per champion in windows of seven days, one starting at every midnight.",
    "window_start timestamp_ntz, window_end timestamp_ntz, champion string, games bigint, wins bigint, win_rate double",
    clustering=("window_start", "champion"),
)
LATE_GAMES = Table(
    "live.late_games",
    "Rows that were loaded too long after their game to join a champion window.",
    """summoner_puuid string, match_id string, retrieve_time timestamp_ntz,
    game_start_time timestamp_ntz, lane string, champion string, win boolean""",
)
SEEN_PICKS = Table(
    "live.seen_picks",
    "The participants that the champion windows have already counted or set aside.",
    "match_id string, summoner_puuid string",
    partition_by_id_range("match_id"),
    ("match_id",),
)

WINDOW_DAYS = 7
LATENESS_THRESHOLD = timedelta(hours=72)


def _add_to_windows(windows_df: DataFrame, games_df: DataFrame) -> DataFrame:
    """Add games to the window counts, pre-aggregating by day so only daily counts are exploded into seven windows."""
    increments_df = (
        games_df.groupBy(epoch_days("game_start_time").alias("day"), "champion")
        .agg(count("*").alias("games"), count_if("win").alias("wins"))
        .withColumn("day", explode(sequence(col("day") - WINDOW_DAYS + 1, "day")))
        .select(
            from_epoch_hours(col("day") * 24).alias("window_start"),
            "champion",
            "games",
            "wins",
        )
    )
    return (
        increments_df.unionByName(windows_df.select(*increments_df.columns))
        .groupBy("window_start", "champion")
        .agg(F.sum("games").alias("games"), F.sum("wins").alias("wins"))
        .withColumn(
            "window_end", col("window_start") + interval_literal(days=WINDOW_DAYS)
        )
        .withColumn("win_rate", col("wins") / col("games"))
    )


def follow_champion_windows(warehouse: Warehouse, raw_matches: DataFrame) -> None:
    """Add newly landed games to the champion windows, and route late arrivals to ``LATE_GAMES``."""
    is_late = col("retrieve_time") > col("game_start_time") + lit(LATENESS_THRESHOLD)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        games_df = deduplicate_across_batches(
            txn, SEEN_PICKS, batch_df, "retrieve_time"
        )
        # The table has one row per day and champion regardless of input volume, so it is fully overwritten.
        windows_df = _add_to_windows(
            txn.read(CHAMPION_WINDOWS), games_df.filter(~is_late & has_champion())
        )
        txn.replace(CHAMPION_WINDOWS, windows_df)
        txn.append(LATE_GAMES, games_df.filter(is_late).hint("rebalance"))

    process_available_batches(
        warehouse,
        "champion_windows",
        raw_matches.filter(has_lane()).select(*LATE_GAMES.columns),
        process_batch,
    )


def stream_champion_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw rows into new rolling seven-day counts per champion and return them."""
    warehouse = Warehouse.scratch(spark)
    for stream in replay(
        load(spark, data_dir, RAW_MATCHES).select(*LATE_GAMES.columns), "retrieve_time"
    ):
        follow_champion_windows(warehouse, stream)
    return warehouse.read(CHAMPION_WINDOWS)
