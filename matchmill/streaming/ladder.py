"""Maintain each ladder member's standing from a stream of snapshots that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from matchmill.plans.ladder.snapshots import LADDER_KEY
from matchmill.sources.layout import Table, partition_by_day
from matchmill.sources.tables import RAW_PLAYERS, load
from matchmill.sources.upsert import upsert
from matchmill.sources.warehouse import Transaction, Warehouse
from matchmill.streaming.first_sightings import deduplicate_across_batches
from matchmill.streaming.runner import process_available_batches, replay

STANDINGS = Table(
    "live.standings",
    "Everyone ever seen on each ladder, with their latest standing and their peak.",
    """leauge string, queue string, summonerid string, puuid string, summonername string,
    lp bigint, wins bigint, losses bigint, first_seen timestamp_ntz, last_seen timestamp_ntz,
    snapshots bigint, peak_lp bigint, peak_at timestamp_ntz""",
    partition_by_day("last_seen"),
    ("summonerid",),
)
SEEN_SNAPSHOTS = Table(
    "live.seen_snapshots",
    "The snapshot rows that the standings already count.",
    "summonerid string, retrivetime timestamp_ntz",
    partition_by_day("retrivetime"),
)

_STANDING_KEY = ["summonerid", *LADDER_KEY]
# Standings columns taken from the member's latest row, mapped to their raw column names.
_LATEST_COLUMNS = {
    "puuid": "summonerpuuid",
    "summonername": "summonername",
    "lp": "leaguepoints",
    "wins": "wins",
    "losses": "losses",
}


def _to_standings(snapshots_df: DataFrame) -> DataFrame:
    return snapshots_df.select(
        *_STANDING_KEY,
        *(col(raw_name).alias(name) for name, raw_name in _LATEST_COLUMNS.items()),
        *(
            col("retrivetime").alias(name)
            for name in ("first_seen", "last_seen", "peak_at")
        ),
        lit(1).alias("snapshots"),
        col("leaguepoints").alias("peak_lp"),
    )


def _merge_standings(standings: DataFrame) -> DataFrame:
    """Merge standings from disjoint sets of snapshots into one row per ladder member."""
    return standings.groupBy(*_STANDING_KEY).agg(
        *(max_by(name, "last_seen").alias(name) for name in _LATEST_COLUMNS),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("snapshots").alias("snapshots"),
        F.max("peak_lp").alias("peak_lp"),
        F.min(struct(-col("peak_lp"), "peak_at"))["peak_at"].alias("peak_at"),
    )


def follow_ladders(warehouse: Warehouse, raw_players: DataFrame) -> None:
    """Upsert newly landed snapshots into the standings. Partitions with only former members are not rewritten."""

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        new_df = deduplicate_across_batches(
            txn, SEEN_SNAPSHOTS, batch_df, "retrivetime"
        )
        upsert(txn, STANDINGS, _to_standings(new_df), _STANDING_KEY, _merge_standings)

    process_available_batches(warehouse, "standings", raw_players, process_batch)


def stream_ladder_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the ladder snapshots into a new standings table and return it."""
    warehouse = Warehouse.scratch(spark)
    for stream in replay(load(spark, data_dir, RAW_PLAYERS), "retrivetime"):
        follow_ladders(warehouse, stream)
    return warehouse.read(STANDINGS)
