"""Streaming jobs for documents that land in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from matchmill.functions.blob_names import extract_match_id
from matchmill.functions.clock import interval_literal
from matchmill.operators.checkpoints import materialize
from matchmill.plans.ingest.histories import extract_match_listings
from matchmill.plans.ingest.matches import extract_landed_participants
from matchmill.plans.ingest.quarantine import DocumentValidator
from matchmill.sources.layout import Table, partition_by_id_range
from matchmill.sources.tables import (
    VERSIONED_PARTICIPANT_COLUMNS,
    HISTORY_BLOBS,
    MATCH_BLOBS,
    RAW_MATCHES,
    load,
)
from matchmill.sources.upsert import upsert
from matchmill.sources.warehouse import Transaction, Warehouse
from matchmill.streaming.runner import process_available_batches, replay

FETCH_TRACKING = Table(
    "live.fetch_tracking",
    "When each match was first listed and when its document landed. One that nobody has listed yet has no status.",
    "match_id string, first_listed_at timestamp_ntz, landed_at timestamp_ntz, status string",
    partition_by_id_range("match_id"),
    ("match_id",),
)
ON_TIME_HOURS = 6


def follow_match_blobs(warehouse: Warehouse, match_blobs: DataFrame) -> None:
    """Append the participants of newly landed match documents to the raw table, and quarantine invalid documents."""

    def process_batch(txn: Transaction, blobs_df: DataFrame) -> None:
        validator = DocumentValidator()
        txn.append(
            RAW_MATCHES,
            extract_landed_participants(validator.admit(MATCH_BLOBS, blobs_df)),
        )
        validator.quarantine(txn)

    process_available_batches(warehouse, "match_ingest", match_blobs, process_batch)


def _merge_tracking_events(events: DataFrame) -> DataFrame:
    """Aggregate tracking events into one row per match. The result is independent of merge order."""
    listed_at = col("first_listed_at")
    landed_at = col("landed_at")
    status = (
        when(landed_at.isNull(), "missing")
        .when(landed_at < listed_at, "cached")
        .when(landed_at <= listed_at + interval_literal(hours=ON_TIME_HOURS), "on_time")
        .when(listed_at.isNotNull(), "late")
    )
    min_timestamps = (
        F.min(name).alias(name) for name in ("first_listed_at", "landed_at")
    )
    return events.groupBy("match_id").agg(*min_timestamps).withColumn("status", status)


def follow_fetches(
    warehouse: Warehouse, history_blobs: DataFrame, match_blobs: DataFrame
) -> None:
    """Upsert events from both streams into the tracking table, regardless of which stream is ahead."""
    listed_df = extract_match_listings(history_blobs).selectExpr(
        "match_id", "listed_at as first_listed_at"
    )
    landed_df = match_blobs.select(
        extract_match_id("blob_name").alias("match_id"), "landed_at"
    ).dropna()
    events = listed_df.unionByName(landed_df, allowMissingColumns=True)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        upsert(
            txn,
            FETCH_TRACKING,
            materialize(_merge_tracking_events(batch_df)),
            ["match_id"],
            _merge_tracking_events,
        )

    process_available_batches(warehouse, "fetch_tracking", events, process_batch)


def stream_match_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed match documents into a new raw matches table and return it."""
    warehouse = Warehouse.scratch(spark)
    for stream in replay(load(spark, data_dir, MATCH_BLOBS), "landed_at"):
        follow_match_blobs(warehouse, stream)
    return warehouse.read(RAW_MATCHES).select(*VERSIONED_PARTICIPANT_COLUMNS)


def stream_fetch_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream histories and match documents, and return the fetch status of each listed match."""
    warehouse = Warehouse.scratch(spark)
    histories_df = load(spark, data_dir, HISTORY_BLOBS)
    matches_df = load(spark, data_dir, MATCH_BLOBS).drop("payload")
    for streams in zip(
        replay(histories_df, "landed_at"), replay(matches_df, "landed_at"), strict=True
    ):
        follow_fetches(warehouse, *streams)
    return warehouse.read(FETCH_TRACKING).filter(col("status").isNotNull())
