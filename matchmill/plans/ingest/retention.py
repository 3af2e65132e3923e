"""Lake retention policy: blobs expire after a fixed number of days."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, octet_length, when

from matchmill.functions.clock import as_utc, date_of, timestamp_literal
from matchmill.operators.checkpoints import materialize
from matchmill.sources.layout import Table
from matchmill.sources.tables import (
    BLOB_TABLES,
    HISTORY_PAGES,
    SUMMONER_LOOKUPS,
    get_export_name,
    import_tables,
)
from matchmill.sources.warehouse import Transaction, Warehouse

# Retention period for blobs in the lake.
MAX_AGE = timedelta(days=100)
# API responses expire along with the blobs derived from them; otherwise an expired account would never be refetched.
_RETENTION_TABLES = (*BLOB_TABLES, SUMMONER_LOOKUPS, HISTORY_PAGES)


def _delete_expired_rows(txn: Transaction, table: Table, cutoff: datetime) -> None:
    cutoff_day = cutoff.date().isoformat()
    if affected_partitions := {
        day for day in txn.partitions(table) if day <= cutoff_day
    }:
        retained_rows = txn.read(table, {cutoff_day}).filter(
            expr(table.partitioning.source) > timestamp_literal(cutoff)
        )
        txn.replace(table, retained_rows, affected_partitions)


def expire_blobs(
    warehouse: Warehouse, run_time: datetime, max_age: timedelta = MAX_AGE
) -> DataFrame:
    """Remove blobs at least ``max_age`` old, and report the blobs and bytes removed and retained per table and day.

    Partitions before the cutoff day are dropped entirely; only the cutoff day's partition is rewritten.
    Their files are deleted only if this ``warehouse`` instance wrote them. Other unreferenced files are
    left for the storage owner to clean up and can be found with ``Warehouse.unlisted_folders``.
    """
    cutoff = as_utc(run_time) - max_age
    is_expired = col("landed_at") <= timestamp_literal(cutoff)
    payload_bytes = coalesce(octet_length("payload"), lit(0))
    with warehouse.draft() as txn:
        source_dfs = (
            txn.read(table).withColumn("source", lit(get_export_name(table)))
            for table in BLOB_TABLES
        )
        blobs = reduce(DataFrame.union, source_dfs)
        report = materialize(
            blobs.groupBy("source", date_of("landed_at").alias("landed_date")).agg(
                count_if(is_expired).alias("blobs_removed"),
                count_if(~is_expired).alias("blobs_kept"),
                F.sum(when(is_expired, payload_bytes).otherwise(0)).alias(
                    "bytes_removed"
                ),
                F.sum(when(is_expired, 0).otherwise(payload_bytes)).alias("bytes_kept"),
            )
        )
        for table in _RETENTION_TABLES:
            _delete_expired_rows(txn, table, cutoff)
    for table in _RETENTION_TABLES:
        warehouse.delete_own_unlisted(table)
    return report


def lake_retention(
    spark: SparkSession,
    data_dir: str,
    run_time: datetime = datetime(2024, 5, 1),
    max_age: timedelta = MAX_AGE,
) -> DataFrame:
    """Apply the retention policy to a copy of the lake and report what was removed and retained."""
    return expire_blobs(
        import_tables(Warehouse.scratch(spark), data_dir, *BLOB_TABLES),
        run_time,
        max_age,
    )
