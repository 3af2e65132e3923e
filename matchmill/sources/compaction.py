"""Compact the small files produced by repeated appends, without changing any rows."""

from __future__ import annotations

import math
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, countDistinct

from matchmill.operators.checkpoints import collect_at_most
from matchmill.session import scoped_setting
from matchmill.sources.catalog import build_empty_query
from matchmill.sources.layout import UNSORTED, Table
from matchmill.sources.upsert import MAX_PARTITIONS
from matchmill.sources.warehouse import WRITE, Snapshot, Warehouse

TARGET_FILE_BYTES = 128 * 1024**2
# Approximate ratio of a row's shuffle size to its Parquet size.
_SHUFFLE_GROWTH = 2


def get_partition_file_stats(snapshot: Snapshot, table: Table) -> DataFrame:
    """Return the number of ``files``, ``bytes``, ``rows`` and ``writes`` for each partition value (``label``)."""
    if not snapshot.partitions(table):
        return snapshot.spark.sql(
            build_empty_query(
                "label string, files long, bytes long, rows long, writes long"
            )
        )
    return (
        snapshot.scan(table)
        .groupBy(
            col(table.partitioning.column).alias("label"),
            WRITE,
            "_metadata.file_name",
            "_metadata.file_size",
        )
        .count()
        .groupBy("label")
        .agg(
            count("*").alias("files"),
            F.sum("file_size").alias("bytes"),
            F.sum("count").alias("rows"),
            countDistinct(WRITE).alias("writes"),
        )
    )


def compact(
    warehouse: Warehouse,
    table: Table,
    partitions: Collection[str] | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
) -> None:
    """Rewrite data fragmented by multiple writes into clustered files of about ``target_bytes``.

    Other partitions are left untouched, so a repeated compaction is a no-op. Bulk-imported rows are moved to their
    target partitions. The new files are published atomically, and the old ones are retained for existing readers.
    """
    spark = warehouse.spark
    snapshot = warehouse.current()
    max_records_per_file = 0
    if table.partitioning:
        is_fragmented = (col("writes") > 1) & (
            col("files") > ceil(col("bytes") / target_bytes)
        )
        candidates_df = get_partition_file_stats(snapshot, table).filter(
            is_fragmented | (col("label") == UNSORTED)
        )
        candidates = collect_at_most(
            candidates_df, MAX_PARTITIONS, f"partitions of {table.name}"
        )
        partitions = {
            row.label
            for row in candidates
            if partitions is None or row.label in partitions
        }
        max_records_per_file = math.ceil(
            target_bytes * max((row.rows / row.bytes for row in candidates), default=0)
        )
    if not (partitions if table.partitioning else len(snapshot.paths(table)) > 1):
        return
    with (
        scoped_setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            _SHUFFLE_GROWTH * target_bytes,
        ),
        scoped_setting(
            spark, "spark.sql.files.maxRecordsPerFile", max_records_per_file
        ),
        warehouse.draft() as transaction,
    ):
        if table.partitioning:
            transaction.replace(
                table, transaction.read(table, partitions, hidden=True), partitions
            )
        else:
            transaction.replace(
                table, transaction.read(table, hidden=True).hint("rebalance")
            )
