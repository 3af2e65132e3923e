"""Raw table maintenance: register catalog views for SQL users and compact small files."""

from __future__ import annotations

import uuid
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    countDistinct,
    lit,
    size,
    when,
)

from matchmill.functions.clock import (
    date_of,
    epoch_days,
    epoch_hours,
    from_epoch_hours,
    timestamp_literal,
)
from matchmill.operators.checkpoints import materialize
from matchmill.sources.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from matchmill.sources.layout import Table
from matchmill.sources.tables import RAW_MATCHES, RAW_PLAYERS, load
from matchmill.sources.warehouse import Warehouse, batched_listing

# Maps each raw table to its load time column, account column and control total column (summed to compare loads).
_CONTROL_COLUMNS = {
    RAW_PLAYERS: ("retrivetime", "summonerpuuid", "leaguepoints"),
    RAW_MATCHES: ("retrieve_time", "summoner_puuid", "kills"),
}


def register_raw_views(warehouse: Warehouse, database: str) -> None:
    """Register the raw tables as the ``players`` and ``matches`` views in a Spark catalog database.

    Once registered, the views reflect every committed load and never expose uncommitted data.
    """
    with warehouse.draft() as txn:
        txn.show_in(database, *_CONTROL_COLUMNS)


def _partition_start(table: Table) -> Column:
    time_col = table.partitioning.source
    return from_epoch_hours(
        epoch_hours(time_col)
        if table.partitioning.column == "hour"
        else 24 * epoch_days(time_col)
    )


def compute_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Compute per-partition control totals for the raw tables, as exposed to SQL users in ``database``."""
    reports = (
        spark.table(f"{database}.{table.short_name}")
        .groupBy(
            lit(table.short_name).alias("table_name"),
            _partition_start(table).alias("partition_start"),
        )
        .agg(
            count("*").alias("row_count"),
            countDistinct(account_col).alias("puuids"),
            F.sum(control_col).alias("control_total"),
            F.max(load_time_col).alias("last_loaded"),
        )
        for table, (load_time_col, account_col, control_col) in _CONTROL_COLUMNS.items()
    )
    with batched_listing(spark):
        return reduce(DataFrame.union, reports)


def publish_raw_tables(
    spark: SparkSession,
    data_dir: str,
    second_load_from: datetime = datetime(2024, 3, 31, 12),
) -> DataFrame:
    """Append the raw rows to newly registered tables in two loads, and report the control totals after each."""
    warehouse = Warehouse.scratch(spark)
    database = f"raw_{uuid.uuid4().hex[:12]}"
    reports = []
    register_raw_views(warehouse, database)
    for load_number in (1, 2):
        with warehouse.draft() as txn:
            for table, (load_time_col, *_) in _CONTROL_COLUMNS.items():
                assigned_load = when(
                    col(load_time_col) < timestamp_literal(second_load_from), 1
                ).otherwise(2)
                txn.append(
                    table,
                    load(spark, data_dir, table).filter(assigned_load == load_number),
                )
        reports.append(
            materialize(
                compute_control_totals(spark, database).selectExpr(
                    f"{load_number}L as after_load", "*"
                )
            )
        )
    return reduce(DataFrame.union, reports)


def compact_raw_matches(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Copy the raw matches as simulated daily appends, compact each hourly partition, and report partition stats."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as append_txn:
        append_txn.append_each(
            RAW_MATCHES, load(spark, data_dir, RAW_MATCHES), date_of("retrieve_time")
        )
    compact(warehouse, RAW_MATCHES, target_bytes=target_bytes)
    compacted = warehouse.current()
    return (
        compacted.scan(RAW_MATCHES)
        .groupBy(
            col("hour").alias("label"),
            _partition_start(RAW_MATCHES).alias("hour_start"),
        )
        .agg(
            count("*").alias("row_count"),
            countDistinct("match_id").alias("matches"),
            size(collect_set(date_of("retrieve_time")))
            .cast("long")
            .alias("load_dates"),
            F.sum("gold").alias("control_total"),
        )
        .join(
            get_partition_file_stats(append_txn, RAW_MATCHES).selectExpr(
                "label", "files as files_before"
            ),
            "label",
        )
        .join(
            get_partition_file_stats(compacted, RAW_MATCHES).selectExpr(
                "label", "files as files_after"
            ),
            "label",
        )
        .drop("label")
    )
