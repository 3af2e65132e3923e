"""Ingest runs. Each covers one league and queue at a point in time, with a time window of matches to ingest."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from matchmill.functions.blob_names import window_label
from matchmill.functions.clock import interval_literal, timestamp_literal
from matchmill.sources.tables import INGEST_RUNS
from matchmill.sources.warehouse import Warehouse

DEFAULT_WINDOW_HOURS = 24


def build_run_record(
    spark: SparkSession,
    league: str,
    queue: str,
    run_time: datetime,
    start_time: datetime | None = None,
    end_time: datetime | None = None,
) -> DataFrame:
    """Build one row for the runs table. ``run_id`` is a hash of the arguments, so a retry gets the same ID."""
    run = spark.range(1, numPartitions=1).select(
        lit(league).alias("leauge"),
        lit(queue).alias("queue"),
        timestamp_literal(run_time).alias("run_time"),
        timestamp_literal(start_time).alias("start_time"),
        timestamp_literal(end_time).alias("end_time"),
    )
    return run.select(
        shiftrightunsigned(xxhash64(to_json(struct("*"))), 1).alias("run_id"), "*"
    )


def register_run(warehouse: Warehouse, run: DataFrame) -> DataFrame:
    """Insert ``run`` into the runs table unless one with the same parameters exists, and return the stored row."""
    run_params = struct(*run.drop("run_id").columns)

    def read_stored_run() -> DataFrame:
        return warehouse.read(INGEST_RUNS).filter(
            run_params == run.select(run_params).scalar()
        )

    if read_stored_run().isEmpty():
        with warehouse.draft() as txn:
            txn.append(INGEST_RUNS, run)
    return read_stored_run()


def add_run_window(runs: DataFrame) -> DataFrame:
    """Add ``window_start``, ``window_end`` and their ``window`` label. The default lookback is one day."""
    return runs.withColumns(
        {
            "window_start": coalesce(
                "start_time",
                col("run_time") - interval_literal(hours=DEFAULT_WINDOW_HOURS),
            ),
            "window_end": coalesce("end_time", "run_time"),
        }
    ).withColumn("window", window_label("window_start", "window_end"))
