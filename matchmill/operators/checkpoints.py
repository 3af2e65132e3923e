"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession

from matchmill.session import new_scratch_path, get_checkpoint_dir
from matchmill.sources.folders import HadoopFileSystem

Store = Callable[..., DataFrame]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute the DataFrame once and truncate its lineage with a reliable checkpoint."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize the DataFrame and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    materialized = materialize(
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return materialized, observation.get


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Store]:
    """Yield ``store(rows, *partition_by)``, which truncates lineage by writing a temporary Parquet table.

    Unlike a checkpoint, the table supports column and partition pruning, and reports its actual size rather
    than an inherited estimate. Tables are deleted on exit, so ``materialize`` any result needed afterwards.
    """
    scratch_dir = new_scratch_path(spark, "tables")
    table_ids = count()

    def store(rows: DataFrame, *partition_by: str) -> DataFrame:
        path = f"{scratch_dir}/{next(table_ids)}"
        rows.write.partitionBy(*partition_by).parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield store
    finally:
        HadoopFileSystem(spark).delete(scratch_dir)


def collect_at_most(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ``ValueError`` if it has more than ``max_rows`` rows."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}.")
    return collected
