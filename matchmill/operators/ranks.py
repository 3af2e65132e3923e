"""Exact ranks and medians in groups of any size."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    rank,
    spark_partition_id,
    stack,
    when,
)

from matchmill.operators.checkpoints import materialize_with_metrics
from matchmill.operators.hot_keys import SAMPLED_ROWS_PER_SPLIT, target_split_count
from matchmill.operators.joins import JoinStrategy, estimate_size_bytes
from matchmill.operators.ordered import OrderedGroups


def value_ranks(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Return one row per group and distinct value, with ``rows_at``, ``rows_below`` and ``rows_in_group`` counts.

    Duplicate values are aggregated before sorting, so even a very frequent value takes a single row.
    If given, the ``weight`` column holds the number of rows that each input row represents.
    """
    counts = df.groupBy(*keys, value).agg(
        (F.sum(weight) if weight else count("*")).alias("rows_at")
    )
    return OrderedGroups(counts, keys, [value]).scan(
        sums={"rows_below": col("rows_at")}, totals={"rows_in_group": col("rows_at")}
    )


def medians(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    output_col: str,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's ``rows_in_group`` and exact median, averaging the middle two values for even counts.

    Avoids Spark's built-in ``median``, which holds all of a group's distinct values in one task's memory.
    """
    midpoint = col("rows_in_group") / 2
    return (
        value_ranks(df, keys, value, weight)
        .filter(midpoint.between(col("rows_below"), col("rows_below") + col("rows_at")))
        .groupBy(*keys, "rows_in_group")
        .agg((F.min(value) / 2 + F.max(value) / 2).alias(output_col))
    )


def _band_column_name(value: str) -> str:
    return f"_band_of_{value}"


def _with_bands(df: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """Bucket each value column into narrow quantile bands. A very frequent value gets a dedicated band."""
    df, metrics = materialize_with_metrics(df, size=count("*"))
    num_bands = target_split_count(df.sparkSession)
    sample = df.sample(
        min(1.0, SAMPLED_ROWS_PER_SPLIT * num_bands / max(metrics["size"], 1)), seed=0
    )
    quantiles = sample.approxQuantile(
        list(value_cols),
        [band / num_bands for band in range(num_bands)],
        0.1 / num_bands,
    )
    splits = [
        sorted(
            {
                -math.inf,
                0.0,
                math.inf,
                *edges,
                *(math.nextafter(edge, math.inf) for edge in edges),
            }
        )
        for edges in quantiles
    ]
    return Bucketizer(
        splitsArray=splits,
        inputCols=list(value_cols),
        outputCols=list(map(_band_column_name, value_cols)),
    ).transform(df)


def percent_ranks(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Replace each of ``value_cols`` (non-null doubles) with its exact ``percent_rank`` within the group.

    Rows are ranked within their quantile band, then offset by the row count of the lower bands.
    This avoids sorting a whole group in one task and costs one shuffle per column.
    """
    banded = _with_bands(df, value_cols)
    stack_args = (
        arg
        for value in value_cols
        for arg in (lit(value), _band_column_name(value), value)
    )
    group_window = Window.partitionBy("column", *keys)
    band_stats = (
        banded.select(
            *keys,
            stack(lit(len(value_cols)), *stack_args).alias("column", "band", "value"),
        )
        .groupBy("column", "band", *keys)
        .agg(
            count("*").alias("size"), (F.min("value") == F.max("value")).alias("_flat")
        )
        .withColumn(
            "_below", F.sum("size").over(group_window.orderBy("band")) - col("size")
        )
        .withColumn("_others", greatest(lit(1), F.sum("size").over(group_window) - 1))
        .drop("size")
    )
    band_stats, metrics = materialize_with_metrics(
        band_stats, size=estimate_size_bytes(band_stats)
    )

    ranked = banded
    for value in value_cols:
        join_keys = [_band_column_name(value), *keys]
        column_bands = (
            band_stats.filter(col("column") == value)
            .drop("column")
            .withColumnRenamed("band", _band_column_name(value))
        )
        # All rows in a single-valued band tie for first, so the band can safely be split across partitions.
        rank_in_band = (
            rank().over(Window.partitionBy(*join_keys, "_part").orderBy(value)) - 1
        )
        ranked = (
            JoinStrategy(banded, join_keys, metrics["size"])(ranked, column_bands)
            .withColumn("_part", when(col("_flat"), spark_partition_id()))
            .withColumn(value, (col("_below") + rank_in_band) / col("_others"))
            .drop(_band_column_name(value), "_flat", "_below", "_others", "_part")
        )
    return ranked.select(*df.columns)
