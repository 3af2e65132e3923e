"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    lit,
    octet_length,
    pmod,
    struct,
    transform,
    xxhash64,
)

_HASH_BUCKETS = 2**40


def document_key(*extra_columns: str) -> Column:
    """Build a non-null key that distinguishes documents even if ``doc_id`` is null or shared by several texts."""
    return concat_ws(
        ":", col("doc_id").cast("string"), F.hex(xxhash64("text", *extra_columns))
    )


def wrap_in_struct(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions with working columns. Unnest with ``row.*``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items()),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it repeatedly or in a loop."""
    return transform(array(value), lambda bound: body(bound))[0]


def hash_fraction(*columns: str | Column) -> Column:
    """Hash the columns to a pseudo-random number in [0, 1) that is deterministic across task retries."""
    return pmod(xxhash64(*columns), lit(_HASH_BUCKETS)) / _HASH_BUCKETS


def corpus_size(documents: DataFrame) -> tuple[int, int]:
    """Return the row count and the total size of ``text`` in bytes."""
    row_count, text_bytes = documents.agg(
        count("*"), F.sum(octet_length("text"))
    ).first()
    return row_count, text_bytes or 0


def choose_group_count(df: DataFrame, total_size: float, group_size: int) -> int:
    """Choose enough groups to keep their average size within ``group_size`` and to keep every core busy."""
    return max(
        math.ceil(total_size / group_size),
        4 * df.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by key into the full ``spark.sql.shuffle.partitions``, for small but compute-heavy groups."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
