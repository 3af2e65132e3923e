"""Detect hot keys: skewed keys with too many rows for a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, desc, xxhash64

from matchmill.session import HOT_KEY_ROWS, get_setting

_SPLITS_PER_PARTITION = 4
SAMPLED_ROWS_PER_SPLIT = 100


@dataclass(frozen=True)
class HotKeys:
    """Skewed keys to divide into splits of about ``piece_rows`` rows. The largest key needs ``pieces`` splits."""

    keys: Sequence[str]
    hashes: Sequence[int] = ()
    piece_rows: int = 1
    pieces: int = 1

    def __bool__(self) -> bool:
        return bool(self.hashes)

    @property
    def is_hot(self) -> Column:
        """Boolean column that is true for rows with a hot key."""
        return xxhash64(*self.keys).isin(*self.hashes)


def target_split_count(spark: SparkSession) -> int:
    """Return the number of equal-sized splits needed to spread a table evenly across shuffle partitions."""
    return _SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> HotKeys:
    """Find the keys that would fill more than a quarter of an average shuffle partition.

    This threshold yields fewer than four hot keys per partition, regardless of data size.
    Row counts are estimated from a sample; they affect only how work is distributed, never the results.
    """
    min_split_rows = get_setting(rows.sparkSession, HOT_KEY_ROWS)
    max_splits = target_split_count(rows.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_SPLIT / min_split_rows)
    top_counts = dict(
        rows.select(xxhash64(*keys).alias("hash"))
        .sample(fraction, seed=0)
        .rollup("hash")
        .agg((count("*") / fraction).alias("size"))
        .orderBy(desc("size"))
        .limit(max_splits + 1)
        .collect()
    )
    total_rows = top_counts.pop(None, 0)
    rows_per_split = max(min_split_rows, math.ceil(total_rows / max_splits))
    hot_counts = {
        key_hash: row_count
        for key_hash, row_count in top_counts.items()
        if row_count > rows_per_split
    }
    return HotKeys(
        keys,
        list(hot_counts),
        rows_per_split,
        math.ceil(max(hot_counts.values(), default=1) / rows_per_split),
    )


def repartition_unless_skewed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` so that downstream operations on that key share one shuffle.

    If any key is hot, return the rows unchanged so that each operation pre-aggregates before its own shuffle.
    """
    return rows if find_hot_keys(rows, [key]) else rows.repartition(key)
