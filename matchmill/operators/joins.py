"""Skew-aware joins between a large DataFrame and a lookup table with few rows per key.

The lookup table is broadcast only if its measured size is within the broadcast threshold. Otherwise
both sides are shuffled, and hot keys are salted so that no single task receives all rows of a hot key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from matchmill.operators.checkpoints import materialize_with_metrics
from matchmill.operators.hot_keys import HotKeys, find_hot_keys
from matchmill.session import BROADCAST_BYTES, get_setting

_SALT_COL = "_salt"
# A Bloom filter is a table of 64-bit words; each key sets three bits in one word. The maximum size is 32 MiB.
_KEYS_PER_WORD, _MOST_WORDS = 4, 2**20


def estimate_size_bytes(rows: DataFrame) -> Column:
    """Return an aggregate expression that estimates the uncompressed in-memory size of the rows in bytes."""
    size_exprs = [f"{16 + 8 * len(rows.columns)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_exprs.append(f"coalesce(octet_length(to_json(`{field.name}`)), 0)")
    return expr(f"coalesce(sum({' + '.join(size_exprs)}), 0)")


def _add_salt(rows: DataFrame, hot_keys: HotKeys) -> DataFrame:
    if not hot_keys or _SALT_COL in rows.columns:
        return rows
    # Hashing the partition id also spreads exact duplicates, and keeps salts deterministic across task retries.
    salt = pmod(F.hash(spark_partition_id(), *rows.columns), lit(hot_keys.pieces))
    return rows.withColumn(_SALT_COL, when(hot_keys.is_hot, salt).otherwise(0))


def _explode_salts(values: DataFrame, hot_keys: HotKeys) -> DataFrame:
    if not hot_keys:
        return values
    max_salt = when(hot_keys.is_hot, hot_keys.pieces - 1).otherwise(0)
    return values.withColumn(_SALT_COL, explode(sequence(lit(0), max_salt)))


def salted_join(
    rows: DataFrame, values: DataFrame, hot_keys: HotKeys, how: str = "inner"
) -> DataFrame:
    """Join on ``hot_keys.keys``, salting the hot keys in ``rows`` and replicating their ``values`` for each salt."""
    join_keys = [*hot_keys.keys, _SALT_COL] if hot_keys else list(hot_keys.keys)
    return (
        _add_salt(rows, hot_keys)
        .join(_explode_salts(values, hot_keys), join_keys, how)
        .drop(_SALT_COL)
    )


def skew_aware_join(
    rows: DataFrame, values: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run ``salted_join`` on two materialized tables whose sizes Spark knows.

    Detecting hot keys takes an extra scan of the join keys in ``rows``.
    """
    return salted_join(rows, values, find_hot_keys(rows, on), how)


class JoinStrategy:
    """A broadcast or salted sort-merge join of ``rows`` to tables of up to ``values_bytes``.

    The strategy is chosen once so that a loop can reuse it. Every broadcast passes through the driver,
    so the broadcast threshold applies to the total size across all ``steps``.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], values_bytes: int, steps: int = 1
    ):
        self._broadcasts = steps * values_bytes <= get_setting(
            rows.sparkSession, BROADCAST_BYTES
        )
        self._hot = HotKeys(on) if self._broadcasts else find_hot_keys(rows, on)
        self._on = [*on, _SALT_COL] if self._hot else list(on)

    def __call__(
        self, rows: DataFrame, values: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``values`` to ``rows``. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``."""
        if self._broadcasts:
            return rows.join(broadcast(values), self._on, how)
        values = _explode_salts(values, self._hot).hint("merge")
        return _add_salt(rows, self._hot).join(values, self._on, how).drop(_SALT_COL)

    @contextmanager
    def pinned(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Cache ``rows``, partitioned and sorted if needed, so that repeated joins move only the lookup table."""
        if not self._broadcasts:
            rows = (
                _add_salt(rows, self._hot)
                .repartition(*self._on)
                .sortWithinPartitions(*self._on)
            )
        cached = rows.persist()
        try:
            yield cached
        finally:
            cached.unpersist()


def adaptive_join(
    rows: DataFrame, values: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``values`` to ``rows``, whose join keys may be arbitrarily skewed.

    If ``values`` is too large to broadcast, detecting hot keys takes an extra scan of the join keys in ``rows``.
    """
    values, metrics = materialize_with_metrics(values, size=estimate_size_bytes(values))
    return JoinStrategy(rows, on, metrics["size"])(rows, values, how)


def broadcast_prefilter(
    rows: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Drop rows whose key is not in ``filter_keys``, but only if those keys are small enough to broadcast.

    This reduces the work upstream of a join that would drop those rows anyway.
    """
    filter_keys = filter_keys.select(*on).distinct()
    filter_keys, metrics = materialize_with_metrics(
        filter_keys, size=estimate_size_bytes(filter_keys)
    )
    if metrics["size"] > get_setting(rows.sparkSession, BROADCAST_BYTES):
        return rows
    return rows.join(broadcast(filter_keys), list(on), "left_semi")


def _build_bloom_filter(keys: DataFrame, num_keys: int) -> tuple[DataFrame, Column]:
    """Return a Bloom filter table sized for ``num_keys`` keys, and the join condition that tests for membership."""
    key_hash = xxhash64(
        *(col(field.name).cast(field.dataType) for field in keys.schema)
    )
    word_index = shiftrightunsigned(key_hash, 32) % min(
        num_keys // _KEYS_PER_WORD + 1, _MOST_WORDS
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), F.hash(key_hash, lit(seed)))
        for seed in range(3)
    )
    mask = reduce(Column.bitwiseOR, bits)
    bloom = keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return bloom, (word_index == col("_word")) & (mask.bitwiseAND(col("_bits")) == mask)


def split_by_candidate_keys(
    rows: DataFrame, filter_keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches for ``filter_keys`` and definite non-matches.

    Rows with equal keys stay together, and the comparison is null-safe. Each output scans ``rows`` separately.
    """
    keys, metrics = materialize_with_metrics(
        filter_keys.select(*on).distinct(), count=F.count("*")
    )
    if not metrics["count"]:
        return rows.limit(0), rows
    bloom, might_contain = _build_bloom_filter(keys, metrics["count"])
    bloom = broadcast(bloom)
    return rows.join(bloom, might_contain, "left_semi"), rows.join(
        bloom, might_contain, "left_anti"
    )


class KeyFilter:
    """Filter much larger tables by the keys of a materialized, measured lookup table, exposed as ``rows``.

    Matching rows also get the ``attached`` columns, which avoids a second join but requires unique keys.
    """

    def __init__(
        self, lookup: DataFrame, on: Sequence[str], attached: Sequence[str] = ()
    ):
        metric_exprs = {
            "count": F.count("*"),
            "size": estimate_size_bytes(lookup),
            "low": F.min(on[0]),
            "high": F.max(on[0]),
        }
        self.rows, self._measured = materialize_with_metrics(lookup, **metric_exprs)
        self.attached, self._on, self._keys = (
            list(attached),
            list(on),
            self.rows.select(*on),
        )
        self._values = self.rows.select(*on, *attached)
        self._how = "inner" if attached else "left_semi"
        self._broadcasts = self._measured["size"] <= get_setting(
            lookup.sparkSession, BROADCAST_BYTES
        )

    @property
    def count(self) -> int:
        """Number of rows in the lookup table."""
        return self._measured["count"]

    def screen(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` without shuffling them, keeping every row with a matching key.

        A min/max predicate on the first key column, a string or a number, is pushed down to the scan.
        If the keys are too large to broadcast, a size-limited Bloom filter is used, which allows some false positives.
        """
        rows = rows.filter(
            col(self._on[0]).between(self._measured["low"], self._measured["high"])
        )
        if self._broadcasts:
            return rows.join(broadcast(self._values), self._on, self._how).select(
                *rows.columns, *self.attached
            )
        bloom, might_contain = _build_bloom_filter(self._keys, self.count)
        return rows.join(broadcast(bloom), might_contain, "left_semi")

    def confirm(self, candidates: DataFrame) -> DataFrame:
        """Remove false positives from the output of ``screen`` and return it with the ``attached`` columns.

        This may shuffle the rows, so drop or reduce wide columns first.
        """
        if self._broadcasts:
            return candidates
        join = JoinStrategy(candidates, self._on, self._measured["size"])
        values = self._values if self.attached else self._keys.distinct()
        return join(candidates, values, self._how).select(
            *candidates.columns, *self.attached
        )


def semi_join(rows: DataFrame, filter_keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the rows whose key is in ``filter_keys``. Few non-matching rows are shuffled, even with many keys."""
    key_filter = KeyFilter(filter_keys.select(*on).distinct(), on)
    return key_filter.confirm(key_filter.screen(rows))
