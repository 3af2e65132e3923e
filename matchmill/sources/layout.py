"""Table definitions: schema, partitioning and clustering."""

from __future__ import annotations

import json
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import collect_set, concat_ws, expr, to_json
from pyspark.sql.types import StructType

# Partition values for rows with a null timestamp and for bulk-imported rows, respectively.
UNKNOWN_TIME_LABEL = "unknown"
UNSORTED = "unsorted"

# Ids that differ only in their trailing digits form a range, and ranges are hashed into a fixed number of buckets.
_DIGITS_WITHIN_RANGE, _BUCKETS = 6, 4_096


@dataclass(frozen=True)
class Partitioning:
    """A partition spec with one ``column=value`` directory per value of ``label_sql``.

    ``label_sql`` depends only on the SQL expression ``source``.
    """

    column: str
    source: str
    label_sql: str

    @property
    def label(self) -> Column:
        """The expression that computes a row's partition value."""
        return expr(self.label_sql)


def _partition_by_time(column: str, time_expr: str, pattern: str) -> Partitioning:
    return Partitioning(
        column,
        time_expr,
        f"coalesce(replace(left(string({time_expr}), {len(pattern)}), ' ', 'T'), '{UNKNOWN_TIME_LABEL}')",
    )


def partition_by_day(time_expr: str) -> Partitioning:
    """Partition by day, e.g. ``day=2024-03-01``. Partition values sort chronologically."""
    return _partition_by_time("day", time_expr, "yyyy-MM-dd")


def partition_by_hour(time_expr: str) -> Partitioning:
    """Partition by hour, e.g. ``hour=2024-03-01T07``. Partition values sort chronologically."""
    return _partition_by_time("hour", time_expr, "yyyy-MM-ddTHH")


def partition_by_id_range(key: str) -> Partitioning:
    """Partition by hashed id range, e.g. ``bucket=17``, for state that is looked up by id.

    Ids are issued sequentially, so a batch touches only a few buckets, and a late-arriving row adds at most one more.
    """
    id_range = f"left({key}, length({key}) - {_DIGITS_WITHIN_RANGE})"
    return Partitioning(
        "bucket", key, f"string(pmod(xxhash64({id_range}), {_BUCKETS}))"
    )


@dataclass(frozen=True)
class Table:
    """The definition of a table named ``namespace.name``.

    ``schema`` and ``hidden`` are Spark DDL strings. Hidden columns are stored but not exposed to readers by default.
    """

    name: str
    description: str
    schema: str
    partitioning: Partitioning | None = None
    clustering: tuple[str, ...] = ()
    hidden: str = ""

    @property
    def short_name(self) -> str:
        """The table name without its namespace."""
        return self.name.partition(".")[2]

    @cached_property
    def columns(self) -> list[str]:
        """The visible column names, in schema order."""
        return StructType.fromDDL(self.schema).fieldNames()

    @cached_property
    def stored(self) -> StructType:
        """The physical schema of the table's files, including hidden columns."""
        return StructType.fromDDL(", ".join(filter(None, [self.schema, self.hidden])))

    @property
    def folder(self) -> str:
        """The table directory, relative to the warehouse root."""
        return self.name.replace(".", "/")

    def conform(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the physical schema, failing on missing columns or incompatible types."""
        return rows.selectExpr(*self.stored.fieldNames()).to(self.stored)

    def partition_folder(self, folder: str, partition_value: str) -> str:
        """Return the path of a partition directory under ``folder``."""
        return f"{folder}/{self.partitioning.column}={partition_value}"

    def write(self, rows: DataFrame, folder: str) -> list[str]:
        """Write rows to a new directory using the table's layout, and return the partition values written.

        Rebalancing produces one file for a small partition and splits a large one across many tasks.
        Each file is sorted by the clustering columns, so filters on them can skip Parquet pages.
        """
        if self.partitioning:
            return [value for (value,) in self.write_partitions(rows, folder, "error")]
        rows = self.conform(rows)
        (
            rows.sortWithinPartitions(*self.clustering) if self.clustering else rows
        ).write.parquet(folder)
        return []

    def write_partitions(
        self, rows: DataFrame, folder: str, mode: str, **outer_cols: Column
    ) -> list[tuple[str, ...]]:
        """Write rows partitioned by any ``outer_cols``, then by the table's partition column.

        Return a tuple of partition values for each partition written.
        """
        partition_cols = outer_cols | {
            self.partitioning.column: self.partitioning.label
        }
        output_df = self.conform(rows).withColumns(partition_cols)
        return self._write_levels(
            output_df.hint("rebalance", *partition_cols), folder, mode, *partition_cols
        )

    def write_as_read(self, rows: DataFrame, folder: str) -> list[str]:
        """Like ``write``, but without a shuffle, for rows read directly from this partitioned table's files."""
        output_df = self.conform(rows).withColumn(
            self.partitioning.column, self.partitioning.label
        )
        return [
            value
            for (value,) in self._write_levels(
                output_df, folder, "error", self.partitioning.column
            )
        ]

    def _write_levels(
        self, df: DataFrame, folder: str, mode: str, *partition_cols: str
    ) -> list[tuple[str, ...]]:
        observation = Observation()
        (
            df.observe(
                observation,
                to_json(collect_set(concat_ws("/", *partition_cols))).alias("paths"),
            )
            .sortWithinPartitions(*partition_cols, *self.clustering)
            .write.partitionBy(*partition_cols)
            .parquet(folder, mode)
        )
        return sorted(
            tuple(path.split("/")) for path in json.loads(observation.get["paths"])
        )
