"""Parquet tables under one root directory, updated through staged writes and atomic commits.

Spark writes every result to a new directory. A small versioned manifest lists the directories that
make up each table, and a job's writes become visible atomically when it commits the next manifest. A
job that fails midway therefore has no visible effect and can safely be rerun, which ``append`` and
``overwrite`` on plain Parquet cannot guarantee. A warehouse supports only one writer at a time.
"""

from __future__ import annotations

import json
import logging
import uuid
from bisect import bisect_left
from collections.abc import Collection, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, lit

from matchmill.session import scoped_setting, new_scratch_path
from matchmill.sources.catalog import build_empty_query, create_or_replace_view
from matchmill.sources.folders import HadoopFileSystem
from matchmill.sources.layout import UNSORTED, Partitioning, Table

_log = logging.getLogger(__name__)

# Top-level partition column of every table: each write is stored in a ``write=NAME`` directory.
WRITE = "write"


def batched_listing(spark: SparkSession) -> AbstractContextManager[None]:
    """List files with one task per core. By default, Spark starts one for each of thousands of hourly directories."""
    parallelism = spark.sparkContext.defaultParallelism
    return scoped_setting(
        spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", parallelism
    )


class Snapshot:
    """A point-in-time view of the warehouse's tables."""

    def __init__(self, spark: SparkSession, root: str, version: int, manifest: dict):
        self.spark = spark
        self.root = root
        self.number = version
        self.contents = manifest

    def has(self, table: Table) -> bool:
        """Return whether the table has ever been written."""
        return table.name in self.contents["tables"]

    def partitions(self, table: Table) -> set[str]:
        """Return the labels of the table's non-empty partitions."""
        return {label for write in self._writes(table) for label in write["partitions"]}

    def folders(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> dict[str, list[str] | None]:
        """Map each of the table's write directories to the partitions to read from it, or ``None`` for all."""
        labels_by_dir = {}
        for write in self._writes(table):
            labels = [
                label
                for label in write["partitions"]
                if partitions is None or label in partitions
            ]
            labels_by_dir[self._folder(table, write["folder"])] = (
                None if partitions is None and write["whole"] else labels
            )
        return labels_by_dir

    def paths(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> list[str]:
        """Return the table's data paths, optionally limited to the given partitions."""
        paths = []
        for write_dir, labels in self.folders(table, partitions).items():
            paths += (
                [write_dir]
                if labels is None
                else [table.partition_folder(write_dir, label) for label in labels]
            )
        return paths

    def read(
        self,
        table: Table,
        partitions: Collection[str] | None = None,
        hidden: bool = False,
    ) -> DataFrame:
        """Read the table. If ``partitions`` is given, other partitions are neither scanned nor listed."""
        paths = self.paths(table, partitions)
        schema = table.stored.toDDL() if hidden else table.schema
        if not paths:
            return self.spark.sql(build_empty_query(schema))
        with batched_listing(self.spark):
            return (
                self.spark.read.schema(schema)
                .option("recursiveFileLookup", True)
                .parquet(*paths)
            )

    def scan(self, table: Table) -> DataFrame:
        """Read a partitioned table with its partition column and ``WRITE``. Filters on these prune partitions."""
        partition_col = table.partitioning.column
        writes = self._writes(table)
        schema = f"{table.schema}, {WRITE} string, {partition_col} string"
        if not writes:
            return self.spark.sql(build_empty_query(schema))
        with batched_listing(self.spark):
            reader = self.spark.read.schema(schema).option(
                "basePath", f"{self.root}/{table.folder}"
            )
            df = reader.parquet(*self.folders(table))
        partial_writes = [write for write in writes if not write["whole"]]
        active_partitions = [
            f"{write['folder']}/{label}"
            for write in partial_writes
            for label in write["partitions"]
        ]
        is_fully_active = ~col(WRITE).isin(
            [write["folder"] for write in partial_writes]
        )
        return df.filter(
            is_fully_active
            | concat_ws("/", WRITE, partition_col).isin(active_partitions)
        )

    def refresh_views(self, table_names: Iterable[str]) -> None:
        """Point any catalog views of the named tables at this snapshot."""
        for view_spec in filter(None, map(self.contents["views"].get, table_names)):
            partitioning = view_spec["partitioning"] and Partitioning(
                **view_spec["partitioning"]
            )
            table = Table(**view_spec["table"], partitioning=partitioning)
            for database in view_spec["databases"]:
                with batched_listing(self.spark):
                    create_or_replace_view(
                        self.spark,
                        database,
                        f"{self.root}/_catalog/{database}",
                        table,
                        self.folders(table),
                    )

    def last_batch(self, stream_name: str) -> int:
        """Return the id of the stream's last committed batch, or -1 if there is none."""
        return self.contents["streams"].get(stream_name, -1)

    def _writes(self, table: Table) -> list[dict]:
        return self.contents["tables"].get(table.name, {}).get("writes", [])

    def _folder(self, table: Table, write_id: str) -> str:
        return f"{self.root}/{table.folder}/{WRITE}={write_id}"


class Transaction(Snapshot):
    """The next, uncommitted snapshot. Its writes are visible only to the job building it."""

    def __init__(self, base: Snapshot):
        super().__init__(base.spark, base.root, base.number + 1, base.contents)
        self.new_folders: list[str] = []
        self.changed: set[str] = set()

    def append(self, table: Table, df: DataFrame) -> None:
        """Append rows to the table."""
        self._list(table, self._writes(table) + self._write(table, df))

    def append_each(self, table: Table, df: DataFrame, load_id: Column) -> None:
        """Append to a partitioned table in a single pass, equivalent to one ``append`` per value of ``load_id``."""
        write_cols = {WRITE: concat_ws("-", lit(self._new_name(table)), load_id)}
        labels_by_write = {}
        for write_id, label in table.write_partitions(
            df, f"{self.root}/{table.folder}", "append", **write_cols
        ):
            labels_by_write.setdefault(write_id, []).append(label)
        new_writes = [
            {"folder": write_id, "partitions": labels, "whole": True}
            for write_id, labels in labels_by_write.items()
        ]
        self._list(table, self._writes(table) + new_writes)

    def append_unsorted(self, table: Table, df: DataFrame) -> None:
        """Bulk-append rows without a shuffle to a partitioned table that is only read by full scans.

        The rows go to the ``UNSORTED`` partition; compaction moves them to their target partitions.
        """
        write_id = self._new_name(table)
        table.conform(df).write.parquet(
            table.partition_folder(self._folder(table, write_id), UNSORTED)
        )
        self._list(
            table,
            [
                *self._writes(table),
                {"folder": write_id, "partitions": [UNSORTED], "whole": True},
            ],
        )

    def replace(
        self, table: Table, df: DataFrame, partitions: Collection[str] | None = None
    ) -> None:
        """Overwrite the whole table, or only the given partitions."""
        new_writes = self._write(table, df)
        self._list(
            table,
            ([] if partitions is None else self._without(table, set(partitions)))
            + new_writes,
        )

    def retain(self, table: Table, df: DataFrame, partitions: Collection[str]) -> None:
        """Rewrite partitions with a subset of the rows just read from them (already partitioned, so no shuffle)."""
        write_id = self._new_name(table)
        labels = table.write_as_read(df, self._folder(table, write_id))
        new_writes = (
            [{"folder": write_id, "partitions": labels, "whole": True}]
            if labels
            else []
        )
        self._list(table, self._without(table, set(partitions)) + new_writes)

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._list(table, [])

    def finish_batch(self, stream_name: str, batch_id: int) -> None:
        """Mark a stream's batch as processed in this transaction."""
        self.contents["streams"][stream_name] = batch_id

    def show_in(self, database: str, *tables: Table) -> None:
        """Register views of the tables in a Spark catalog database. Later commits keep them up to date."""
        for table in tables:
            table_spec = {
                "name": table.name,
                "description": table.description,
                "schema": table.schema,
            }
            view_spec = self.contents["views"].setdefault(table.name, {"databases": []})
            view_spec |= {
                "table": table_spec,
                "partitioning": table.partitioning and asdict(table.partitioning),
            }
            view_spec["databases"] = sorted({*view_spec["databases"], database})
            self.changed.add(table.name)

    def _list(self, table: Table, writes: list[dict]) -> None:
        self.changed.add(table.name)
        self.contents["tables"][table.name] = {
            "description": table.description,
            "writes": writes,
        }

    def _without(self, table: Table, partitions: set[str]) -> list[dict]:
        writes = []
        for write in self._writes(table):
            remaining = [
                label for label in write["partitions"] if label not in partitions
            ]
            if remaining or not table.partitioning:
                writes.append(
                    write
                    | {
                        "partitions": remaining,
                        "whole": write["whole"] and remaining == write["partitions"],
                    }
                )
        return writes

    def _new_name(self, table: Table) -> str:
        write_id = f"{self.number:08d}-{uuid.uuid4().hex[:12]}"
        self.new_folders.append(self._folder(table, write_id))
        return write_id

    def _write(self, table: Table, df: DataFrame) -> list[dict]:
        write_id = self._new_name(table)
        labels = table.write(df, self._folder(table, write_id))
        return (
            [{"folder": write_id, "partitions": labels, "whole": True}]
            if labels or not table.partitioning
            else []
        )


class Warehouse:
    """The ``lake``, ``raw``, ``marts``, ``live`` and ``quality`` namespaces under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self._folders = HadoopFileSystem(spark)
        self._releases = f"{self.root}/_releases"
        self._own_folders: list[str] = []

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the shared scratch directory, for jobs that must not modify their input."""
        return cls(spark, new_scratch_path(spark, "warehouse"))

    def current(self) -> Snapshot:
        """Return the latest snapshot, or an empty version 0 if nothing has been committed."""
        version = self._latest_number()
        manifest = (
            json.loads(self._folders.read_text(self._release_file(version)))
            if version
            else {}
        )
        return Snapshot(
            self.spark,
            self.root,
            version,
            {"tables": {}, "streams": {}, "views": {}} | manifest,
        )

    def read(
        self, table: Table, partitions: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table from the latest snapshot."""
        return self.current().read(table, partitions)

    @contextmanager
    def draft(self) -> Iterator[Transaction]:
        """Open a transaction and commit its writes atomically, unless the block raises.

        Raises:
            FileExistsError: another job committed concurrently. Rerun this job.
        """
        txn = Transaction(self.current())
        yield txn
        self._folders.publish_text(
            self._release_file(txn.number), json.dumps(txn.contents)
        )
        self._own_folders += txn.new_folders
        _log.info(
            "Published release %d with %s",
            txn.number,
            ", ".join(txn.new_folders) or "no new rows",
        )
        txn.refresh_views(txn.changed)

    def unlisted_folders(self, table: Table) -> list[str]:
        """Return the table's unreferenced directories: overwritten, expired or orphaned by a failed job.

        The storage owner may delete them once no reader is using an earlier snapshot.
        """
        snapshot = self.current()
        # A job that failed right after committing may have left a view on the previous snapshot.
        snapshot.refresh_views([table.name])
        referenced = set(snapshot.paths(table))
        partially_referenced = {path.rpartition("/")[0] for path in referenced}
        unreferenced = []
        for name in self._folders.children(f"{self.root}/{table.folder}"):
            write_dir = f"{self.root}/{table.folder}/{name}"
            may_be_in_progress = (
                int(name.removeprefix(f"{WRITE}=").split("-")[0]) > snapshot.number
            )
            if write_dir in partially_referenced:
                unreferenced += [
                    f"{write_dir}/{child}"
                    for child in self._folders.children(write_dir)
                    if "=" in child
                ]
            elif not may_be_in_progress:
                unreferenced.append(write_dir)
        return sorted(set(unreferenced) - referenced)

    def delete_own_unlisted(self, table: Table) -> None:
        """Delete only the ``unlisted_folders`` that were written through this instance."""
        for path in self.unlisted_folders(table):
            if path.startswith(tuple(self._own_folders)):
                self._folders.delete(path)

    def _latest_number(self) -> int:
        """Find the latest version by exponential search, which relies on version numbers being contiguous."""

        def is_missing(version: int) -> bool:
            return not self._folders.exists(self._release_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _release_file(self, version: int) -> str:
        return f"{self._releases}/{version:08d}.json"
