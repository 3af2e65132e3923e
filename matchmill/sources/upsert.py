"""Merge a batch into a partitioned table, rewriting only the partitions that contain its keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from matchmill.operators.checkpoints import collect_at_most
from matchmill.operators.joins import semi_join, split_by_candidate_keys
from matchmill.sources.layout import Table
from matchmill.sources.warehouse import Transaction, Snapshot

# Roughly 100 years of hourly partitions.
MAX_PARTITIONS = 1_000_000


def get_target_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the table partitions that the rows of ``df`` belong to."""
    labels_df = df.select(table.partitioning.label).distinct()
    return {
        label
        for (label,) in collect_at_most(
            labels_df, MAX_PARTITIONS, f"partitions of {table.name}"
        )
    }


def read_matching_rows(
    snapshot: Snapshot, table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the rows matching the batch's keys, pruning partitions if ``keys`` includes the partition source column."""
    if not snapshot.partitions(table):
        return snapshot.read(table)
    partitions = (
        get_target_partitions(table, batch_df)
        if table.partitioning.source in keys
        else None
    )
    return semi_join(snapshot.read(table, partitions), batch_df, keys)


def find_partitions_with_keys(
    snapshot: Snapshot, table: Table, batch_df: DataFrame, keys: Sequence[str]
) -> set[str]:
    """Return the partitions that contain any of the batch's keys. Reads only key and timestamp columns."""
    if not snapshot.partitions(table):
        return set()
    return get_target_partitions(
        table, read_matching_rows(snapshot, table, batch_df, keys)
    )


def _pop_candidate_rows(
    txn: Transaction,
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    partitions: set[str],
) -> DataFrame:
    """Remove and return the partitions' rows that may match the batch's keys. Other rows are not shuffled."""
    existing_df = txn.read(table, partitions, hidden=True)
    if not partitions:
        return existing_df
    candidates_df, unmatched_df = split_by_candidate_keys(existing_df, batch_df, keys)
    txn.retain(table, unmatched_df, partitions)
    return candidates_df


def upsert(
    txn: Transaction,
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert a batch into a table; ``merge_fn`` reduces each key's existing and new rows to the rows to keep.

    A row may move to another partition. Rows with new keys go to new files, so an insert-only
    batch rewrites nothing. The batch is read several times and should be cheap to read.
    A few existing rows with other keys may reach ``merge_fn``, which must leave them unchanged.
    """
    partitions = find_partitions_with_keys(txn, table, batch_df, keys)
    txn.append(
        table,
        merge_fn(
            _pop_candidate_rows(txn, table, batch_df, keys, partitions).unionByName(
                batch_df
            )
        ),
    )


def overwrite_keys(
    txn: Transaction,
    table: Table,
    batch_df: DataFrame,
    keys: Sequence[str],
    partitions: set[str] | None = None,
) -> None:
    """Upsert on a unique key, replacing each matched row with its new version.

    Pass ``partitions`` if the partitions containing the matched rows are already known.
    """
    if partitions is None:
        partitions = find_partitions_with_keys(txn, table, batch_df, keys)
    unmatched_df = _pop_candidate_rows(txn, table, batch_df, keys, partitions).join(
        batch_df, list(keys), "left_anti"
    )
    txn.append(table, unmatched_df.unionByName(batch_df))
