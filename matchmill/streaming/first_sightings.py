"""Deduplicate a stream by key, with no limit on how far apart duplicates arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame

from matchmill.operators.checkpoints import materialize
from matchmill.operators.top import get_first_row_per_group
from matchmill.sources.layout import Table
from matchmill.sources.upsert import get_target_partitions
from matchmill.sources.warehouse import Transaction


def deduplicate_across_batches(
    txn: Transaction, state_table: Table, batch_df: DataFrame, arrival_col: str
) -> DataFrame:
    """Return the batch's earliest row for each key not yet in ``state_table``, and record those keys there.

    ``state_table`` is partitioned by key, so only the partitions for the batch's keys are read.
    """
    new_df = get_first_row_per_group(batch_df, state_table.columns, arrival_col)
    if txn.has(state_table):
        new_df = new_df.join(
            txn.read(state_table, get_target_partitions(state_table, batch_df)),
            state_table.columns,
            "left_anti",
        )
    new_df = materialize(new_df)
    txn.append(state_table, new_df)
    return new_df
