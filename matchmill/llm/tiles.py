"""Partition the pairwise comparisons within each group into tiles of bounded size, without materializing pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from matchmill.operators.checkpoints import Store
from matchmill.operators.joins import skew_aware_join

TILE_KEYS = ("group", "low_block", "high_block")


def replicate_to_tiles(
    members: DataFrame, block_capacity: int, store: Store
) -> DataFrame:
    """Replicate materialized (``group``, ``node``, ``size``, ``settled``) rows to their comparison tiles.

    Each group is split into blocks with a total size of about ``block_capacity``; a tile holds one or two blocks.
    Settled members are already known to match each other, so tiles with only settled members are skipped:
    the cost of a large group of duplicates scales with its number of unsettled members.
    Adds the ``TILE_KEYS`` columns and ``side``. Every pair with at least one unsettled member
    appears in exactly one tile where its ``side`` values sum to 0.
    """
    size, settled = col("size"), col("settled")
    unsettled_blocks = col("open_blocks")
    total_blocks = col("blocks")
    block = col("block")

    def count_blocks(condition):
        return ceil(F.sum(when(condition, size).otherwise(0)) / block_capacity)

    block_counts = members.groupBy("group").agg(
        count_blocks(~settled).alias("open_blocks"),
        when(F.sum(size) <= block_capacity, 1)
        .otherwise(count_blocks(~settled) + count_blocks(settled))
        .alias("blocks"),
    )
    node_hash = xxhash64("node")
    settled_block = when(
        settled & (total_blocks > 1),
        unsettled_blocks + pmod(node_hash, total_blocks - unsettled_blocks),
    )
    last_partner_block = (
        when(block < unsettled_blocks, total_blocks).otherwise(unsettled_blocks) - 1
    )
    return (
        skew_aware_join(
            members, store(block_counts.filter(unsettled_blocks > 0)), ["group"]
        )
        .withColumn("block", settled_block.otherwise(pmod(node_hash, unsettled_blocks)))
        .withColumn("partner", explode(sequence(lit(0), last_partner_block)))
        .select(
            *members.columns,
            least(block, "partner").alias("low_block"),
            greatest(block, "partner").alias("high_block"),
            signum(block - col("partner")).cast("int").alias("side"),
        )
    )
