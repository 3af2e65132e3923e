"""Incrementally upsert newly loaded rows into the matches mart instead of rebuilding it."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from matchmill.functions.clock import timestamp_literal
from matchmill.operators.checkpoints import materialize
from matchmill.operators.joins import semi_join, split_by_candidate_keys
from matchmill.plans.marts.matches import (
    MATCHES,
    MERGED_VERSIONS,
    build_mart_rows_with_lineage,
    write_matches,
)
from matchmill.sources.tables import (
    PARTICIPANT_COLUMNS,
    PARTICIPANT_KEY,
    RAW_MATCHES,
    load,
)
from matchmill.sources.upsert import (
    overwrite_keys,
    get_target_partitions,
    read_matching_rows,
)
from matchmill.sources.warehouse import Warehouse


def merge_into_matches(warehouse: Warehouse, raw_batch: DataFrame) -> DataFrame:
    """Upsert raw rows into the mart, and report the ``action`` for each player and match.

    Batches may arrive out of order or be replayed: a version older than the mart's is ``superseded``.
    Hourly partitions are looked up by match id in ``MERGED_VERSIONS``, which the first merge after a rebuild populates.
    Only partitions containing the batch's matches are scanned, and only those with a moved or updated row are
    rewritten; inserts are appended as new files. ``MERGED_VERSIONS`` also tracks later loads of unchanged rows.
    """
    batch = materialize(build_mart_rows_with_lineage(raw_batch))
    row = struct(*PARTICIPANT_COLUMNS)
    load_order = struct("retrieve_time", "from_lake")
    action = (
        when(col("old").isNull(), "insert")
        .when(col("old") == row, "unchanged")
        .when(load_order < col("old_load"), "superseded")
        .otherwise("update")
    )
    with warehouse.draft() as txn:
        if not txn.partitions(MERGED_VERSIONS):
            start_times = (
                txn.read(MATCHES).select("match_id", "game_start_time").distinct()
            )
            txn.replace(
                MERGED_VERSIONS,
                txn.read(MERGED_VERSIONS).unionByName(
                    start_times, allowMissingColumns=True
                ),
            )
        index_rows = materialize(
            read_matching_rows(txn, MERGED_VERSIONS, batch, ["match_id"])
        )
        latest_merged_loads = (
            index_rows.dropna(subset="retrieve_time")
            .groupBy(*PARTICIPANT_KEY)
            .agg(F.max(load_order).alias("merged"))
        )
        target_rows = semi_join(
            txn.read(MATCHES, get_target_partitions(MATCHES, index_rows), hidden=True),
            index_rows,
            ["match_id"],
        )
        target_rows = target_rows.select(
            *PARTICIPANT_KEY, row.alias("old"), load_order.alias("old_load")
        )
        candidate_rows, new_rows = split_by_candidate_keys(
            batch, index_rows, ["match_id"]
        )
        joined_rows = materialize(
            candidate_rows.join(target_rows, PARTICIPANT_KEY, "left")
            .join(latest_merged_loads, PARTICIPANT_KEY, "left")
            .withColumn("old_load", greatest("old_load", "merged"))
        )
        changes = joined_rows.unionByName(
            new_rows, allowMissingColumns=True
        ).withColumn("action", action)
        updates = joined_rows.filter(action == "update")
        inserts = changes.filter(col("action") == "insert")
        stale_partitions = get_target_partitions(MATCHES, updates.select("old.*"))
        overwrite_keys(
            txn,
            MATCHES,
            updates.select(*batch.columns),
            PARTICIPANT_KEY,
            stale_partitions,
        )
        txn.append(MATCHES, inserts)
        txn.append(
            MERGED_VERSIONS,
            changes.filter(col("old_load").isNull() | (load_order > col("old_load"))),
        )
    old_start_time = col("old.game_start_time").alias("old_game_start_time")
    return changes.select(*PARTICIPANT_KEY, "action", "game_start_time", old_start_time)


def matches_mart_upsert(
    spark: SparkSession, data_dir: str, built_at: datetime = datetime(2024, 3, 31, 12)
) -> DataFrame:
    """Build the mart from the rows loaded before ``built_at``, upsert the later ones and report the changes."""
    raw_matches = load(spark, data_dir, RAW_MATCHES)
    is_new = col("retrieve_time") >= timestamp_literal(built_at)
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as txn:
        write_matches(txn, raw_matches.filter(~is_new))
    return merge_into_matches(warehouse, raw_matches.filter(is_new))
