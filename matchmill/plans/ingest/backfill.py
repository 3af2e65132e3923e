"""Backfill match documents directly from the lake, outside any ingest run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from matchmill.operators.joins import semi_join
from matchmill.plans.ingest.matches import extract_landed_participants
from matchmill.plans.ingest.quarantine import DocumentValidator
from matchmill.plans.marts.game_statistics import GAME_STATISTICS, write_game_statistics
from matchmill.plans.marts.matches import MATCHES, write_matches
from matchmill.sources.tables import (
    VERSIONED_PARTICIPANT_COLUMNS,
    MATCH_BLOBS,
    RAW_MATCHES,
    load,
    load_documents,
)
from matchmill.sources.warehouse import Transaction, Warehouse


def _append_new_blobs(
    txn: Transaction, match_blobs: DataFrame, loaded_keys: DataFrame
) -> DataFrame:
    """Append the valid blobs whose key is not in ``loaded_keys``, which must have ``match_id`` as its first column."""
    validator = DocumentValidator()
    valid_blobs = validator.admit(MATCH_BLOBS, match_blobs).withColumn(
        "match_id", col("document.metadata.matchId")
    )
    matched_keys = semi_join(loaded_keys.distinct(), valid_blobs, loaded_keys.columns)
    new_rows = extract_landed_participants(
        valid_blobs.join(matched_keys, loaded_keys.columns, "left_anti")
    )
    txn.append(RAW_MATCHES, new_rows)
    validator.quarantine(txn)
    return new_rows.select(*VERSIONED_PARTICIPANT_COLUMNS)


def backfill(warehouse: Warehouse, match_blobs: DataFrame) -> DataFrame:
    """Append landed matches missing from the raw table, such as those of failed runs, and return the new rows."""
    with warehouse.draft() as txn:
        return _append_new_blobs(
            txn, match_blobs, txn.read(RAW_MATCHES).select("match_id")
        )


def refresh_from_lake(warehouse: Warehouse, match_blobs: DataFrame) -> None:
    """Append every landed document once, including new versions of existing matches, and rebuild the match marts."""
    with warehouse.draft() as txn:
        loaded_keys = (
            txn.read(RAW_MATCHES)
            .filter("from_lake")
            .selectExpr("match_id", "retrieve_time as landed_at")
        )
        _append_new_blobs(txn, match_blobs, loaded_keys)
    with warehouse.draft() as txn:
        write_matches(txn, txn.read(RAW_MATCHES))
        write_game_statistics(txn, txn.read(MATCHES))


def _create_warehouse_with_raw_matches(spark: SparkSession, data_dir: str) -> Warehouse:
    warehouse = Warehouse.scratch(spark)
    with warehouse.draft() as txn:
        txn.append_unsorted(RAW_MATCHES, load(spark, data_dir, RAW_MATCHES))
    return warehouse


def backfill_unloaded_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing matches into a copy of the raw matches table and return their rows."""
    return backfill(
        _create_warehouse_with_raw_matches(spark, data_dir),
        load_documents(spark, data_dir, MATCH_BLOBS),
    )


def landing_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the landed matches to a copy of the raw table, rebuild the marts and return the game statistics."""
    warehouse = _create_warehouse_with_raw_matches(spark, data_dir)
    refresh_from_lake(warehouse, load_documents(spark, data_dir, MATCH_BLOBS))
    return warehouse.read(GAME_STATISTICS)
