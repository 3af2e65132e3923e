"""Ingest a bucket's JSON files into the lake, so downstream jobs need not read them individually or refetch them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc

from matchmill.operators.checkpoints import materialize
from matchmill.operators.top import get_first_row_per_group
from matchmill.sources.files import Bucket
from matchmill.sources.layout import Table
from matchmill.sources.tables import BLOB_TABLES
from matchmill.sources.upsert import (
    overwrite_keys,
    find_partitions_with_keys,
    read_matching_rows,
)
from matchmill.sources.warehouse import Transaction, Warehouse

OLD_NAMES = Table(
    "lake.old_names",
    "What the blobs that were renamed on their way into the lake are called in their bucket.",
    "blob_name string, old_name string",
    clustering=("blob_name",),
)
INGESTED_FILES = Table(
    "lake.gathered_files",
    "The bucket's names of all files that have been dealt with, so that none is taken again after its blob expires.",
    "old_name string",
    clustering=("old_name",),
)


def _land_files(
    txn: Transaction, bucket: Bucket, table: Table, files_df: DataFrame
) -> None:
    """Upsert the latest version of each blob. A history may have both name formats, or a blob may already exist."""
    latest_df = get_first_row_per_group(
        files_df, ["blob_name"], desc("landed_at"), "old_name"
    )
    existing_df = (
        read_matching_rows(txn, table, files_df, ["blob_name"])
        .groupBy("blob_name")
        .agg(F.max("landed_at").alias("held"))
    )
    updates_df = materialize(
        latest_df.join(existing_df, "blob_name", "left").filter(
            "held is null or landed_at > held"
        )
    )
    if not updates_df.isEmpty():
        partitions = find_partitions_with_keys(txn, table, updates_df, ["blob_name"])
        blobs_df = bucket.blobs(table, updates_df)
        overwrite_keys(
            txn,
            table,
            materialize(blobs_df) if partitions else blobs_df,
            ["blob_name"],
            partitions,
        )
    renamed_df = updates_df.filter(col("old_name") != col("blob_name"))
    if not renamed_df.isEmpty():
        txn.append(
            OLD_NAMES, renamed_df.join(txn.read(OLD_NAMES), "blob_name", "left_anti")
        )
    txn.append(INGESTED_FILES, files_df)


def ingest_new_files(warehouse: Warehouse, bucket: Bucket) -> None:
    """Copy each new file in the bucket into its blob table once, preserving its content and timestamp.

    Histories with legacy-format names are renamed. The bucket is never modified, and a failed job can be rerun.
    """
    for table in bucket.kinds(warehouse.spark):
        files_df = bucket.files(warehouse.spark, table)
        new_files_df = materialize(
            files_df.join(warehouse.read(INGESTED_FILES), "old_name", "left_anti")
        )
        if not new_files_df.isEmpty():
            with warehouse.draft() as txn:
                _land_files(txn, bucket, table, new_files_df)


def build_lake_inventory(warehouse: Warehouse) -> DataFrame:
    """List every blob with its source file name, landing time, payload size and SHA-256, to validate an import."""
    snapshot = warehouse.current()
    blobs_df = reduce(DataFrame.union, map(snapshot.read, BLOB_TABLES)).selectExpr(
        "blob_name",
        "landed_at",
        "bigint(octet_length(payload)) as payload_bytes",
        "sha2(payload, 256) as payload_sha256",
    )
    return blobs_df.join(snapshot.read(OLD_NAMES), "blob_name", "left").select(
        "blob_name",
        coalesce("old_name", "blob_name").alias("old_name"),
        *blobs_df.columns[1:],
    )
