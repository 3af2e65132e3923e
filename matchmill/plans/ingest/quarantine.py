"""Quarantine invalid documents with a rejection reason, so that one bad document never fails a whole run."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct, to_json, when

from matchmill.functions.strict_json import to_nullable_ddl
from matchmill.operators.checkpoints import materialize_with_metrics
from matchmill.operators.joins import KeyFilter, adaptive_join
from matchmill.sources import documents, tables
from matchmill.sources.layout import Table
from matchmill.sources.warehouse import Transaction, Warehouse

_log = logging.getLogger(__name__)

QUARANTINE = Table(
    "quality.quarantine",
    "Documents that failed their check, each once, with the reason and the unchanged payload.",
    "source string, document_key string, landed_at timestamp_ntz, reason string, payload string",
    clustering=("source", "document_key"),
)
MATCH_DOCUMENTS = Table(
    "lake.match_documents",
    "The match documents that passed their check, typed and without the fields that nothing reads.",
    f"blob_name string, landed_at timestamp_ntz, document {to_nullable_ddl(documents.MATCH_SCHEMA)}",
    clustering=("blob_name",),
)

# Maps each document table to its validation function, key column and arrival time expression.
_VALIDATION_SPECS = {
    tables.LADDER_DOCS: (documents.check_ladders, "doc_id", "null"),
    tables.SUMMONER_LOOKUPS: (documents.check_lookups, "lookup_id", "fetched_at"),
    tables.PLAYER_BLOBS: (documents.check_accounts, "blob_name", "landed_at"),
    tables.HISTORY_BLOBS: (documents.check_histories, "blob_name", "landed_at"),
    tables.MATCH_BLOBS: (documents.check_matches, "blob_name", "landed_at"),
}
DOCUMENT_TABLES = tuple(_VALIDATION_SPECS)


def validate_documents(table: Table, df: DataFrame) -> DataFrame:
    """Validate rows from one of the ``DOCUMENT_TABLES``, adding the ``document`` and ``reason`` columns."""
    return _VALIDATION_SPECS[table][0](df)


def _to_quarantine_rows(table: Table, rejected: DataFrame) -> DataFrame:
    _, key_col, landed_at_expr = _VALIDATION_SPECS[table]
    return rejected.selectExpr(
        f"'{tables.get_export_name(table)}' as source",
        f"string({key_col}) as document_key",
        f"cast({landed_at_expr} as timestamp_ntz) as landed_at",
        "reason",
        "rejected_text as payload",
    )


class DocumentValidator:
    """Validates a job's documents and accumulates the rejected ones for the quarantine table."""

    def __init__(self) -> None:
        self._rejected: list[DataFrame] = []

    def admit(
        self, table: Table, df: DataFrame, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Return the valid rows, with ``document`` in place of ``payload``. Each payload is parsed only once.

        If ``key_filter`` is given, only matching rows are returned. Rows are prefiltered at the scan and parsed
        in their input partitions, so valid payloads are never shuffled.
        """
        is_invalid = col("reason").isNotNull()
        validated = validate_documents(
            table, key_filter.screen(df) if key_filter else df
        )
        validated = validated.withColumn(
            "rejected_text", when(is_invalid, col("payload"))
        ).drop("payload")
        validated, metrics = materialize_with_metrics(
            validated, all=count("*"), bad=count("reason")
        )
        validated = key_filter.confirm(validated) if key_filter else validated
        if metrics["bad"]:
            _log.info(
                "Rejected %d of %d documents of %s",
                metrics["bad"],
                metrics["all"],
                table.name,
            )
            self._rejected.append(
                _to_quarantine_rows(table, validated.filter(is_invalid))
            )
        return documents.filter_valid(validated).drop("rejected_text")

    def quarantine(self, txn: Transaction) -> None:
        """Append rejected documents to the quarantine table, skipping any that an earlier job already quarantined."""
        if not self._rejected:
            return
        rejected = reduce(DataFrame.union, self._rejected)
        if txn.has(QUARANTINE):
            dedup_key = to_json(struct("source", "document_key", "landed_at")).alias(
                "arrival"
            )
            existing_keys = txn.read(QUARANTINE).select(dedup_key)
            rejected = adaptive_join(
                rejected.select("*", dedup_key), existing_keys, ["arrival"], "left_anti"
            )
        txn.append(QUARANTINE, rejected.hint("rebalance"))


def route_match_blobs(warehouse: Warehouse, match_blobs: DataFrame) -> None:
    """Write valid match blobs to the typed documents table and quarantine the rest."""
    validator = DocumentValidator()
    with warehouse.draft() as txn:
        txn.replace(MATCH_DOCUMENTS, validator.admit(tables.MATCH_BLOBS, match_blobs))
        validator.quarantine(txn)


def match_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all landed match documents and list the quarantined ones."""
    warehouse = Warehouse.scratch(spark)
    route_match_blobs(
        warehouse, tables.load_documents(spark, data_dir, tables.MATCH_BLOBS)
    )
    return warehouse.read(QUARANTINE).select(
        col("document_key").alias("blob_name"), "landed_at", "reason"
    )
