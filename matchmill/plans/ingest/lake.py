"""The raw document tables read by the ingest jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchmill.plans.ingest.quarantine import DOCUMENT_TABLES
from matchmill.sources.tables import MATCH_BLOBS, get_export_name, load, load_documents


@dataclass(frozen=True)
class Lake:
    """One DataFrame per document type, each with the schema of the lake table of the same name."""

    ladder_docs: DataFrame
    summoner_lookups: DataFrame
    player_blobs: DataFrame
    history_blobs: DataFrame
    match_blobs: DataFrame

    @classmethod
    def at(cls, spark: SparkSession, data_dir: str) -> Lake:
        """Load the lake tables from a warehouse or an export directory.

        Only match documents are large enough to justify repartitioning across idle cores before parsing.
        """
        readers = dict.fromkeys(DOCUMENT_TABLES, load) | {MATCH_BLOBS: load_documents}
        return cls(
            **{
                get_export_name(table): reader(spark, data_dir, table)
                for table, reader in readers.items()
            }
        )
