"""Register published tables as catalog views for SQL users and dashboards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from matchmill.sources.layout import Table


def build_empty_query(schema: str) -> str:
    """Build a SQL query that returns an empty result with the given schema."""
    return f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"


def _quote_identifier(text: str) -> str:
    return "`" + text.replace("`", "``") + "`"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _build_view_query(
    table: Table, partitions_by_path: Mapping[str, list[str] | None]
) -> str:
    """Build a union of one ``SELECT`` per data directory, exposing any partition column for filtering."""
    columns = ", ".join(map(_quote_identifier, table.columns))
    schema = table.schema
    partition_col = table.partitioning and table.partitioning.column
    if partition_col:
        columns = f"{columns}, CAST({partition_col} AS string) AS {partition_col}"
        schema = f"{schema}, {partition_col} string"
    selects = []
    for path, values in partitions_by_path.items():
        predicate = (
            "true"
            if values is None
            else f"{partition_col} IN ({', '.join(map(_quote_literal, values))})"
        )
        selects.append(
            f"SELECT * FROM (SELECT {columns} FROM parquet.{_quote_identifier(path)}) WHERE {predicate}"
        )
    return " UNION ALL ".join(selects) or build_empty_query(schema)


def create_or_replace_view(
    spark: SparkSession,
    database: str,
    location: str,
    table: Table,
    partitions_by_path: Mapping[str, list[str] | None],
) -> None:
    """Create or replace a catalog view over the given directories, with the table description as its comment.

    Each path maps to the partition values to include, or to ``None`` to include all of its rows.
    """
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION {_quote_literal(location)}"
    )
    view = f"{_quote_identifier(database)}.{_quote_identifier(table.short_name)} COMMENT {_quote_literal(table.description)}"
    spark.sql(
        f"CREATE OR REPLACE VIEW {view} AS {_build_view_query(table, partitions_by_path)}"
    )
