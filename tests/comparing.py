"""Compare Spark results against equivalent DuckDB queries."""

from __future__ import annotations

import math
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from matchmill.statements import expand_sql

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "BOOLEAN": "boolean",
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with one view per Parquet file in ``data_dir``."""
    connection = duckdb.connect()
    for file in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {file.stem} AS FROM '{file}'")
    return connection


def _sort_key(row: tuple) -> tuple:
    floats = [value for value in row if isinstance(value, float)]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def assert_same_rows(actual: DataFrame | list, expected: DataFrame | list) -> None:
    """Assert that both inputs contain the same rows, ignoring order and allowing for floating-point error."""
    actual, expected = (
        sorted(
            map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows),
            key=_sort_key,
        )
        for rows in (actual, expected)
    )
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}\nnot {expected_row}"
    assert len(actual) == len(expected), f"got {len(actual)} rows, not {len(expected)}"


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str | Path) -> int:
    """Assert that ``result`` matches the schema and rows of the SQL query, and return the row count."""
    with connect(data_dir) as connection:
        expected_schema = connection.sql(f"DESCRIBE FROM (\n{sql})").fetchall()
        expected = connection.sql(sql).fetchall()
    assert result.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in expected_schema
    ]
    assert_same_rows(result, expected)
    return len(expected)


def run_query(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query in DuckDB, expanding ``{{name}}`` placeholders to the library's SQL statements."""
    with connect(data_dir) as connection:
        return connection.sql(expand_sql(sql)).fetchall()


def get_physical_plan(df: DataFrame, mode: str = "simple") -> str:
    """Return the physical plan as text."""
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()
