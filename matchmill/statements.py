"""Reference SQL that defines each report's expected output, used to validate the Spark code with DuckDB.

Each statement is a ``.sql`` file next to the code that it describes. It reads the source tables
under their export names, and ``{{name}}`` includes another statement as a subquery.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def statement_files() -> dict[str, Path]:
    """Return the path of every SQL file, keyed by statement name."""
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def expand_sql(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )


def load_statement(name: str) -> str:
    """Load a statement by name and expand its placeholders."""
    return expand_sql(statement_files()[name].read_text())
