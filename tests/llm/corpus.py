"""Build small corpora for tests. All text is synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from matchmill.llm.text import WORD_PATTERN

# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = (
    "key row node block bucket group size count score kept spans start end target variant lot shard copies taken "
    "label_id length ids offset vector redacted"
).split()


def tokenize(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghijklmnopé"
) -> str:
    """Generate random words with no significant overlap between seeds."""
    rng = Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(num_words)
    )


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for position in Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    schema = ", ".join(filter(None, ["doc_id long, text string", extra_schema]))
    return add_conflicting_columns(spark.createDataFrame(list(rows), schema))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit(f"own {name}") for name in CONFLICTING_COLUMNS})
