"""End-to-end tests for the corpus pipeline stages. The credential and low-quality texts are synthetic test data."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from matchmill.llm.queries import tokenizer_file
from matchmill.session import CHECKPOINT_DIR
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, replace_words, generate_text
from tests.stopping import losing_executors

COLUMNS = "lang string, source string, n_chars long"
CLEAN_TEXTS = {seed: generate_text(seed, 120) for seed in range(60)} | {
    60: generate_text(60, 20_000),
    None: generate_text(61, 50),
}
TEXTS_WITH_CREDENTIALS = {70: f"{generate_text(70, 80)} password=made-up-secret"}
DUPLICATE_TEXTS = {80: CLEAN_TEXTS[1], 81: replace_words(CLEAN_TEXTS[2], 0, 1)}
LOW_QUALITY_TEXTS = {90: None, 91: ""} | {
    100 + seed: generate_text(seed, 60).replace(" ", "### ") for seed in range(12)
}


def _make_corpus(spark):
    texts = [
        *(
            CLEAN_TEXTS | TEXTS_WITH_CREDENTIALS | DUPLICATE_TEXTS | LOW_QUALITY_TEXTS
        ).items(),
        (3, CLEAN_TEXTS[3]),
    ]
    rows = [
        (doc_id, text, None, ("a", "b", None)[(doc_id or 0) % 3], len(text or ""))
        for doc_id, text in texts
    ]
    return documents(spark, rows, COLUMNS)


def test_each_stage_transforms_rows_and_passes_schema_to_next_stage(spark, tmp_path):
    df, stage_outputs = _make_corpus(spark), []
    for name, stage in STAGES:
        assert df.dtypes == _make_corpus(spark).dtypes
        stage(spark, df, str(tmp_path)).write.parquet(str(tmp_path / name))
        df = spark.read.parquet(str(tmp_path / name))
        stage_outputs.append(df.collect())
    filtered, deduplicated, redacted, mixed, packed = stage_outputs

    assert Counter(row.doc_id for row in filtered) == Counter(
        [*CLEAN_TEXTS, *TEXTS_WITH_CREDENTIALS, *DUPLICATE_TEXTS, 3]
    )
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [*CLEAN_TEXTS, *TEXTS_WITH_CREDENTIALS]
    )
    assert {row.doc_id: row.text for row in redacted} == CLEAN_TEXTS | {
        70: f"{generate_text(70, 80)} [SECRET]"
    }
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert set(mixed) <= set(redacted) and set(Counter(mixed).values()) == {1, 2}
    tokenizer = Tokenizer.from_file(tokenizer_file())
    tokenized = [
        (row.doc_id, [*tokenizer.encode(row.text, add_special_tokens=False).ids, 1])
        for row in mixed
    ]
    expected_pieces = [
        (doc_id, token_ids[start : start + 4096])
        for doc_id, token_ids in tokenized
        for start in range(0, len(token_ids), 4096)
    ]
    assert_same_rows(
        [(row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in packed],
        expected_pieces,
    )

    _make_corpus(spark).write.parquet(str(tmp_path / "documents.parquet"))
    with losing_executors(spark):
        recovered_df = run(spark, str(tmp_path))
    assert_same_rows(recovered_df, packed)


def test_empty_corpus_leaves_no_scratch_tables(spark, tmp_path):
    documents(spark, [], COLUMNS).write.parquet(str(tmp_path / "documents.parquet"))

    assert run(spark, str(tmp_path)).isEmpty()
    assert not list(Path(spark.conf.get(CHECKPOINT_DIR)).glob("matchmill-tables-*"))
