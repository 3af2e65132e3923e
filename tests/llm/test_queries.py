"""Tests for the output schemas and row coverage of jobs that read a directory of tables."""

from __future__ import annotations

from hashlib import sha256

import pytest

from matchmill.llm import queries
from matchmill.statements import load_statement
from tests.comparing import assert_matches_sql, assert_same_rows, run_query
from tests.llm.corpus import documents

# Maps each job to its input table and the expected prefix of its output schema.
JOBS = {
    "page_texts": ("pages", "page_id bigint, url string, text string, n_chars bigint"),
    "embedding_duplicates": (
        "embeddings",
        "vec_id bigint, n_links bigint, component_id bigint, kept boolean",
    ),
    "document_duplicates": (
        "documents",
        "doc_id bigint, class_id bigint, class_size bigint, kept boolean",
    ),
    "document_quality": ("documents", "doc_id bigint, score double, kept boolean"),
    "source_mix": (
        "documents",
        "doc_id bigint, size bigint, source_size bigint, target double, taken bigint",
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_job_returns_expected_schema_and_one_row_per_input_row(spark, data_root, name):
    (table, schema_prefix), data_dir = JOBS[name], str(data_root / "sf0.001")

    result_df = getattr(queries, name)(spark, data_dir)

    assert ", ".join(map(" ".join, result_df.dtypes)).startswith(schema_prefix)
    assert_same_rows(
        [row[:1] for row in result_df.collect()],
        run_query(data_dir, f"SELECT #1 FROM {table}"),
    )


def test_repeated_passages_match_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.repeated_passages(spark, sample_dir),
        load_statement("repeated_passages"),
        sample_dir,
    )


def test_secret_report_counts_and_hashes_only_high_confidence_secrets(spark, tmp_path):
    # The credential is synthetic test data.
    documents(spark, [(1, f"user=ann token={'0a' * 16}"), (2, None)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    high_confidence_spans = "assign:9:47,hex:15:47"

    assert_same_rows(
        queries.secret_report(spark, str(tmp_path)),
        [
            (
                1,
                1,
                0,
                1,
                sha256(high_confidence_spans.encode()).hexdigest(),
                f"account:0:8,{high_confidence_spans}",
            ),
            (2, 0, 0, 0, sha256(b"").hexdigest(), ""),
        ],
    )
