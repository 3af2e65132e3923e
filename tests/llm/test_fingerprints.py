"""Tests for document fingerprints against exact paragraph set comparisons."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit

from matchmill.llm.fingerprints import (
    DEFAULT_WIDTH,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digests,
    reconcile_sketches,
    build_sketch,
)
from tests.comparing import get_physical_plan
from tests.llm.corpus import add_conflicting_columns


def _make_paragraphs(start: int, stop: int) -> str:
    return "\n".join(f"Paragraph {i}." for i in range(start, stop))


def _get_unique_paragraphs(text: str | None) -> set[str]:
    return {line.strip() for line in (text or "").split("\n")} - {""}


VERSION_PAIRS = [
    (None, ""),
    (None, " \n\n"),
    (None, "one"),
    ("one", None),
    ("one\ntwo", "one\ntwo"),
    ("one\ntwo", "one\ntwo"),
    ("one\ntwo\none", " two\r\n\none"),
    (_make_paragraphs(0, 5_000), _make_paragraphs(2, 5_003)),
    (_make_paragraphs(0, 3_000), _make_paragraphs(2_000, 4_000)),
    *(
        (_make_paragraphs(0, size), _make_paragraphs(size // 2, 2 * size))
        for size in range(1, 60)
    ),
]


def _compare_versions(spark, version_pairs):
    rows = [
        (
            old,
            new,
            "\n".join(_get_unique_paragraphs(old) - _get_unique_paragraphs(new)),
            "\n".join(_get_unique_paragraphs(new) - _get_unique_paragraphs(old)),
        )
        for old, new in version_pairs
    ]
    texts_df = add_conflicting_columns(
        spark.createDataFrame(
            rows, "old string, new string, removed string, added string"
        )
    )
    sketches_df = texts_df.withColumns(
        {"a": build_sketch(col("old")), "b": build_sketch(col("new"))}
    )
    fingerprints_df = sketches_df.withColumns(
        {"print_a": fingerprint(col("a")), "print_b": fingerprint(col("b"))}
    )
    return fingerprints_df.withColumns(
        {
            "retried": reconcile_sketches(col("a"), col("b")),
            "stored": compare_fingerprints(col("print_a"), col("print_b")),
            "removed": paragraph_digests(col("removed")),
            "added": paragraph_digests(col("added")),
        }
    )


@pytest.fixture(scope="module")
def results(spark):
    return _compare_versions(spark, VERSION_PAIRS).collect()


def test_reconcile_sketches_recovers_exact_paragraph_diff(results):
    assert len(results) == len(VERSION_PAIRS)
    for row in results:
        old = _get_unique_paragraphs(row.old)
        new = _get_unique_paragraphs(row.new)
        assert row.retried.decoded
        assert sorted(row.retried.removed) == sorted(row.removed) and sorted(
            row.retried.added
        ) == sorted(row.added)
        assert row.retried.likeness == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )


def test_fingerprints_are_compact_and_match_iff_paragraph_sets_match(results):
    for row in results:
        assert (row.print_a == row.print_b) == (
            _get_unique_paragraphs(row.old) == _get_unique_paragraphs(row.new)
        )
        assert row.print_a.count(",") < 3 * DEFAULT_WIDTH


def test_stored_fingerprints_decode_small_diffs_and_report_failure_on_large_diffs(
    results,
):
    for row in results:
        diff_size = len(row.removed) + len(row.added)
        assert (
            row.stored.decoded
            if diff_size <= 5
            else diff_size <= 3 * DEFAULT_WIDTH or not row.stored.decoded
        )
        assert row.stored.likeness == (
            row.retried.likeness if row.stored.decoded else None
        )


def test_compare_versions_returns_changed_paragraphs_in_document_order(spark):
    def diff_paragraphs(text: str | None, other_text: str | None) -> list[str]:
        difference = _get_unique_paragraphs(text) - _get_unique_paragraphs(other_text)
        return [
            line
            for line in dict.fromkeys(map(str.strip, (text or "").split("\n")))
            if line in difference
        ]

    rows = [
        (i % 3 or None, *texts)
        for i, texts in enumerate([*VERSION_PAIRS, ("b\na\nb\nc", "z\nc\ny\nz")])
    ]
    df = add_conflicting_columns(
        spark.createDataFrame(rows, "doc_id long, text string, new string")
    )
    df = df.withColumns(dict.fromkeys(["fingerprint", "new_sketch"], lit(0)))

    result_rows = compare_versions(df, "new").collect()

    assert [row[:3] for row in result_rows] == rows
    for row in result_rows:
        assert (row.new_removed, row.new_added) == (
            diff_paragraphs(row.text, row.new),
            diff_paragraphs(row.new, row.text),
        )
        assert (row.fingerprint == row.new_fingerprint) == (row.new_likeness == 1)
    assert compare_versions(df.limit(0), "new").collect() == []


def test_handles_empty_input_and_avoids_python_udfs_and_shuffles(spark):
    assert _compare_versions(spark, []).collect() == []
    assert not re.search(
        "Exchange|Python|Arrow",
        get_physical_plan(_compare_versions(spark, VERSION_PAIRS[:1])),
    )
