"""Tests for MinHash near-duplicate detection against exact pairwise weighted Jaccard similarity."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from matchmill.llm.arrays import splitmix64
from matchmill.llm.minhash import (
    MinHashConfig,
    WeightedSampler,
    drop_near_duplicates,
    near_duplicate_classes,
)
from matchmill.llm.shingles import tfidf_vectors
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import documents, replace_words, generate_text, tokenize


def _compute_tfidf_vectors(rows: list[tuple]) -> dict[str, Counter]:
    term_freqs = {}
    for _, text in rows:
        words = tokenize(text.lower())
        term_freqs[text] = Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )
    doc_freqs = Counter(
        shingle for shingles in term_freqs.values() for shingle in shingles
    )
    idf = {
        shingle: 1 + math.log(len(rows) / doc_freq, len(rows))
        for shingle, doc_freq in doc_freqs.items()
    }
    return {
        text: Counter(
            {shingle: count * idf[shingle] for shingle, count in counts.items()}
        )
        for text, counts in term_freqs.items()
    }


def _brute_force_clusters(rows: list[tuple]) -> dict[int, int]:
    vectors, clusters = _compute_tfidf_vectors(rows), {
        doc_id: doc_id for doc_id, _ in rows
    }
    for (left_id, left_text), (right_id, right_text) in combinations(rows, 2):
        a, b = vectors[left_text], vectors[right_text]
        if (a & b).total() >= 0.8 * (a | b).total():
            min_label, max_label = sorted([clusters[left_id], clusters[right_id]])
            clusters = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in clusters.items()
            }
    return clusters


def _generate_near_duplicate_corpus() -> list[tuple]:
    """Generate variants of one text at varying edit distances, a chain of small edits, boilerplate and unrelated texts."""
    edit_chain = [generate_text(1, 150)]
    for seed in range(12):
        edit_chain.append(replace_words(edit_chain[-1], seed, 2))
    variants = [
        replace_words(generate_text(2, 150), seed, seed % 7) for seed in range(90)
    ]
    outliers = [replace_words(variants[6], seed, 1) for seed in range(100, 110)]
    boilerplate_texts = [
        f"{generate_text(3, 60)} {generate_text(seed, 40)}" for seed in range(10, 30)
    ]
    return list(
        enumerate(
            [
                *boilerplate_texts,
                *edit_chain[::2],
                *variants,
                *outliers,
                *edit_chain[1::2],
                "ab " * 50,
                "ab " * 55,
                "ab " * 9,
            ]
        )
    )


def test_minhash_collision_rate_approximates_weighted_jaccard():
    rng = np.random.default_rng(1)
    sampler = WeightedSampler(4_000, seed=0)
    shingles = splitmix64(np.arange(1_200)).view(np.int64)
    for sigma in (0.1, 0.5, 2.0):
        weights_a = rng.uniform(1, 9, len(shingles))
        weights_b = weights_a * rng.lognormal(0, sigma, len(shingles))
        jaccard = np.minimum(weights_a, weights_b)[100:].sum() / (
            np.maximum(weights_a, weights_b)[100:].sum() + weights_a[:100].sum()
        )

        collision_rate = np.mean(
            sampler(shingles, weights_a) == sampler(shingles[100:], weights_b[100:])
        )
        assert collision_rate == pytest.approx(jaccard, abs=0.025)


def test_tfidf_matches_reference_and_reuses_shuffle(spark):
    rows = _generate_near_duplicate_corpus()
    vectors_df = tfidf_vectors(documents(spark, rows))

    actual_weights = sorted(
        sorted(np.round(row.weights, 9)) for row in vectors_df.collect()
    )

    assert actual_weights == sorted(
        sorted(np.round(list(vector.values()), 9))
        for vector in _compute_tfidf_vectors(rows).values()
    )
    assert "ReusedExchange" in get_physical_plan(vectors_df)


def _brute_force_rows(rows: list[tuple]) -> list[tuple]:
    clusters = _brute_force_clusters(rows)
    cluster_sizes = Counter(clusters.values())
    return [
        (doc_id, label, cluster_sizes[label], doc_id == label)
        for doc_id, label in clusters.items()
    ]


@pytest.mark.parametrize("tile_shingles", [250_000, 2_000])
def test_clusters_match_brute_force(spark, tile_shingles):
    rows = _generate_near_duplicate_corpus()

    result_df = near_duplicate_classes(
        documents(spark, rows), MinHashConfig(tile_shingles=tile_shingles)
    )

    assert_same_rows(result_df, _brute_force_rows(rows))


@pytest.mark.usefixtures("as_if_huge")
def test_salting_skewed_input_preserves_clusters(spark):
    rows = _generate_near_duplicate_corpus() + [
        (doc_id, generate_text(5, 30)) for doc_id in range(1_000, 1_070)
    ]

    result_df = near_duplicate_classes(
        documents(spark, rows), MinHashConfig(tile_shingles=2_000)
    )

    assert_same_rows(result_df, _brute_force_rows(rows))


LONG_TEXT = generate_text(4, 60_000)
EDGE_CASE_ROWS = [
    ((1, None), (1, 3, True)),
    ((2, ""), (1, 3, False)),
    ((3, " \n"), (1, 3, False)),
    ((4, "Two words"), (4, 3, True)),
    ((4, "Two words"), (4, 3, True)),
    ((None, "two\tWORDS"), (4, 3, False)),
    ((4, "two other words"), (4, 1, True)),
    ((None, "alone"), (None, 1, True)),
    ((5, LONG_TEXT), (5, 2, True)),
    ((6, replace_words(LONG_TEXT, 0, 300)), (5, 2, False)),
    ((7, LONG_TEXT[: len(LONG_TEXT) // 2]), (7, 1, True)),
]


def test_handles_edge_case_rows(spark):
    result_df = near_duplicate_classes(
        documents(spark, [row for row, _ in EDGE_CASE_ROWS])
    )

    assert_same_rows(
        result_df, [(row[0], *expected) for row, expected in EDGE_CASE_ROWS]
    )


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    expected = {row for row, (*_, is_kept) in EDGE_CASE_ROWS if is_kept}

    assert_same_rows(
        drop_near_duplicates(documents(spark, [row for row, _ in EDGE_CASE_ROWS])),
        documents(spark, expected),
    )


def test_empty_input(spark):
    assert near_duplicate_classes(documents(spark, [])).isEmpty()
