"""Tests for the quality classifier on held-out manual labels, and for its label model on simulated votes."""

from __future__ import annotations

import numpy as np
import pytest

from matchmill.llm.labellers import ABSTAIN, GOOD, fit_label_model
from matchmill.llm.quality import train_quality_model
from matchmill.llm.queries import read_table
from tests.comparing import assert_same_rows, get_physical_plan, run_query
from tests.llm.corpus import documents, generate_text


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_quality_model(read_table(spark, sample_dir, "documents"))


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.9, 0.6, 0.7, 0.4, 0.5], [0.99, 0.9, 0.7, 0.95, 0.5]])
    labels = (rng.random((60_000, 1)) < 0.8).astype(int)
    votes = np.where(
        rng.random((len(labels), 5)) < accuracies[labels[:, 0]], labels, 1 - labels
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    label_model = fit_label_model(*np.unique(votes, axis=0, return_counts=True))

    assert label_model.accuracies == pytest.approx(accuracies, abs=0.03)
    assert label_model.shares[GOOD] == pytest.approx(0.8, abs=0.02)


def test_predictions_match_manual_labels_on_held_out_corpus(
    spark, model, large_sample_dir
):
    labels = run_query(large_sample_dir, "SELECT doc_id, quality FROM labels")
    predictions = dict(
        model.score(read_table(spark, large_sample_dir, "documents"))
        .select("doc_id", "kept")
        .collect()
    )

    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if is_good]) >= 0.99
    )
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if not is_good])
        <= 0.03
    )


def test_scores_and_filters_edge_case_rows_preserving_columns(spark, model):
    # Synthetic test data, deliberately corrupted.
    spam_with_clean_prefix = f"{generate_text(1, 500)} {'spam### ' * 60_000}"
    good_rows = [
        (None, generate_text(2, 80)),
        (1, generate_text(3, 80)),
        (1, generate_text(3, 80)),
        (2, generate_text(4, 60_000)),
        (3, "a"),
    ]
    bad_rows = [(4, None), (5, ""), (6, " \n"), (7, spam_with_clean_prefix)]
    df = documents(spark, good_rows + bad_rows)

    assert_same_rows(model.keep_good(df), documents(spark, good_rows))
    assert_same_rows(
        model.score(df).filter("doc_id between 4 and 6"),
        [(doc_id, 0.0, False) for doc_id in (4, 5, 6)],
    )
    assert "Exchange" not in get_physical_plan(model.keep_good(df))


@pytest.mark.parametrize("size", [0, 30])
def test_clean_corpus_retains_all_non_null_documents(spark, size):
    clean_df = documents(
        spark,
        [(None, None)] * (size > 0)
        + [(seed, generate_text(seed, 60)) for seed in range(size)],
    )

    assert train_quality_model(clean_df).keep_good(clean_df).count() == size
