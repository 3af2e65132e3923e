"""Tests for block classifier training, using simulated labels, synthetic sites and held-out sample pages."""

from __future__ import annotations

import html
import re

import numpy as np
import pytest

from matchmill.llm.block_classifier import (
    fit_logistic_regression,
    train_block_classifier,
)
from matchmill.llm.extraction import BLOCK_FEATURES, Weights, extract_page_text
from matchmill.llm.queries import read_table
from tests.comparing import run_query
from tests.llm.corpus import add_conflicting_columns
from tests.llm.test_extraction import EXPECTED, FIRST, LAYOUTS

ZERO_WEIGHTS = Weights(**dict.fromkeys(BLOCK_FEATURES, 0.0))


def _pages(spark, sources):
    return add_conflicting_columns(
        spark.createDataFrame(
            [(source, 0) for source in sources], "html string, features int"
        )
    )


@pytest.fixture(scope="module")
def trained(spark, sample_dir):
    return train_block_classifier(read_table(spark, sample_dir, "pages"))


def test_fit_recovers_true_weights_and_keeps_prior_for_unseen_feature():
    features = np.column_stack(
        [np.random.default_rng(0).normal(size=(200, 3)), np.zeros(200)]
    )
    probabilities = 1 / (1 + np.exp(-features @ [1.0, -2.0, 0.5, 0.0]))
    labels = np.repeat([True, False], 200)
    counts = np.concatenate([probabilities, 1 - probabilities])

    weights = fit_logistic_regression(
        np.tile(features, (2, 1)), labels, counts, np.full(4, 30.0), penalty=1e-7
    )

    assert weights == pytest.approx([1.0, -2.0, 0.5, 30.0], abs=0.001)


def test_training_from_zero_weights_generalizes_to_unlabeled_pages(spark):
    labeled_pages = _pages(spark, [LAYOUTS["semantic tags"], LAYOUTS["class names"]])

    weights = train_block_classifier(labeled_pages, prior=ZERO_WEIGHTS)

    assert extract_page_text(LAYOUTS["no hints"], ZERO_WEIGHTS) == ""
    assert extract_page_text(LAYOUTS["no hints"], weights) == EXPECTED


def test_extracts_article_text_from_held_out_pages(trained, large_sample_dir):
    assert trained != Weights()
    for (source,) in run_query(large_sample_dir, "SELECT html FROM pages"):
        article = html.unescape(
            re.sub("<.*?>", "", re.search("<article.*</article>", source, re.DOTALL)[0])
        )
        assert "".join(extract_page_text(source, trained).split()) == "".join(
            article.split()
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_training_on_other_sites_does_not_regress_any_layout(trained, layout):
    assert extract_page_text(LAYOUTS[layout], trained) == EXPECTED


@pytest.mark.parametrize(
    "sources", [[], [None, "", "<article></article>", LAYOUTS["no hints"]]]
)
def test_returns_prior_without_labeled_pages(spark, sources):
    assert train_block_classifier(_pages(spark, sources)) == Weights()


def test_training_is_invariant_to_duplicates_and_partitioning(spark):
    sources = [*LAYOUTS.values(), "<article>" + f"<p>{FIRST}" * 5_000]
    pages_with_duplicates = _pages(
        spark, sources + sources[:1] * 50 + [None]
    ).repartition(5)

    assert train_block_classifier(pages_with_duplicates) == train_block_classifier(
        _pages(spark, sources)
    )
