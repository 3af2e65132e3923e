"""Tests for language identification on held-out documents and synthetic languages."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from matchmill.llm.language import UNDETERMINED, fit_temperature, train_language_model
from matchmill.llm.linear import FtrlConfig, softmax
from matchmill.llm.queries import document_languages
from tests.comparing import assert_same_rows, run_query
from tests.llm.corpus import documents, generate_text

ALPHABETS = {"aa": "abcdefg", "bb": "defghij", "ru": "абвгдеж"}


def _make_labelled_documents(spark):
    rows = [
        (seed, generate_text(seed, 30, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for seed in range(40)
    ]
    edge_cases = [
        (None, generate_text(0, 30, "xyz"), "rare"),
        (1, None, "never seen"),
        (2, generate_text(0, 30), None),
        (3, "", "aa"),
    ]
    return documents(spark, rows + edge_cases + rows[:1], "lang string")


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(_make_labelled_documents(spark))


def test_held_out_predictions_are_accurate_and_calibrated(spark, sample_dir):
    labels = dict(run_query(sample_dir, "SELECT doc_id, lang FROM documents"))
    rows = document_languages(spark, sample_dir).collect()
    held_out = [row for row in rows if row.held_out]
    accuracy = np.mean([row.lang_pred == labels[row.doc_id] for row in held_out])

    assert sorted(row[:2] for row in rows) == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 5 == 0) for doc_id in sorted(labels)
    ]
    assert accuracy >= 0.98
    assert np.mean([row.score for row in held_out]) == pytest.approx(accuracy, abs=0.04)


def test_predict_handles_edge_case_texts(spark, model):
    text_with_misleading_prefix = f"{generate_text(1, 500, ALPHABETS['aa'])} {generate_text(1, 80_000, ALPHABETS['ru'])}"
    cases = [
        (None, None, UNDETERMINED),
        (1, "", UNDETERMINED),
        (2, "12 + 3 😀 …", UNDETERMINED),
        (3, "ГДЕ ЖАБА?", "ru"),
        (3, "ГДЕ ЖАБА?", "ru"),
        (4, generate_text(99, 20, ALPHABETS["bb"]), "bb"),
        (5, generate_text(99, 20, "xyz"), "rare"),
        (6, text_with_misleading_prefix, "ru"),
    ]

    rows = model.predict(
        documents(spark, [(*case[:2], "aa") for case in cases], "lang string")
    ).collect()

    assert model.languages == ["aa", "bb", "rare", "ru"]
    assert_same_rows([row[:2] for row in rows], [case[::2] for case in cases])
    assert all(
        row.score == 0 if row.lang_pred == UNDETERMINED else 0.25 < row.score <= 1
        for row in rows
    )


def test_training_is_independent_of_partitioning_and_l1_increases_sparsity(
    spark, model
):
    repartitioned_model = train_language_model(
        _make_labelled_documents(spark).repartition(3)
    )
    sparse_model = train_language_model(
        _make_labelled_documents(spark), ftrl=FtrlConfig(l1=0.3)
    )

    assert np.allclose(repartitioned_model.weights, model.weights, atol=1e-5)
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 2
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))

    assert fit_temperature(
        4 * logits, rng.multinomial(1, softmax(logits))
    ) == pytest.approx(4, rel=0.1)


def test_model_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, [], "lang string")
    untrained_model = train_language_model(empty_df)

    assert untrained_model.predict(empty_df).isEmpty()
    assert_same_rows(
        untrained_model.predict(documents(spark, [(1, "words")])),
        [(1, UNDETERMINED, 0.0)],
    )
