"""Language identification: a sparse softmax model on TF-IDF character n-grams, calibrated by temperature scaling."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, transform

from matchmill.llm.arrays import to_matrix, matrix_to_list_array, to_numpy
from matchmill.llm.linear import (
    FEATURE_BITS,
    NUM_FEATURES,
    SLICE_BYTES,
    FtrlConfig,
    SparseRows,
    count_features,
    logits,
    softmax,
)
from matchmill.llm.rows import hash_fraction
from matchmill.llm.text import SPACE, all_characters, slice_batches
from matchmill.operators.checkpoints import collect_at_most, scratch_tables

UNDETERMINED = "und"

_MAX_NGRAM_SIZE = 3
_HASH_MULTIPLIER = 0x9E3779B1
_MAX_LANGUAGES = 1_000
_CALIBRATION_FRACTION = 0.1
_MIN_ROWS_FOR_HOLDOUT = 20
_TEMPERATURES = np.geomspace(0.05, 20, 121)


class CharNgramFeaturizer:
    """Extracts hashed, lower-cased character n-grams of length 1 to 3. Each run of non-letters becomes one space."""

    def __init__(self, idf: np.ndarray | None = None):
        self._is_letter = np.char.isalpha(all_characters())
        self._idf = idf

    def counts(self, texts: pa.Array) -> SparseRows:
        """Count the n-grams in each text. A text without letters has none."""
        padded = [
            f" {(text or b'').decode(errors='replace').lower()} "
            for text in texts.cast(pa.binary()).to_pylist()
        ]
        codes = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
        row_keys = np.repeat(
            np.arange(len(padded), dtype=np.uint32) << FEATURE_BITS,
            list(map(len, padded)),
        )
        is_letter = self._is_letter.take(codes)
        mask = np.ones(len(codes), bool)
        mask[1:] = is_letter[1:] | is_letter[:-1] | (row_keys[1:] != row_keys[:-1])
        codes = np.where(is_letter, codes, SPACE)[mask]
        row_keys = row_keys[mask]
        is_letter = is_letter[mask]

        hashes = codes * _HASH_MULTIPLIER
        keys = [(row_keys | hashes >> (32 - FEATURE_BITS))[is_letter]]
        for offset in range(1, _MAX_NGRAM_SIZE):
            hashes = ((hashes ^ hashes >> 15)[:-1] + codes[offset:]) * _HASH_MULTIPLIER
            keys.append(
                (row_keys[offset:] | hashes >> (32 - FEATURE_BITS))[
                    row_keys[offset:] == row_keys[:-offset]
                ]
            )
        return count_features(len(padded), np.concatenate(keys))

    def __call__(self, texts: pa.Array) -> SparseRows:
        """Return L2-normalised TF-IDF vectors with sublinear term frequencies."""
        counts = self.counts(texts)
        return counts._replace(
            values=(1 + np.log(counts.values)) * self._idf[counts.columns]
        ).normalised()


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier with one row of ``weights`` per entry in ``languages``."""

    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, documents: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, most likely language (``lang_pred``) and its probability (``score``).

        Predictions use only ``text``, without truncation. Null texts and texts without letters get ``und`` with
        score 0, as does every row if the model has no languages. Ties resolve to the first language.
        """
        labels = np.array([*self.languages, UNDETERMINED])
        temperature = self.temperature
        broadcast_model = documents.sparkSession.sparkContext.broadcast(
            (self.idf, self.weights)
        )

        def classify_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            idf, weights = broadcast_model.value
            featurize = CharNgramFeaturizer(idf)
            for batch in slice_batches(batches, SLICE_BYTES):
                features = featurize(batch["text"])
                probs = (
                    softmax(features.times(weights) / temperature)
                    if len(weights)
                    else np.zeros((len(batch), 1))
                )
                has_letters = np.bincount(features.rows, minlength=len(batch)) > 0
                predictions = labels[np.where(has_letters, probs.argmax(axis=1), -1)]
                score = probs.max(axis=1) * has_letters
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "lang_pred": predictions,
                        "score": score,
                    }
                )

        texts = documents.select(col("doc_id").cast("long"), "text")
        return texts.mapInArrow(
            classify_batches, "doc_id long, lang_pred string, score double"
        )


def _inverse_document_frequencies(texts: DataFrame, num_documents: int) -> np.ndarray:
    """Compute smoothed IDF over all texts. Each task pre-aggregates and emits at most one count per feature."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        featurizer = CharNgramFeaturizer()
        doc_freqs = np.zeros(NUM_FEATURES, np.int64)
        for batch in slice_batches(batches, SLICE_BYTES):
            np.add.at(doc_freqs, featurizer.counts(batch["text"]).columns, 1)
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "seen": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = texts.select("text").mapInArrow(
        count_doc_freqs, "feature long, seen long"
    )
    totals = (
        partial_counts.groupBy("feature").agg(F.sum("seen").alias("seen")).toArrow()
    )
    doc_freqs = np.bincount(
        to_numpy(totals["feature"]), to_numpy(totals["seen"]), NUM_FEATURES
    )
    return 1 + np.log((1 + num_documents) / (1 + doc_freqs))


def fit_temperature(scores: np.ndarray, targets: np.ndarray) -> float:
    """Grid-search the temperature that minimises the log loss of the logits against the one-hot targets.

    Label smoothing with one pseudo-example prevents overconfidence when the sample is classified perfectly.
    """
    smoothed = (targets * len(targets) + 1 / targets.shape[1]) / (len(targets) + 1)
    losses = [
        -(smoothed * np.log(softmax(scores / temperature) + 1e-300)).sum()
        for temperature in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])


def _calibrate_model(model: LanguageModel, examples: DataFrame) -> LanguageModel:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(
        (model.idf, model.weights)
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        idf, weights = broadcast_model.value
        featurize = CharNgramFeaturizer(idf)
        for batch in batches:
            yield batch.select(["target"]).append_column(
                "scores",
                matrix_to_list_array(logits(batch["text"], featurize, weights)),
            )

    scored = examples.mapInArrow(
        score_batches, "target array<double>, scores array<double>"
    ).toArrow()
    if not len(scored):
        return model
    return replace(
        model,
        temperature=fit_temperature(
            to_matrix(scored["scores"]), to_matrix(scored["target"])
        ),
    )


def train_language_model(
    documents: DataFrame,
    rows_per_language: int = 4_000,
    ftrl: FtrlConfig = FtrlConfig(),
) -> LanguageModel:
    """Train a language classifier on rows with non-null ``text`` and ``lang``. Training examples are deduplicated.

    Document frequencies cover all labelled rows. The weights are fitted on a stratified sample of about
    ``rows_per_language`` rows per language, selected by a hash of ``doc_id`` and ``text``, so rare languages
    keep all their rows. 10% of the sample is held out to fit the temperature, except for languages with
    very few rows.
    """
    labelled = documents.select("doc_id", "text", "lang").dropna(
        subset=["text", "lang"]
    )
    lang_counts = dict(
        sorted(
            collect_at_most(
                labelled.groupBy("lang").count(), _MAX_LANGUAGES, "languages"
            )
        )
    )
    if not lang_counts:
        return LanguageModel([], np.ones(NUM_FEATURES), np.zeros((0, NUM_FEATURES)))
    idf = _inverse_document_frequencies(labelled, sum(lang_counts.values()))

    languages = lit(list(lang_counts))
    lang_count = map_from_arrays(languages, lit(list(lang_counts.values())))[
        col("lang")
    ]
    sampled = labelled.filter(
        hash_fraction("doc_id", "text") * lang_count < rows_per_language
    ).select(
        "doc_id",
        "text",
        transform(
            languages, lambda language: (language == col("lang")).cast("double")
        ).alias("target"),
        (
            (hash_fraction("text") < _CALIBRATION_FRACTION)
            & (lang_count >= _MIN_ROWS_FOR_HOLDOUT)
        ).alias("spared"),
    )
    with scratch_tables(documents.sparkSession) as store:
        examples = store(sampled.distinct())
        weights = ftrl.fit(
            examples.filter("not spared"),
            len(lang_counts),
            partial(CharNgramFeaturizer, idf),
        )
        return _calibrate_model(
            LanguageModel(list(lang_counts), idf, weights), examples.filter("spared")
        )
