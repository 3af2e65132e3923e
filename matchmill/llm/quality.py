"""A weakly supervised quality classifier that needs no manual labels.

Overlapping heuristic labellers vote on every document. Expectation-maximisation estimates each labeller's
accuracy from their agreement, which converts the votes to probabilities. These soft labels train a linear
scorer on hashed words and word shapes. Only the scorer is used at inference time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, when

from matchmill.llm.arrays import (
    matrix_to_list_array,
    to_numpy,
    splitmix64,
    flatten_lists,
)
from matchmill.llm.labellers import (
    GOOD,
    LABELLERS,
    LabelModel,
    Labeller,
    SurfaceFeatures,
    character_classes,
    fit_label_model,
)
from matchmill.llm.linear import (
    FEATURE_BITS,
    SLICE_BYTES,
    FtrlConfig,
    SparseRows,
    count_features,
    logits,
    softmax,
)
from matchmill.llm.rows import hash_fraction
from matchmill.llm.text import WORD_PATTERN, slice_batches
from matchmill.operators.checkpoints import scratch_tables


class WordFeaturizer:
    """Extract hashed word, word shape and repetition features, normalised by each text's word count."""

    def __init__(self, char_classes: np.ndarray):
        self._classes = char_classes

    def __call__(self, texts: pa.Array) -> SparseRows:
        surface = SurfaceFeatures(texts, self._classes)
        last_char, penultimate_char = (
            surface.characters[surface.offsets[1:] - from_end].astype(np.uint64)
            for from_end in (2, 3)
        )
        features = [
            surface.hashes,
            surface.word_classes,
            last_char << 8 | penultimate_char,
            surface.echo_distances() * 2 + surface.repeats_phrase(),
        ]
        row_prefixes = surface.owners.astype(np.uint32) << FEATURE_BITS
        feature_hashes = (
            splitmix64(feature.astype(np.uint64) + (i << 32))
            for i, feature in enumerate(features)
        )
        keys = np.concatenate(
            [
                row_prefixes | (hashes >> (64 - FEATURE_BITS)).astype(np.uint32)
                for hashes in feature_hashes
            ]
        )
        counts = count_features(len(texts), keys)
        return counts._replace(values=counts.values / surface.words.counts[counts.rows])


@dataclass(frozen=True)
class QualityModel:
    """The scorer's ``weights``, the ``label_model`` used to train it, and the character ``classes`` both use."""

    label_model: LabelModel
    classes: np.ndarray
    weights: np.ndarray

    def _probability(self, spark: SparkSession) -> Column:
        broadcast_model = spark.sparkContext.broadcast((self.classes, self.weights))

        @arrow_udf("double")
        def predict_quality(texts: pa.Array) -> pa.Array:
            char_classes, weights = broadcast_model.value
            return pa.array(
                softmax(logits(texts, WordFeaturizer(char_classes), weights))[:, GOOD]
            )

        return when(col("text").rlike(WORD_PATTERN), predict_quality("text")).otherwise(
            0.0
        )

    def score(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return each row's ``doc_id``, ``score`` (probability of good quality) and ``kept`` (score >= threshold).

        The score depends only on ``text``, which is never truncated. Null, empty and blank texts score 0.
        """
        scored = documents.select(
            "doc_id", self._probability(documents.sparkSession).alias("score")
        )
        return scored.withColumn("kept", col("score") >= threshold)

    def keep_good(self, documents: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Filter to the rows that ``score`` marks as kept, preserving all columns. Requires no shuffle."""
        return documents.filter(self._probability(documents.sparkSession) >= threshold)


def train_quality_model(
    documents: DataFrame,
    training_rows: int = 16_000,
    labellers: tuple[Labeller, ...] = LABELLERS,
    ftrl: FtrlConfig = FtrlConfig(rate=4.0),
) -> QualityModel:
    """Train a scorer on the ``text`` of unlabelled documents, skipping documents with no words.

    Labeller accuracies are estimated from the votes on all documents; the driver collects only one count per
    vote pattern. The scorer is fitted on about ``training_rows`` rows, sampled by a hash of ``doc_id`` and text.
    Duplicate rows count as one example.
    """
    texts = documents.select("doc_id", "text").filter(col("text").rlike(WORD_PATTERN))
    char_classes = character_classes()

    def apply_labellers(batch: pa.RecordBatch) -> np.ndarray:
        surface = SurfaceFeatures(batch["text"], char_classes)
        return np.column_stack([labeller.vote(surface) for labeller in labellers])

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            yield pa.record_batch(
                {"votes": matrix_to_list_array(apply_labellers(batch))}
            )

    vote_patterns = (
        texts.select("text")
        .mapInArrow(compute_votes, "votes array<tinyint>")
        .groupBy("votes")
        .count()
        .toArrow()
    )
    counts = to_numpy(vote_patterns["count"])
    label_model = fit_label_model(
        flatten_lists(vote_patterns["votes"])[0].reshape(-1, len(labellers)), counts
    )

    def add_soft_labels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            yield batch.append_column(
                "target",
                matrix_to_list_array(label_model.posterior(apply_labellers(batch))),
            )

    hashed_texts = texts.select(hash_fraction("doc_id", "text").alias("lot"), "text")
    sample = hashed_texts.filter(col("lot") * int(counts.sum()) < training_rows)
    with scratch_tables(documents.sparkSession) as store:
        examples = store(
            sample.distinct().mapInArrow(
                add_soft_labels, "lot double, text string, target array<double>"
            )
        )
        return QualityModel(
            label_model,
            char_classes,
            ftrl.fit(examples, 2, partial(WordFeaturizer, char_classes)),
        )
