"""Sparse multinomial logistic regression on hashed text features, trained by FTRL-Proximal.

Follow-the-regularised-leader (McMahan et al., 2013) keeps two accumulators per weight, from which the
weight is computed in closed form under an elastic-net penalty. In each epoch, every shard of the examples
updates the accumulators independently, and Spark averages the updates. The driver holds only the
model, whose size is fixed by the numbers of features and classes.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, xxhash64

from matchmill.llm.arrays import to_matrix, to_numpy, run_offsets
from matchmill.llm.rows import repartition_by_keys
from matchmill.llm.text import slice_bounds

FEATURE_BITS = 18
NUM_FEATURES = 2**FEATURE_BITS
# Small enough to fit in the CPU cache and to pack a row index and a feature index into 32 bits.
SLICE_BYTES = 128 * 1024


class SparseRows(NamedTuple):
    """A sparse feature matrix for ``count`` texts, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Compute each text's logits, given one row of weights per class."""
        return np.column_stack(
            [
                np.bincount(self.rows, row[self.columns] * self.values, self.count)
                for row in weights
            ]
        )

    def normalised(self) -> SparseRows:
        """Return the matrix with each row scaled to unit L2 norm."""
        norms = np.sqrt(np.bincount(self.rows, self.values**2, self.count))
        return self._replace(values=self.values / norms[self.rows])


Featurizer = Callable[[pa.Array], SparseRows]


def count_features(num_rows: int, keys: np.ndarray) -> SparseRows:
    """Count feature occurrences from keys packed as ``row_index << FEATURE_BITS | feature_index``."""
    keys = np.sort(keys)
    bounds = run_offsets(keys)
    unique_keys = keys[bounds[:-1]].astype(np.int64)
    return SparseRows(
        num_rows,
        unique_keys >> FEATURE_BITS,
        unique_keys & (NUM_FEATURES - 1),
        np.diff(bounds).astype(np.float64),
    )


def logits(texts: pa.Array, featurize: Featurizer, weights: np.ndarray) -> np.ndarray:
    """Compute one row of logits per text."""
    chunks = [
        featurize(texts[start:stop]).times(weights)
        for start, stop in slice_bounds(texts, SLICE_BYTES)
    ]
    return np.vstack([np.empty((0, len(weights))), *chunks])


def softmax(scores: np.ndarray) -> np.ndarray:
    """Convert each row of logits to probabilities."""
    exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters: learning rate and its smoothing, L1 and L2 penalties, epochs, and batch and shard sizes."""

    rate: float = 1.0
    smoothing: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    epochs: int = 3
    batch_rows: int = 16
    shard_rows: int = 1_000

    def weights(self, grad_sum: np.ndarray, grad_sq_sum: np.ndarray) -> np.ndarray:
        """Compute the weights in closed form from the adjusted gradient sum and the sum of squared gradients.

        A weight is exactly 0 where ``abs(grad_sum) <= l1``.
        """
        denominator = (self.smoothing + np.sqrt(grad_sq_sum)) / self.rate + self.l2
        return (
            -np.sign(grad_sum) * np.maximum(np.abs(grad_sum) - self.l1, 0) / denominator
        )

    def advance(
        self, state: np.ndarray, shard: pa.Table, featurize: Featurizer
    ) -> pa.Table:
        """Run one training pass over a shard and return the non-zero deltas to the optimiser state."""
        shard = shard.sort_by("order")
        new_state = state.astype(np.float64)
        for start in range(0, len(shard), self.batch_rows):
            batch = shard.slice(start, self.batch_rows)
            features = featurize(batch["text"].combine_chunks())
            active_cols, local_cols = np.unique(features.columns, return_inverse=True)
            grad_sum, grad_sq_sum = new_state[:, :, active_cols]
            weights = self.weights(grad_sum, grad_sq_sum)
            errors = softmax(
                features._replace(columns=local_cols).times(weights)
            ) - to_matrix(batch["target"])
            gradient = np.array(
                [
                    np.bincount(local_cols, error[features.rows] * features.values)
                    for error in errors.T
                ]
            )
            sigma = (
                np.sqrt(grad_sq_sum + gradient**2) - np.sqrt(grad_sq_sum)
            ) / self.rate
            new_state[:, :, active_cols] = (
                grad_sum + gradient - sigma * weights,
                grad_sq_sum + gradient**2,
            )
        deltas = (new_state - state).ravel()
        indices = np.flatnonzero(deltas)
        return pa.table({"cell": indices, "step": deltas[indices]})

    def fit(
        self,
        examples: DataFrame,
        num_classes: int,
        make_featurizer: Callable[[], Featurizer],
    ) -> np.ndarray:
        """Fit weights per class and feature on materialised rows of ``text`` and ``target`` (class probabilities)."""
        num_shards = max(1, math.ceil(examples.count() / self.shard_rows))
        examples = examples.withColumn("order", xxhash64(*examples.columns))
        examples = repartition_by_keys(
            examples.withColumn("shard", pmod("order", lit(num_shards))), "shard"
        )
        state = np.zeros((2, num_classes, NUM_FEATURES), np.float32)
        for _ in range(self.epochs):
            broadcast_state = examples.sparkSession.sparkContext.broadcast(state)
            deltas = examples.groupBy("shard").applyInArrow(
                lambda shard: self.advance(
                    broadcast_state.value, shard, make_featurizer()
                ),
                "cell long, step double",
            )
            mean_deltas = (
                deltas.groupBy("cell")
                .agg((F.sum("step") / num_shards).alias("step"))
                .toArrow()
            )
            broadcast_state.destroy()
            state.ravel()[to_numpy(mean_deltas["cell"])] += to_numpy(
                mean_deltas["step"]
            )
        return self.weights(*state)
