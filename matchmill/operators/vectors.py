"""Sparse vectors stored as two parallel arrays: ``codes`` (the indices) and ``values``."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc, row_number

from matchmill.operators.checkpoints import materialize_with_metrics

# Limits any collected or broadcast square matrix to 32 MiB.
MAX_MATRIX_SIZE = 2_048


def encode(df: DataFrame, column: str) -> tuple[DataFrame, int]:
    """Assign a zero-based ``code`` to each value of a categorical column (e.g. lane), by descending frequency.

    Returns the lookup table and its row count.
    """
    code = row_number().over(Window.orderBy(desc("count"), column)) - 1
    codes, metrics = materialize_with_metrics(
        df.groupBy(column).count().select(column, code.alias("code")), size=count("*")
    )
    return codes, metrics["size"]


def to_coo_arrays(vectors: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of sparse vectors to COO format: arrays of row indices, codes and values."""
    codes = vectors["codes"]
    row_indices = np.repeat(np.arange(len(codes)), codes.value_lengths().to_numpy())
    return (
        row_indices,
        codes.flatten().to_numpy(),
        vectors["values"].flatten().to_numpy(),
    )


def to_dense(vectors: pa.RecordBatch, used_codes: np.ndarray) -> np.ndarray:
    """Build a dense matrix with one row per vector and one column per entry of ``used_codes``, which must be sorted."""
    row_indices, codes, values = to_coo_arrays(vectors)
    mask = np.isin(codes, used_codes)
    matrix = np.zeros((len(vectors), len(used_codes)))
    matrix[row_indices[mask], np.searchsorted(used_codes, codes[mask])] = values[mask]
    return matrix


def compute_gram_matrix(vectors: DataFrame, size: int) -> np.ndarray:
    """Return the sum of ``weight * outer(v, v)`` over rows of (codes, values, weight).

    Each task computes a partial sum and Spark aggregates them, so only the final result is collected.
    """
    if size > MAX_MATRIX_SIZE:
        raise ValueError(
            f"A Gram matrix may have at most {MAX_MATRIX_SIZE:,} rows, not {size:,}."
        )

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            matrix = to_dense(batch, np.arange(size))
            total += (matrix.T * batch["weight"].to_numpy()) @ matrix
        nonzero_indices = np.flatnonzero(total)
        yield pa.record_batch(
            {"cell": nonzero_indices, "value": total.flat[nonzero_indices]}
        )

    partial_sums = vectors.toDF("codes", "values", "weight").mapInArrow(
        compute_partial_sum, "cell long, value double"
    )
    sums = partial_sums.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    return (
        np.bincount(sums["cell"].to_numpy(), sums["value"].to_numpy(), size * size)
        .reshape(size, size)
        .astype(float)
    )
