"""Split sets of unit vectors into overlapping clusters that each fit in one task.

Oversized shards are split by k-means. Each point is assigned to several of its nearest centroids, so that
neighbours across a cluster boundary still share a shard. This repeats until all shards are small enough.
Centroids are fitted on a sample and joined to each part of their shard; nothing is collected to the driver.
"""

from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from matchmill.llm.arrays import to_matrix, matrix_to_list_array, to_numpy, splitmix64
from matchmill.llm.rows import hash_fraction
from matchmill.operators.checkpoints import Store
from matchmill.operators.hot_keys import find_hot_keys
from matchmill.operators.joins import salted_join

_MAX_CENTROIDS_PER_SPLIT = 512
_SAMPLES_PER_CENTROID = 32
_KMEANS_ITERATIONS = 5
_PART_ROWS = 8_192


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Return the sample mean and centroids fitted as directions from it, so that even tight clusters split evenly."""
    sample = sample.sort_by("lot")
    points = to_matrix(sample["vector"])
    mean = points.mean(axis=0)
    points = _l2_normalize(points - mean)
    centroids = points[: sample["centres"][0].as_py()].copy()
    for _ in range(_KMEANS_ITERATIONS):
        np.add.at(centroids, (points @ centroids.T).argmax(axis=1), points)
        centroids = _l2_normalize(centroids)
    model = matrix_to_list_array(np.vstack([mean, centroids]).reshape(1, -1))
    return sample.select(["shard", "parts"]).slice(0, 1).append_column("model", model)


def _assign_shards(part: pa.Table, models: pa.Table, overlap: int) -> pa.Table:
    if not len(part):
        return part.select(["node", "vector", "shard"])
    points = to_matrix(part["vector"])
    shard = part["shard"][0].as_py()
    model = to_matrix(models["model"]).reshape(-1, points.shape[1])
    mean, centroids = model[0], model[1:]
    # Break ties with hash-based jitter to spread points across equidistant centroids.
    salts = splitmix64(np.arange(len(centroids)) + zlib.crc32(shard.encode()))
    jitter = splitmix64(splitmix64(to_numpy(part["node"]))[:, None] + salts)
    nearest = np.argsort((mean - points) @ centroids.T + jitter / 2.0**94, axis=1)[
        :, :overlap
    ]
    child_shards = pa.array(
        [f"{shard}/{centroid_id}" for centroid_id in range(len(centroids))]
    ).take(nearest.ravel())
    replicated = part.select(["node", "vector"]).take(
        np.repeat(np.arange(len(part)), nearest.shape[1])
    )
    return replicated.append_column("shard", child_shards)


def build_overlapping_shards(
    points: DataFrame, max_shard_rows: int, overlap: int, store: Store
) -> DataFrame:
    """Split the materialized rows (``node``, ``vector``, ``shard``) until no shard exceeds ``max_shard_rows``.

    Every node is assigned to at least one shard, and only shares shards with nodes from its original shard.
    """
    shard_size, completed = col("count"), []
    num_centroids = greatest(
        ceil(1.5 * overlap * shard_size / max_shard_rows), lit(3 * overlap)
    )
    split_columns = {
        "centres": least(num_centroids, lit(_MAX_CENTROIDS_PER_SPLIT)),
        "parts": ceil(shard_size / _PART_ROWS),
    }
    while True:
        oversized_shards = store(
            points.groupBy("shard")
            .count()
            .filter(shard_size > max_shard_rows)
            .withColumns(split_columns)
        )
        if oversized_shards.isEmpty():
            return reduce(DataFrame.unionByName, completed, points)
        hot_keys = find_hot_keys(points, ["shard"])
        completed.append(salted_join(points, oversized_shards, hot_keys, "left_anti"))
        points_to_split = salted_join(points, oversized_shards, hot_keys).withColumn(
            "lot", hash_fraction("node", "shard")
        )
        models = (
            points_to_split.filter(
                col("lot") * shard_size < _SAMPLES_PER_CENTROID * col("centres")
            )
            .groupBy("shard")
            .applyInArrow(
                _fit_centroids, "shard string, parts long, model array<double>"
            )
            .select(
                "shard",
                explode(sequence(lit(0), col("parts") - 1)).alias("part"),
                "model",
            )
        )
        parts = points_to_split.select(
            "shard", pmod(xxhash64("node"), "parts").alias("part"), "node", "vector"
        )
        cogrouped = parts.groupBy("shard", "part").cogroup(
            models.groupBy("shard", "part")
        )
        schema = points.select("node", "vector", "shard").schema
        points = store(
            cogrouped.applyInArrow(
                lambda part, model: _assign_shards(part, model, overlap), schema
            )
        )
