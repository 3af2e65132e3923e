"""Near-duplicate detection using improved consistent weighted sampling (Ioffe, 2010) of TF-IDF shingles.

Texts whose signatures match on an entire LSH band are candidates, and candidates are linked if their exact
weighted Jaccard similarity reaches the threshold. Duplicate classes are the resulting connected components.

Buckets are never capped or expanded into pairs. Each text is first compared with one of its bucket
leaders, which resolves large duplicate clusters in linear time. Only buckets whose members are still
not all connected are split into tiles, where every remaining candidate pair is compared.
Joins on a bucket, leader, text or class salt their hot keys to handle skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, struct

from matchmill.llm.arrays import (
    lengths_to_offsets,
    to_matrix,
    matrix_to_list_array,
    to_numpy,
    concat_ranges,
    splitmix64,
    segment_sums,
    flatten_lists,
)
from matchmill.llm.rows import repartition_by_keys, document_key, wrap_in_struct
from matchmill.llm.shingles import text_hash, tfidf_vectors
from matchmill.llm.tiles import TILE_KEYS, replicate_to_tiles
from matchmill.operators.checkpoints import Store, materialize, scratch_tables
from matchmill.operators.graphs import connected_components
from matchmill.operators.hot_keys import find_hot_keys
from matchmill.operators.joins import salted_join, skew_aware_join

_POOL_BITS = 18
_SHINGLE_BATCH_SIZE = 512
# Allows a similarity equal to the threshold to pass despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9
# Fixed per-text overhead, added to the shingle count when sizing tiles.
_TEXT_OVERHEAD = 128


@dataclass(frozen=True)
class MinHashConfig:
    """Weighted MinHash LSH settings. The defaults give a false negative rate of 1 in 14,000 at the threshold."""

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 24
    samples_per_band: int = 5
    tile_shingles: int = 250_000
    seed: int = 0


class WeightedSampler:
    """Draws samples whose collision probability for two vectors equals their weighted Jaccard similarity.

    A shingle's three random variates per sample are read from seeded pools, indexed by the shingle's hash.
    """

    def __init__(self, num_samples: int, seed: int):
        rng = np.random.default_rng(seed)
        size = 2**_POOL_BITS + num_samples
        pools = (
            rng.gamma(2, size=size),
            np.log(rng.gamma(2, size=size)),
            rng.random(size),
        )
        self._pools = [
            sliding_window_view(pool.astype(np.float32), num_samples) for pool in pools
        ]
        self._samples = np.arange(num_samples)

    def __call__(self, shingles: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected shingle and its quantised weight."""
        min_ranks = np.full(len(self._samples), np.inf)
        signature = np.zeros(len(self._samples), np.int64)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
            log_weights = np.log(
                weights[start : start + _SHINGLE_BATCH_SIZE, None]
            ).astype(np.float32)
            step, log_scale, shift = (
                pool[(batch >> i * _POOL_BITS) % 2**_POOL_BITS]
                for i, pool in enumerate(self._pools)
            )
            level = np.floor(log_weights / step + shift)
            ranks = log_scale - step * (level - shift + 1)
            min_idx = ranks.argmin(axis=0)
            batch_min = ranks[min_idx, self._samples]
            signature = np.where(
                batch_min < min_ranks,
                batch[min_idx] + level[min_idx, self._samples].astype(np.int64),
                signature,
            )
            min_ranks = np.minimum(min_ranks, batch_min)
        return splitmix64(splitmix64(signature) + self._samples.view(np.uint64))


def _iter_vectors(
    batch: pa.RecordBatch, prefix: str = ""
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    (shingles, bounds), (weights, _) = flatten_lists(
        batch[f"{prefix}shingles"]
    ), flatten_lists(batch[f"{prefix}weights"])
    return (
        (shingles[start:stop], weights[start:stop]) for start, stop in pairwise(bounds)
    )


def _compute_band_keys(vectors: DataFrame, config: MinHashConfig) -> DataFrame:
    """Compute each node's LSH ``bands`` and its ``oddness``, the fraction of its weight in shingles unique to it."""

    def hash_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = WeightedSampler(config.bands * config.samples_per_band, config.seed)
        for batch in batches:
            signatures = np.array(
                [sampler(*vector) for vector in _iter_vectors(batch)], np.uint64
            )
            keys = signatures.reshape(-1, config.bands, config.samples_per_band).sum(
                axis=2
            )
            yield batch.select(["node", "oddness", "size"]).append_column(
                "bands", matrix_to_list_array(keys.view(np.int64))
            )

    vectors_with_stats = vectors.withColumns(
        {
            "oddness": 1 - col("shared_weight") / col("weight"),
            "size": F.size("shingles") + _TEXT_OVERHEAD,
        }
    )
    return vectors_with_stats.mapInArrow(
        hash_bands, "node binary, oddness double, size int, bands array<long>"
    )


def _assign_bucket_leaders(band_keys: DataFrame, store: Store) -> DataFrame:
    """Pair each ``node`` with the ``leader`` (the text with the lowest ``oddness``) of each of its buckets.

    Singleton buckets are dropped. Buckets with the same leader merge into one group, so every candidate pair
    falls within a group.
    """
    entries = band_keys.select(
        "node", "oddness", "size", explode("bands").alias("bucket")
    )
    buckets = entries.groupBy("bucket").agg(
        F.min(struct("oddness", "node")).alias("leader"), count("*").alias("n")
    )
    shared_buckets = store(buckets.filter("n > 1").drop("n"))
    return store(
        skew_aware_join(entries, shared_buckets, ["bucket"])
        .select("leader", "node", "size")
        .distinct()
    )


def _link_to_leaders(
    memberships: DataFrame, vectors: DataFrame, threshold: float, store: Store
) -> DataFrame:
    """Link each text (``source``) to its lowest-oddness leader (``target``) if their similarity meets the threshold."""

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_match = []
            for (shingles, weights), (leader_shingles, leader_weights) in zip(
                _iter_vectors(batch), _iter_vectors(batch, "leader_")
            ):
                _, source_idx, leader_idx = np.intersect1d(
                    shingles, leader_shingles, assume_unique=True, return_indices=True
                )
                overlap = np.minimum(
                    weights[source_idx], leader_weights[leader_idx]
                ).sum()
                is_match.append(
                    overlap
                    >= threshold * (weights.sum() + leader_weights.sum() - overlap)
                )
            yield batch.select(["source", "target"]).filter(np.array(is_match, bool))

    leaders = vectors.selectExpr(
        "node as target", "shingles as leader_shingles", "weights as leader_weights"
    )
    pairs = memberships.groupBy(col("node").alias("source")).agg(
        F.min("leader")["node"].alias("target")
    )
    pairs = store(pairs.filter("source != target"))
    sources = pairs.join(
        vectors.selectExpr("node as source", "shingles", "weights"), "source"
    )
    return salted_join(sources, leaders, find_hot_keys(pairs, ["target"])).mapInArrow(
        verify_pairs, pairs.schema
    )


def _find_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's unconnected candidate pairs and return a minimal set of links that connects the matches."""
    (shingles, bounds), (weights, _) = flatten_lists(tile["shingles"]), flatten_lists(
        tile["weights"]
    )
    columns = to_numpy(pa.array(shingles).dictionary_encode().indices)
    lengths = np.diff(bounds)
    total_weight, shared_weight, sides = (
        to_numpy(tile[name]) for name in ("weight", "shared_weight", "side")
    )
    bands = to_matrix(tile["bands"])
    labels = to_numpy(tile["label"].combine_chunks().dictionary_encode().indices).copy()
    dense_row = np.zeros(len(shingles))
    sources = []
    targets = []
    for row, (start, stop) in enumerate(pairwise(bounds)):
        min_overlap = (
            threshold / (1 + threshold) * (total_weight[:row] + total_weight[row])
        )
        can_match = np.minimum(shared_weight[:row], shared_weight[row]) >= min_overlap
        candidates = np.flatnonzero(
            can_match & (sides[:row] == -sides[row]) & (labels[:row] != labels[row])
        )
        candidates = candidates[(bands[candidates] == bands[row]).any(axis=1)]
        if not len(candidates):
            continue
        entries = concat_ranges(bounds[candidates], lengths[candidates])
        dense_row[columns[start:stop]] = weights[start:stop]
        overlap = segment_sums(
            np.minimum(dense_row[columns[entries]], weights[entries]),
            lengths_to_offsets(lengths[candidates]),
        )
        dense_row[columns[start:stop]] = 0
        matches = candidates[overlap >= min_overlap[candidates]]
        matched_labels, first_idx = np.unique(labels[matches], return_index=True)
        labels[np.isin(labels, matched_labels)] = labels[row]
        sources += [row] * len(first_idx)
        targets += matches[first_idx].tolist()
    endpoints = {"source": sources, "target": targets}
    return pa.table(
        {
            name: tile["node"].take(pa.array(rows, pa.int64()))
            for name, rows in endpoints.items()
        }
    )


def _find_verified_links(
    documents: DataFrame, config: MinHashConfig, store: Store
) -> DataFrame:
    """Return enough verified links between distinct texts to give the same components as all matching candidates."""
    threshold = config.threshold - _ROUNDING_TOLERANCE
    # Prune early: the fraction of a text's weight shared with other texts is an upper bound on its similarity.
    vectors = store(
        tfidf_vectors(documents, config.shingle_words, least_shared=threshold)
    )
    band_keys = store(_compute_band_keys(vectors, config))
    memberships = _assign_bucket_leaders(band_keys, store)
    leader_links = store(_link_to_leaders(memberships, vectors, threshold, store))

    members = memberships.select(col("leader.node").alias("group"), "node", "size")
    hot_groups = find_hot_keys(members, ["group"])
    members = members.join(
        leader_links.withColumnRenamed("source", "node"), "node", "left"
    ).select(*members.columns, coalesce("target", "node").alias("label"))
    label_counts = members.groupBy("group", "label").count()
    majority_labels = label_counts.groupBy("group").agg(
        F.max(struct("count", "label"))["label"].alias("majority")
    )
    members = salted_join(members, store(majority_labels), hot_groups)
    members = store(members.withColumn("settled", expr("label = majority")))
    tiled = (
        replicate_to_tiles(members, config.tile_shingles, store)
        .join(vectors, "node")
        .join(band_keys["node", "bands"], "node")
    )
    by_tile = repartition_by_keys(tiled, *TILE_KEYS).groupBy(*TILE_KEYS)
    tile_links = by_tile.applyInArrow(
        lambda tile: _find_links_in_tile(tile, threshold), leader_links.schema
    )
    return leader_links.union(store(tile_links))


def _assign_duplicate_classes(documents: DataFrame, config: MinHashConfig) -> DataFrame:
    with scratch_tables(documents.sparkSession) as store:
        components = connected_components(
            _find_verified_links(documents, config, store)
        )
        rows = store(
            documents.select(
                "doc_id", document_key().alias("key"), text_hash().alias("node")
            )
        )
        rows = skew_aware_join(rows, store(components), ["node"], "left")
        rows = store(
            rows.select(
                "doc_id", "key", coalesce("component", "node").alias("component")
            )
        )
        canonical_doc = F.min(
            struct(col("doc_id").isNull().alias("no_id"), "doc_id", "key")
        )
        classes = store(
            rows.groupBy("component").agg(
                canonical_doc.alias("first"), count("*").alias("class_size")
            )
        )
        return materialize(
            skew_aware_join(rows, classes, ["component"]).selectExpr(
                "key",
                "doc_id",
                "first.doc_id as class_id",
                "class_size",
                "key = first.key as kept",
            )
        )


def near_duplicate_classes(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster documents into classes of exact and near duplicates.

    Reads ``doc_id`` and ``text``, without truncation. For each row, returns ``doc_id``, ``class_id``
    (the smallest id in its class), ``class_size`` and ``kept`` (whether it is the class's first document).
    Matching ignores case and whitespace. Null and blank texts form one class, and a text shorter than a shingle
    matches only texts with the same words. Null ids sort last within a class, different texts with the same id
    are separate documents, and duplicate rows get identical results.
    """
    return _assign_duplicate_classes(documents, config).drop("key")


def drop_near_duplicates(
    documents: DataFrame, config: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate documents, returning exactly one row per class: the ``kept`` document with all its columns."""
    canonical_keys = (
        _assign_duplicate_classes(documents, config)
        .filter("kept")
        .select("key")
        .distinct()
    )
    rows = wrap_in_struct(documents, key=document_key()).dropDuplicates(["key"])
    return rows.join(canonical_keys, "key", "left_semi").select("row.*")
