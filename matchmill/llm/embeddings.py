"""Find near-duplicate embeddings using a flat graph index with robust pruning (Vamana).

1. Deduplicate exact copies into one node, and partition each label's nodes into overlapping cluster shards.
2. Build a graph per shard, then merge each node's adjacency lists across its shards.
3. Within each shard, search for every node from the medoids, using the merged edges between the shard's members.
   Verify candidates in double precision, and emit only the links needed to preserve connectivity.
4. Compute connected components from the links, then count the links within each one exactly, in tiles.
5. Check a sample of the counts against brute force. If recall is too low, retry with a wider beam and more overlap.

Joins on a shard, component or vector are salted for hot keys.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    flatten,
    forall,
    hypot,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from matchmill.llm.arrays import (
    lengths_to_offsets,
    to_matrix,
    to_list_array,
    to_numpy,
    lookup_indices,
    flatten_lists,
)
from matchmill.llm.rows import repartition_by_keys, let, hash_fraction
from matchmill.llm.shards import build_overlapping_shards
from matchmill.llm.tiles import TILE_KEYS, replicate_to_tiles
from matchmill.llm.vamana import (
    BATCH_SIZE,
    NO_NODE,
    build_graph,
    find_medoids,
    to_padded_matrix,
    range_search,
)
from matchmill.operators.checkpoints import Store, materialize, scratch_tables
from matchmill.operators.graphs import connected_components
from matchmill.operators.hot_keys import find_hot_keys
from matchmill.operators.joins import salted_join, skew_aware_join

_log = logging.getLogger(__name__)

# Allow for rounding error, since the graph is searched in single precision.
_SIMILARITY_TOLERANCE = 1e-4
_SAMPLES_PER_CENTROID = 64
_MAX_ATTEMPTS = 3


@dataclass(frozen=True)
class GraphSearchConfig:
    """Settings for the cosine similarity threshold, graph construction and search, and the recall check."""

    threshold: float = 0.98
    shard_rows: int = 1_024
    overlap: int = 2
    degree: int = 24
    beam: int = 32
    alpha: float = 1.2
    audited_rows: int = 2_000
    least_recall: float = 0.95


def _dot(vector: Column, other: Column) -> Column:
    return aggregate(
        zip_with(vector, other, lambda x, y: x * y), lit(0.0), lambda acc, x: acc + x
    )


def _l2_normalize(vector: Column) -> Column:
    norm_expr = aggregate(vector, lit(0.0), lambda acc, x: hypot(acc, x))
    return let(norm_expr, lambda norm: transform(vector, lambda x: try_divide(x, norm)))


def _build_adjacency(shard: pa.Table, search: GraphSearchConfig) -> pa.Table:
    shard = shard.sort_by("node")
    graph = build_graph(
        to_matrix(shard["vector"]).astype(np.float32),
        search.degree,
        search.beam,
        search.alpha,
    )
    edge_mask = graph != NO_NODE
    neighbours = to_list_array(
        to_numpy(shard["node"])[graph[edge_mask]],
        lengths_to_offsets(edge_mask.sum(axis=1)),
    )
    return pa.table({"node": shard["node"], "neighbours": neighbours})


def _search_shard(shard: pa.Table, search: GraphSearchConfig) -> pa.Table:
    """Return an edge from each node to the smallest node in the shard reachable through verified links."""
    shard = shard.sort_by("node")
    nodes = to_numpy(shard["node"])
    vectors = to_matrix(shard["vector"])
    points = vectors.astype(np.float32)
    indices = np.arange(len(shard))
    neighbours, offsets = flatten_lists(shard["neighbours"])
    local_ids = lookup_indices(nodes, neighbours)
    graph = to_padded_matrix(
        np.repeat(indices, np.diff(offsets))[local_ids >= 0],
        local_ids[local_ids >= 0],
        len(shard),
    )

    medoids = find_medoids(points)
    roots = indices.copy()
    for queries in np.array_split(indices, -(-len(shard) // BATCH_SIZE)):
        in_range = range_search(
            points,
            graph,
            medoids,
            queries,
            search.beam,
            1 - search.threshold + _SIMILARITY_TOLERANCE,
        )
        for row in np.flatnonzero(in_range.sum(axis=1) > 1):
            query = queries[row]
            candidates = np.flatnonzero(in_range[row] & (roots != roots[query]))
            roots_to_merge = roots[
                np.append(
                    candidates[
                        vectors[candidates] @ vectors[query] >= search.threshold
                    ],
                    query,
                )
            ]
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    return pa.table({"source": nodes, "target": nodes[roots]}).filter(roots != indices)


def _components(
    points: DataFrame, search: GraphSearchConfig, store: Store
) -> DataFrame:
    members = build_overlapping_shards(
        points.select("node", "vector", "shard"),
        search.shard_rows,
        search.overlap,
        store,
    )
    by_shard = repartition_by_keys(members, "shard").groupBy("shard")
    adjacency = by_shard.applyInArrow(
        lambda shard: _build_adjacency(shard, search),
        "node long, neighbours array<long>",
    )
    merged_neighbours = sort_array(array_distinct(flatten(collect_list("neighbours"))))
    graph = store(adjacency.groupBy("node").agg(merged_neighbours.alias("neighbours")))
    by_shard = repartition_by_keys(members.join(graph, "node"), "shard").groupBy(
        "shard"
    )
    links = by_shard.applyInArrow(
        lambda shard: _search_shard(shard, search), "source long, target long"
    )
    return connected_components(store(links))


def _count_links_in_tile(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = to_matrix(tile["vector"])
    sides = to_numpy(tile["side"])
    is_core = to_numpy(tile["settled"])
    is_linked = (
        (vectors @ vectors.T >= threshold)
        & (sides[:, None] == -sides)
        & ~(is_core[:, None] & is_core)
    )
    np.fill_diagonal(is_linked, False)
    return pa.table(
        {"node": tile["node"], "counted": is_linked @ to_numpy(tile["copies"])}
    )


def _count_links(
    points: DataFrame, components: DataFrame, search: GraphSearchConfig, store: Store
) -> DataFrame:
    """Return each linked ``node`` with its ``component_id`` and the number of ``linked`` rows from other nodes.

    Members within half the threshold angle of their component's centroid are all linked to one another.
    They are counted without pairwise comparison, so a dense cluster of any size takes linear time.
    """
    members = store(
        points.join(components.withColumnRenamed("component", "group"), "node")
    )
    groups = store(
        members.groupBy("group").agg(
            count("*").alias("nodes"), F.min("first_id").alias("component_id")
        )
    )
    hot_keys = find_hot_keys(members, ["group"])
    sample_df = salted_join(members, groups, hot_keys).filter(
        hash_fraction("node") * col("nodes") < _SAMPLES_PER_CENTROID
    )
    vectors = col("vectors")
    vector_sum = aggregate(
        vectors,
        vectors[0],
        lambda acc, vector: zip_with(acc, vector, lambda x, y: x + y),
    )
    centroids = sample_df.groupBy("group", "component_id").agg(
        collect_list("vector").alias("vectors")
    )
    centroids = store(
        centroids.select(
            "group", "component_id", let(vector_sum, _l2_normalize).alias("centre")
        )
    )

    is_core = (
        _dot(col("vector"), col("centre"))
        > math.sqrt((1 + search.threshold) / 2) + 1e-12
    )
    members = salted_join(members, centroids, hot_keys).withColumn(
        "settled", coalesce(is_core, lit(False))
    )
    members = store(
        members.selectExpr(
            "group", "node", "vector", "copies", "component_id", "settled", "1 as size"
        )
    )
    core_sizes = store(
        members.filter("settled").groupBy("group").agg(F.sum("copies").alias("core"))
    )
    by_tile = replicate_to_tiles(members, search.shard_rows, store).groupBy(*TILE_KEYS)
    counts = by_tile.applyInArrow(
        lambda tile: _count_links_in_tile(tile, search.threshold),
        "node long, counted long",
    )
    return (
        salted_join(members, core_sizes, hot_keys, "left")
        .join(
            counts.groupBy("node").agg(F.sum("counted").alias("counted")),
            "node",
            "left",
        )
        .selectExpr(
            "node",
            "component_id",
            "coalesce(counted, 0) + if(settled, core - copies, 0) as linked",
        )
    )


def _estimate_recall(
    points: DataFrame, counts: DataFrame, search: GraphSearchConfig
) -> float:
    """Estimate mean per-node recall on a sample of ``audited_rows`` nodes, ignoring those with no true links."""
    sample_df = points.orderBy(xxhash64("shard", "vector")).limit(search.audited_rows)
    sample_table = (
        sample_df.join(counts, "node", "left")
        .select("node", "shard", "vector", "linked")
        .toArrow()
    )
    sample_bc = points.sparkSession.sparkContext.broadcast(sample_table)

    def count_true_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(
                pc.is_in(batch["shard"], sample_bc.value["shard"].combine_chunks())
            )
            for shard in batch["shard"].unique():
                rows, queries = (
                    table.filter(pc.equal(table["shard"], shard))
                    for table in (batch, sample_bc.value)
                )
                for query_batch in queries.to_batches(BATCH_SIZE):
                    is_linked = (
                        to_matrix(query_batch["vector"]) @ to_matrix(rows["vector"]).T
                        >= search.threshold
                    )
                    is_linked &= to_numpy(query_batch["node"])[:, None] != to_numpy(
                        rows["node"]
                    )
                    yield pa.record_batch(
                        {
                            "node": query_batch["node"],
                            "links": is_linked @ to_numpy(rows["copies"]),
                        }
                    )

    true_counts = points.select("node", "shard", "vector", "copies").mapInArrow(
        count_true_links, "node long, links long"
    )
    found_counts = dict(
        zip(
            sample_table["node"].to_pylist(),
            sample_table["linked"].fill_null(0).to_pylist(),
        )
    )
    recalls = [
        found_counts[node] / links
        for node, links in true_counts.filter("links > 0")
        .groupBy("node")
        .sum("links")
        .collect()
    ]
    return float(np.mean(recalls)) if recalls else 1.0


def _count_links_with_recall_check(
    points: DataFrame, search: GraphSearchConfig, store: Store
) -> tuple[DataFrame, float]:
    for _ in range(_MAX_ATTEMPTS):
        counts = store(
            _count_links(points, _components(points, search, store), search, store)
        )
        recall = _estimate_recall(points, counts, search)
        _log.info(
            "Recall is %.4f with a beam of %d and an overlap of %d.",
            recall,
            search.beam,
            search.overlap,
        )
        if recall >= search.least_recall:
            return counts, recall
        search = replace(search, beam=2 * search.beam, overlap=search.overlap + 1)
    raise RuntimeError(
        f"Recall is only {recall:.3f} after {_MAX_ATTEMPTS} attempts. Use larger shards or a higher degree."
    )


def near_duplicate_vectors(
    embeddings: DataFrame, search: GraphSearchConfig = GraphSearchConfig()
) -> DataFrame:
    """Link rows with the same ``label`` whose ``embedding`` cosine similarity is at least the threshold.

    Returns, for each row, ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id`` (the
    smallest ID in its connected component), ``kept`` (whether the two IDs are equal) and the run's ``audited_recall``.
    A row has no links if its label is null or its vector is null, empty, zero, or contains a null or non-finite
    value. Vectors of different dimensions are never linked. Duplicate rows link to each other. A row with a null ID
    is linked as usual but never kept.
    """
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    input_df = embeddings.select("vec_id", "label", "embedding")
    nodes = (
        input_df.filter(
            col("label").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy("label", "embedding")
        .agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
        .withColumn(
            "shard", to_json(struct("label", size("embedding").alias("length")))
        )
        .withColumns(
            {"node": monotonically_increasing_id(), "vector": _l2_normalize(vector)}
        )
    )
    with scratch_tables(embeddings.sparkSession) as store:
        nodes = store(nodes)
        counts, recall = _count_links_with_recall_check(
            nodes.drop("label", "embedding"), search, store
        )
        linked_df = nodes.join(counts, "node", "left").selectExpr(
            "label",
            "embedding",
            "coalesce(linked, 0) + copies - 1 as n_links",
            "coalesce(component_id, first_id) as lead",
        )
        linked_df = materialize(linked_df.filter("n_links > 0"))
    component_id = coalesce("lead", "vec_id").cast("long")
    return skew_aware_join(input_df, linked_df, ["label", "embedding"], "left").select(
        "vec_id",
        coalesce("n_links", lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        coalesce(col("vec_id") == component_id, lit(False)).alias("kept"),
        lit(recall).alias("audited_recall"),
    )
