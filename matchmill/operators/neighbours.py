"""Approximate nearest neighbours by cosine similarity, using a k-means tree (Nistér and Stewénius, 2006).

Cells above a fixed size are split level by level, so the cost is O(n log n). Each query descends the tree by beam
search and is compared only with the members of the leaves it reaches. The beam width is tuned on the input data.
Only cell selection is approximate; every similarity is exact.
Centroids are stored as sparse vectors in a DataFrame, so there is no limit on the number of cells or dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    md5,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
    zip_with,
)

from matchmill.operators.checkpoints import Store, materialize, scratch_tables
from matchmill.operators.joins import adaptive_join
from matchmill.operators.top import top_n_per_group
from matchmill.operators.vectors import to_coo_arrays, to_dense

_CELL_ROWS, _BRANCHES = 2_048, 32
# Sampling is only used to fit centroids and tune the beam width. Every vector is indexed and queried.
_SAMPLED_PER_CELL, _TRIAL_QUERIES = 1_024, 400
_KMEANS_PASSES = 2
# Limits on the queries and members compared in one task; larger cells are split into tiles.
_TILE_QUERIES, _TILE_MEMBERS = 16_384, 4_096
_MATMUL_BATCH_ROWS = 1_024

_VECTOR_COLUMNS = ["codes", "values"]
_HITS_SCHEMA = "query string, neighbour string, similarity double"


def _find_nearest_members(
    queries: pa.RecordBatch, members: pa.RecordBatch, count: int
) -> Iterator[pa.RecordBatch]:
    """Yield the ``count`` most similar members for each query, as batches matching ``_HITS_SCHEMA``."""
    used_codes = np.unique(to_coo_arrays(members)[1])
    count = min(count, len(members))
    member_matrix = to_dense(members, used_codes)
    for start in range(0, len(queries), _MATMUL_BATCH_ROWS):
        query_batch = queries.slice(start, _MATMUL_BATCH_ROWS)
        similarities = to_dense(query_batch, used_codes) @ member_matrix.T
        # Break ties by the query's first code, so vectors that match no centroid are still spread across cells.
        tie_breaker = pc.list_element(query_batch["codes"], 0).to_numpy()[
            :, None
        ] % len(members) == np.arange(len(members))
        top_indices = np.argpartition(
            -similarities - 1e-15 * tie_breaker, count - 1, axis=1
        )[:, :count]
        yield pa.record_batch(
            {
                "query": query_batch["id"].take(
                    np.repeat(np.arange(len(query_batch)), count)
                ),
                "neighbour": members["id"].take(top_indices.ravel()),
                "similarity": np.minimum(
                    np.take_along_axis(similarities, top_indices, axis=1).ravel(), 1.0
                ),
            }
        )


def _top_k_hits(hits: DataFrame, count: int) -> DataFrame:
    return top_n_per_group(
        hits, ["query"], [desc("similarity"), "neighbour"], count, "rank"
    )


def _normalize_vectors(vectors: DataFrame) -> DataFrame:
    """L2-normalize the vectors and add a ``direction`` hash shared by all scalar multiples of a vector."""

    def divide_values(divisor: Column) -> Column:
        return zip_with(
            "values",
            array_repeat(divisor, size("values")),
            lambda value, scale: value / scale,
        )

    aggregate_values = partial(aggregate, "values", lit(0.0))
    l1_normalized = divide_values(aggregate_values(lambda acc, value: acc + value))
    l2_normalized = divide_values(
        sqrt(aggregate_values(lambda acc, value: acc + F.pow(value, 2)))
    )
    direction = md5(to_json(struct("codes", l1_normalized)))
    return vectors.select(
        "id", "codes", l2_normalized.alias("values"), direction.alias("direction")
    )


def _search_cells(queries: DataFrame, members: DataFrame, count: int) -> DataFrame:
    """Return each query's top hits in every ``cell`` it visits. Large cells are tiled, covering each pair once."""

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        sides = [
            tile.filter(mask).combine_chunks().to_batches()
            for mask in (tile["asks"], pc.invert(tile["asks"]))
        ]
        return (
            pa.Table.from_batches(
                _find_nearest_members(sides[0][0], sides[1][0], count)
            )
            if all(sides)
            else pa.table({})
        )

    columns = ["cell", "id", *_VECTOR_COLUMNS]
    is_query = col("asks")
    rows = queries.select(*columns, lit(True).alias("asks")).union(
        members.select(*columns, lit(False))
    )
    strip_counts = rows.groupBy("cell").agg(
        ceil(count_if(is_query) / _TILE_QUERIES).alias("query_strips"),
        ceil(count_if(~is_query) / _TILE_MEMBERS).alias("member_strips"),
    )
    rows = adaptive_join(
        rows, strip_counts.filter("query_strips > 0 and member_strips > 0"), ["cell"]
    )
    for strip_col, is_split_side in (
        ("query_strips", is_query),
        ("member_strips", ~is_query),
    ):
        hashed_strip = array(pmod(xxhash64("id"), col(strip_col)))
        all_strips = sequence(lit(0), col(strip_col) - 1)
        rows = rows.withColumn(
            strip_col, explode(when(is_split_side, hashed_strip).otherwise(all_strips))
        )
    return rows.groupBy("cell", "query_strips", "member_strips").applyInArrow(
        search_tile, _HITS_SCHEMA
    )


def _fit_centroids(sample: pa.Table) -> pa.Table:
    """Run online spherical k-means on a sample of one cell. Each centroid's ``id`` identifies a new child cell.

    Clusters are capped at twice the mean size and ties go to the least loaded one, which keeps the tree shallow.
    """
    (vectors,) = sample.sort_by("lot").combine_chunks().to_batches()
    cell = vectors["cell"][0].as_py()
    used_codes = np.unique(to_coo_arrays(vectors)[1])
    points = to_dense(vectors, used_codes)
    sums = points[:_BRANCHES].copy()
    centroids = points[:_BRANCHES].copy()
    for _ in range(_KMEANS_PASSES):
        load = np.zeros(len(centroids))
        for point in points:
            nearest = np.argmax(np.where(load < 2, centroids @ point - 1e-9 * load, -1))
            load[nearest] += len(centroids) / len(points)
            sums[nearest] += point
            centroids[nearest] = sums[nearest] / np.linalg.norm(sums[nearest])
    return pa.Table.from_pylist(
        [
            {
                "cell": cell,
                "id": f"{cell}/{index}",
                "codes": used_codes[centroid > 0],
                "values": centroid[centroid > 0],
            }
            for index, centroid in enumerate(centroids)
        ]
    )


def _build_tree(points: DataFrame, store: Store) -> tuple[DataFrame, list[DataFrame]]:
    """Build the k-means tree. Return the points with their leaf ``cell``, and each level's non-empty centroids."""
    members = points.withColumn("cell", lit(""))
    levels = []
    oversized_cells = store(
        members.groupBy("cell").count().filter(col("count") > _CELL_ROWS)
    )
    while not oversized_cells.isEmpty():
        members_to_split = store(
            adaptive_join(members, oversized_cells, ["cell"]).withColumn(
                "lot", xxhash64("direction", "cell")
            )
        )
        sample = members_to_split.filter(
            (pmod("lot", col("count")) < _SAMPLED_PER_CELL) & (col("copy") == 1)
        )
        schema = "cell string, id string, codes array<int>, values array<double>"
        centroids = store(sample.groupBy("cell").applyInArrow(_fit_centroids, schema))
        assignments = store(
            _top_k_hits(_search_cells(members_to_split, centroids, 1), 1).selectExpr(
                "query as id", "neighbour"
            )
        )
        assigned = members.join(assignments, "id", "left")
        members = store(
            assigned.withColumn("cell", coalesce("neighbour", "cell")).drop("neighbour")
        )
        levels.append(
            store(
                centroids.join(
                    assignments.groupBy(col("neighbour").alias("id")).count(), "id"
                )
            )
        )
        # A cell that k-means could not split remains a leaf and is searched in tiles.
        child_cells = (
            levels[-1]
            .join(oversized_cells.withColumnRenamed("count", "before"), "cell")
            .filter("count < before")
        )
        oversized_cells = store(
            child_cells.filter(col("count") > _CELL_ROWS).selectExpr(
                "id as cell", "count"
            )
        )
    return members, levels


def _search_tree(
    queries: DataFrame,
    members: DataFrame,
    levels: list[DataFrame],
    beam_width: int,
    count: int,
    store: Store,
) -> DataFrame:
    """Find each query's top ``count`` hits by beam search, keeping the ``beam_width`` nearest cells at each level."""
    beam = queries.select(
        "id", *_VECTOR_COLUMNS, lit("").alias("cell"), lit(1.0).alias("similarity")
    )
    for centroids in levels:
        leaf_candidates = adaptive_join(
            beam, centroids.select("cell").distinct(), ["cell"], "left_anti"
        )
        candidates = _search_cells(beam, centroids, beam_width).union(
            leaf_candidates.select("id", "cell", "similarity")
        )
        nearest_cells = _top_k_hits(candidates, beam_width).selectExpr(
            "query as id", "neighbour as cell", "similarity"
        )
        beam = store(queries.select("id", *_VECTOR_COLUMNS).join(nearest_cells, "id"))
    return _top_k_hits(_search_cells(beam, members, count), count)


def _tune_beam_width(
    members: DataFrame,
    levels: list[DataFrame],
    count: int,
    recall: float,
    slack: float,
    store: Store,
) -> int:
    """Double the beam width until a fixed sample of queries reaches ``recall`` against a brute-force search."""
    trial_queries = store(
        members.filter("copy = 1").orderBy("direction").limit(_TRIAL_QUERIES)
    )
    (query_batch,) = trial_queries.toArrow().combine_chunks().to_batches()

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _MATMUL_BATCH_ROWS):
                yield from _find_nearest_members(
                    query_batch, batch.slice(start, _MATMUL_BATCH_ROWS), count
                )

    exact_hits = _top_k_hits(members.mapInArrow(search_partition, _HITS_SCHEMA), count)
    thresholds = store(
        exact_hits.groupBy("query").agg(
            (F.min("similarity") - slack - 1e-12).alias("bar")
        )
    )
    # No cell is empty, so ``count`` cells always contain enough neighbours. The first hit is the query itself.
    beam_width = count
    meets_threshold = (col("similarity") >= col("bar")).cast("int")
    while True:
        hits = (
            _search_tree(trial_queries, members, levels, beam_width, count, store)
            .filter("rank > 1")
            .join(thresholds, "query")
        )
        if hits.agg(avg(meets_threshold)).first()[0] >= recall:
            return beam_width
        beam_width *= 2


def nearest_neighbours(
    vectors: DataFrame, count: int, recall: float = 0.98, slack: float = 0.01
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each (``id``, ``codes``, ``values``) vector, excluding itself.

    Returns ``id``, ``rank``, ``neighbour`` and ``similarity``. Codes must be sorted and values positive.
    ``recall`` is the target fraction of neighbours whose similarity is at most ``slack`` below
    that of the true ``count``-th nearest neighbour.
    """
    points = materialize(_normalize_vectors(vectors))
    with scratch_tables(vectors.sparkSession) as store:
        # Vectors with the same direction are interchangeable: query once per direction and index at most
        # count + 1 copies, enough to fill any result. A large group of duplicates then costs no more than a small one.
        members, levels = _build_tree(
            store(top_n_per_group(points, ["direction"], ["id"], count + 1, "copy")),
            store,
        )
        beam_width = (
            _tune_beam_width(members, levels, count + 1, recall, slack, store)
            if levels
            else 1
        )
        queries = members.filter("copy = 1").withColumn("id", col("direction"))
        hits_by_direction = materialize(
            _search_tree(queries, members, levels, beam_width, count + 1, store)
            .groupBy(col("query").alias("direction"))
            .agg(
                sort_array(
                    collect_list(struct("rank", "neighbour", "similarity"))
                ).alias("best")
            )
        )
    hits_without_self = F.slice(
        F.filter("best", lambda hit: hit["neighbour"] != col("id")), 1, count
    )
    return (
        adaptive_join(
            points.select("id", "direction"), hits_by_direction, ["direction"]
        )
        .select("id", posexplode(hits_without_self).alias("index", "hit"))
        .select(
            "id",
            (col("index") + 1).cast("long").alias("rank"),
            "hit.neighbour",
            "hit.similarity",
        )
    )
