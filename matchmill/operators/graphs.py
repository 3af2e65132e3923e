"""Graph algorithms as iterative joins. Regular checkpoints limit recomputation after executor loss to a few steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    when,
    xxhash64,
)

from matchmill.operators.checkpoints import (
    materialize,
    materialize_with_metrics,
    scratch_tables,
)
from matchmill.operators.joins import JoinStrategy, adaptive_join, estimate_size_bytes
from matchmill.session import scoped_setting

_ENDPOINT_COLUMNS = ("source", "target")
_STEPS_PER_CHECKPOINT = 5
_BYTES_PER_SCORE = 32
# With the default damping, this many steps reduce the error by a factor of the default tolerance.
_PLANNED_STEPS = 128
_LINKS_PER_TASK = 500_000
_SHUFFLE_WIDTH = "spark.sql.shuffle.partitions"


def _relabel(edges: DataFrame, labels: DataFrame, labels_bytes: int) -> DataFrame:
    """Replace ``source`` and ``target`` with their labels from a (node, label) lookup table."""
    relabelled = edges
    for endpoint in _ENDPOINT_COLUMNS:
        join = JoinStrategy(edges, [endpoint], labels_bytes)
        relabelled = (
            join(relabelled, labels.toDF(endpoint, "label"))
            .drop(endpoint)
            .withColumnRenamed("label", endpoint)
        )
    return relabelled


def _leaders(edges: DataFrame, step: int) -> DataFrame:
    """Assign each ``node`` its lowest-hash neighbour as ``component``. On even steps a node may also pick itself."""
    priorities = [
        struct(xxhash64(endpoint, lit(step)).alias("lot"), col(endpoint).alias("node"))
        for endpoint in _ENDPOINT_COLUMNS
    ]
    candidate_priorities = (
        reversed(priorities) if step % 2 else [least(*priorities)] * 2
    )
    candidates = (
        struct(col(endpoint).alias("node"), priority.alias("drawn"))
        for endpoint, priority in zip(_ENDPOINT_COLUMNS, candidate_priorities)
    )
    return (
        edges.select(inline(array(*candidates)))
        .groupBy("node")
        .agg(F.min("drawn")["node"].alias("component"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected (``source``, ``target``) edges with its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): every node merges into the
    neighbour with the smallest hash. The graph shrinks by a constant factor per step, so even
    a long chain takes a logarithmic number of steps. On alternate steps a node cannot pick itself,
    which merges all the leaves of a hub: a star graph of any size takes at most three steps.
    The label is an arbitrary node of the component. The edges are read several times and should be materialized.
    """
    contractions = []
    with scratch_tables(edges.sparkSession) as store:
        while not contractions or not edges.isEmpty():
            representatives = _leaders(edges, step=len(contractions))
            representatives, metrics = materialize_with_metrics(
                representatives, size=estimate_size_bytes(representatives)
            )
            contractions.append(representatives)
            edges = store(
                _relabel(edges, representatives, metrics["size"])
                .filter(col("source") != col("target"))
                .select(
                    least(*_ENDPOINT_COLUMNS).alias("source"),
                    greatest(*_ENDPOINT_COLUMNS).alias("target"),
                )
                .distinct()
            )

    labels = contractions.pop()
    for representatives in reversed(contractions):
        merged = adaptive_join(
            representatives,
            labels.toDF("component", "merged_into"),
            ["component"],
            "left",
        )
        labels = merged.select(
            "node", coalesce("merged_into", "component").alias("component")
        )
    return labels


def _compute_weighted_degrees(edges: DataFrame) -> DataFrame:
    """Return the weighted in-degree and out-degree of each ``node``."""
    return (
        edges.select(
            col("source").alias("node"),
            lit(0).alias("weight_in"),
            col("weight").alias("weight_out"),
        )
        .union(edges.select("target", "weight", lit(0)))
        .groupBy("node")
        .agg(
            F.sum("weight_in").alias("weight_in"),
            F.sum("weight_out").alias("weight_out"),
        )
    )


def _build_transition_edges(
    edges: DataFrame, nodes: DataFrame, nodes_bytes: int
) -> DataFrame:
    """Return the edges between node ids, with each edge's transition probability in ``share``.

    Every node also gets a zero-weight self-loop. It keeps nodes without incoming edges in the
    result, and it is the only edge on which ``dead_end`` (the dangling node flag) is not null.
    """
    transitions = _relabel(
        edges, nodes.select("node", struct("id", "weight_out")), nodes_bytes
    ).selectExpr(
        "source.id as source",
        "target.id as target",
        "weight / source.weight_out as share",
    )
    self_loops = nodes.selectExpr(
        "id as source", "id as target", "0D as share", "weight_out = 0 as dead_end"
    )
    return self_loops.unionByName(transitions, allowMissingColumns=True)


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute PageRank over (``source``, ``target``, ``weight``) edges, normalized to a mean score of 1.

    Dangling nodes (no outgoing edges) distribute their score across all nodes. Iteration stops when
    no score's relative change exceeds ``tolerance``. Returns ``node``, ``weight_in``,
    ``weight_out`` and ``score``.
    """
    edges = materialize(edges)
    # Iterate on 8-byte ids instead of long node names to move less data. The checkpoint keeps the ids stable.
    nodes = _compute_weighted_degrees(edges).withColumn(
        "id", monotonically_increasing_id()
    )
    nodes, node_metrics = materialize_with_metrics(
        nodes, nodes=count("*"), size=estimate_size_bytes(nodes)
    )
    if not node_metrics["nodes"]:
        return nodes.drop("id").withColumn("score", lit(1.0))

    score = col("score")
    # The uniform contribution from teleportation and dangling nodes only affects the scale of the scores.
    # Fixing it at 1 avoids a global aggregation per step, so several steps can run in one job.
    score_aggs = (
        (1 + damping * F.sum(col("share") * score)).alias("score"),
        F.max(when(col("dead_end").isNotNull(), score)).alias("previous"),
        F.max("dead_end").alias("dead_end"),
    )
    metric_exprs = {
        "moved": F.max(F.abs(1 - col("previous") / score)),
        "mean": avg(score),
        "shared": avg(when(col("dead_end"), score).otherwise((1 - damping) * score)),
    }
    links, link_metrics = materialize_with_metrics(
        _build_transition_edges(edges, nodes, node_metrics["size"]), links=count("*")
    )
    # Every task in every step adds driver overhead, so use only as many partitions as the graph and cores need.
    spark = edges.sparkSession
    target_partitions = max(
        link_metrics["links"] // _LINKS_PER_TASK, spark.sparkContext.defaultParallelism
    )
    num_partitions = min(target_partitions, int(spark.conf.get(_SHUFFLE_WIDTH)))
    join = JoinStrategy(
        links, ["source"], _BYTES_PER_SCORE * node_metrics["nodes"], _PLANNED_STEPS
    )
    scores = nodes.select("id", lit(1.0).alias("score"))
    score_metrics = {"moved": 1.0, "shared": 1 - damping}
    with scoped_setting(spark, _SHUFFLE_WIDTH, num_partitions), join.pinned(
        links
    ) as cached_links:
        while score_metrics["moved"] > tolerance:
            scores = scores.withColumn("score", score / score_metrics["shared"])
            for _ in range(_STEPS_PER_CHECKPOINT):
                contributions = join(
                    cached_links, scores.selectExpr("id as source", "score")
                )
                scores = contributions.groupBy(col("target").alias("id")).agg(
                    *score_aggs
                )
            scores, score_metrics = materialize_with_metrics(scores, **metric_exprs)
    return nodes.join(
        scores.select("id", (score / score_metrics["mean"]).alias("score")), "id"
    ).drop("id")
