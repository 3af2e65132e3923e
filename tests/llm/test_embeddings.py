"""Tests for embedding near-duplicate detection against brute-force pairwise comparison."""

from __future__ import annotations

import math

import numpy as np
import pytest

from matchmill.llm import embeddings
from matchmill.llm.embeddings import GraphSearchConfig, near_duplicate_vectors
from matchmill.llm.shards import build_overlapping_shards
from matchmill.llm.vamana import (
    NO_NODE,
    build_graph,
    find_medoids,
    range_search,
    robust_prune,
)
from matchmill.operators.checkpoints import scratch_tables
from tests.comparing import assert_same_rows, get_physical_plan
from tests.llm.corpus import add_conflicting_columns
from tests.stopping import losing_executors

COLUMNS = ["vec_id", "n_links", "component_id", "kept"]


def _normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _generate_vectors_with_duplicates(
    num_base: int, num_pairs: int, cluster_size: int
) -> np.ndarray:
    """Generate random vectors, noisy copies on both sides of the similarity threshold, and one dense cluster."""
    rng = np.random.default_rng(0)
    base = rng.normal(size=(num_base, 64))
    copies = np.vstack([base[:num_pairs], np.tile(base[-1], (cluster_size, 1))])
    noise = np.concatenate(
        [rng.uniform(0.05, 0.25, num_pairs), rng.uniform(0.05, 0.16, cluster_size)]
    )
    return np.vstack(
        [base, copies + noise[:, None] * rng.normal(size=copies.shape)]
    ).astype(np.float32)


def _table(spark, rows):
    return add_conflicting_columns(
        spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    )


def test_robust_prune_drops_candidate_occluded_by_closer_neighbour():
    points = np.array(
        [[math.cos(angle), math.sin(angle)] for angle in (0, 0.2, 0.3, -0.5)],
        np.float32,
    )

    assert robust_prune(
        points, np.array([0]), np.array([[2, 3, 0, 1, 1, NO_NODE]]), 3, 1.2
    ).tolist() == [[1, 3, NO_NODE]]


def test_range_search_finds_duplicate_pairs_and_cluster_larger_than_beam():
    points = _normalize(_generate_vectors_with_duplicates(500, 200, 300))
    graph = build_graph(points, 24, 32, 1.2)
    expected = points @ points.T >= 0.98

    matches = range_search(
        points, graph, find_medoids(points), np.arange(len(points)), 32, 0.02 + 1e-5
    )

    assert (matches | matches.T)[expected].all() and (points @ points.T)[
        matches
    ].min() > 0.9799


def test_links_and_components_across_many_shards(spark):
    vectors = _generate_vectors_with_duplicates(600, 200, 400)
    labels = np.where(np.arange(len(vectors)) % 10 == 0, 1, 0)
    normalized = _normalize(vectors.astype(float))
    adjacency = (normalized @ normalized.T >= 0.98) & (labels[:, None] == labels)
    components = np.arange(len(vectors))
    for _ in range(10):
        components = np.where(adjacency, components, len(vectors)).min(axis=1)
    df = _table(
        spark, list(zip(range(len(vectors)), vectors.tolist(), labels.tolist()))
    )

    result = (
        near_duplicate_vectors(df, GraphSearchConfig(shard_rows=128))
        .toPandas()
        .sort_values("vec_id")
    )

    assert (result.n_links <= adjacency.sum(axis=1) - 1).all()
    assert (components[result.component_id] == components).all()
    assert (result.n_links == adjacency.sum(axis=1) - 1).mean() > 0.99
    assert (result.component_id == components).mean() > 0.99
    assert (
        result.kept == (result.vec_id == result.component_id)
    ).all() and result.audited_recall.min() > 0.98


def test_handles_invalid_vectors_duplicates_and_transitive_links(spark):
    def unit_vector(angle: float) -> list[float]:
        return [math.cos(angle), math.sin(angle)]

    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 0.0],
    ]
    rows = [(vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors * 2)]
    expected = [(vec_id, 0, vec_id, True) for vec_id, *_ in rows]
    for row, expected_values in [
        ((20, unit_vector(0), None), (0, 20, True)),
        ((21, unit_vector(0), None), (0, 21, True)),
        ((22, unit_vector(0), 1), (0, 22, True)),
        ((23, [1.0, 0.0, 0.0], 0), (0, 23, True)),
        ((30, unit_vector(0.3), 0), (2, 30, True)),
        ((31, unit_vector(0.15), 0), (4, 30, False)),
        ((31, unit_vector(0.15), 0), (4, 30, False)),
        ((32, unit_vector(0), 0), (3, 30, False)),
        ((None, [3e38, 0.0], 0), (3, 30, False)),
    ]:
        rows.append(row)
        expected.append((row[0], *expected_values))

    with losing_executors(spark):
        assert_same_rows(
            near_duplicate_vectors(_table(spark, rows)).select(COLUMNS), expected
        )


@pytest.mark.usefixtures("as_if_huge")
def test_salts_skew_from_dense_cluster_exact_duplicates_and_nulls(spark):
    cluster_rows = [(vec_id, [1.0, vec_id / 10_000], 0) for vec_id in range(60)]
    duplicate_rows = [
        (vec_id, [0.0 if vec_id % 2 else -0.0, 1.0], 0) for vec_id in range(60, 120)
    ]
    null_rows = [(vec_id, None, None) for vec_id in range(120, 180)]

    result_df = near_duplicate_vectors(
        _table(spark, cluster_rows + duplicate_rows + null_rows),
        GraphSearchConfig(shard_rows=50),
    )

    expected_linked = [
        (vec_id, 59, vec_id // 60 * 60, vec_id % 60 == 0) for vec_id in range(120)
    ]
    assert_same_rows(
        result_df.select(COLUMNS),
        expected_linked + [(vec_id, 0, vec_id, True) for vec_id, *_ in null_rows],
    )
    assert "_salt" in get_physical_plan(result_df)


def test_empty_input(spark):
    assert near_duplicate_vectors(_table(spark, [])).isEmpty()


def test_retries_with_wider_beam_when_recall_audit_fails(spark, monkeypatch):
    original_search = embeddings._components
    beam_widths = []

    def search_with_empty_first_result(points, settings, store):
        beam_widths.append(settings.beam)
        return original_search(points, settings, store).limit(
            0 if len(beam_widths) == 1 else 2
        )

    monkeypatch.setattr(embeddings, "_components", search_with_empty_first_result)
    result_df = near_duplicate_vectors(
        _table(spark, [(1, [1.0, 0.0], 0), (2, [1.0, 0.1], 0)])
    )

    assert beam_widths == [32, 64]
    assert_same_rows(result_df, [(1, 1, 1, True, 1.0), (2, 1, 1, False, 1.0)])


def test_identical_points_are_split_across_shards(spark):
    points_df = spark.range(600).selectExpr(
        "id as node", "array(1D, 0D) as vector", "'all' as shard"
    )
    with scratch_tables(spark) as store:
        shards = build_overlapping_shards(points_df, 100, 2, store).toPandas()

    assert shards.node.nunique() == 600 and shards.groupby("shard").size().max() <= 100
