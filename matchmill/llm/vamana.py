"""A flat proximity graph over one shard of unit vectors (Subramanya et al., "DiskANN", 2019).

A graph is a matrix with one row of neighbour indices per point, padded with ``NO_NODE``. Every step is
vectorized over a batch of points. Distances are 1 - cosine, which is half the squared Euclidean distance.
"""

from __future__ import annotations

import numpy as np

from matchmill.llm.arrays import concat_ranges, run_offsets

NO_NODE = -1
BATCH_SIZE = 256

_NUM_MEDOIDS = 8
# Unpruned random edges per point. Without them a search could not escape a cluster of near-duplicates.
_NUM_SHORTCUTS = 4
# Skip edges shorter than this fraction of the distance to the query, so near-duplicates do not fill the beam.
_NEGLIGIBLE = 1 / 16


def to_padded_matrix(
    row_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Scatter values into the rows of a matrix padded with ``NO_NODE``. ``row_indices`` must be sorted."""
    col_indices = concat_ranges(0, np.diff(run_offsets(row_indices)))
    matrix = np.full((num_rows, col_indices.max(initial=0) + 1), NO_NODE)
    matrix[row_indices, col_indices] = values
    return matrix


def find_medoids(points: np.ndarray) -> np.ndarray:
    """Return the medoids of a few well-separated clusters, for use as search entry points."""
    seeds = [int(np.argmax(points @ points.mean(axis=0)))]
    while len(seeds) < min(_NUM_MEDOIDS, len(points)):
        seeds.append(int((points @ points[seeds].T).max(axis=1).argmin()))
    assignments = (points @ points[seeds].T).argmax(axis=1)
    clusters = (
        np.flatnonzero(assignments == cluster_id)
        for cluster_id in np.unique(assignments)
    )
    return np.array(
        [
            cluster[np.argmax(points[cluster] @ points[cluster].mean(axis=0))]
            for cluster in clusters
        ]
    )


def _distances(
    points: np.ndarray, left_indices: np.ndarray, right_indices: np.ndarray
) -> np.ndarray:
    return 1 - np.einsum(
        "ij,ij->i",
        points.take(left_indices, axis=0),
        points.take(right_indices, axis=0),
    )


def greedy_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``beam_width`` nearest points found by beam search for each query point, and their distances."""
    # The extra column represents NO_NODE, which always counts as visited.
    visited = np.zeros((len(queries), len(points) + 1), bool)
    visited[:, NO_NODE] = True
    expanded = visited.copy()
    edge_lengths = 1 - np.einsum("ijk,ik->ij", points[graph], points)
    beam = np.full((len(queries), beam_width), NO_NODE)
    distances = np.full((len(queries), beam_width), np.inf, np.float32)
    active = np.arange(len(queries))
    candidates = np.tile(entry_points, (len(queries), 1))
    while len(active):
        unvisited = ~visited[active[:, None], candidates]
        visited[active[:, None], candidates] = True
        candidate_dists = np.full(candidates.shape, np.inf, np.float32)
        candidate_dists[unvisited] = _distances(
            points,
            np.repeat(queries[active], unvisited.sum(axis=1)),
            candidates[unvisited],
        )
        candidate_dists = np.hstack([distances[active], candidate_dists])
        candidates = np.hstack([beam[active], np.where(unvisited, candidates, NO_NODE)])
        nearest = (
            np.argsort(candidate_dists, axis=1)[:, :beam_width]
            + candidate_dists.shape[1] * np.arange(len(active))[:, None]
        )
        distances[active], beam[active] = candidate_dists.take(
            nearest
        ), candidates.take(nearest)

        unexpanded = ~expanded[active[:, None], beam[active]]
        has_unexpanded = unexpanded.any(axis=1)
        active = active[has_unexpanded]
        beam_slots = unexpanded[has_unexpanded].argmax(axis=1)
        next_nodes = beam[active, beam_slots]
        query_dists = distances[active, beam_slots, None]
        expanded[active, next_nodes] = True
        candidates = np.where(
            edge_lengths[next_nodes] >= _NEGLIGIBLE * query_dists,
            graph[next_nodes],
            NO_NODE,
        )
    return beam, distances


def robust_prune(
    points: np.ndarray,
    nodes: np.ndarray,
    candidates: np.ndarray,
    max_degree: int,
    alpha: float,
) -> np.ndarray:
    """Select up to ``max_degree`` neighbours for each node.

    Repeatedly keep the nearest candidate and prune those at least ``alpha`` times closer to it than to the node.
    """
    rows = np.arange(len(nodes))
    vectors = points[candidates]
    candidate_dists = np.maximum(1 - np.einsum("ijk,ik->ij", vectors, points[nodes]), 0)
    candidate_dists[(candidates == NO_NODE) | (candidates == nodes[:, None])] = np.inf
    pairwise_dists = 1 - vectors @ vectors.transpose(0, 2, 1).copy()
    neighbours = np.full((len(nodes), max_degree), NO_NODE)
    for slot in range(max_degree):
        nearest = candidate_dists.argmin(axis=1)
        neighbours[:, slot] = np.where(
            np.isfinite(candidate_dists[rows, nearest]),
            candidates[rows, nearest],
            NO_NODE,
        )
        candidate_dists[
            (alpha**2 * pairwise_dists[rows, nearest] <= candidate_dists)
            | (candidates == neighbours[:, slot, None])
        ] = np.inf
    return neighbours


def build_graph(
    points: np.ndarray, max_degree: int, beam_width: int, alpha: float
) -> np.ndarray:
    """Build the graph in batches: search for each point, prune its candidates, and add reverse edges."""
    num_points = len(points)
    entry_points = find_medoids(points)
    rng = np.random.default_rng(0)
    shortcuts = [rng.permutation(num_points) for _ in range(_NUM_SHORTCUTS)]
    graph = np.column_stack([np.full((num_points, max_degree), NO_NODE), *shortcuts])
    edges = graph[:, :max_degree]
    for batch in np.array_split(
        rng.permutation(num_points), -(-num_points // BATCH_SIZE)
    ):
        candidates = greedy_search(points, graph, entry_points, batch, beam_width)[0]
        edges[batch] = robust_prune(
            points, batch, np.hstack([candidates, edges[batch]]), max_degree, alpha
        )

        sources = np.repeat(batch, max_degree)
        targets = edges[batch].ravel()
        needs_reverse_edge = (targets != NO_NODE) & (
            edges[targets] != sources[:, None]
        ).all(axis=1)
        sources = sources[needs_reverse_edge]
        targets = targets[needs_reverse_edge]
        order = np.lexsort([_distances(points, sources, targets), targets])
        merged_edges = np.hstack(
            [
                edges,
                to_padded_matrix(targets[order], sources[order], num_points)[
                    :, :max_degree
                ],
            ]
        )
        merged_edges = -np.sort(-merged_edges, axis=1)
        edges[:] = merged_edges[:, :max_degree]
        nodes_to_prune = np.flatnonzero(merged_edges[:, max_degree] != NO_NODE)
        edges[nodes_to_prune] = robust_prune(
            points, nodes_to_prune, merged_edges[nodes_to_prune], max_degree, alpha
        )
    return graph


def range_search(
    points: np.ndarray,
    graph: np.ndarray,
    entry_points: np.ndarray,
    queries: np.ndarray,
    beam_width: int,
    radius: float,
) -> np.ndarray:
    """Return a mask of the points found within ``radius`` of each query point, with no limit on their number.

    A greedy search finds the initial matches. The search then expands along the incoming and outgoing edges
    of every match until it finds no new point in range (Manohar, Kim and Blelloch, 2025).
    """
    beam, distances = greedy_search(points, graph, entry_points, queries, beam_width)
    matches = np.zeros((len(queries), len(points) + 1), bool)
    matches[np.arange(len(queries))[:, None], beam] = distances <= radius
    matches[np.arange(len(queries)), queries] = True
    visited = matches.copy()
    visited[:, NO_NODE] = True
    adjacency = np.zeros((len(points) + 1, len(points) + 1), np.float32)
    adjacency[np.arange(len(points))[:, None], graph] = adjacency[
        graph, np.arange(len(points))[:, None]
    ] = 1
    active = np.arange(len(queries))
    while len(active):
        rows, candidates = np.nonzero(
            (matches[active] @ adjacency > 0) & ~visited[active]
        )
        rows = active[rows]
        chunks = np.array_split(
            np.arange(len(rows)), len(rows) // (32 * BATCH_SIZE) + 1
        )
        in_range = np.concatenate(
            [
                _distances(points, queries[rows[chunk]], candidates[chunk]) <= radius
                for chunk in chunks
            ]
        )
        visited[rows, candidates], matches[rows, candidates] = True, in_range
        active = np.unique(rows[in_range])
    return matches[:, :-1]
