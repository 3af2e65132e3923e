"""Minimum-cost binary labelling of a small graph's nodes using max-flow/min-cut (Greig et al., 1989)."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity connects the source to its node; a negative one connects the node to
    the sink. Edges are undirected ``(u, v, capacity)`` tuples.

    Flow is pushed along shortest augmenting paths. If a node with remaining supply cannot reach any demand,
    all nodes reachable from it are permanently assigned to the source side and skipped in later searches.
    """
    supply = list(terminal_capacities)
    on_source_side = [False] * len(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in terminal_capacities]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity

    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for node in queue:
                if supply[node] < 0:
                    _augment(node, predecessors, supply, residual)
                    break
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment(
    end: int,
    predecessors: dict[int, int],
    supply: list[int],
    residual: list[dict[int, int]],
) -> None:
    path, start = [], end
    while predecessors[start] != start:
        path.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(
        supply[start], -supply[end], *(residual[tail][head] for tail, head in path)
    )
    supply[start] -= flow
    supply[end] += flow
    for tail, head in path:
        residual[tail][head] -= flow
        residual[head][tail] += flow
