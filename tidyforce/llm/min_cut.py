"""Binary labelling of a small graph using a minimum s-t cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an
    edge from the node to the sink. ``edges`` are undirected ``(node, node, capacity)`` tuples. Ties
    between minimum cuts are broken by choosing the smallest source side.

    Flow is pushed along shortest augmenting paths. If a search cannot reach the sink, all visited
    nodes are permanently assigned to the source side and skipped by later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, excess, residual, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(
                excess[start],
                -excess[end],
                *(residual[tail][head] for tail, head in path),
            )
            excess[start] -= flow
            excess[end] += flow
            for tail, head in path:
                residual[tail][head] -= flow
                residual[head][tail] += flow
    return on_source_side


def _find_augmenting_path(
    start: int,
    excess: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for a node with residual capacity to the sink."""
    parents, queue = {start: start}, [start]
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
