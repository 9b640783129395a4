"""Minimum-cost binary labelling of a graph via maximum flow (Greig, Porteous and Seheult, 1989)."""

from collections import deque
from collections.abc import Iterable, Sequence


def source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity is an edge from the source to the node, and a negative one is an edge from the node to
    the sink. Edges (a, b, capacity) are undirected. Flow is augmented along shortest paths from one node at a time. If
    a search cannot reach the sink, all visited nodes are permanently on the source side and later searches skip them.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            parents, end = _find_augmenting_path(
                start, residual, excess, on_source_side
            )
            if end is None:
                for node in parents:
                    on_source_side[node] = True
            else:
                _augment(start, end, parents, residual, excess)
    return on_source_side


def _find_augmenting_path(
    start: int,
    residual: list[dict[int, int]],
    excess: list[int],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run BFS from `start`. Return the parent map and the first node with residual capacity to the sink, if any."""
    parents, frontier = {start: start}, deque([start])
    while frontier:
        node = frontier.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                if excess[neighbour] < 0:
                    return parents, neighbour
                frontier.append(neighbour)
    return parents, None


def _augment(
    start: int,
    end: int,
    parents: dict[int, int],
    residual: list[dict[int, int]],
    excess: list[int],
) -> None:
    path, node = [], end
    while node != start:
        path.append((parents[node], node))
        node = parents[node]
    flow = min(excess[start], -excess[end], *(residual[a][b] for a, b in path))
    excess[start] -= flow
    excess[end] += flow
    for a, b in path:
        residual[a][b] -= flow
        residual[b][a] += flow
