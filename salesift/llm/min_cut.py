"""Find the minimum-cost binary labelling of a small graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def label_by_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labels, breaking ties in favour of the fewest true nodes.

    A positive gain is the cost of labelling a node false (its capacity from the source). A negative
    gain is a cost for labelling it true (its capacity to the sink). An edge ``(u, v, capacity)``
    costs its capacity if its endpoints get different labels. Uses Dinic's algorithm.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in gains]
    for u, v, capacity in edges:
        total_capacity = residual[u].get(v, 0) + capacity
        residual[u][v] = residual[v][u] = total_capacity
    while True:
        sources = [node for node, node_excess in enumerate(excess) if node_excess > 0]
        level = _compute_levels(sources, residual)
        if all(excess[node] >= 0 for node in level):
            return [node in level for node in range(len(gains))]
        for source in sources:
            _push_flow(source, excess, residual, level)


def _compute_levels(
    sources: list[int], residual: list[dict[int, int]]
) -> dict[int, int]:
    """Return the BFS distance from ``sources`` to each reachable node in the residual graph."""
    level = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in level:
                level[neighbour] = level[node] + 1
                queue.append(neighbour)
    return level


def _push_flow(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level: dict[int, int],
) -> None:
    """Push flow from ``source`` along augmenting paths in the level graph, pruning dead ends."""
    path = [source]
    while path and excess[source] > 0:
        node = path[-1]
        if excess[node] < 0:
            path_edges = list(zip(path, path[1:]))
            flow = min(
                excess[source], -excess[node], *(residual[u][v] for u, v in path_edges)
            )
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            excess[source] -= flow
            excess[node] += flow
            path = [source]
            continue
        for neighbour, capacity in residual[node].items():
            if capacity and level.get(neighbour) == len(path):
                path.append(neighbour)
                break
        else:
            del level[path.pop()]
