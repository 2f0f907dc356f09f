"""Minimum-cost binary labelling of graph nodes using a minimum s-t cut."""

from collections.abc import Iterable, Sequence


def min_cut_labels(
    unary_costs: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Label each node True or False, as in Greig, Porteous and Seheult (1989).

    A positive unary cost is the penalty for labelling a node False; the magnitude of a negative one
    is the penalty for labelling it True. An edge (node, node, cost) adds its cost if its endpoints
    have different labels. Ties are broken in favour of the labelling with the fewest True labels.
    """
    source = len(unary_costs)
    sink = len(unary_costs) + 1
    residual: list[dict[int, int]] = [{} for _ in range(sink + 1)]

    def add_edge(tail: int, head: int, capacity: int, reverse_capacity: int) -> None:
        residual[tail][head] = residual[tail].get(head, 0) + capacity
        residual[head][tail] = residual[head].get(tail, 0) + reverse_capacity

    for node, unary_cost in enumerate(unary_costs):
        add_edge(
            *((source, node) if unary_cost > 0 else (node, sink)), abs(unary_cost), 0
        )
    for left, right, cost in edges:
        add_edge(left, right, cost, cost)
    while sink in (levels := _bfs_levels(residual, source)):
        _push_blocking_flow(residual, levels, source, sink)
    return [node in levels for node in range(source)]


def _bfs_levels(residual: list[dict[int, int]], source: int) -> dict[int, int]:
    """Return the distance from ``source`` to every reachable node in the residual graph."""
    levels, queue = {source: 0}, [source]
    for tail in queue:
        for head, capacity in residual[tail].items():
            if capacity and head not in levels:
                levels[head] = levels[tail] + 1
                queue.append(head)
    return levels


def _push_blocking_flow(
    residual: list[dict[int, int]], levels: dict[int, int], source: int, sink: int
) -> None:
    """Saturate all shortest paths from ``source`` to ``sink``: one phase of Dinic's algorithm."""
    level_graph = {
        tail: [
            head
            for head, capacity in residual[tail].items()
            if capacity and levels[head] > level
        ]
        for tail, level in levels.items()
    }
    path = [source]
    while path:
        tail = path[-1]
        if tail == sink:
            path_edges = list(zip(path, path[1:]))
            flow = min(residual[u][v] for u, v in path_edges)
            for u, v in path_edges:
                residual[u][v] -= flow
                residual[v][u] += flow
            path = [source]
        elif not level_graph[tail]:
            path.pop()
        elif residual[tail][head := level_graph[tail][-1]] and (
            head == sink or level_graph[head]
        ):
            path.append(head)
        else:
            level_graph[tail].pop()
