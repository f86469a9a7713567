"""Minimum s-t cut for small graphs in which every node is connected to the source or the sink."""

from collections import deque
from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties resolve to the smallest source side.

    A positive terminal capacity is an edge from the source to that node, and a negative one is an edge to the sink.
    ``edges`` are undirected (node, node, capacity) tuples. Flow is pushed along shortest augmenting paths. If a
    search fails to reach the sink, none of the nodes it visited ever can, so they are assigned to the source side
    and skipped in later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)
    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            predecessors = {start: start}
            queue = deque([start])
            while queue and excess[queue[0]] >= 0:
                node = queue.popleft()
                for neighbour, capacity in residual[node].items():
                    if (
                        capacity
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            if not queue:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], queue[0]
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
            flow = min(
                excess[start], -excess[queue[0]], *(residual[u][v] for u, v in path)
            )
            excess[start] -= flow
            excess[queue[0]] += flow
            for u, v in path:
                residual[u][v] -= flow
                residual[v][u] += flow
    return on_source_side
