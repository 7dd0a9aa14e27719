"""Binary labelling of a small sparse graph using max-flow/min-cut."""

from __future__ import annotations

from collections.abc import Iterable, Sequence


def solve_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties resolve to the sink side.

    A positive terminal capacity connects the source to the node, and a negative one connects the node
    to the sink. Each edge is `(u, v, capacity)`. Flow is pushed along shortest augmenting paths.
    Visited nodes with no remaining path to the sink are assigned to the source side and skipped in later searches.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    on_source_side = [False] * len(excess)

    def find_augmenting_path(start: int) -> tuple[int | None, dict[int, int]]:
        """Return the nearest node with residual capacity to the sink (or None) and the BFS predecessor map."""
        predecessors, queue = {start: start}, [start]
        for node in queue:
            if excess[node] < 0:
                return node, predecessors
            for neighbour, capacity in residual[node].items():
                if (
                    capacity
                    and neighbour not in predecessors
                    and not on_source_side[neighbour]
                ):
                    predecessors[neighbour] = node
                    queue.append(neighbour)
        return None, predecessors

    for start in range(len(excess)):
        while excess[start] > 0 and not on_source_side[start]:
            end, predecessors = find_augmenting_path(start)
            if end is None:
                for node in predecessors:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((predecessors[node], node))
                node = predecessors[node]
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
