"""Minimum-cost binary labelling of a small sparse graph using max-flow/min-cut."""

from collections.abc import Iterable, Sequence


def find_source_side(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return a mask of the nodes that maximize total gain minus the weight of the edges to unselected nodes.

    A positive gain is the capacity from the source to the node, and a negative gain is the capacity to the sink.
    Each node in turn pushes its supply along shortest augmenting paths until it is exhausted or no path remains.
    If supply is left over, all reachable nodes are on the source side of the minimum cut and are skipped by later
    searches. Ties resolve to the smallest set of nodes.
    """
    supply = list(gains)
    capacity: list[dict[int, int]] = [{} for _ in supply]
    for a, b, weight in edges:
        capacity[a][b] = capacity[b][a] = capacity[a].get(b, 0) + weight
    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            predecessors, queue = {start: start}, [start]
            for node in queue:
                if supply[node] < 0:
                    _augment_path(node, predecessors, supply, capacity)
                    break
                for neighbour, residual in capacity[node].items():
                    if (
                        residual
                        and neighbour not in predecessors
                        and not on_source_side[neighbour]
                    ):
                        predecessors[neighbour] = node
                        queue.append(neighbour)
            else:
                for node in queue:
                    on_source_side[node] = True
    return on_source_side


def _augment_path(
    end: int,
    predecessors: dict[int, int],
    supply: list[int],
    capacity: list[dict[int, int]],
) -> None:
    path, start = [], end
    while predecessors[start] != start:
        path.append((predecessors[start], start))
        start = predecessors[start]
    flow = min(supply[start], -supply[end], *(capacity[a][b] for a, b in path))
    supply[start] -= flow
    supply[end] += flow
    for a, b in path:
        capacity[a][b] -= flow
        capacity[b][a] += flow
