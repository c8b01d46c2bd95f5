"""Optimal binary labelling of graph nodes using a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def find_source_partition(
    terminals: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties go to the source.

    A positive ``terminals[i]`` is the capacity from the source to node i, and a negative value
    gives the capacity from node i to the sink. ``edges`` are undirected (node, node, capacity).

    The maximum flow is computed by push-relabel. Each iteration labels the nodes with their exact
    distance to the sink, then pushes excess flow towards the sink, starting with the farthest node.
    """
    excess = list(terminals)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        bfs_order = [node for node, amount in enumerate(excess) if amount < 0]
        distance = dict.fromkeys(bfs_order, 0)
        for node in bfs_order:
            for neighbour in residual[node]:
                if neighbour not in distance and residual[neighbour][node]:
                    distance[neighbour] = distance[node] + 1
                    bfs_order.append(neighbour)
        if not any(excess[node] > 0 for node in bfs_order):
            return [node not in distance for node in range(len(excess))]
        for node in reversed(bfs_order):
            for neighbour, capacity in residual[node].items():
                if excess[node] > 0 and distance.get(neighbour) == distance[node] - 1:
                    flow = min(excess[node], capacity)
                    excess[node] -= flow
                    excess[neighbour] += flow
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow
