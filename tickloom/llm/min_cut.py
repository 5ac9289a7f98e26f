"""Minimum-cost binary labelling of a graph, solved as a minimum cut (Greig et al., 1989)."""

from collections.abc import Iterable, Sequence


def find_min_cut_labels(
    costs: Sequence[Sequence[int]], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Label nodes to minimise the node costs plus the costs of edges whose endpoint labels differ.

    ``costs[node]`` holds the costs of the labels false and true, and each edge is (node, node,
    cost). Ties are broken in favour of the labelling with the fewest true nodes.
    """
    network = _FlowNetwork(len(costs))
    for node, (false_cost, true_cost) in enumerate(costs):
        # The smaller terminal capacity is paid under either label, so only the difference matters.
        if false_cost > true_cost:
            network.connect(network.source, node, false_cost - true_cost, 0)
        elif true_cost > false_cost:
            network.connect(node, network.sink, true_cost - false_cost, 0)
    for u, v, cost in edges:
        network.connect(u, v, cost, cost)

    while (depths := network.depths())[network.sink] is not None:
        network.saturate_shortest_paths(depths)
    return [depth is not None for depth in depths[: len(costs)]]


class _FlowNetwork:
    """A residual graph for Dinic's algorithm. Arc ``a ^ 1`` is the reverse of arc ``a``."""

    def __init__(self, n_nodes: int):
        self.source, self.sink = n_nodes, n_nodes + 1
        self._leaving: list[list[int]] = [[] for _ in range(n_nodes + 2)]
        self._head: list[int] = []
        self._spare: list[int] = []

    def connect(
        self, tail: int, head: int, capacity: int, reverse_capacity: int
    ) -> None:
        self._leaving[tail].append(len(self._head))
        self._leaving[head].append(len(self._head) + 1)
        self._head += head, tail
        self._spare += capacity, reverse_capacity

    def depths(self) -> list[int | None]:
        """Return each node's BFS distance from the source in the residual graph, or None if unreachable."""
        depths: list[int | None] = [None] * len(self._leaving)
        depths[self.source] = 0
        queue = [self.source]
        for node in queue:
            for arc in self._leaving[node]:
                if self._spare[arc] and depths[self._head[arc]] is None:
                    depths[self._head[arc]] = depths[node] + 1
                    queue.append(self._head[arc])
        return depths

    def saturate_shortest_paths(self, depths: list[int | None]) -> None:
        """Push a blocking flow through the level graph defined by ``depths``."""
        remaining_arcs = [list(arcs) for arcs in self._leaving]
        path: list[int] = []
        while True:
            node = self._head[path[-1]] if path else self.source
            if node == self.sink:
                flow = min(self._spare[arc] for arc in path)
                for arc in path:
                    self._spare[arc] -= flow
                    self._spare[arc ^ 1] += flow
                path.clear()
            elif remaining_arcs[node]:
                arc = remaining_arcs[node][-1]
                if self._spare[arc] and depths[self._head[arc]] == depths[node] + 1:
                    path.append(arc)
                else:
                    remaining_arcs[node].pop()
            elif path:
                remaining_arcs[self._head[path.pop() ^ 1]].pop()
            else:
                return
