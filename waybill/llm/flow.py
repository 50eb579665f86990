"""Minimum-cost flow from sources with fixed supplies to sinks with fixed capacities.

Uses the primal-dual method. Dijkstra's algorithm finds shortest-path distances on reduced costs,
which node potentials keep non-negative, and a blocking flow is then pushed along those paths. An
augmenting path may cancel earlier flow, so the flow always has the minimum cost for its value.
Routes with the default cost share one hub node, which avoids an arc for every source-sink pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush

Route = tuple[int, int]

_START, _END, _HUB = range(3)


class _ResidualNetwork:
    """A graph of arcs and their residual capacities. Arc ``a ^ 1`` is the reverse of arc ``a``."""

    def __init__(self, n_nodes: int) -> None:
        self._leaving: list[list[int]] = [[] for _ in range(n_nodes)]
        self._heads, self._room, self._costs = [], [], []
        self._potentials = [0] * n_nodes

    def connect(self, tail: int, head: int, capacity: int, cost: int = 0) -> int:
        """Add an arc and its reverse, and return the index of the forward arc."""
        arc = len(self._heads)
        self._leaving[tail].append(arc)
        self._leaving[head].append(arc + 1)
        self._heads += [head, tail]
        self._room += [capacity, 0]
        self._costs += [cost, -cost]
        return arc

    def carried(self, arc: int) -> int:
        """Return the flow on an arc."""
        return self._room[arc ^ 1]

    def send_cheapest(self) -> int:
        """Push a blocking flow along the current shortest paths and return the amount pushed."""
        admissible, path, total_flow = self._cheapest_arcs(), [], 0
        while path or admissible[_START]:
            node = self._heads[path[-1]] if path else _START
            if node == _END:
                bottleneck = min(self._room[arc] for arc in path)
                for arc in path:
                    self._room[arc] -= bottleneck
                    self._room[arc ^ 1] += bottleneck
                total_flow, path = total_flow + bottleneck, []
            elif not admissible[node]:
                admissible[self._heads[path.pop() ^ 1]].pop()
            elif self._room[admissible[node][-1]]:
                path.append(admissible[node][-1])
            else:
                admissible[node].pop()
        return total_flow

    def _steps(
        self, node: int, label: tuple[int, int]
    ) -> Iterator[tuple[int, int, tuple]]:
        """Yield each unsaturated outgoing arc, its head, and the path's (reduced cost, hops)."""
        for arc in self._leaving[node]:
            if self._room[arc]:
                head = self._heads[arc]
                reduced_cost = (
                    self._costs[arc] + self._potentials[node] - self._potentials[head]
                )
                yield arc, head, (label[0] + reduced_cost, label[1] + 1)

    def _cheapest_arcs(self) -> dict[int, list[int]]:
        """Return each node's outgoing shortest-path arcs and update the node potentials.

        Breaking ties by hop count excludes zero-cost cycles.
        """
        labels, queue = {}, [((0, 0), _START)]
        while queue:
            label, node = heappop(queue)
            if node not in labels:
                labels[node] = label
                for _, head, dist in self._steps(node, label):
                    heappush(queue, (dist, head))
        admissible = {
            node: [
                arc
                for arc, head, dist in self._steps(node, label)
                if labels[head] == dist
            ][::-1]
            for node, label in labels.items()
        }
        for node, (cost, _) in labels.items():
            self._potentials[node] += cost
        return admissible


def _decompose_hub_flow(
    inflows: Sequence[int], outflows: Sequence[int]
) -> Iterator[tuple[Route, int]]:
    """Split the hub's flow into source-sink routes by matching inflows to outflows in order."""
    sink, demand = -1, 0
    for source, supply in enumerate(inflows):
        while supply:
            while not demand:
                sink += 1
                demand = outflows[sink]
            amount = min(supply, demand)
            supply, demand = supply - amount, demand - amount
            yield (source, sink), amount


def min_cost_flow(
    supplies: Sequence[int],
    capacities: Sequence[int],
    costs: Mapping[Route, int],
    usual_cost: int | None = None,
) -> dict[Route, int]:
    """Return the minimum-cost flow on each (source, sink) route, omitting unused routes.

    ``costs`` maps routes to non-negative integer unit costs. If ``usual_cost`` is set, any source
    can also reach any sink at that default cost.
    """
    first_sink = _HUB + 1 + len(supplies)
    total = sum(supplies)
    sources = range(_HUB + 1, first_sink)
    sinks = range(first_sink, first_sink + len(capacities))
    network = _ResidualNetwork(sinks.stop)
    hub_capacity = 0 if usual_cost is None else total
    for source, supply in zip(sources, supplies):
        network.connect(_START, source, supply)
    for sink, capacity in zip(sinks, capacities):
        network.connect(sink, _END, capacity)
    direct_arcs = [
        network.connect(sources[a], sinks[b], total, cost)
        for (a, b), cost in costs.items()
    ]
    hub_in_arcs = [
        network.connect(source, _HUB, hub_capacity, usual_cost or 0)
        for source in sources
    ]
    hub_out_arcs = [network.connect(_HUB, sink, hub_capacity) for sink in sinks]

    if sum(iter(network.send_cheapest, 0)) < total:
        raise ValueError(
            f"{total} units do not fit into the places that they can reach"
        )
    flow = Counter(dict(zip(costs, map(network.carried, direct_arcs))))
    hub_flows = (
        [network.carried(arc) for arc in arcs] for arcs in (hub_in_arcs, hub_out_arcs)
    )
    return dict(flow + Counter(dict(_decompose_hub_flow(*hub_flows))))
