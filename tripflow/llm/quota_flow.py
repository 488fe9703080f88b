"""Compute per-source quotas for a training mix and fill them from overlapping sources at minimum cost.

Operates on one token total per source combination, the set of sources that a document belongs to.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourceCombination = tuple[Source, ...]


def source_order(source: Source) -> tuple[bool, str]:
    """Return a sort key that orders sources by code point, with ``None`` last."""
    return source is None, source or ""


def compute_capped_targets(
    weights: Mapping[Source, float], caps: Mapping[Source, int], total: float
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's cap among the other sources."""
    positive_weights = {
        source: Fraction(weights[source])
        for source in caps
        if weights.get(source, 0) > 0
    }
    targets = dict.fromkeys(caps, 0.0)
    remaining_budget = Fraction(total)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: caps[source] / positive_weights[source]
    ):
        target = min(
            caps[source], remaining_budget * positive_weights[source] / remaining_weight
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def solve_min_cost_flow(
    supplies: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
    steps_per_epoch: int = 4,
) -> dict[SourceCombination, dict[Source, int]]:
    """Allocate each combination's tokens to its sources as a maximum flow with minimum repetition cost.

    A combination supplies its tokens up to ``max_epochs`` times, in steps of increasing per-token cost. Only these
    edges have a cost, so the shortest augmenting path always starts at the cheapest step that has any path, and it
    is sufficient to exhaust the steps in order. The result is optimal for any such convex cost.
    """
    combinations = sorted(
        supplies,
        key=lambda combination: (
            len(combination),
            [source_order(source) for source in combination],
        ),
    )
    network = _ResidualNetwork(quotas)
    for step in range(max_epochs * steps_per_epoch):
        for combination in combinations:
            tokens = supplies[combination]
            network.push(
                combination,
                tokens * (step + 1) // steps_per_epoch
                - tokens * step // steps_per_epoch,
            )
    return {
        combination: {
            source: network.inflow[source][combination]
            for source in combination
            if network.inflow[source][combination]
        }
        for combination in combinations
    }


class _ResidualNetwork:
    def __init__(self, quotas: Mapping[Source, int]) -> None:
        self.inflow: dict[Source, Counter[SourceCombination]] = defaultdict(Counter)
        self._room = Counter(quotas)
        # Sources with no path to an unfilled quota. Once exhausted, a source stays exhausted.
        self._exhausted: set[Source] = set()

    def push(self, combination: SourceCombination, tokens: int) -> None:
        """Push up to ``tokens`` from a combination to unfilled quotas, rerouting other combinations' flow as needed."""
        while tokens and (path := self._path_from(combination)):
            reverse_edges = [
                (rerouted, source) for (_, source), (rerouted, _) in zip(path, path[1:])
            ]
            last_source = path[-1][1]
            bottleneck = min(
                tokens,
                self._room[last_source],
                *(self.inflow[source][rerouted] for rerouted, source in reverse_edges),
            )
            for supplier, source in path:
                self.inflow[source][supplier] += bottleneck
            for rerouted, source in reverse_edges:
                self.inflow[source][rerouted] -= bottleneck
            self._room[last_source] -= bottleneck
            tokens -= bottleneck

    def _path_from(
        self, start: SourceCombination
    ) -> list[tuple[SourceCombination, Source]]:
        """Return the forward edges of a shortest augmenting path to an unfilled quota, or an empty list if none exists."""
        visited_sources: set[Source] = set()
        queue, enqueued = deque([(start, [])]), {start}
        while queue:
            combination, path_prefix = queue.popleft()
            for source in combination:
                if source in visited_sources or source in self._exhausted:
                    continue
                visited_sources.add(source)
                path = [*path_prefix, (combination, source)]
                if self._room[source] > 0:
                    return path
                neighbours = [
                    supplier
                    for supplier, flow in self.inflow[source].items()
                    if flow and supplier not in enqueued
                ]
                enqueued.update(neighbours)
                queue.extend((neighbour, path) for neighbour in neighbours)
        self._exhausted |= visited_sources
        return []
