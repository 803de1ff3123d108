"""Per-source token quotas and their minimum-cost allocation from document pools shared between sources."""

from __future__ import annotations

from collections import deque
from collections.abc import Hashable, Mapping
from fractions import Fraction
from math import ceil, floor

Source = Hashable
# The sources that a document belongs to.
SourceCombination = tuple[Source, ...]

# Number of times the per-token cost increases within one epoch over a pool.
STEPS_PER_EPOCH = 8


def capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_epochs: float,
) -> dict[Source, float]:
    """Split ``budget`` by weight, capping each source at ``max_epochs`` times its size and reallocating the excess."""
    targets = dict.fromkeys(sizes, 0.0)
    positive_weights = {
        source: Fraction(weights[source])
        for source in sizes
        if weights.get(source, 0) > 0
    }
    remaining_budget = Fraction(budget)
    remaining_weight = sum(positive_weights.values())
    for source in sorted(
        positive_weights, key=lambda source: sizes[source] / positive_weights[source]
    ):
        target = min(
            remaining_budget * positive_weights[source] / remaining_weight,
            Fraction(max_epochs) * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - positive_weights[source]
    return targets


def route_tokens(
    pools: Mapping[SourceCombination, int],
    quotas: Mapping[Source, int],
    max_epochs: float,
) -> dict[SourceCombination, dict[Source, int]]:
    """Allocate each pool's tokens to its sources by solving a min-cost max-flow problem.

    A pool supplies its tokens up to ``max_epochs`` times through parallel arcs of increasing cost, so its cost is
    convex in the number of epochs. All other arcs have zero cost, so the cheapest augmenting path always starts
    on the cheapest arc that still has a path. The arcs are therefore enabled one cost level at a time.
    """
    flow = {pool: dict.fromkeys(pool, 0) for pool in pools}
    pools_by_source: dict[Source, list[SourceCombination]] = {
        source: [] for source in quotas
    }
    for pool in pools:
        for source in pool:
            pools_by_source[source].append(pool)
    demand = dict(quotas)
    for level in range(1, ceil(max_epochs * STEPS_PER_EPOCH) + 1):
        epochs = min(Fraction(level, STEPS_PER_EPOCH), Fraction(max_epochs))
        residual = {
            pool: floor(size * epochs) - sum(flow[pool].values())
            for pool, size in pools.items()
        }
        unreachable: set[Source] = set()
        for source in quotas:
            while demand[source] and source not in unreachable:
                demand[source] -= _augment_flow(
                    source, demand[source], flow, residual, pools_by_source, unreachable
                )
    return flow


def _augment_flow(
    target: Source,
    demand: int,
    flow: dict[SourceCombination, dict[Source, int]],
    residual: dict[SourceCombination, int],
    pools_by_source: Mapping[Source, list[SourceCombination]],
    unreachable: set[Source],
) -> int:
    """Push up to ``demand`` tokens to ``target`` in one breadth-first search and return the amount pushed.

    Along an augmenting path, a source draws on residual capacity and releases the same amount from a pool it shares
    with the next source. If no path exists, all visited sources are added to ``unreachable``.
    """
    parents: dict[Source, tuple[SourceCombination, Source] | None] = {target: None}
    queue, pushed = deque([target]), 0
    while queue and pushed < demand:
        source = queue.popleft()
        path, sender = [], source
        while edge := parents[sender]:
            path.append((sender, *edge))
            sender = edge[1]
        for pool in pools_by_source[source]:
            amount = min(
                [
                    demand - pushed,
                    residual[pool],
                    *(flow[shared_pool][sender] for sender, shared_pool, _ in path),
                ]
            )
            residual[pool] -= amount
            flow[pool][source] += amount
            for sender, shared_pool, receiver in path:
                flow[shared_pool][sender] -= amount
                flow[shared_pool][receiver] += amount
            pushed += amount
            for neighbour, allocated in flow[pool].items():
                if (
                    allocated
                    and neighbour not in parents
                    and neighbour not in unreachable
                ):
                    parents[neighbour] = pool, source
                    queue.append(neighbour)
    if not pushed:
        unreachable.update(parents)
    return pushed
