"""Data mix planning on aggregates: compute per-source quotas and allocate tokens to fill them.

A *pattern* is the set of sources that a document belongs to. All sizes are aggregated per source or
per pattern, so the cost is independent of the number of documents.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
Pattern = tuple[Source, ...]

# The marginal cost of a pattern's tokens increases in this many steps per epoch.
STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_epochs: int,
) -> dict[Source, float]:
    """Split `total` by weight, redistributing any excess over `max_epochs` times a source's size.

    Sources without a weight get zero. If every source is capped, the remainder is unallocated.
    """
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("Weights cannot be negative.")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, 0.0)
    remaining_budget = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        target = min(
            remaining_budget * active_weights[source] / remaining_weight,
            max_epochs * sizes[source],
        )
        targets[source] = float(target)
        remaining_budget = remaining_budget - target
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def allocate_tokens(
    sizes: Mapping[Pattern, int], quotas: Mapping[Source, int], max_epochs: int
) -> dict[Pattern, dict[Source, int]]:
    """Allocate each pattern's tokens to its sources using min-cost max-flow.

    A pattern's supply is `max_epochs` times its size, split into tiers of 1 / `STEPS_PER_EPOCH` of
    that size, and a token in tier k costs k. This convex cost avoids repeating text while less-used
    text could fill the quota, even if that requires reassigning other sources' allocations.

    Uses successive shortest paths. Only supply arcs have a cost, so a path's cost is that of its
    first arc, and adding the tiers in order yields the paths in order of cost.
    """
    flow = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    patterns_by_source = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            patterns_by_source[source].append(pattern)
    demand = dict(quotas)
    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        residual_supply = {
            pattern: size * step // STEPS_PER_EPOCH - sum(flow[pattern].values())
            for pattern, size in sizes.items()
        }
        for sink in demand:
            while demand[sink] and (
                path := _find_augmenting_path(
                    sink, patterns_by_source, residual_supply, flow
                )
            ):
                reverse_arcs = [
                    (next_arc[0], arc[1]) for arc, next_arc in zip(path, path[1:])
                ]
                reverse_capacities = [
                    flow[pattern][source] for pattern, source in reverse_arcs
                ]
                bottleneck = min(
                    demand[sink], residual_supply[path[0][0]], *reverse_capacities
                )
                for pattern, source in path:
                    flow[pattern][source] += bottleneck
                for pattern, source in reverse_arcs:
                    flow[pattern][source] -= bottleneck
                residual_supply[path[0][0]] -= bottleneck
                demand[sink] -= bottleneck
    return flow


def _find_augmenting_path(
    sink: Source,
    patterns_by_source: Mapping[Source, list[Pattern]],
    residual_supply: Mapping[Pattern, int],
    flow: Mapping[Pattern, Mapping[Source, int]],
) -> list[tuple[Pattern, Source]]:
    """Return the (pattern, source) arcs from a pattern with residual supply to `sink`, or `[]`.

    Each subsequent pattern on the path reassigns flow from the previous source to the next one.
    """
    paths, queue = {sink: []}, deque([sink])
    while queue:
        source = queue.popleft()
        for pattern in patterns_by_source[source]:
            path = [(pattern, source), *paths[source]]
            if residual_supply[pattern]:
                return path
            for other_source, allocated in flow[pattern].items():
                if allocated and other_source not in paths:
                    paths[other_source] = path
                    queue.append(other_source)
    return []
