"""Solve the cutting-stock problem for a histogram of item sizes using column generation.

Runtime depends only on the bin capacity, not on the number of items in the histogram.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter

import numpy as np

# Sizes of the items packed into one bin, in descending order.
Pattern = tuple[int, ...]

_EPSILON = 1e-6
_OPTIMALITY_GAP = 1e-4
_MAX_PRICING_ROUNDS = 200
_COLUMNS_PER_PRICING = 64


def plan_bins(demand: dict[int, int], capacity: int) -> Counter[Pattern]:
    """Return the bin count per pattern needed to pack exactly ``demand[size]`` items of each size.

    The LP solution is rounded down, then rounded up where enough items remain. The few leftover
    items are packed with best-fit decreasing.
    """
    plan, remaining = Counter(), Counter(demand)

    def allocate_bins(pattern: Pattern, max_bins: int) -> None:
        size_counts = Counter(pattern)
        num_bins = min(
            max_bins, *(remaining[size] // count for size, count in size_counts.items())
        )
        plan[pattern] += num_bins
        remaining.subtract(
            {size: num_bins * count for size, count in size_counts.items()}
        )

    if not demand:
        return plan
    # A gap tighter than half a bin would be lost to rounding anyway.
    half_bin_gap = capacity / 2 / sum(size * count for size, count in demand.items())
    bin_counts = solve_relaxation(demand, capacity, max(_OPTIMALITY_GAP, half_bin_gap))
    for pattern, bin_count in bin_counts.items():
        allocate_bins(pattern, int(bin_count))
    for pattern in sorted(bin_counts, key=lambda pattern: -(bin_counts[pattern] % 1)):
        if bin_counts[pattern] % 1 >= 0.5 or sum(pattern) == capacity:
            allocate_bins(pattern, 1)
    return plan + Counter(
        _pack_best_fit(sorted(remaining.elements(), reverse=True), capacity)
    )


def solve_relaxation(
    demand: dict[int, int],
    capacity: int,
    gap: float = _OPTIMALITY_GAP,
    pricings: int = _MAX_PRICING_ROUNDS,
) -> dict[Pattern, float]:
    """Minimize the bin count in the LP relaxation using the revised simplex method.

    Stops at a relative optimality gap of ``gap`` or after ``pricings`` pricing rounds. Every
    intermediate basis is feasible, so stopping early only adds padding.
    """
    sizes = np.array(sorted(demand))
    size_to_row = dict(zip(sizes.tolist(), range(len(sizes)), strict=True))
    # Add a small random perturbation to the demand to prevent cycling among degenerate bases.
    perturbation = 1e-6 * (1 + np.random.default_rng(0).random(len(sizes)))
    perturbed_demand = np.array([demand[size] for size in size_to_row]) + perturbation

    basis, bin_counts = _build_initial_basis(sizes, perturbed_demand, capacity)
    basis_inv = np.linalg.inv(
        np.array([_pattern_to_column(pattern, sizes) for pattern in basis]).T
    )
    lower_bound = perturbed_demand @ sizes / capacity
    for _ in range(pricings):
        duals = basis_inv.sum(axis=0)
        max_value, patterns = _solve_pricing_problem(sizes, duals, capacity)
        # Scaling the duals so that no pattern's value exceeds 1 gives a lower bound on the optimum.
        lower_bound = max(lower_bound, bin_counts.sum() / max_value)
        for pattern in patterns:
            rows = [size_to_row[size] for size in pattern]
            if duals[rows].sum() <= 1 + _EPSILON:
                continue
            direction = basis_inv[:, rows].sum(axis=1)
            candidates = np.flatnonzero(direction > _EPSILON)
            leaving = candidates[
                np.argmin(bin_counts[candidates] / direction[candidates])
            ]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inv[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > _EPSILON**2)
            basis_inv[nonzero_rows] -= direction[nonzero_rows, None] * pivot_row
            duals -= (direction.sum() - 1) * pivot_row
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            basis[leaving], bin_counts[leaving], basis_inv[leaving] = (
                pattern,
                step,
                pivot_row,
            )
        if bin_counts.sum() <= lower_bound * (1 + gap):
            break
    return dict(zip(basis, bin_counts.tolist(), strict=True))


def _pattern_to_column(pattern: Pattern, sizes: np.ndarray) -> np.ndarray:
    return np.bincount(np.searchsorted(sizes, pattern), minlength=len(sizes))


def _build_initial_basis(
    sizes: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[list[Pattern], np.ndarray]:
    """Build a feasible basis greedily, repeating each largest-first pattern until a size runs out."""
    remaining = demand.copy()
    available_sizes = sizes.tolist()
    basis, bin_counts = [], []
    while available_sizes:
        pattern, free_space = (), capacity
        while num_fitting := bisect_right(available_sizes, free_space):
            pattern += (available_sizes[num_fitting - 1],)
            free_space -= pattern[-1]
        column = _pattern_to_column(pattern, sizes)
        used_rows = np.flatnonzero(column)
        limiting_row = used_rows[np.argmin(remaining[used_rows] / column[used_rows])]
        basis.append(pattern)
        bin_counts.append(remaining[limiting_row] / column[limiting_row])
        remaining = np.maximum(remaining - bin_counts[-1] * column, 0)
        available_sizes.remove(sizes[limiting_row])
    return basis, np.array(bin_counts)


def _solve_pricing_problem(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> tuple[float, list[Pattern]]:
    """Solve an unbounded knapsack and return the maximum bin value and the highest-value patterns."""
    value_by_size = np.zeros(capacity + 1)
    value_by_size[sizes] = np.maximum(duals, 0)
    best_values = np.zeros(capacity + 1)
    best_patterns = [()]
    for space in range(1, capacity + 1):
        candidates = value_by_size[space:0:-1] + best_values[:space]
        rest = int(candidates.argmax())
        best_values[space] = candidates[rest]
        best_patterns.append(
            (space - rest, *best_patterns[rest])
            if value_by_size[space - rest]
            else best_patterns[rest]
        )
    pattern_values = duals + best_values[capacity - sizes]
    top_sizes = sizes[
        np.argsort(-pattern_values, kind="stable")[:_COLUMNS_PER_PRICING]
    ].tolist()
    patterns = (
        sorted((size, *best_patterns[capacity - size]), reverse=True)
        for size in top_sizes
    )
    return best_values[capacity], list(dict.fromkeys(map(tuple, patterns)))


def _pack_best_fit(items: list[int], capacity: int) -> list[Pattern]:
    bins = [[] for _ in items]
    free_space = np.full(len(items), capacity)
    for size in items:
        best_bin = np.where(free_space >= size, free_space, capacity + 1).argmin()
        bins[best_bin].append(size)
        free_space[best_bin] -= size
    return [tuple(contents) for contents in bins if contents]
