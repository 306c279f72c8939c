"""The cutting-stock problem on a histogram of lengths, solved by column generation (Gilmore and Gomory, 1961).

The problem has one constraint per length, so its size depends on the bin capacity rather than the number of items.
"""

from collections import Counter
from collections.abc import Mapping

import numpy as np

EPSILON = 1e-9

# Column generation stops once the linear program (LP) is proven to be within this relative gap of its optimum.
OPTIMALITY_GAP = 1e-4

Pattern = tuple[int, ...]


def length_ceilings(histogram: Mapping[int, int], max_buckets: int) -> dict[int, int]:
    """Map each length to a rounded-up bucket size, using at most `max_buckets` distinct sizes.

    Repeatedly merges the bucket that adds the least padding when rounded up to the next size. Common lengths therefore
    stay exact, as do short lengths when they make up a large share of the total.
    """
    lengths = sorted(histogram)
    sizes = np.array(lengths, np.int64)
    counts = np.array([histogram[length] for length in lengths], float)
    while len(sizes) > max_buckets:
        merge_index = int((counts[:-1] * np.diff(sizes)).argmin())
        counts[merge_index + 1] += counts[merge_index]
        sizes = np.delete(sizes, merge_index)
        counts = np.delete(counts, merge_index)
    return dict(zip(lengths, sizes[np.searchsorted(sizes, lengths)].tolist()))


def plan_patterns(demand: Mapping[int, int], capacity: int) -> dict[Pattern, int]:
    """Return the bin count for each pattern of lengths, meeting the demand exactly with a near-minimal number of bins.

    The LP solution is rounded down. The remainder, less than one bin per length, is packed with best-fit decreasing.
    """
    if not demand:
        return {}
    lengths = np.array(sorted(demand, reverse=True))
    remaining = np.array([demand[length] for length in lengths])
    patterns, bin_counts = solve_relaxation(lengths, remaining, capacity)
    plan: Counter[Pattern] = Counter()
    for pattern, bin_count in zip(patterns, bin_counts):
        in_pattern = pattern > 0
        copies = min(
            int(bin_count + 1e-6),
            int((remaining[in_pattern] // pattern[in_pattern]).min()),
        )
        if copies > 0:
            plan[tuple(np.repeat(lengths, pattern).tolist())] += copies
            remaining = remaining - copies * pattern
    plan.update(_best_fit(np.repeat(lengths, remaining).tolist(), capacity))
    return dict(plan)


def solve_relaxation(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation, returning the patterns (rows of counts per length) and their fractional bin counts.

    Minimizes the number of bins with the revised simplex method. A knapsack subproblem over the dual prices generates
    the entering columns.
    """
    # Perturb the demand slightly to avoid ties between pivots, which could cause cycling.
    perturbed_demand = demand * (
        1 + 1e-9 * np.random.default_rng(0).random(len(demand))
    )
    patterns = _initial_basis(lengths, perturbed_demand, capacity)
    basis_inverse = np.linalg.inv(patterns.T)
    bin_counts = np.maximum(basis_inverse @ perturbed_demand, 0)
    lower_bound = float(lengths @ demand) / capacity
    while True:
        dual_prices = basis_inverse.sum(axis=0)
        columns = price_patterns(lengths, dual_prices, capacity).astype(float)
        column_values = columns @ dual_prices
        lower_bound = max(lower_bound, bin_counts.sum() / max(column_values.max(), 1))
        if bin_counts.sum() <= lower_bound * (1 + OPTIMALITY_GAP):
            return patterns, bin_counts
        entry_threshold = 1 + (column_values.max() - 1) / 4
        while column_values.max() > entry_threshold:
            entering_column = columns[column_values.argmax()]
            nonzero = np.flatnonzero(entering_column)
            direction = basis_inverse[:, nonzero] @ entering_column[nonzero]
            candidate_rows = np.flatnonzero(direction > 1e-7)
            leaving = candidate_rows[
                (bin_counts[candidate_rows] / direction[candidate_rows]).argmin()
            ]
            step = bin_counts[leaving] / direction[leaving]
            pivot_row = basis_inverse[leaving] / direction[leaving]
            changed_rows = np.flatnonzero(np.abs(direction) > EPSILON**1.5)
            basis_inverse[changed_rows] -= np.outer(direction[changed_rows], pivot_row)
            bin_counts = np.maximum(bin_counts - step * direction, 0)
            patterns[leaving], bin_counts[leaving], basis_inverse[leaving] = (
                entering_column,
                step,
                pivot_row,
            )
            column_values -= (column_values.max() - 1) * np.einsum(
                "ij,j->i", columns, pivot_row
            )


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length.

    Solves an unbounded knapsack by dynamic programming over capacity. Lengths are added in ascending order, in
    quantities of 1, 2, 4 and so on. Lengths dominated by a combination of shorter ones are skipped.
    """
    best_values, last_item, last_quantity = np.zeros(capacity + 1), *np.zeros(
        (2, capacity + 1), np.int64
    )
    for item in np.argsort(lengths).tolist():
        length, price = int(lengths[item]), float(prices[item])
        if price > best_values[length] + EPSILON:
            for quantity in (
                1 << power for power in range((capacity // length).bit_length())
            ):
                candidate_values = best_values[: -quantity * length] + quantity * price
                improved = np.flatnonzero(
                    candidate_values > best_values[quantity * length :] + EPSILON
                )
                capacities = improved + quantity * length
                (
                    best_values[capacities],
                    last_item[capacities],
                    last_quantity[capacities],
                ) = (candidate_values[improved], item, quantity)
    patterns = np.eye(len(lengths), dtype=np.int64)
    capacities = capacity - lengths
    while last_quantity[capacities].any():
        patterns[np.arange(len(lengths)), last_item[capacities]] += last_quantity[
            capacities
        ]
        capacities = (
            capacities - last_quantity[capacities] * lengths[last_item[capacities]]
        )
    return patterns


def _initial_basis(
    lengths: np.ndarray, demand: np.ndarray, capacity: int
) -> np.ndarray:
    """Build a feasible basis with one pattern per length. Each is filled greedily and used until a length's demand is met."""
    patterns = np.zeros((len(lengths), len(lengths)), np.int64)
    remaining = demand.astype(float)
    pending_items = np.argsort(-lengths).tolist()
    for pattern in patterns:
        free_space = capacity
        for item in pending_items:
            pattern[item], free_space = divmod(free_space, int(lengths[item]))
        nonzero = np.flatnonzero(pattern)
        exhausted_item = int(nonzero[(remaining[nonzero] / pattern[nonzero]).argmin()])
        remaining = np.maximum(
            remaining - pattern * remaining[exhausted_item] / pattern[exhausted_item], 0
        )
        pending_items.remove(exhausted_item)
    return patterns


def _best_fit(descending_lengths: list[int], capacity: int) -> list[Pattern]:
    free_space = np.full(len(descending_lengths), capacity)
    bins: dict[int, list[int]] = {}
    for length in descending_lengths:
        best_bin = int(
            np.where(free_space >= length, free_space, capacity + 1).argmin()
        )
        free_space[best_bin] -= length
        bins.setdefault(best_bin, []).append(length)
    return [tuple(contents) for contents in bins.values()]
