"""Column generation solver for the cutting-stock problem on a histogram of item widths.

See Gilmore and Gomory, "A linear programming approach to the cutting-stock problem" (1961). The
running time depends only on the bin capacity, not on the number of items.
"""

from __future__ import annotations

import numpy as np

_EPSILON = 1e-9


def plan_bins(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return ``(pattern, bin count)`` pairs that meet the demand exactly.

    A pattern holds the number of items of each width in one bin. ``widths`` must be ascending.
    The LP solution is rounded down, then rounded up where demand remains, largest fractional part
    first. Any remaining items are packed greedily, widest first.
    """
    patterns, lp_counts = solve_relaxation(widths, demand, capacity)
    remaining = demand.astype(np.int64)
    bin_counts = np.zeros(len(lp_counts), np.int64)
    for rounded in (np.floor(lp_counts + _EPSILON), np.ceil(lp_counts - _EPSILON)):
        for i in np.argsort(np.floor(lp_counts) - lp_counts, kind="stable"):
            extra_bins = min(
                int(rounded[i]) - bin_counts[i], _max_repeats(patterns[i], remaining)
            )
            if extra_bins > 0:
                bin_counts[i] += extra_bins
                remaining -= extra_bins * patterns[i]
    plan = [
        (pattern, int(count)) for pattern, count in zip(patterns, bin_counts) if count
    ]
    while remaining.any():
        pattern = _fill_widest_first(widths, remaining, capacity)
        plan.append((pattern, _max_repeats(pattern, remaining)))
        remaining -= plan[-1][1] * pattern
    return plan


def solve_relaxation(
    widths: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-4
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation and return the patterns and their fractional bin counts.

    Uses the revised simplex method, with ``gap`` as the relative optimality tolerance. Each
    iteration solves a knapsack subproblem over the dual prices, and the best pattern enters the
    basis as long as its value exceeds its cost of one bin.
    """
    patterns, bin_counts, basis_inverse = _build_initial_basis(widths, demand, capacity)
    lower_bound = widths @ demand.astype(float) / capacity
    # The iteration limit guards against cycling. Every basis is feasible, so hitting the limit
    # can only result in extra padding.
    for _ in range(50 * len(widths)):
        prices = basis_inverse.sum(axis=0)
        pattern_value, pattern = find_best_pattern(widths, prices, capacity)
        lower_bound = max(lower_bound, prices @ demand / max(pattern_value, 1))
        if bin_counts.sum() <= lower_bound * (1 + gap) + _EPSILON:
            break
        direction = _to_basis_coordinates(basis_inverse, pattern)
        candidates = np.flatnonzero(direction > 1e-7)
        leaving = candidates[
            np.argmin((bin_counts[candidates] + _EPSILON) / direction[candidates])
        ]
        step = bin_counts[leaving] / direction[leaving]
        bin_counts = np.maximum(bin_counts - step * direction, 0)
        patterns[leaving], bin_counts[leaving] = pattern, step
        _pivot(basis_inverse, direction, leaving)
    return patterns, bin_counts


def find_best_pattern(
    widths: np.ndarray, prices: np.ndarray, capacity: int
) -> tuple[float, np.ndarray]:
    """Solve the unbounded knapsack by dynamic programming and return ``(value, pattern)``."""
    price_by_width = np.zeros(capacity + 1)
    price_by_width[widths] = np.maximum(prices, 0)
    best_value = np.zeros(capacity + 1)
    last_width = [0] * (capacity + 1)
    for size in range(1, capacity + 1):
        candidate_values = price_by_width[size:0:-1] + best_value[:size]
        prev_size = candidate_values.argmax()
        best_value[size], last_width[size] = (
            candidate_values[prev_size],
            size - prev_size,
        )
    item_counts = np.zeros(capacity + 1, np.int64)
    size = capacity
    while size:
        item_counts[last_width[size]] += price_by_width[last_width[size]] > 0
        size -= last_width[size]
    return best_value[capacity], item_counts[widths]


def _build_initial_basis(
    widths: np.ndarray, demand: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return greedy initial patterns, their bin counts and the basis inverse.

    Each pattern exhausts the demand for one width, which makes the basis invertible.
    """
    basis_inverse = np.eye(len(widths))
    remaining = demand.astype(float)
    supply = np.full(len(widths), capacity)
    patterns = np.zeros((len(widths), len(widths)), np.int64)
    bin_counts = np.zeros(len(widths))
    for _ in widths:
        pattern = _fill_widest_first(widths, supply, capacity)
        nonzero = np.flatnonzero(pattern)
        row = nonzero[np.argmin(remaining[nonzero] / pattern[nonzero])]
        patterns[row], bin_counts[row], supply[row] = (
            pattern,
            remaining[row] / pattern[row],
            0,
        )
        remaining = np.maximum(remaining - bin_counts[row] * pattern, 0)
        _pivot(basis_inverse, _to_basis_coordinates(basis_inverse, pattern), row)
    return patterns, bin_counts, basis_inverse


def _to_basis_coordinates(basis_inverse: np.ndarray, pattern: np.ndarray) -> np.ndarray:
    # Avoid multithreaded BLAS calls: they can deadlock in a process that forked to launch Spark.
    nonzero = np.flatnonzero(pattern)
    return (basis_inverse[:, nonzero] * pattern[nonzero]).sum(axis=1)


def _pivot(basis_inverse: np.ndarray, direction: np.ndarray, leaving: int) -> None:
    pivot_row = basis_inverse[leaving] / direction[leaving]
    basis_inverse -= np.outer(direction, pivot_row)
    basis_inverse[leaving] = pivot_row


def _fill_widest_first(
    widths: np.ndarray, supply: np.ndarray, free_capacity: int
) -> np.ndarray:
    pattern = np.zeros(len(widths), np.int64)
    while len(
        candidates := np.flatnonzero((widths <= free_capacity) & (pattern < supply))
    ):
        widest = candidates[-1]
        pattern[widest] = min(supply[widest], free_capacity // widths[widest])
        free_capacity -= pattern[widest] * widths[widest]
    return pattern


def _max_repeats(pattern: np.ndarray, supply: np.ndarray) -> int:
    return int((supply[pattern > 0] // pattern[pattern > 0]).min())
