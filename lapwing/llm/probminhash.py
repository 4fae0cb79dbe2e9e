"""Probability Jaccard similarity of weighted sets: signatures, upper bounds and exact values.

The signatures follow Ertl, "ProbMinHash" (IEEE TKDE, 2020); the similarity is that of Moulton and
Jiang, "Maximally Consistent Sampling and the Jaccard Index of Probability Distributions" (2018).
With equal weights, it reduces to the standard Jaccard similarity.
"""

import numpy as np

from lapwing.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    bounds_to_segment_ids,
    reduce_per_run,
    find_run_bounds,
)
from lapwing.llm.text import Bags

Bag = tuple[np.ndarray, np.ndarray]

_BLOCK_COLUMNS = 2048


def compute_signatures(bags: Bags, n_registers: int) -> np.ndarray:
    """Compute a signature per bag. A register's collision probability equals the bags' similarity.

    Each element generates arrivals at random registers as a Poisson process whose rate is its
    weight, and each register stores the element that arrives first. An element stops drawing once
    its arrival time passes the largest register minimum, which in a long text takes a single draw.
    """
    n_bags = len(bags.bounds) - 1
    min_times = np.full(n_bags * n_registers, np.inf)
    signatures = np.zeros(n_bags * n_registers, np.uint64)
    rows = bounds_to_segment_ids(bags.bounds)
    elements = bags.elements
    rates = bags.weights
    last_times, n_draws = np.zeros(len(elements)), 0
    while len(elements):
        # Short texts need many draws per element, so draw in batches of increasing size.
        draw_ids = np.arange(n_draws + 1, n_draws + 2 + n_draws // 4, dtype=np.uint64)
        draws = mix64(elements + GOLDEN_GAMMA * draw_ids[:, None]).view(np.int64)
        neg_intervals = np.log((draws >> 16) * 2.0**-48 + (0.5 + 2.0**-49)) / rates
        times = last_times - (
            np.cumsum(neg_intervals, axis=0) if len(draw_ids) > 1 else neg_intervals
        )
        slots = (rows * n_registers + ((draws & 0xFFFF) * n_registers >> 16)).ravel()
        np.minimum.at(min_times, slots, times.ravel())
        min_indices = np.flatnonzero(times.ravel() == min_times[slots])
        signatures[slots[min_indices]] = elements.take(min_indices, mode="wrap")

        active = np.flatnonzero(
            times[-1] < min_times.reshape(n_bags, n_registers).max(axis=1)[rows]
        )
        rows = rows[active]
        elements = elements[active]
        rates = rates[active]
        last_times = times[-1][active]
        n_draws += len(draw_ids)
    return signatures.reshape(n_bags, n_registers)


def similarity(left: Bag, right: Bag) -> float:
    """Compute the exact probability Jaccard similarity of two (elements, weights) bags."""
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    order = np.argsort(x / y, kind="stable")
    x, y = x[order], y[order]
    # Relative to a shared element, earlier elements weigh more in `right` and the rest in `left`.
    x_suffix_sum = left[1].sum() - (np.cumsum(x) - x)
    y_prefix_sum = right[1].sum() - y.sum() + (np.cumsum(y) - y)
    return float(np.sum(1 / (x_suffix_sum / x + y_prefix_sum / y)))


def similarity_upper_bounds(
    bags: Bags, left: np.ndarray, right: np.ndarray, groups: np.ndarray
) -> np.ndarray:
    """Compute a similarity upper bound for each `left` and `right` bag from different groups.

    If the shared elements make up fractions a and b of two bags' weights, their similarity is at
    most ab / (a + b - ab), with equality for equal weights. Both fractions are matrix products.
    """
    rows = bounds_to_segment_ids(bags.bounds)
    normalised_weights = bags.weights / np.bincount(rows, bags.weights)[rows]
    order = np.argsort(bags.elements)
    runs = find_run_bounds(bags.elements[order])
    group_ids = groups[rows[order]]
    shared = order[
        reduce_per_run(np.minimum, group_ids, runs)
        < reduce_per_run(np.maximum, group_ids, runs)
    ]
    runs = find_run_bounds(bags.elements[shared])

    a, b = np.zeros((2, len(left), len(right)), np.float32)
    for start in range(0, len(runs) - 1, _BLOCK_COLUMNS):
        bounds = runs[start : start + _BLOCK_COLUMNS + 1]
        entries = shared[bounds[0] : bounds[-1]]
        block = np.zeros((len(groups), len(bounds) - 1), np.float32)
        block[rows[entries], bounds_to_segment_ids(bounds)] = normalised_weights[
            entries
        ]
        a += block[left] @ np.sign(block[right]).T
        b += np.sign(block[left]) @ block[right].T
    return a * b / np.maximum(a + b - a * b, 1e-9)
