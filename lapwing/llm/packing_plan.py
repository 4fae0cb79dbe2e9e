"""Sequence packing plans computed from a histogram of item lengths.

This follows Krell, Kosec, Perez and Fitzgibbon, "Efficient Sequence Packing without
Cross-contamination" (2021). The cost depends on the number of distinct lengths, not of documents.
"""

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np

# The lengths in a sequence, longest first.
Combination = tuple[int, ...]

_TOLERANCE = 1e-12


def plan_sequences(histogram: np.ndarray, max_depth: int = 3) -> Counter[Combination]:
    """Return a repeat count for each combination such that every item is packed exactly once.

    ``histogram[n]`` counts the items of length n, and its last index is the sequence capacity.
    Combinations of up to `max_depth` lengths that exactly fill a sequence get the repeat counts that
    best fit the histogram. The counts are rounded, and the remaining items are packed greedily.
    """
    capacity = len(histogram) - 1
    combinations = list(
        _enumerate_exact_fits(capacity, capacity, max_depth, histogram > 0)
    )
    packing_matrix = np.zeros((capacity + 1, len(combinations)))
    for column, combination in enumerate(combinations):
        np.add.at(packing_matrix[:, column], list(combination), 1)
    # Weight long items more heavily, since they are harder to pack when left over.
    weights = np.sqrt(np.arange(capacity + 1) / capacity)
    repeats = non_negative_least_squares(
        packing_matrix * weights[:, None], histogram * weights
    )

    plan = Counter()
    remaining_counts = histogram.copy()

    def add_to_plan(combination: Combination, max_repeats: float = np.inf) -> None:
        required = Counter(combination)
        num_repeats = int(
            min(
                max_repeats,
                *(
                    remaining_counts[length] // count
                    for length, count in required.items()
                )
            )
        )
        plan[combination] += num_repeats
        for length, count in required.items():
            remaining_counts[length] -= num_repeats * count

    for column in sorted(
        np.flatnonzero(repeats >= 0.5), key=lambda column: -repeats[column]
    ):
        add_to_plan(combinations[column], max_repeats=np.floor(repeats[column] + 0.5))
    while remaining_counts.any():
        add_to_plan(_pack_longest_first(remaining_counts))
    return +plan


def drop_underfilled_sequences(
    plan: Counter[Combination], length_fractions: np.ndarray, max_padding: float
) -> Counter[Combination]:
    """Drop just enough of the least-filled sequences to bring the plan's padding within `max_padding`.

    ``length_fractions[n]`` is the mean fraction of a sequence that an item of length n actually
    occupies. Padding is measured relative to the total length of all items, with an allowance of
    one sequence because the last is rarely full.
    """
    fill_ratios = {
        combination: length_fractions[list(combination)].sum() for combination in plan
    }
    total_fill = sum(
        fill_ratios[combination] * repeats for combination, repeats in plan.items()
    )
    excess_padding = plan.total() - total_fill * (1 + max_padding) - 1
    dropped = Counter()
    for combination in sorted(plan, key=fill_ratios.get):
        if excess_padding <= 0:
            break
        padding = 1 - fill_ratios[combination]
        dropped[combination] = min(
            plan[combination], math.ceil(excess_padding / padding)
        )
        excess_padding -= dropped[combination] * padding
    return plan - dropped


def non_negative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Return the x >= 0 that minimizes ``||matrix @ x - target||``, using the Lawson-Hanson method.

    The solution has no more non-zero entries than the matrix has rows, so rounding adds little error.
    """
    solution = np.zeros(matrix.shape[1])
    passive_set = np.zeros(0, np.int64)
    gradient_tolerance = _TOLERANCE * len(target) * np.abs(target).max()
    for _ in range(3 * len(solution)):
        neg_gradient = (
            target - matrix[:, passive_set] @ solution[passive_set]
        ) @ matrix
        neg_gradient[passive_set] = 0
        if neg_gradient.max() <= gradient_tolerance:
            break
        passive_set = np.append(passive_set, neg_gradient.argmax())
        while len(passive_set):
            columns = matrix[:, passive_set]
            current = solution[passive_set]
            optimum = np.linalg.solve(columns.T @ columns, target @ columns)
            if (optimum > 0).all():
                solution[passive_set] = optimum
                break
            # Step towards the optimum until the first entry reaches zero, then move it to the active set.
            step_sizes = np.where(
                optimum <= 0,
                current / np.maximum(current - optimum, _TOLERANCE),
                np.inf,
            )
            solution[passive_set] = np.maximum(
                current + step_sizes.min() * (optimum - current), 0
            )
            solution[passive_set[step_sizes.argmin()]] = 0
            passive_set = passive_set[solution[passive_set] > 0]
    return solution


def _enumerate_exact_fits(
    capacity: int, max_length: int, max_depth: int, is_present: np.ndarray
) -> Iterator[Combination]:
    """Yield the combinations of up to `max_depth` observed lengths that sum to exactly `capacity`."""
    if capacity == 0:
        yield ()
    for length in range(min(capacity, max_length), 0, -1):
        if length * max_depth < capacity:
            break
        if is_present[length]:
            for rest in _enumerate_exact_fits(
                capacity - length, length, max_depth - 1, is_present
            ):
                yield (length, *rest)


def _pack_longest_first(remaining_counts: np.ndarray) -> Combination:
    """Greedily fill one sequence, always taking the longest remaining item that fits."""
    remaining_capacity = len(remaining_counts) - 1
    combination = []
    for length in np.flatnonzero(remaining_counts)[::-1].tolist():
        count = min(int(remaining_counts[length]), remaining_capacity // length)
        combination += [length] * count
        remaining_capacity -= count * length
    return tuple(combination)
