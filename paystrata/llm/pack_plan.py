"""Plan sequence packing using only a histogram of chunk lengths.

This follows Krell, Kosec, Perez and Fitzgibbon (2021). A pattern is up to three lengths that fill
a sequence exactly. Non-negative least squares finds the repeat count of each pattern that best
reproduces the histogram. The counts are rounded, and the remaining chunks are packed with best-fit
decreasing. The cost depends on the sequence capacity, not on the size of the corpus.
"""

import math
from bisect import bisect_left, insort
from collections import Counter

import numpy as np

# Bounds the solver's memory. A capacity of 2,048 has 350,550 patterns, so all of them are used.
MAX_PATTERNS = 400_000

# The fit has converged when ten iterations change it by less than this fraction of the histogram.
_TOLERANCE = 1e-4
_CONVERGENCE_CHECK_INTERVAL = 10

# Maps each combination of lengths to the number of sequences that use it.
Plan = Counter[tuple[int, ...]]


def plan_packing(
    histogram: np.ndarray, capacity: int, max_patterns: int = MAX_PATTERNS
) -> Plan:
    """Plan sequences holding exactly ``histogram[n]`` chunks of each length n up to ``capacity``."""
    patterns = enumerate_exact_patterns(histogram, capacity, max_patterns)
    plan, remaining = round_repeats(
        patterns, fit_repeats(patterns, histogram), histogram
    )
    return plan + pack_best_fit_decreasing(remaining, capacity)


def enumerate_exact_patterns(
    histogram: np.ndarray, capacity: int, max_patterns: int = MAX_PATTERNS
) -> np.ndarray:
    """Return descending triples of observed lengths that sum to ``capacity``; 0 is an empty slot.

    If there are more than ``max_patterns``, three-chunk patterns are uniformly downsampled. This
    only reduces the search space: chunks not covered by any pattern are packed best-fit.
    """
    is_present = histogram > 0
    is_present[0] = True

    def build_patterns(longest: int) -> np.ndarray:
        remaining = capacity - longest
        middle = np.arange(min(longest, remaining), (remaining + 1) // 2 - 1, -1)
        middle = middle[is_present[middle] & is_present[remaining - middle]]
        return np.column_stack(
            [np.full(len(middle), longest), middle, remaining - middle]
        )

    lengths = np.flatnonzero(histogram)
    sample_rate = max_patterns / max(
        sum(len(build_patterns(longest)) for longest in lengths), 1
    )
    rng = np.random.default_rng(0)
    sampled = [
        patterns[(patterns[:, 2] == 0) | (rng.random(len(patterns)) < sample_rate)]
        for patterns in map(build_patterns, lengths)
    ]
    return np.concatenate([np.empty((0, 3), np.int64), *sampled])


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit non-negative repeat counts that minimize the weighted squared error against the histogram.

    Each length is weighted by the inverse of its count so that rare lengths are also fitted. The
    solver is projected gradient descent with momentum and a per-pattern step size.
    """
    slots = np.ascontiguousarray(patterns.T)
    weights = np.divide(
        1.0, histogram, out=np.zeros(len(histogram)), where=histogram > 0
    )

    def count_lengths(repeats: np.ndarray) -> np.ndarray:
        return sum(np.bincount(lengths, repeats, len(histogram)) for lengths in slots)

    def back_project(residual: np.ndarray) -> np.ndarray:
        return (weights * residual)[slots].sum(axis=0)

    curvature = back_project(count_lengths(np.ones(len(patterns))))
    repeats = lookahead = np.zeros(len(patterns))
    step, delta = 0, math.inf
    while delta > _TOLERANCE * histogram.sum():
        previous_counts = count_lengths(repeats)
        for step in range(step + 1, step + 1 + _CONVERGENCE_CHECK_INTERVAL):
            updated = np.maximum(
                lookahead
                + back_project(histogram - count_lengths(lookahead)) / curvature,
                0,
            )
            repeats, lookahead = updated, updated + (step - 1) / (step + 2) * (
                updated - repeats
            )
        delta = np.abs(count_lengths(repeats) - previous_counts)[1:].sum()
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[Plan, np.ndarray]:
    """Round repeats without exceeding the histogram, and return the plan and residual histogram.

    Each pattern's rounding error carries over to the next, which usually has the same longest chunk.
    Patterns with long chunks are allocated first, since those are the hardest to place later.
    """
    rounded = np.diff(np.rint(np.cumsum(repeats)), prepend=0).astype(np.int64)
    plan, remaining = Plan(), histogram.tolist()
    for row in np.flatnonzero(rounded)[::-1]:
        pattern = tuple(length for length in patterns[row].tolist() if length)
        count = min(
            int(rounded[row]), *(remaining[n] // pattern.count(n) for n in pattern)
        )
        plan[pattern] = count
        for length in pattern:
            remaining[length] -= count
    return +plan, np.array(remaining)


def pack_best_fit_decreasing(histogram: np.ndarray, capacity: int) -> Plan:
    """Pack each chunk, longest first, into the fullest sequence that still has room for it.

    Identical sequences are tracked as a single ``(free_space, pattern, count)`` entry.
    """
    sequences = [(capacity, (), int(histogram.sum()))]
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space, pattern, count = sequences.pop(
                bisect_left(sequences, (length,))
            )
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            remaining -= per_sequence * n_filled
            insort(
                sequences,
                (
                    free_space - per_sequence * length,
                    pattern + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(sequences, (free_space, pattern, count - n_filled))
    plan = Plan()
    for _, pattern, count in sequences:
        plan[pattern] += count
    del plan[()]
    return plan
