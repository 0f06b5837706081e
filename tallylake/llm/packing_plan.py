"""Plans sequence packing from the chunk length histogram alone, so the cost is independent of the data size.

Follows Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021): non-negative least
squares over all combinations of up to three lengths that fill the window exactly.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np

_PASSES = 12
_STEPS_PER_PASS = 60
# A combination is added only if the summed residual of its lengths exceeds this many chunks.
_MIN_GAIN = 0.25


class Layout(NamedTuple):
    """A packing pattern for ``repeats`` sequences, each with ``uses[length]`` chunks of every length."""

    uses: Mapping[int, int]
    repeats: int


def plan_layouts(histogram: Mapping[int, int], window: int) -> list[Layout]:
    """Plan layouts that use each chunk exactly once: round the least-squares solution, then pack the rest greedily."""
    remaining = Counter(histogram)
    combinations, repeats = solve_repeat_counts(histogram, window)
    layouts = []
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats > 0.5)]:
        length_counts = Counter(
            length for length in combinations[index].tolist() if length
        )
        layouts.append(
            _allocate_layout(remaining, length_counts, round(repeats[index]))
        )
    return [
        layout
        for layout in [*layouts, *_pack_greedily(remaining, window)]
        if layout.repeats
    ]


def solve_repeat_counts(
    histogram: Mapping[int, int], window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the combinations (rows of three lengths, zero-padded) and repeat counts that best fit the histogram.

    Uses column generation, since few of the roughly ``window ** 2 / 12`` combinations are needed. Each pass scans them
    all, adds one per length that would reduce the error, solves over the active set and drops those that reach zero.
    """
    target = np.zeros(window + 1)
    target[list(histogram)] = list(histogram.values())
    rng = np.random.default_rng(0)
    combinations = np.zeros((0, 3), np.int64)
    repeats = np.zeros(0)
    for _ in range(_PASSES):
        residual = np.where(
            target > 0,
            target - _count_chunks_used(combinations, repeats, window),
            -np.inf,
        )
        residual[0] = 0
        if not (candidates := list(_generate_candidate_combinations(residual, rng))):
            break
        combinations, unique_indices = np.unique(
            np.concatenate((combinations, candidates)), axis=0, return_index=True
        )
        repeats = _solve_least_squares(
            combinations,
            np.concatenate((repeats, np.zeros(len(candidates))))[unique_indices],
            target,
        )
        combinations = combinations[repeats > 0]
        repeats = repeats[repeats > 0]
    return combinations, repeats


def _count_chunks_used(
    combinations: np.ndarray, repeats: np.ndarray, window: int
) -> np.ndarray:
    counts = np.bincount(combinations.ravel(), np.repeat(repeats, 3), window + 1)
    counts[0] = 0
    return counts


def _generate_candidate_combinations(
    residual: np.ndarray, rng: np.random.Generator
) -> Iterator[list[int]]:
    """Yield error-reducing combinations. Gains are randomly scaled so they do not all use the same few lengths."""
    window = len(residual) - 1
    for length in np.flatnonzero(residual > 0).tolist():
        capacity = window - length
        gains = (residual[: capacity + 1] + residual[capacity::-1])[
            : capacity // 2 + 1
        ] + (residual[length] - _MIN_GAIN)
        second_length = int(np.argmax(np.maximum(gains, 0) * rng.random(len(gains))))
        if gains[second_length] > 0:
            yield sorted(
                (length, second_length, capacity - second_length), reverse=True
            )


def _solve_least_squares(
    combinations: np.ndarray, repeats: np.ndarray, target: np.ndarray
) -> np.ndarray:
    """Fit the repeat counts by accelerated projected gradient descent, with a safe step size per combination."""
    window = len(target) - 1
    columns = np.ascontiguousarray(combinations.T)
    step = 1 / _count_chunks_used(combinations, np.ones(len(combinations)), window)[
        columns
    ].sum(axis=0)
    lookahead = repeats
    for iteration in range(_STEPS_PER_PASS):
        residual = target - _count_chunks_used(combinations, lookahead, window)
        previous = repeats
        repeats = np.maximum(lookahead + step * residual[columns].sum(axis=0), 0)
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def _allocate_layout(
    remaining: Counter[int],
    length_counts: Mapping[int, int],
    max_repeats: float = np.inf,
) -> Layout:
    repeats = min(
        max_repeats,
        *(remaining[length] // count for length, count in length_counts.items()),
    )
    remaining.subtract(
        {length: count * repeats for length, count in length_counts.items()}
    )
    return Layout(length_counts, repeats)


def _pack_greedily(remaining: Counter[int], window: int) -> Iterator[Layout]:
    """Fill each sequence with the longest chunks that fit, repeating the layout while enough chunks remain."""
    lengths = sorted(+remaining)
    while lengths:
        length_counts = {}
        capacity = window
        index = len(lengths)
        while index := bisect_right(lengths, capacity, hi=index):
            index -= 1
            length = lengths[index]
            length_counts[length] = min(remaining[length], capacity // length)
            capacity -= length_counts[length] * length
        yield _allocate_layout(remaining, length_counts)
        for length in length_counts:
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
