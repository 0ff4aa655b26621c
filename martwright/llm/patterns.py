"""Plan which chunk lengths to pack into each training sequence, using only the length histogram.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). The planner enumerates patterns of a
few lengths that fill a sequence exactly, fits their repeat counts to the histogram with non-negative least squares, and
rounds the counts. Remaining chunks are packed with best-fit decreasing.

The cost depends on the sequence length, not on the number of documents.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import mix64

# Number of candidate patterns sampled for each pattern size of three or more chunks.
_TRIALS = 8192
_ITERATIONS = 300


class PackingPattern(NamedTuple):
    """A sequence layout, as (chunk length, chunk count) pairs, and the number of sequences that use it."""

    parts: tuple[tuple[int, int], ...]
    repeats: int


def plan_sequences(histogram: np.ndarray, max_chunks: int = 5) -> list[PackingPattern]:
    """Return patterns that pack exactly `histogram[n]` chunks of each length n. The last index is the sequence length."""
    candidates = enumerate_patterns(histogram, max_chunks)
    fitted, remaining = round_repeats(
        candidates, fit_repeats(candidates, histogram), histogram
    )
    return fitted + pack_best_fit(remaining)


def enumerate_patterns(histogram: np.ndarray, max_chunks: int) -> np.ndarray:
    """Return zero-padded rows of up to `max_chunks` observed lengths that fill a sequence exactly.

    All patterns of one or two chunks are included. Larger ones are too numerous to enumerate, so their lengths are
    sampled at pseudorandom token-weighted quantiles of the lengths that still fit, and the last chunk fills the rest.
    """
    capacity = len(histogram) - 1
    observed_lengths = np.flatnonzero(histogram)
    candidates = [np.column_stack([observed_lengths, capacity - observed_lengths])]
    cumulative_tokens = np.cumsum(histogram * np.arange(capacity + 1.0))
    for size in range(3, max_chunks + 1):
        quantiles = (
            mix64(np.arange(_TRIALS * (size - 1)) + (size << 32)).reshape(size - 1, -1)
            / 2.0**64
        )
        lengths = []
        free_space = np.full(_TRIALS, capacity)
        for quantile in quantiles:
            lengths.append(
                np.searchsorted(
                    cumulative_tokens, quantile * cumulative_tokens[free_space]
                )
            )
            free_space = free_space - lengths[-1]
        candidates.append(np.column_stack([*lengths, free_space]))
    patterns = np.vstack(
        [
            np.pad(rows, ((0, 0), (0, max(2, max_chunks) - rows.shape[1])))
            for rows in candidates
        ]
    )
    patterns = patterns[((patterns == 0) | (histogram[patterns] > 0)).all(axis=1)]
    return np.unique(np.sort(patterns, axis=1)[:, ::-1], axis=0)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray) -> np.ndarray:
    """Fit repeats >= 0 that minimize the squared error in tokens per length, by accelerated projected gradient descent.

    Weighting by tokens prioritizes long chunks, which are the hardest to pack afterwards.
    """
    weights = np.arange(len(histogram), dtype=float) ** 2

    def compute_gradient(repeats: np.ndarray, target: np.ndarray | int) -> np.ndarray:
        packed_counts = np.bincount(
            patterns.ravel(), np.repeat(repeats, patterns.shape[1]), len(histogram)
        )
        return (weights * (packed_counts - target))[patterns].sum(axis=1)

    # Scaled row sums of the normal matrix give a safe step size per pattern, which is larger for common lengths.
    min_counts = np.where(patterns > 0, histogram[patterns], np.inf).min(axis=1)
    step_sizes = min_counts / compute_gradient(min_counts, 0)
    repeats = lookahead = np.zeros(len(patterns))
    for iteration in range(_ITERATIONS):
        previous, repeats = repeats, np.maximum(
            0, lookahead - step_sizes * compute_gradient(lookahead, histogram)
        )
        lookahead = repeats + iteration / (iteration + 3) * (repeats - previous)
    return repeats


def round_repeats(
    patterns: np.ndarray, repeats: np.ndarray, histogram: np.ndarray
) -> tuple[list[PackingPattern], np.ndarray]:
    """Round repeats to integers, capped by the available chunks. Return the plan and the remaining histogram."""
    remaining, plan = histogram.copy(), []
    for index in np.argsort(-repeats, kind="stable")[
        : np.count_nonzero(repeats >= 0.5)
    ]:
        lengths, counts = np.unique(np.trim_zeros(patterns[index]), return_counts=True)
        if num_sequences := min(
            int(repeats[index] + 0.5), int((remaining[lengths] // counts).min())
        ):
            remaining[lengths] -= num_sequences * counts
            plan.append(
                PackingPattern(
                    tuple(zip(lengths.tolist(), counts.tolist()))[::-1], num_sequences
                )
            )
    return plan, remaining


def pack_best_fit(histogram: np.ndarray) -> list[PackingPattern]:
    """Pack chunks with best-fit decreasing, processing all sequences that share a pattern in one step."""
    capacity = len(histogram) - 1
    patterns_by_free_space: dict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(
        free_space: int, parts: tuple[tuple[int, int], ...], repeats: int
    ) -> None:
        if repeats:
            patterns_by_free_space[free_space].append(PackingPattern(parts, repeats))
            insort(free_spaces, free_space)

    add_pattern(capacity, (), int(histogram.sum()))
    for length in np.flatnonzero(histogram)[::-1].tolist():
        remaining = int(histogram[length])
        while remaining:
            free_space = free_spaces.pop(bisect_left(free_spaces, length))
            parts, repeats = patterns_by_free_space[free_space].pop()
            chunks_per_sequence = min(free_space // length, remaining)
            num_sequences = min(repeats, remaining // chunks_per_sequence)
            add_pattern(free_space, parts, repeats - num_sequences)
            add_pattern(
                free_space - chunks_per_sequence * length,
                (*parts, (length, chunks_per_sequence)),
                num_sequences,
            )
            remaining -= chunks_per_sequence * num_sequences
    return [
        pattern
        for patterns in patterns_by_free_space.values()
        for pattern in patterns
        if pattern.parts
    ]
