"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function, so that every output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each concatenated sequence, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's sequence index and its position within that sequence."""
    sequence_indices = np.repeat(np.arange(len(lengths)), lengths)
    return (
        sequence_indices,
        np.arange(len(sequence_indices))
        - lengths_to_offsets(lengths)[sequence_indices],
    )


def is_group_start(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element and every element that differs from its predecessor in any key."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def dense_ranks(is_new_group: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each value in its group. Groups must be contiguous and sorted by value."""
    global_ranks = np.cumsum(is_new_group | is_group_start(values))
    return global_ranks - np.maximum.accumulate(np.where(is_new_group, global_ranks, 0))


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most `limit`. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Stably sort non-negative keys and return (indices, sorted keys). Sorting packed pairs is faster than `argsort`."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        order = np.argsort(keys, kind="stable")
        return order, keys[order]
    packed = np.sort(keys << index_bits | np.arange(len(keys)))
    return packed & (1 << index_bits) - 1, packed >> index_bits


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Check whether each value occurs in an array sorted in ascending order."""
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def merge_spans(
    group_ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans within each group. The result is sorted by group ID and start."""
    unique_ids, group_indices = np.unique(group_ids, return_inverse=True)
    starts = np.sort(group_indices << 32 | starts)
    ends = np.sort(group_indices << 32 | ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = starts[1:] > ends[:-1]
    return (
        unique_ids[starts[is_new_span] >> 32],
        starts[is_new_span] & 0xFFFFFFFF,
        ends[np.roll(is_new_span, -1)] & 0xFFFFFFFF,
    )


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every position of a byte array, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values, splitting runs at the given offsets."""
    is_boundary = np.append(is_group_start(mask), True)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & mask),
        np.flatnonzero(is_boundary[1:] & mask) + 1,
    )


def hash_stretches(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span. Spans must be non-empty."""
    blocks = sliding_uint64(data)
    lengths = ends - starts
    hashes = blocks[starts] << (8 * np.maximum(8 - lengths, 0)).astype(np.uint64)
    long_span_indices = np.flatnonzero(lengths > 8)
    span_indices, block_indices = lengths_to_indices(
        (lengths[long_span_indices] - 1) // 8
    )
    span_indices = long_span_indices[span_indices]
    remaining_blocks = blocks[
        np.minimum(
            starts[span_indices] + 8 * (block_indices + 1), ends[span_indices] - 8
        )
    ]
    np.add.at(hashes, span_indices, mix64(remaining_blocks + mix64(block_indices)))
    return mix64(hashes + lengths.astype(np.uint64) * GOLDEN_GAMMA)
