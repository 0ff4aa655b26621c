"""Minimizers: compact fingerprints for the sliding windows of a text. Identical windows have identical fingerprints.

A window's *anchor* is the minimum hash over its n-grams, where n is about half the window size. Adjacent windows usually
share an anchor and are grouped into a *segment*, so a text has far fewer segments than bytes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from martwright.llm.arrays import GOLDEN_GAMMA, is_group_start, sliding_uint64, mix64

_HASH_CHUNK_SIZE = 1 << 15


class Segments(NamedTuple):
    """Parallel arrays holding each segment's text index, the byte range its windows cover in that text, and its anchor."""

    owners: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    anchors: np.ndarray


def split_into_segments(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> Segments:
    """Split concatenated texts into segments. Every window within a text belongs to exactly one segment."""
    positions = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for chunk_start in range(0, len(data) - window_size + 1, _HASH_CHUNK_SIZE):
        window_anchors = _compute_anchors(
            data[chunk_start : chunk_start + _HASH_CHUNK_SIZE + window_size - 1],
            window_size,
        )
        positions.append(chunk_start + np.flatnonzero(is_group_start(window_anchors)))
        anchors.append(window_anchors[positions[-1] - chunk_start])
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    is_new_anchor = is_group_start(anchors)
    positions = positions[is_new_anchor]
    anchors = anchors[is_new_anchor]

    # Windows that start at or after a text's limit extend into the next text.
    limits = np.maximum(offsets[1:] - window_size + 1, offsets[:-1])
    bounds = np.sort(np.concatenate([positions, offsets, limits]))
    bounds = bounds[is_group_start(bounds)]
    text_indices = np.repeat(
        np.arange(len(limits)), np.diff(np.searchsorted(bounds, offsets))
    )
    valid_indices = np.flatnonzero(bounds[:-1] < limits[text_indices])
    text_indices = text_indices[valid_indices]
    starts = bounds[valid_indices]
    anchors = mix64(anchors[np.searchsorted(positions, starts, "right") - 1])
    return Segments(
        text_indices,
        starts - offsets[text_indices],
        bounds[valid_indices + 1] - starts + window_size - 1,
        anchors,
    )


def _compute_anchors(data: np.ndarray, window_size: int) -> np.ndarray:
    ngram_size = min(window_size, 8 * max(1, window_size // 12))
    blocks = sliding_uint64(data) << np.uint64(8 * max(0, 8 - ngram_size))
    ngram_count = len(data) - ngram_size + 1
    hashes = blocks[:ngram_count] * GOLDEN_GAMMA
    for offset in range(8, ngram_size, 8):
        hashes ^= (hashes >> 32) ^ blocks[offset : offset + ngram_count]
        hashes *= GOLDEN_GAMMA
    width = 1
    while step := min(width, window_size - ngram_size + 1 - width):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        width = width + step
    return hashes
