"""A run-length compressed Burrows-Wheeler transform (BWT) index for matching statistics on short byte strings.

See Gagie, Navarro and Prezza, "Optimal-Time Text Indexing in BWT-runs Bounded Space" (2018), and Boucher et al.,
"PHONI: Streamed Matching Statistics with Multi-Genome References" (2021).

Each string is a matrix row with a collection id. All collections share one index, and each pattern is matched against
a single collection, so every NumPy call is vectorized over thousands of small searches.
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from martwright.llm.arrays import is_group_start, lengths_to_offsets, sort_with_indices

# Byte b is encoded as symbol b + 1. The string sentinel sorts first, and the pattern sentinel never occurs in a string.
_STRING_END, _PATTERN_END, _SYMBOLS = 0, 257, 258


class RunIndex:
    """Index storing each BWT run's symbol, row range, LF mapping target, and first and last suffix array samples."""

    def __init__(
        self, strings: np.ndarray, lengths: np.ndarray, collection_ids: np.ndarray
    ):
        symbols = _build_symbols(strings, lengths, _STRING_END)
        suffix_lengths = lengths.astype(np.int32)[:, None] - np.arange(
            symbols.shape[1], dtype=np.int32
        )
        text = symbols[suffix_lengths >= 0]
        text_collection_ids = np.repeat(collection_ids, lengths + 1)
        ranks = _rank_suffixes(text, suffix_lengths[suffix_lengths >= 0])
        suffix_array, _ = sort_with_indices(
            text_collection_ids * (ranks.max() + 1) + ranks
        )

        # Build the BWT with a disjoint alphabet for each collection.
        bwt = text_collection_ids[suffix_array] * _SYMBOLS + text[suffix_array - 1]
        first_rows = np.flatnonzero(is_group_start(bwt))
        order, run_symbols = sort_with_indices(bwt[first_rows])
        first_rows, run_lengths = (
            first_rows[order],
            np.diff(first_rows, append=len(text))[order],
        )

        self.size, self.runs = len(text), len(run_lengths)
        self._keys = run_symbols * self.size + first_rows
        self._first_rows = first_rows
        self._sizes = run_lengths
        self._targets = lengths_to_offsets(run_lengths)
        # Append a sentinel that matches no symbol, acting as the first run's predecessor and the last run's successor.
        self._letters = np.append(run_symbols, -1)
        self._first_samples = np.append(suffix_array[first_rows], 0)
        self._last_samples = np.append(suffix_array[first_rows + run_lengths - 1], 0)
        self._text = text

    def matching_statistics(
        self,
        patterns: np.ndarray,
        lengths: np.ndarray,
        collection_ids: np.ndarray,
        limit: int,
    ) -> np.ndarray:
        """Return the longest match length at each pattern position within its collection, capped at `limit` bytes.

        Patterns are scanned right to left. If the BWT symbol in the current row matches the next byte, an LF step
        extends the match. Otherwise the best match is at the boundary of that byte's nearest run, above or below.
        """
        symbols = _build_symbols(patterns, lengths, _PATTERN_END)
        text_windows = sliding_window_view(
            np.pad(self._text, (0, symbols.shape[1])), symbols.shape[1]
        )
        match_lengths = np.zeros(symbols.shape[::-1], np.int32)
        rows = np.zeros(len(patterns), np.int64)
        for position in reversed(range(lengths.max(initial=0))):
            active = np.flatnonzero(lengths > position)
            query_symbols = (
                collection_ids[active] * _SYMBOLS + symbols[active, position]
            )
            runs = (
                np.searchsorted(
                    self._keys, query_symbols * self.size + rows[active], "right"
                )
                - 1
            )
            run_offsets = rows[active] - self._first_rows[runs]
            rows[active] = self._targets[runs] + run_offsets
            match_lengths[position, active] = match_lengths[position + 1, active] + 1

            is_mismatch = (self._letters[runs] != query_symbols) | (
                run_offsets >= self._sizes[runs]
            )
            active, query_symbols, prev_runs = (
                active[is_mismatch],
                query_symbols[is_mismatch],
                runs[is_mismatch],
            )
            pattern_suffixes = symbols[active, position + 1 : position + 1 + limit]
            pattern_suffixes[:, -1] = _PATTERN_END
            prev_match_lengths, next_match_lengths = (
                (self._letters[run] == query_symbols)
                * (
                    (
                        text_windows[samples[run], : pattern_suffixes.shape[1]]
                        == pattern_suffixes
                    ).argmin(1)
                    + 1
                )
                for run, samples in (
                    (prev_runs, self._last_samples),
                    (prev_runs + 1, self._first_samples),
                )
            )
            match_lengths[position, active] = np.maximum(
                prev_match_lengths, next_match_lengths
            )
            rows[active] = np.minimum(
                self._targets[prev_runs + 1]
                - (prev_match_lengths > next_match_lengths),
                self.size - 1,
            )
        return np.minimum(match_lengths[:-1].T, limit)


def _build_symbols(
    strings: np.ndarray, lengths: np.ndarray, sentinel: int
) -> np.ndarray:
    symbols = np.pad(strings, ((0, 0), (0, 1))).astype(np.int16) + 1
    symbols[np.arange(symbols.shape[1]) >= lengths[:, None]] = sentinel
    return symbols


def _rank_suffixes(text: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Rank the suffixes, each up to the end of its string, by prefix doubling. Equal suffixes share a rank."""
    ranks = text.astype(np.int64)
    prefix_length = 1
    max_length = suffix_lengths.max()
    while prefix_length < max_length:
        rank_bits = int(ranks.max()).bit_length()
        ranks_per_key = max(2, (63 - len(text).bit_length()) // rank_bits)
        keys = ranks.copy()
        for offset in range(
            prefix_length, ranks_per_key * prefix_length, prefix_length
        ):
            keys <<= rank_bits
            keys[:-offset] |= ranks[offset:] * (suffix_lengths[:-offset] > offset)
        order, keys = sort_with_indices(keys)
        ranks[order] = np.cumsum(is_group_start(keys)) - 1
        prefix_length *= ranks_per_key
    return ranks
