"""Detect and remove benchmark contamination in training documents.

Benchmark n-grams are broadcast as a hash set, so documents are scanned without a shuffle. Every hash match is verified
word by word. A benchmark too large for a single broadcast is processed in slices.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    GOLDEN_GAMMA,
    is_group_start,
    lengths_to_indices,
    hash_stretches,
    merge_spans,
    find_true_runs,
)
from martwright.llm.batches import (
    binary_array,
    apply_arrow_udf,
    get_binary_buffers,
    temp_column_name,
    encode_utf8,
)
from martwright.llm.spans import SPANS_SCHEMA, build_span_lists, remove_spans
from martwright.session import materialize

CONTAMINATION_SCHEMA = f"struct<n_words: long, n_hit: long, spans: {SPANS_SCHEMA}, item_ids: array<string>>"

# Bytes of benchmark text per slice. A slice uses about six times this much memory in each Python worker.
SLICE_BYTES = 32 << 20

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add a `contamination` struct column with `n_words`, `n_hit`, the matched `spans` and `item_ids`.

    Words are runs of ASCII letters, digits and any non-ASCII characters, with A-Z lowercased. An n-gram is
    `ngram_size` consecutive words of a benchmark item's `text`, or all words of a shorter item. `n_hit` counts the
    document's words that fall inside a matching n-gram. Spans are UTF-8 byte offsets. `item_ids` lists the distinct
    `item_id` values of the matched items, sorted as strings.

    Null and empty texts have no words, in either input. Items with a null id still match, but are not listed. Each row
    of `documents` is evaluated independently, regardless of its id.
    """
    df, result_col = _with_contamination(documents, benchmark, ngram_size, slice_bytes)
    return df.withColumn("contamination", F.col(result_col)).drop(result_col)


def drop_contaminated_documents(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return the rows in which `find_contamination` finds no match, unchanged."""
    df, result_col = _with_contamination(documents, benchmark, ngram_size, slice_bytes)
    return df.where(F.col(result_col)["n_hit"] == 0).drop(result_col)


def cut_contaminated_spans(
    documents: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = 10,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Remove the spans reported by `find_contamination` from each row's `text`. Null texts stay null."""
    df, result_col = _with_contamination(documents, benchmark, ngram_size, slice_bytes)
    cleaned_text = remove_spans(
        F.col("text").cast("binary"), F.col(result_col)["spans"]
    ).cast("string")
    return df.withColumn("text", F.when(F.col("text").isNotNull(), cleaned_text)).drop(
        result_col
    )


def _with_contamination(
    documents: DataFrame, benchmark: DataFrame, ngram_size: int, slice_bytes: int
) -> tuple[DataFrame, str]:
    items_df = benchmark.select(
        F.col("item_id").cast("string"), encode_utf8().alias("text")
    ).distinct()
    [(total_bytes,)] = items_df.select(
        F.sum(F.length("text") + F.length(encode_utf8("item_id")))
    ).collect()
    num_slices = (total_bytes or 0) // slice_bytes + 1
    if num_slices > 1:
        items_df = materialize(items_df)

    result_col = temp_column_name()
    df = documents.withColumn(result_col, F.lit(None).cast(CONTAMINATION_SCHEMA))
    for slice_id in range(num_slices):
        slice_items = items_df.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_slices)) == slice_id
        ).toArrow()
        # Run each scan as a separate job so that a worker holds only one slice at a time.
        df = materialize(df) if slice_id else df
        df = df.withColumn(
            result_col,
            _scan_for_contamination(
                df, _NgramIndex(slice_items, ngram_size), F.col(result_col)
            ),
        )
    return df, result_col


def _scan_for_contamination(
    rows: DataFrame, index: _NgramIndex, prior_result: Column
) -> Column:
    broadcast_index = rows.sparkSession.sparkContext.broadcast(index)
    return apply_arrow_udf(
        lambda texts, prior: _match_ngrams(
            _NormalizedWords(texts), broadcast_index.value, prior
        ),
        CONTAMINATION_SCHEMA,
        encode_utf8(),
        prior_result,
    )


class _NormalizedWords:
    """The normalized words of a batch of texts, indexed consecutively across the batch."""

    def __init__(self, texts: pa.Array):
        data, self.offsets = get_binary_buffers(texts)
        data = _LOWER_CASE[data]
        self.starts, self.ends = find_true_runs(_IS_WORD_BYTE[data], self.offsets)
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.owners = np.repeat(np.arange(len(texts)), self.counts)
        self._hashes = hash_stretches(data, self.starts, self.ends)
        self._data = data

    def window_hashes(self, max_length: int) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each length up to `max_length` with the hashes of all its n-grams, including those that span texts."""
        hashes = self._hashes
        for length in range(1, max_length + 1):
            yield length, hashes
            hashes = hashes[:-1] * GOLDEN_GAMMA + self._hashes[length:]

    def spelled(self, indices: np.ndarray) -> pa.Array:
        """Return the words at the given indices."""
        return self._words_and_gaps.take(2 * indices)

    @cached_property
    def _words_and_gaps(self) -> pa.Array:
        return binary_array(
            self._data,
            np.append(np.column_stack([self.starts, self.ends]), len(self._data)),
        )


class _NgramIndex:
    """An index of distinct benchmark n-grams: hashes for lookup, plus their words and items for verification.

    Stored as flat arrays. An n-gram is an offset into the items' words, and each word is an index into a vocabulary.
    """

    def __init__(self, items: pa.Table, ngram_size: int):
        words = _NormalizedWords(items["text"].combine_chunks())
        encoded = words.spelled(np.arange(len(words.starts))).dictionary_encode()
        self._vocabulary = encoded.dictionary
        self._words = encoded.indices.to_numpy()
        self._item_ids = items["item_id"].combine_chunks()

        item_lengths = np.minimum(words.counts, ngram_size)
        self._used_lengths = set(item_lengths.tolist())
        ngrams = []
        for length, hashes in words.window_hashes(ngram_size):
            item_indices = words.owners[: len(hashes)]
            starts = np.flatnonzero(
                (item_lengths[item_indices] == length)
                & (item_indices == words.owners[length - 1 :])
            )
            ngrams.append((hashes[starts], starts.astype(np.int32)))
        hashes, starts = map(np.concatenate, zip(*ngrams))
        order = np.argsort(hashes)
        hashes, starts = hashes[order], starts[order]
        item_indices = words.owners[starts].astype(np.int32)
        lengths = item_lengths.astype(np.min_scalar_type(ngram_size))[item_indices]

        is_new = is_group_start(hashes, lengths)
        for offset in range(ngram_size):
            is_new |= is_group_start(
                self._words[starts + np.minimum(offset, lengths - 1)]
            )
        self._hashes = hashes[is_new]
        self._firsts = starts[is_new]
        self._lengths = lengths[is_new]
        self._items = pa.ListArray.from_arrays(
            np.append(np.flatnonzero(is_new), len(is_new)).astype(np.int32),
            item_indices,
        )

        # A prefilter on the leading hash bits rejects nearly all n-grams without a binary search.
        self._shift = 64 - max(20, (8 * len(self._hashes)).bit_length())
        self._occupied = np.zeros(1 << 64 - self._shift, bool)
        self._occupied[self._hashes >> self._shift] = True

    def occurrences(self, words: _NormalizedWords) -> np.ndarray:
        """Return all matches as an array with three rows: first word index, last word index and n-gram id."""
        matches = [np.zeros((3, 0), np.int64)]
        for length, hashes in words.window_hashes(max(self._used_lengths, default=0)):
            if length in self._used_lengths:
                starts = np.flatnonzero(
                    self._occupied[(hashes >> self._shift).view(np.int64)]
                )
                starts = starts[
                    words.owners[starts] == words.owners[starts + length - 1]
                ]
                starts = starts[np.argsort(hashes[starts])]
                lower, upper = (
                    np.searchsorted(self._hashes, hashes[starts], side)
                    for side in ("left", "right")
                )
                candidates, offsets = lengths_to_indices(upper - lower)
                starts, ngram_ids = self._verified(
                    words, starts[candidates], lower[candidates] + offsets, length
                )
                matches.append(np.stack([starts, starts + length - 1, ngram_ids]))
        return np.hstack(matches)

    def item_ids(self, ngram_ids: np.ndarray) -> list[str]:
        """Return the ids of the items that contain any of the given distinct n-grams."""
        return (
            self._item_ids.take(self._items.take(ngram_ids).flatten().unique())
            .drop_null()
            .to_pylist()
        )

    def _verified(
        self,
        words: _NormalizedWords,
        starts: np.ndarray,
        ngram_ids: np.ndarray,
        length: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        is_match = self._lengths[ngram_ids] == length
        for offset in range(length if is_match.any() else 0):
            expected = self._vocabulary.take(
                self._words.take(self._firsts[ngram_ids] + offset, mode="clip")
            )
            is_match &= pc.equal(words.spelled(starts + offset), expected).to_numpy(
                zero_copy_only=False
            )
        return starts[is_match], ngram_ids[is_match]


def _match_ngrams(
    words: _NormalizedWords, index: _NgramIndex, prior_result: pa.StructArray
) -> pa.StructArray:
    """Match a batch of texts against the index and merge with `prior_result` from earlier benchmark slices."""
    first_words, last_words, ngram_ids = index.occurrences(words)

    _, _, prior_spans, prior_item_ids = prior_result.flatten()
    item_ids = [ids or [] for ids in prior_item_ids.to_pylist()]
    matched_docs, ngram_ids = np.divmod(
        np.unique(words.owners[first_words] << 32 | ngram_ids), 1 << 32
    )
    group_starts = np.flatnonzero(is_group_start(matched_docs))
    for doc_index, doc_ngram_ids in zip(
        matched_docs[group_starts], np.split(ngram_ids, group_starts[1:])
    ):
        item_ids[doc_index] = sorted(
            {*item_ids[doc_index], *index.item_ids(doc_ngram_ids)}
        )

    prior_doc_indices, _ = lengths_to_indices(
        prior_spans.value_lengths().fill_null(0).to_numpy()
    )
    prior_starts, prior_ends = (
        bounds.to_numpy() for bounds in prior_spans.flatten().flatten()
    )
    doc_offsets = words.offsets[words.owners[first_words]]
    doc_indices, starts, ends = merge_spans(
        np.append(prior_doc_indices, words.owners[first_words]),
        np.append(prior_starts, words.starts[first_words] - doc_offsets),
        np.append(prior_ends, words.ends[last_words] - doc_offsets),
    )
    start_words, end_words = (
        np.searchsorted(words.starts, words.offsets[doc_indices] + bound)
        for bound in (starts, ends)
    )
    n_hit = np.bincount(doc_indices, end_words - start_words, len(prior_result)).astype(
        np.int64
    )
    spans = build_span_lists(
        np.searchsorted(doc_indices, np.arange(len(prior_result) + 1)), starts, ends
    )
    return pa.StructArray.from_arrays(
        [words.counts, n_hit, spans, pa.array(item_ids, pa.list_(pa.string()))],
        ["n_words", "n_hit", "spans", "item_ids"],
    )
