"""Exact, byte-level substring deduplication: remove long passages that also occur in an earlier document.

A *window* is a substring of `min_bytes` bytes, and equal windows have the same anchor (see `anchors`). This partitions
the corpus-wide index into many small indexes that tasks can build independently:

1. Shuffle anchors without their text, and drop those that occur only once, since they cannot match. Assign each remaining
   anchor a *home*: a key for the document block where it first occurs. Consecutive anchors usually share a home.
2. Shuffle the passages around shared anchors by home. Within each home, stream later documents against a run-length
   compressed Burrows-Wheeler index of earlier ones. A window matches if its matching statistic reaches `min_bytes`.
3. Merge the matches into spans for each document.

Hashes are only used for partitioning, so collisions cost time but do not affect results. Two measures limit skew.
Copies of a passage beyond its first two documents are marked as matches without a search, before the shuffle if possible.
Hot (very frequent) anchors get no home: each of their windows is partitioned by a hash of all its bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.anchors import split_into_segments
from martwright.llm.arrays import (
    is_group_start,
    dense_ranks,
    lengths_to_indices,
    isin_sorted,
    merge_spans,
    mix64,
    lengths_to_offsets,
    slice_by_size,
    sort_with_indices,
)
from martwright.llm.batches import (
    MAX_BATCH_BYTES,
    Batches,
    split_batches,
    get_binary_buffers,
    map_batches,
    encode_utf8,
    join_result_column,
)
from martwright.llm.buckets import Exchange
from martwright.llm.identity import apply_with_unique_ids
from martwright.llm.run_index import RunIndex
from martwright.llm.spans import SPANS_SCHEMA, build_span_lists, remove_spans

# Bytes of input text per bucket of anchors. A task holds one bucket in memory.
BUCKET_TEXT_BYTES = 6 << 20
HOME_BLOCK_BYTES = 1024

# An anchor is hot if it occurs more often than this. The hottest are detected by sampling before the shuffle and
# broadcast, up to `HOT_ANCHOR_LIMIT` of them. The rest are detected when anchors are counted after the shuffle.
HOT_OCCURRENCES = 16_384
HOT_ANCHOR_LIMIT = 1 << 20
SAMPLING_INTERVAL = 64

_HOT = -1
_INDEXED_BYTES = 1 << 20
_PASSAGES_SCHEMA = (
    "doc_id long, passages array<struct<start: int, end: int, home: long>>"
)
_DOCUMENT_SPANS_SCHEMA = f"doc_id long, spans {SPANS_SCHEMA}"


def find_repeated_spans(
    documents: DataFrame, min_bytes: int = 50, hot_occurrences: int = HOT_OCCURRENCES
) -> DataFrame:
    """Return `doc_id` and `spans`, the maximal ranges of duplicated UTF-8 bytes, for each document that has any.

    A byte is duplicated if it lies in a substring of `min_bytes` bytes that also occurs in a document with a smaller id.
    Matches never cross document boundaries, and repeats within a document are ignored. Null and short texts have no spans.
    Rows with a null id are skipped. Rows that share an id are treated as copies of one document and do not match each other.
    """
    if min_bytes < 1:
        raise ValueError("a match must have at least one byte")
    spark = documents.sparkSession
    texts_df = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), encode_utf8().alias("text")
    )
    [(total_bytes,)] = texts_df.select(
        F.coalesce(F.sum(F.length("text")), F.lit(0))
    ).collect()
    num_buckets = max(
        total_bytes // BUCKET_TEXT_BYTES, spark.sparkContext.defaultParallelism
    )
    search = _SubstringSearch(min_bytes, num_buckets, hot_occurrences)
    hot_anchors = spark.sparkContext.broadcast(
        _find_hot_anchors(texts_df, min_bytes, hot_occurrences)
    )
    place_exchange = search.places
    row_exchange = search.rows

    anchors_df = place_exchange.shuffle(
        texts_df, lambda batches: search.anchored(batches, hot_anchors.value)
    )
    shared_anchors_df = place_exchange.shuffle(
        anchors_df,
        lambda batches: map(search.with_homes, place_exchange.groups(batches)),
    )
    passages_df = map_batches(
        shared_anchors_df,
        lambda batches: map(
            _group_passages_by_document, place_exchange.groups(batches)
        ),
        _PASSAGES_SCHEMA,
    )
    # This join has the same left side as the one that applies the spans, so Spark shuffles the texts once for both.
    candidates_df, passages_col = join_result_column(documents, passages_df, "passages")
    candidates_df = candidates_df.select(
        F.col("doc_id").cast("long"),
        F.when(F.col(passages_col).isNotNull(), encode_utf8()).alias("text"),
        passages_col,
    )
    # Sort so that task retries are deterministic: document order decides which copies are marked before the shuffle.
    passage_rows_df = row_exchange.shuffle(
        candidates_df.sortWithinPartitions("doc_id"), search.passage_rows
    )
    matches_df = place_exchange.shuffle(
        passage_rows_df,
        lambda batches: map(search.matches, row_exchange.groups(batches)),
    )
    return map_batches(
        matches_df,
        lambda batches: map(_group_spans_by_document, place_exchange.groups(batches)),
        _DOCUMENT_SPANS_SCHEMA,
    )


def remove_repeated_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Add `removed` (the spans from `find_repeated_spans`, or an empty list) and `kept` (the remaining bytes) to every row.

    `kept` is binary because a span may start or end inside a character. Duplicate rows have the same bytes removed.
    Different texts that share an id are treated as separate documents, ordered by ascending SHA-256 digest.
    """

    def deduplicate_passages(distinct_df: DataFrame) -> DataFrame:
        joined_df, spans_col = join_result_column(
            distinct_df, find_repeated_spans(distinct_df, min_bytes), "spans"
        )
        spans = F.coalesce(spans_col, F.array().cast(SPANS_SCHEMA))
        return joined_df.withColumns(
            {"removed": spans, "kept": remove_spans(encode_utf8(), spans)}
        ).drop(spans_col)

    return apply_with_unique_ids(documents, deduplicate_passages)


def _find_hot_anchors(
    texts_df: DataFrame, window_size: int, hot_occurrences: int
) -> np.ndarray:
    def count_anchors(batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            anchors_and_counts = np.unique(
                split_into_segments(
                    *get_binary_buffers(batch["text"]), window_size
                ).anchors,
                return_counts=True,
            )
            yield pa.record_batch(
                [column.view(np.int64) for column in anchors_and_counts],
                names=["anchor", "uses"],
            )

    sample_df = texts_df.where(
        F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLING_INTERVAL)) == 0
    )
    counts_df = (
        map_batches(sample_df, count_anchors, "anchor long, uses long")
        .groupBy("anchor")
        .agg(F.sum("uses").alias("uses"))
    )
    hot_anchors_df = counts_df.where(
        F.col("uses") > hot_occurrences / SAMPLING_INTERVAL
    ).orderBy(F.desc("uses"))
    return np.sort(
        hot_anchors_df.limit(HOT_ANCHOR_LIMIT)
        .toArrow()["anchor"]
        .to_numpy()
        .view(np.uint64)
    )


class _SubstringSearch:
    """The executor-side stages of the search, and the record types shuffled between them.

    A *place* is a byte range of a document with a `key` (an anchor or a home). A *row* is a fixed-width chunk of a place
    that includes its text. A `marked` row is a known match and is shuffled without its text.
    """

    def __init__(self, window_size: int, buckets: int, hot_occurrences: int):
        self._window = window_size
        self._buckets = buckets
        self._width = 8 * (window_size * 5 // 8 + 1)
        self._windows_per_row = self._width - window_size + 1
        self._hot_occurrences = hot_occurrences
        place_fields = [
            ("bucket", "<u4"),
            ("doc_id", "<i8"),
            ("start", "<i4"),
            ("length", "<i4"),
            ("key", "<i8"),
        ]
        self.places = Exchange(np.dtype(place_fields), buckets)
        self.rows = Exchange(
            np.dtype([*place_fields, ("marked", "?"), ("text", "u1", self._width)]),
            buckets,
        )

    def anchored(
        self, batches: Batches, hot_anchors: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each segment's byte range, bucketed by anchor. Hot anchors are bucketed by document to avoid skew."""
        for batch in split_batches(batches):
            doc_indices, starts, lengths, anchors = split_into_segments(
                *get_binary_buffers(batch["text"]), self._window
            )
            doc_ids = batch["doc_id"].to_numpy()[doc_indices]
            keys = self._keys(anchors)
            is_hot = isin_sorted(anchors, hot_anchors)
            buckets = np.where(is_hot, self._buckets_of(doc_ids), keys >> 32)
            keys = np.where(is_hot, _HOT, keys)
            yield self.places.records(
                bucket=buckets, doc_id=doc_ids, start=starts, length=lengths, key=keys
            )

    def with_homes(self, places: np.ndarray) -> np.ndarray:
        """Return the byte ranges of a bucket's shared anchors, keyed by home and rebucketed by document."""
        order, anchors = sort_with_indices(
            np.where(places["key"] == _HOT, 1 << 32, places["key"] & 0xFFFFFFFF)
        )
        counts = np.diff(np.flatnonzero(is_group_start(anchors)), append=len(anchors))
        shared = places.take(
            order[np.repeat(counts > 1, counts) | (anchors == 1 << 32)]
        )
        if len(shared):
            group_starts = np.flatnonzero(is_group_start(shared["key"]))
            counts = np.diff(group_starts, append=len(shared))
            first_doc_ids = np.minimum.reduceat(shared["doc_id"], group_starts)
            starts = np.where(
                shared["doc_id"] == np.repeat(first_doc_ids, counts),
                shared["start"],
                np.iinfo("i4").max,
            )
            home_keys = self._keys(
                mix64(
                    mix64(first_doc_ids).view(np.int64)
                    + np.minimum.reduceat(starts, group_starts) // HOME_BLOCK_BYTES
                )
            )
            home_keys[
                (counts > self._hot_occurrences) | (shared["key"][group_starts] == _HOT)
            ] = _HOT
            shared["key"], shared["bucket"] = np.repeat(
                home_keys, counts
            ), self._buckets_of(shared["doc_id"])
        return shared

    def passage_rows(self, batches: Batches) -> Iterator[np.ndarray]:
        """Yield each document's passages as fixed-width rows, bucketed by home."""
        for batch in split_batches(
            (batch.drop_null() for batch in batches), 2 * MAX_BATCH_BYTES
        ):
            data, offsets = get_binary_buffers(batch["text"])
            doc_indices, _ = lengths_to_indices(
                batch.column(2).value_lengths().to_numpy()
            )
            starts, ends, home_keys = (
                field.to_numpy() for field in batch.column(2).flatten().flatten()
            )
            doc_ids = batch["doc_id"].to_numpy()[doc_indices]
            lengths = np.minimum(ends, np.diff(offsets)[doc_indices]) - starts
            places = self.places.records(
                bucket=home_keys >> 32,
                doc_id=doc_ids,
                start=starts,
                length=lengths,
                key=home_keys,
            )
            for rows in self._cut(places, data, offsets[doc_indices] + starts):
                yield self._thinned(rows[rows["key"] != _HOT])
                yield from self._scattered(rows[rows["key"] == _HOT])

    def matches(self, records: np.ndarray) -> np.ndarray:
        """Return the byte ranges in a bucket of rows that also occur in an earlier document, rebucketed by document."""
        rows, duplicates = _split_redundant_copies(records[~records["marked"]])
        rows = rows.take(np.lexsort([rows["doc_id"], rows["key"]]))
        edges = np.diff(
            np.pad(self._matched_windows(rows), ((0, 0), (1, 1))).view(np.int8), axis=1
        )
        (row_indices, run_starts), (_, run_ends) = np.nonzero(edges > 0), np.nonzero(
            edges < 0
        )
        matches = rows.take(row_indices)
        matches["start"], matches["length"] = (
            matches["start"] + run_starts,
            run_ends - run_starts + self._window - 1,
        )
        merged_matches = [
            self._merged(matched_rows, self.places)
            for matched_rows in (matches, duplicates, records[records["marked"]])
        ]
        return np.concatenate(merged_matches)

    def _matched_windows(self, rows: np.ndarray) -> np.ndarray:
        """Return a mask of each row's windows that occur in an earlier document. Rows must be sorted by home and document.

        Documents in a home are paired as in a bottom-up merge sort: in blocks of 2, 4, 8 and so on, the later half is
        streamed against an index of the earlier half. Fully matched rows add no new windows and are skipped.
        """
        is_home_start = is_group_start(rows["key"])
        texts = rows["text"]
        lengths = rows["length"]
        home_ids = np.cumsum(is_home_start)
        doc_ranks = dense_ranks(is_home_start, rows["doc_id"])
        matched = np.zeros((len(rows), self._windows_per_row), bool)
        pending_rows = np.arange(len(rows))
        for level in range(int(doc_ranks.max(initial=0)).bit_length()):
            pending_rows = pending_rows[
                np.count_nonzero(matched[pending_rows], axis=1)
                <= lengths[pending_rows] - self._window
            ]
            block_ids = (
                np.cumsum(
                    is_group_start(
                        home_ids[pending_rows], doc_ranks[pending_rows] >> level + 1
                    )
                )
                - 1
            )
            block_sizes = np.bincount(block_ids)
            later_sizes = np.bincount(block_ids, doc_ranks[pending_rows] >> level & 1)
            has_both_halves = (0 < later_sizes) & (later_sizes < block_sizes)
            candidate_rows = pending_rows[has_both_halves[block_ids]]
            block_sizes = block_sizes[has_both_halves]
            offsets = lengths_to_offsets(block_sizes)
            for chunk in slice_by_size(block_sizes, _INDEXED_BYTES // self._width):
                chunk_rows, (collection_ids, _) = candidate_rows[
                    offsets[chunk.start] : offsets[chunk.stop]
                ], lengths_to_indices(block_sizes[chunk])
                is_later = doc_ranks[chunk_rows] >> level & 1 == 1
                earlier = chunk_rows[~is_later]
                later = chunk_rows[is_later]
                index = RunIndex(
                    texts[earlier], lengths[earlier], collection_ids[~is_later]
                )
                match_lengths = index.matching_statistics(
                    texts[later], lengths[later], collection_ids[is_later], self._window
                )
                matched[later] |= (
                    match_lengths[:, : self._windows_per_row] == self._window
                )
        return matched

    def _cut(
        self, places: np.ndarray, data: np.ndarray, positions: np.ndarray, step: int = 0
    ) -> Iterator[np.ndarray]:
        """Split the byte ranges at `positions` in `data` into rows of `step` windows (by default, as many as fit)."""
        step = step or self._windows_per_row
        views = sliding_window_view(np.pad(data, (0, self._width)), self._width)
        row_counts = -(-np.maximum(places["length"] - self._window + 1, 0) // step)
        for chunk in slice_by_size(row_counts, 4 * MAX_BATCH_BYTES // self._width):
            parent_indices, row_numbers = lengths_to_indices(row_counts[chunk])
            parents, row_offsets = (
                places[chunk].take(parent_indices),
                row_numbers * step,
            )
            lengths = np.minimum(
                parents["length"] - row_offsets, step + self._window - 1
            ).astype(np.int32)
            text = views[positions[chunk][parent_indices] + row_offsets] * (
                np.arange(self._width, dtype=np.int32) < lengths[:, None]
            )
            inherited_fields = {
                name: parents[name] for name in ("bucket", "doc_id", "key")
            }
            yield self.rows.records(
                **inherited_fields,
                start=parents["start"] + row_offsets,
                length=lengths,
                text=text,
            )

    def _scattered(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Split hot-anchor rows into single windows. Deduplicating segments first removes most copies cheaply."""
        data, offsets = self._texts(rows)
        row_indices, starts, lengths, _ = split_into_segments(
            data, offsets, self._window
        )
        doc_ids = rows["doc_id"][row_indices]
        starts_in_doc = rows["start"][row_indices] + starts
        places = self.places.records(
            bucket=np.zeros(len(row_indices)),
            doc_id=doc_ids,
            start=starts_in_doc,
            length=lengths,
        )
        for segments in map(
            self._thinned, self._cut(places, data, offsets[row_indices] + starts)
        ):
            yield segments[segments["marked"]]
            segments = segments[~segments["marked"]]
            segment_data, segment_offsets = self._texts(segments)
            for windows in self._cut(
                segments, segment_data, segment_offsets[:-1], step=1
            ):
                windows["key"] = self._keys(
                    _hash_rows(windows["text"][:, : -(-self._window // 8) * 8])
                )
                windows["bucket"] = windows["key"] >> 32
                yield self._thinned(windows)

    def _texts(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return rows["text"][
            np.arange(self._width) < rows["length"][:, None]
        ], lengths_to_offsets(rows["length"])

    def _thinned(self, rows: np.ndarray) -> np.ndarray:
        rows, duplicates = _split_redundant_copies(rows)
        return np.concatenate([rows, self._merged(duplicates, self.rows, marked=True)])

    def _merged(
        self, places: np.ndarray, exchange: Exchange, **fields: int
    ) -> np.ndarray:
        """Return records for the union of the given byte ranges, bucketed by document."""
        doc_ids, starts, ends = merge_spans(
            places["doc_id"], places["start"], places["start"] + places["length"]
        )
        buckets = self._buckets_of(doc_ids)
        return exchange.records(
            bucket=buckets, doc_id=doc_ids, start=starts, length=ends - starts, **fields
        )

    def _keys(self, hashes: np.ndarray) -> np.ndarray:
        """Build keys with the bucket in the high 32 bits and hash bits in the low 32."""
        return (hashes % np.uint64(self._buckets << 32)).view(np.int64)

    def _buckets_of(self, doc_ids: np.ndarray) -> np.ndarray:
        return self._keys(mix64(doc_ids)) >> 32


def _hash_rows(texts: np.ndarray) -> np.ndarray:
    words64 = np.ascontiguousarray(texts).view("<u8")
    return mix64(words64 + mix64(np.arange(words64.shape[1]))).sum(axis=1)


def _split_redundant_copies(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split rows into those to search and duplicates whose key and exact text occur in two earlier documents."""
    rows = rows.take(
        np.lexsort([rows["doc_id"], _hash_rows(rows["text"]) + mix64(rows["key"])])
    )
    is_new_group = is_group_start(rows["key"], rows["length"])
    words64 = rows["text"].view("<u8")
    is_new_group[1:] |= (words64[1:] != words64[:-1]).any(axis=1)
    is_redundant = dense_ranks(is_new_group, rows["doc_id"]) >= 2
    return rows[~is_redundant], rows[is_redundant]


def _group_passages_by_document(places: np.ndarray) -> pa.RecordBatch:
    places = places.take(np.lexsort([places["key"], places["doc_id"]]))
    is_new_group = is_group_start(places["doc_id"], places["key"])
    group_ids, starts, ends = merge_spans(
        np.cumsum(is_new_group) - 1, places["start"], places["start"] + places["length"]
    )
    doc_ids, home_keys = (
        places[name][is_new_group][group_ids] for name in ("doc_id", "key")
    )
    doc_offsets = np.flatnonzero(is_group_start(doc_ids))
    passages = build_span_lists(
        np.append(doc_offsets, len(ends)), starts, ends, home=home_keys
    )
    return pa.record_batch({"doc_id": doc_ids[doc_offsets], "passages": passages})


def _group_spans_by_document(places: np.ndarray) -> pa.RecordBatch:
    doc_ids, starts, ends = merge_spans(
        places["doc_id"], places["start"], places["start"] + places["length"]
    )
    doc_offsets = np.flatnonzero(is_group_start(doc_ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids[doc_offsets],
            "spans": build_span_lists(np.append(doc_offsets, len(ends)), starts, ends),
        }
    )
