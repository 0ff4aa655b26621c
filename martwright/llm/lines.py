"""Deduplicate lines across documents to remove boilerplate such as menus, notices and footers.

Only hashes and positions are sorted. They are range-partitioned by (hash, document), so a very common line is spread
over several partitions instead of skewing one task. Each partition is then scanned once, in order, to produce a small
bitmap per document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from martwright.llm.arrays import is_group_start, lengths_to_indices
from martwright.llm.batches import (
    Batches,
    split_batches,
    map_batches,
    evaluate_once,
    temp_column_name,
    encode_utf8,
    join_result_column,
)
from martwright.llm.identity import apply_with_unique_ids
from martwright.session import checkpoint, materialize

# `high` and `low` are the halves of a line's 128-bit hash.
_OCCURRENCE_SCHEMA = "high long, low long, doc_id long, position int"

_LineHash = tuple[int, int]
_LineLocation = tuple[int, int]


def build_keep_bitmaps(
    documents: DataFrame, min_documents: int = 2, keep_first: bool = True
) -> DataFrame:
    """Build a bitmap of lines to keep, as `doc_id` and `flips`, for each document that has lines to drop.

    Lines are split on line feeds and compared after trimming ASCII whitespace and lowercasing A-Z. A line found in at
    least `min_documents` documents is dropped everywhere; with `keep_first`, its first occurrence by `doc_id` and
    position is kept. Blank lines are always kept.

    The bitmap is run-length encoded: it starts as "keep", and `flips` lists the 0-based line numbers where it toggles.

    Rows with a null id are ignored. Rows that share an id are treated as copies of one document: they are counted once
    and share a bitmap.
    """
    texts_df = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), encode_utf8().alias("text")
    )
    occurrences_df = materialize(map_batches(texts_df, _hash_lines, _OCCURRENCE_SCHEMA))
    sorted_df = occurrences_df.repartitionByRange(
        "high", "low", "doc_id"
    ).sortWithinPartitions(*occurrences_df.columns)
    # Range partition boundaries are sampled, so checkpoint to keep them identical across both passes.
    sorted_df = checkpoint(sorted_df)
    boundary_keys = documents.sparkSession.sparkContext.broadcast(
        _find_frequent_boundary_keys(sorted_df, min_documents)
    )
    dropped_df = map_batches(
        sorted_df,
        lambda rows: _find_lines_to_drop(
            rows, boundary_keys.value, min_documents, keep_first
        ),
        "doc_id long, position int",
    )
    positions = F.col("positions")
    next_positions = F.transform(positions, lambda position: position + 1)
    flips = F.sort_array(
        F.concat(
            F.array_except(positions, next_positions),
            F.array_except(next_positions, positions),
        )
    )
    positions_df = dropped_df.groupBy("doc_id").agg(
        F.collect_list("position").alias("positions")
    )
    return positions_df.select("doc_id", flips.alias("flips"))


def apply_bitmaps(
    documents: DataFrame, bitmaps: DataFrame, with_counts: bool = True
) -> DataFrame:
    """Filter the lines of each `text` by its bitmap. `with_counts` adds `n_lines` (before filtering) and `n_dropped`.

    Rows without a bitmap keep their text, even if it is null. A null or empty text counts as one line.
    """
    df, flips_col = join_result_column(documents, bitmaps, "flips")
    lines_col = temp_column_name()
    filtered_col = temp_column_name()
    df = df.withColumn(lines_col, F.split(F.coalesce("text", F.lit("")), "\n"))
    is_unchanged = F.col(flips_col).isNull()
    df = df.withColumn(
        filtered_col,
        F.when(is_unchanged, F.col(lines_col)).otherwise(
            _filter_lines(F.col(lines_col), F.col(flips_col))
        ),
    )
    df = df.withColumn(
        "text",
        F.when(is_unchanged, F.col("text")).otherwise(F.array_join(filtered_col, "\n")),
    )
    if with_counts:
        n_lines = F.size(lines_col).cast("long")
        df = df.withColumns(
            {"n_lines": n_lines, "n_dropped": n_lines - F.size(filtered_col)}
        )
    return df.drop(flips_col, lines_col, filtered_col)


def drop_repeated_lines(
    documents: DataFrame,
    min_documents: int = 2,
    keep_first: bool = True,
    with_counts: bool = True,
) -> DataFrame:
    """Remove lines repeated across documents by applying the bitmaps from `build_keep_bitmaps`.

    Duplicate rows are counted once and lose the same lines. Distinct texts that share an id are separate documents.
    """
    return apply_with_unique_ids(
        documents,
        lambda rows: apply_bitmaps(
            rows, build_keep_bitmaps(rows, min_documents, keep_first), with_counts
        ),
    )


def _filter_lines(lines: Column, flips: Column) -> Column:
    starts = F.array_prepend(flips, 0)
    ends = F.array_append(flips, F.size(lines))
    run_lengths = F.zip_with(starts, ends, lambda start, end: end - start)
    keep_mask = F.flatten(
        F.transform(
            run_lengths, lambda length, run: F.array_repeat(run % 2 == 0, length)
        )
    )
    return evaluate_once(
        keep_mask, lambda mask: F.filter(lines, lambda _, index: mask[index])
    )


def _hash_lines(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_lines = [text.lower().split(b"\n") for text in batch["text"].to_pylist()]
        keys = [line.strip() for lines in doc_lines for line in lines]
        is_nonblank = np.fromiter(map(bool, keys), bool)
        doc_indices, positions = lengths_to_indices(
            np.fromiter(map(len, doc_lines), np.int64)
        )
        hashes = np.frombuffer(
            b"".join(map(xxh3_128_digest, filter(None, keys))), np.int64
        )
        locations = {
            "doc_id": batch["doc_id"].take(doc_indices[is_nonblank]),
            "position": positions[is_nonblank].astype(np.int32),
        }
        yield pa.record_batch({"high": hashes[0::2], "low": hashes[1::2], **locations})


class _KeyRuns:
    """Sorted line occurrences, grouped into one contiguous run per key."""

    def __init__(self, rows: pa.RecordBatch):
        self._high, self._low, doc_ids, positions = (
            column.to_numpy() for column in rows.columns
        )
        self.places = np.column_stack([doc_ids, positions])
        self.starts = np.flatnonzero(is_group_start(self._high, self._low))
        self.lengths = np.diff(self.starts, append=rows.num_rows)
        self.documents = np.add.reduceat(
            is_group_start(self._high, self._low, doc_ids), self.starts, dtype=np.int64
        )

    def key(self, run: int) -> _LineHash:
        return int(self._high[self.starts[run]]), int(self._low[self.starts[run]])


def _find_frequent_boundary_keys(
    sorted_df: DataFrame, min_documents: int
) -> dict[_LineHash, _LineLocation]:
    """Map frequent keys that may span partitions to their first locations. Collects up to two rows per partition."""
    doc_counts, first_locations = Counter(), {}
    boundary_rows = map_batches(
        sorted_df, _summarize_boundary_runs, f"{_OCCURRENCE_SCHEMA}, documents long"
    ).collect()
    for high, low, doc_id, position, count in sorted(boundary_rows):
        doc_counts[high, low] += count
        first_locations.setdefault((high, low), (doc_id, position))
    return {
        key: location
        for key, location in first_locations.items()
        if doc_counts[key] >= min_documents
    }


def _summarize_boundary_runs(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Yield the partition-local first occurrence and document count for a partition's first and last keys."""
    boundary_runs: dict[_LineHash, tuple[pa.RecordBatch, int]] = {}
    previous = None
    for batch in filter(len, batches):
        runs = _KeyRuns(batch)
        runs.documents[0] -= previous == (runs.key(0), runs.places[0, 0])
        for run in sorted({0, len(runs.starts) - 1}):
            first_row, count = boundary_runs.get(runs.key(run)) or (
                batch.take([runs.starts[run]]),
                0,
            )
            boundary_runs[runs.key(run)] = first_row, count + int(runs.documents[run])
        boundary_runs = {
            key: boundary_runs[key] for key in (min(boundary_runs), max(boundary_runs))
        }
        previous = runs.key(-1), runs.places[-1, 0]
    for first_row, count in boundary_runs.values():
        yield first_row.append_column("documents", pa.array([count], pa.int64()))


def _find_lines_to_drop(
    batches: Batches,
    boundary_keys: Mapping[_LineHash, _LineLocation],
    min_documents: int,
    keep_first: bool,
) -> Iterator[pa.RecordBatch]:
    """Stream a partition's lines to drop, buffering only the last key's rows until it reaches `min_documents`."""
    buffer, last_frequent = [], {}
    for batch in filter(len, batches):
        rows = pa.concat_batches([*buffer, batch])
        runs = _KeyRuns(rows)
        is_frequent = runs.documents >= min_documents
        first_locations = runs.places[runs.starts]
        for run in (0, -1):
            if first_location := boundary_keys.get(runs.key(run)) or last_frequent.get(
                runs.key(run)
            ):
                is_frequent[run], first_locations[run] = True, first_location
        drop_mask = np.repeat(is_frequent, runs.lengths)
        if keep_first:
            drop_mask &= (
                runs.places != np.repeat(first_locations, runs.lengths, axis=0)
            ).any(axis=1)
        yield rows.select(["doc_id", "position"]).filter(pa.array(drop_mask))
        if is_frequent[-1]:
            buffer = []
            last_frequent = {runs.key(-1): tuple(first_locations[-1])}
        else:
            buffer = [rows[runs.starts[-1] :]]
