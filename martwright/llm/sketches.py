"""Document fingerprints from which the paragraphs that differ between two versions can be recovered.

See Eppstein, Goodrich, Uyeda and Varghese, "What's the Difference?" (2011). A fingerprint is an invertible Bloom lookup
table of the digests of a text's paragraphs. Subtracting two tables cancels what the texts share, however long they are.
The rest is peeled off cell by cell, and if the table proves too small for that, a larger one is made.

A paragraph is a line without the ASCII white space at its ends, unless nothing is left of it. Repeats count once, and
order does not matter. A null text is empty. Versions that lie in one row are compared without a shuffle. Of versions
in two corpora, the fingerprints meet in place of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from martwright.llm.arrays import (
    is_group_start,
    lengths_to_indices,
    mix64,
    lengths_to_offsets,
)
from martwright.llm.batches import (
    binary_array,
    apply_arrow_udf,
    get_binary_buffers,
    encode_utf8,
)
from martwright.operators.grouping import union_all
from martwright.operators.joins import selective_lookup_join
from martwright.session import materialize

# A cell holds how many digests fell into it, and the exclusive or of their checksums and of themselves.
CELL_DTYPE = np.dtype([("count", "<i4"), ("checksum", "<u4"), ("digest", "<u8")])

# A table has this many equal parts, and a digest falls into one cell of each.
NUM_HASHES = 3
DEFAULT_CELLS = 24

# Another attempt on two corpora costs several jobs, so their tables grow by this much at once.
_GROWTH_FACTOR = 8

_DIFF_SCHEMA = (
    "removed: array<long>, added: array<long>, shared: long, likeness: double"
)


def fingerprint(text: Column | str, cells: int = DEFAULT_CELLS) -> Column:
    """The table of a text, as a binary value of `cells` times 16 bytes. Equal texts have equal fingerprints."""
    _validate_cell_count(cells)
    return apply_arrow_udf(
        lambda texts: _serialize_tables(_build_tables(_hash_paragraphs(texts), cells)),
        "binary",
        encode_utf8(text),
    )


def compare_fingerprints(old: Column | str, new: Column | str) -> Column:
    """What two stored fingerprints tell without the texts: `removed`, `added`, `shared` and `likeness`.

    The result is null if the texts differ by more than the tables can tell, if the two tables differ in size, or if
    one is null.
    """
    return apply_arrow_udf(_compare_stored, f"struct<{_DIFF_SCHEMA}>", old, new)


def compare_corpora(
    old: DataFrame, new: DataFrame, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """For each `doc_id` of two versions of a corpus: `removed`, `added`, `shared`, `likeness` and `cells`.

    See `compare_versions` for their meaning. Only the documents whose tables did not peel get larger ones.

    A document that one version lacks is empty there. Rows without an id are left out. Of rows that share an id, the
    one whose text has the least hash stands for all.
    """
    _validate_cell_count(cells)
    versions = [
        side.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
        for side in (old, new)
    ]
    solved = []
    while True:
        before, after = (
            _fingerprint_documents(side, name, cells)
            for side, name in zip(versions, ("old", "new"))
        )
        blank = F.repeat(F.lit("\0"), cells * CELL_DTYPE.itemsize).cast("binary")
        difference = compare_fingerprints(
            F.coalesce("old", blank), F.coalesce("new", blank)
        ).alias("difference")
        attempt = materialize(
            before.join(after, "doc_id", "full").select("doc_id", difference)
        )
        solved.append(
            attempt.dropna().selectExpr("doc_id", "difference.*", f"{cells}L AS cells")
        )
        waiting = attempt.where("difference IS NULL").selectExpr("doc_id", "1 AS rows")
        if waiting.isEmpty():
            return union_all(solved)
        left = (
            selective_lookup_join(
                side, waiting, ["doc_id"], spread_by=["text"], row_counts="rows"
            )
            for side in versions
        )
        versions, cells = [
            materialize(side.drop("rows")) for side in left
        ], cells * _GROWTH_FACTOR


def compare_versions(
    rows: DataFrame, old: str, new: str, name: str, cells: int = DEFAULT_CELLS
) -> DataFrame:
    """Add a struct `name` that compares the texts in the columns `old` and `new`.

    It has both fingerprints, the digests of the `removed` and the `added` paragraphs, the number of `shared` ones,
    their share of all paragraphs as `likeness` (1 if there are none), and the size of table, `cells`, that it took.
    """
    _validate_cell_count(cells)
    result_type = f"struct<old_fingerprint: binary, new_fingerprint: binary, {_DIFF_SCHEMA}, cells: long>"
    return rows.withColumn(
        name,
        apply_arrow_udf(
            lambda *texts: _compare_texts(*texts, cells),
            result_type,
            encode_utf8(old),
            encode_utf8(new),
        ),
    )


def paragraph_digest(paragraph: str) -> int:
    """The digest under which a paragraph is reported as removed or added."""
    return int(np.uint64(xxh3_64_intdigest(paragraph.encode().strip())).view(np.int64))


class _Entries(NamedTuple):
    """Digests with the number of their table, and a sign: 1 if only the old text has them, -1 if only the new."""

    owners: np.ndarray
    digests: np.ndarray
    signs: np.ndarray

    def where(self, chosen: np.ndarray) -> _Entries:
        return _Entries(*(values[chosen] for values in self))


def _validate_cell_count(cells: int) -> None:
    if cells < NUM_HASHES or cells % NUM_HASHES:
        raise ValueError(
            f"the number of cells must be a positive multiple of {NUM_HASHES}"
        )


def _fingerprint_documents(documents: DataFrame, name: str, cells: int) -> DataFrame:
    tables = documents.select(
        "doc_id",
        fingerprint("text", cells).alias(name),
        F.xxhash64(encode_utf8()).alias("draw"),
    )
    return tables.groupBy("doc_id").agg(F.min_by(name, "draw").alias(name))


def _compare_stored(old: pa.Array, new: pa.Array) -> pa.StructArray:
    old_sizes, new_sizes = (
        pc.binary_length(side).fill_null(0).to_numpy() for side in (old, new)
    )
    sizes = np.where(
        (old_sizes == new_sizes)
        & (old_sizes % (NUM_HASHES * CELL_DTYPE.itemsize) == 0),
        old_sizes,
        0,
    )
    differences, places = [], np.full(len(sizes), -1)
    for size in np.unique(sizes[sizes > 0]).tolist() or [
        DEFAULT_CELLS * CELL_DTYPE.itemsize
    ]:
        rows, cells = np.flatnonzero(sizes == size), size // CELL_DTYPE.itemsize
        before, after = (
            get_binary_buffers(side.take(rows))[0].view(CELL_DTYPE).reshape(-1, cells)
            for side in (old, new)
        )
        found, solved = _peel(before, after)
        places[rows[solved]] = sum(map(len, differences)) + np.flatnonzero(solved)
        differences.append(
            pa.RecordBatch.from_pydict(_summarize_diff(found, before)).to_struct_array()
        )
    return pa.concat_arrays(differences).take(pa.array(places, mask=places < 0))


def _hash_paragraphs(texts: pa.Array) -> list[set[int]]:
    lines = (
        filter(None, map(bytes.strip, text.split(b"\n"))) for text in texts.to_pylist()
    )
    return [set(map(xxh3_64_intdigest, paragraphs)) for paragraphs in lines]


def _build_tables(texts: Sequence[set[int]], cells: int) -> np.ndarray:
    tables = np.zeros((len(texts), cells), CELL_DTYPE)
    owners, _ = lengths_to_indices(np.fromiter(map(len, texts), np.int64))
    digests = np.fromiter(
        (digest for paragraphs in texts for digest in paragraphs), np.uint64
    )
    _update_tables(tables, _Entries(owners, digests, np.ones(len(owners), np.int32)))
    return tables


def _serialize_tables(tables: np.ndarray) -> pa.Array:
    return binary_array(
        tables.ravel().view(np.uint8),
        np.arange(len(tables) + 1) * tables.shape[1] * CELL_DTYPE.itemsize,
    )


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests).astype(np.uint32)


def _iter_cell_indices(entries: _Entries, cells: int) -> Iterator[np.ndarray]:
    """The cell of each entry in each part, among the cells of all tables. Every size of table has its own hashes."""
    size = cells // NUM_HASHES
    for part, seed in enumerate(mix64(np.arange(NUM_HASHES) + cells)):
        yield entries.owners * cells + part * size + (
            mix64(entries.digests ^ seed) % size
        ).astype(np.int64)


def _update_tables(tables: np.ndarray, entries: _Entries) -> None:
    """Put entries with a positive sign in, and take those with a negative sign out."""
    flat = tables.ravel()
    checksums = _compute_checksums(entries.digests)
    for places in _iter_cell_indices(entries, tables.shape[1]):
        np.add.at(flat["count"], places, entries.signs)
        np.bitwise_xor.at(flat["checksum"], places, checksums)
        np.bitwise_xor.at(flat["digest"], places, entries.digests)


def _peel(old: np.ndarray, new: np.ndarray) -> tuple[_Entries, np.ndarray]:
    """Subtract pairs of tables and peel them. Returns the entries of those that came out empty, and which did."""
    tables = np.zeros_like(old)
    tables["count"] = old["count"] - new["count"]
    tables["checksum"], tables["digest"] = (
        old["checksum"] ^ new["checksum"],
        old["digest"] ^ new["digest"],
    )
    peeled = []
    # Each pass empties a cell of every table that is not stuck.
    for _ in range(tables.shape[1]):
        owners, places = np.nonzero(np.abs(tables["count"]) == 1)
        lone = tables[owners, places]
        pure = _Entries(owners, lone["digest"], lone["count"]).where(
            _compute_checksums(lone["digest"]) == lone["checksum"]
        )
        pure = pure.where(np.lexsort([pure.digests, pure.owners]))
        peeled.append(pure := pure.where(is_group_start(pure.owners, pure.digests)))
        if not len(pure.owners):
            break
        _update_tables(tables, pure._replace(signs=-pure.signs))
    solved = ~tables.view(np.uint64).any(axis=1)
    found = _Entries(*map(np.concatenate, zip(*peeled)))
    return found.where(solved[found.owners]), solved


def _compare_texts(
    old_texts: pa.Array, new_texts: pa.Array, cells: int
) -> pa.StructArray:
    versions = _hash_paragraphs(old_texts), _hash_paragraphs(new_texts)
    old, new = tables = [_build_tables(texts, cells) for texts in versions]
    waiting, attempts, sizes = np.arange(len(old)), [], np.zeros(len(old), np.int64)
    while len(waiting):
        found, solved = _peel(*tables)
        attempts.append(found._replace(owners=waiting[found.owners]))
        sizes[waiting] = cells
        waiting, cells = waiting[~solved], 2 * cells
        tables = [
            _build_tables([texts[row] for row in waiting], cells) for texts in versions
        ]
    difference = _summarize_diff(_Entries(*map(np.concatenate, zip(*attempts))), old)
    fields = {
        "old_fingerprint": _serialize_tables(old),
        "new_fingerprint": _serialize_tables(new),
        **difference,
        "cells": sizes,
    }
    return pa.RecordBatch.from_pydict(fields).to_struct_array()


def _summarize_diff(
    found: _Entries, old: np.ndarray
) -> dict[str, pa.Array | np.ndarray]:
    found = found.where(np.lexsort([found.digests.view(np.int64), found.owners]))
    lists, counts = {}, {}
    for name, entries in (
        ("removed", found.where(found.signs > 0)),
        ("added", found.where(found.signs < 0)),
    ):
        counts[name] = np.bincount(entries.owners, minlength=len(old))
        lists[name] = pa.ListArray.from_arrays(
            lengths_to_offsets(counts[name]).astype(np.int32),
            entries.digests.view("<i8"),
        )
    had = old["count"].sum(axis=1, dtype=np.int64) // NUM_HASHES
    shared = had - counts["removed"]
    together = had + counts["added"]
    return {
        **lists,
        "shared": shared,
        "likeness": np.where(together > 0, shared / np.maximum(together, 1), 1.0),
    }
