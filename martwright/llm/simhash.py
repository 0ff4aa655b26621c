"""Detect near-duplicate documents with SimHash and multi-index hashing.

See Norouzi, Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing" (2012). Each fingerprint is
split into segments, and each segment keys a hash table. Two fingerprints within the distance threshold must be within
a smaller radius in at least one segment, so it is enough to probe a small Hamming ball in each table and verify the
full distance of the candidates.

Exact duplicates share a fingerprint and are searched once. Skewed hash buckets (the `cell` column) are split into
tiles of bounded size, and each task emits only a spanning forest of the edges it finds rather than all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import combinations, islice, repeat
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from martwright.llm.arrays import lengths_to_indices, slice_by_size
from martwright.llm.batches import (
    Batches,
    apply_arrow_udf,
    map_batches,
    temp_column_name,
    encode_utf8,
)
from martwright.llm.identity import find_duplicate_ids
from martwright.operators.components import connected_components
from martwright.operators.joins import lookup_join, with_group_minimum
from martwright.session import materialize

FINGERPRINT_BITS = 64
SEED = 42
TILE_SIZE = 256

_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 19
_EDGE_SCHEMA = "node long, other long"


def compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if it is set in over half the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than `shingle_words` words forms a single
    shingle, and a text with no words has fingerprint 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    bit_counts = np.zeros(FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, FINGERPRINT_BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def simhash_column(text: Column | str, shingle_words: int) -> Column:
    """Apply `compute_simhash` to a text column."""

    def hash_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [compute_simhash(text, shingle_words) for text in texts.to_pylist()],
            pa.int64(),
        )

    return apply_arrow_udf(hash_batch, "long", encode_utf8(text))


def find_near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, as defined by `group_fingerprints`.

    Null text is treated as empty, so all texts with no words belong to the same group.
    """
    return group_fingerprints(
        _fingerprint_documents(documents, shingle_words), max_distance
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, preserving all columns.

    Rows with a null id are dropped. Rows that share an id are grouped independently by text. Ties for a group's
    smallest id, such as duplicate rows, are broken by smallest fingerprint and then by smallest JSON representation.
    """
    fingerprints = materialize(_fingerprint_documents(documents, shingle_words))
    join_key = temp_column_name()
    min_record = F.min(F.struct("doc_id", "fingerprint")).alias("first")
    representatives = (
        _find_component_roots(fingerprints, max_distance)
        .groupBy("root")
        .agg(min_record)
        .select("first.*")
    )
    representatives = materialize(
        representatives.join(find_duplicate_ids(fingerprints), "doc_id", "left")
    )
    unique_id_reps = representatives.where("count IS NULL")
    duplicate_id_reps = representatives.where("count IS NOT NULL")
    deduplicated = documents.join(
        unique_id_reps.select(F.col("doc_id").alias(join_key)),
        F.col("doc_id") == F.col(join_key),
        "left_semi",
    )
    return (
        deduplicated
        if duplicate_id_reps.isEmpty()
        else deduplicated.union(
            _deduplicate_representatives(documents, duplicate_id_reps, shingle_words)
        )
    )


def group_fingerprints(
    fingerprints: DataFrame, max_distance: int, num_segments: int | None = None
) -> DataFrame:
    """Add `component_id`, the smallest id in the connected component, to (`doc_id`, `fingerprint`) rows.

    Two fingerprints share an edge if their Hamming distance is at most `max_distance`. `num_segments` affects
    performance but not the result, and defaults to the lowest-cost value for the number of fingerprints.

    Rows containing a null are dropped, and duplicate rows are preserved. Sharing an id does not create an edge.
    """
    valid_fingerprints = materialize(
        fingerprints.select("doc_id", "fingerprint")
    ).dropna()
    components = with_group_minimum(
        materialize(
            _find_component_roots(valid_fingerprints, max_distance, num_segments)
        ),
        ["root"],
        "doc_id",
        "least",
    )
    components = materialize(
        components.selectExpr("fingerprint", "least AS component_id", "copies")
    )
    return lookup_join(
        valid_fingerprints,
        components,
        ["fingerprint"],
        spread_by=["doc_id"],
        row_counts="copies",
    ).drop("copies")


def _fingerprint_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    valid_documents = documents.where("doc_id IS NOT NULL")
    return valid_documents.select(
        "doc_id", simhash_column("text", shingle_words).alias("fingerprint")
    )


def _find_component_roots(
    fingerprints: DataFrame, max_distance: int, num_segments: int | None = None
) -> DataFrame:
    """Return each distinct `fingerprint` with its smallest `doc_id`, row count (`copies`) and component `root`.

    The root is the smallest fingerprint in the component.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
    )
    layout = (
        _build_layout(num_segments, max_distance)
        if num_segments
        else _choose_layout(nodes.count(), max_distance)
    )
    roots = connected_components(
        _find_edges(
            *_build_tiles(nodes.select("fingerprint"), layout), layout, max_distance
        )
    )
    nodes_with_roots = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    return nodes_with_roots.withColumn("root", F.coalesce("root", "fingerprint"))


def _deduplicate_representatives(
    documents: DataFrame, representatives: DataFrame, shingle_words: int
) -> DataFrame:
    """Return one row per representative with a duplicate id, recomputing fingerprints only for those ids."""
    df = documents.select("doc_id", F.struct("*").alias("row"))
    join_keys = ["doc_id", "fingerprint"]
    df = lookup_join(
        df,
        representatives.select("doc_id", "count").distinct(),
        ["doc_id"],
        ["row.text"],
        row_counts="count",
    )
    df = df.withColumn("fingerprint", simhash_column("row.text", shingle_words))
    deduplicated = df.groupBy(*join_keys).agg(
        F.min_by("row", F.to_json("row")).alias("row")
    )
    return deduplicated.join(representatives.select(*join_keys), join_keys).select(
        "row.*"
    )


@dataclass(frozen=True)
class _Segment:
    """A range of at most 32 fingerprint bits and the Hamming radius to probe within it."""

    shift: int
    width: int
    radius: int

    @property
    def cell(self) -> Column:
        """The fingerprint's bucket key in this segment's hash table. Keys never collide across segments."""
        bits = F.shiftrightunsigned("fingerprint", self.shift).bitwiseAND(
            (1 << self.width) - 1
        )
        return bits.bitwiseOR(self.shift << 32)

    @property
    def ball_size(self) -> int:
        return sum(comb(self.width, distance) for distance in range(self.radius + 1))

    @property
    def ball(self) -> Column:
        flip_positions = (
            bits
            for distance in range(self.radius + 1)
            for bits in combinations(range(self.width), distance)
        )
        return F.expr(
            f"array({', '.join(f'{sum(1 << bit for bit in bits)}L' for bits in flip_positions)})"
        )


def _build_layout(num_segments: int, max_distance: int) -> list[_Segment]:
    """Build segments such that any pair within `max_distance` bits is within the radius of at least one segment."""
    if not 2 <= num_segments <= FINGERPRINT_BITS or max_distance < 0:
        raise ValueError(
            f"cannot search {num_segments} segments for a distance of {max_distance}"
        )
    layout, shift = [], 0
    for index in range(min(num_segments, max_distance + 1)):
        width = (FINGERPRINT_BITS - 1 - index) // num_segments + 1
        layout.append(_Segment(shift, width, (max_distance - index) // num_segments))
        shift += width
    return layout


def _choose_layout(num_fingerprints: int, max_distance: int) -> list[_Segment]:
    """Choose the lowest-cost layout. Wide segments need more probes, while narrow ones yield more false positives."""

    def estimate_cost(layout: list[_Segment]) -> float:
        return sum(
            segment.ball_size * (1 + num_fingerprints / 2**segment.width)
            for segment in layout
        )

    return min(
        (
            _build_layout(num_segments, max_distance)
            for num_segments in range(2, max(2, max_distance // 2 + 1) + 1)
        ),
        key=estimate_cost,
    )


def _build_tiles(
    nodes: DataFrame, layout: list[_Segment]
) -> tuple[DataFrame, DataFrame]:
    """Return the tiled hash tables and the tile count (`tiles`) of each bucket that needs more than one.

    Each tile holds up to roughly `TILE_SIZE` fingerprints from its bucket, along with their bitwise AND and OR.
    """
    entries = nodes.withColumn(
        "cell", F.explode(F.array(*(segment.cell for segment in layout)))
    )
    skewed_buckets = (
        entries.groupBy("cell")
        .agg(F.ceil(F.count("*") / TILE_SIZE).alias("tiles"))
        .where("tiles > 1")
    )
    skewed_buckets = materialize(skewed_buckets)
    entries = lookup_join(
        entries, skewed_buckets, ["cell"], spread_by=["fingerprint"], how="left"
    )
    tile = F.pmod(F.xxhash64("fingerprint"), F.coalesce("tiles", F.lit(1)))
    tiles = entries.groupBy("cell", tile.alias("tile")).agg(
        F.collect_list("fingerprint").alias("members"),
        F.bit_and("fingerprint").alias("in_all"),
        F.bit_or("fingerprint").alias("in_any"),
    )
    return materialize(tiles), skewed_buckets


def _find_edges(
    tiles: DataFrame,
    skewed_buckets: DataFrame,
    layout: list[_Segment],
    max_distance: int,
) -> DataFrame:
    """Return a reduced edge list with the same connected components as the full near-duplicate graph."""
    flip_masks = F.coalesce(
        *(
            F.when(F.shiftright("cell", 32) == segment.shift, segment.ball)
            for segment in layout
        )
    )
    probes = tiles.withColumn("flips", F.explode(flip_masks)).withColumn(
        "target", F.expr("cell ^ flips")
    )
    # Probing is symmetric, so probe each pair of buckets only from the one with the larger key.
    probes = probes.where(
        "target < cell OR flips = 0 AND (size(members) > 1 OR tile > 0)"
    )
    # Replicate each probe per target tile so that no task has to process an entire skewed bucket.
    probes = lookup_join(
        probes,
        skewed_buckets.withColumnRenamed("cell", "target"),
        ["target"],
        ["cell", "tile"],
        how="left",
    )
    probes = probes.withColumn(
        "target_tile", F.expr("explode(sequence(0L, coalesce(tiles, 1) - 1))")
    )
    # Prune most tile pairs with a lower bound on distance: bits set in all members of one tile and none of the other.
    join_condition = f"""
        probe.target = found.cell AND probe.target_tile = found.tile
        AND (probe.flips <> 0 OR probe.tile >= probe.target_tile)
        AND bit_count(probe.in_all & ~found.in_any | found.in_all & ~probe.in_any) <= {max_distance}"""
    candidates = probes.alias("probe").join(
        tiles.alias("found"), F.expr(join_condition)
    )
    candidates = candidates.selectExpr(
        "probe.members AS probing", "found.members AS found"
    )
    # A task's spanning forest depends on row order, so materialize it to keep it stable across retries.
    edges = materialize(
        map_batches(
            candidates,
            lambda batches: _compact_edges(_verified(batches, max_distance)),
            _EDGE_SCHEMA,
        )
    )
    # Merging the forests of several tasks saves passes over all edges later.
    return materialize(
        map_batches(
            edges.repartition("node"),
            lambda batches: _compact_edges(map(_batch_to_edges, batches)),
            _EDGE_SCHEMA,
        )
    )


def _batch_to_edges(batch: pa.RecordBatch) -> np.ndarray:
    return np.stack([column.to_numpy() for column in batch.columns])


def _verified(batches: Batches, max_distance: int) -> Iterator[np.ndarray]:
    """Yield the fingerprint pairs within `max_distance` from candidate tile pairs, as edge arrays of shape (2, n)."""
    for batch in batches:
        probe_sizes, target_sizes = (
            column.value_lengths().to_numpy().astype(np.int64)
            for column in batch.columns
        )
        for chunk in slice_by_size(probe_sizes * target_sizes, _PAIR_BATCH_SIZE):
            probes, targets = (
                column[chunk].flatten().to_numpy() for column in batch.columns
            )
            pair_indices, _ = lengths_to_indices(probe_sizes[chunk])
            left, right = lengths_to_indices(target_sizes[chunk][pair_indices])
            right += (np.cumsum(target_sizes[chunk]) - target_sizes[chunk])[
                pair_indices
            ][left]
            is_match = (
                np.bitwise_count((probes[left] ^ targets[right]).view(np.uint64))
                <= max_distance
            )
            yield np.stack([probes[left[is_match]], targets[right[is_match]]])


def _compact_edges(edge_batches: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Reduce a stream of edges to star graphs with the same connectivity, using a bounded buffer."""
    buffer = np.empty((2, 0), np.int64)
    for edges in edge_batches:
        buffer = np.hstack([buffer, edges])
        if buffer.shape[1] > _PAIR_BATCH_SIZE:
            buffer = _build_star_edges(buffer)
            if buffer.shape[1] > _PAIR_BATCH_SIZE // 2:
                yield pa.record_batch(list(buffer), names=["node", "other"])
                buffer = buffer[:, :0]
    yield pa.record_batch(list(_build_star_edges(buffer)), names=["node", "other"])


def _build_star_edges(edges: np.ndarray) -> np.ndarray:
    """Return an edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]
