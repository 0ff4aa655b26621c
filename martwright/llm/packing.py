"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length.

Spark splits the documents into chunks, then sorts and counts them. Only the length histogram is collected. The driver
builds one packing plan for the whole corpus, and each chunk's slot is then looked up from its rank alone.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.batches import apply_arrow_udf, evaluate_once, temp_column_name
from martwright.llm.patterns import PackingPattern, plan_sequences
from martwright.llm.tokenizing import ID_TYPE, token_ids
from martwright.session import materialize

# `monotonically_increasing_id` stores the row number in this many low bits, with the partition id above them.
_ROW_BITS = 33


def pack_documents(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, sequence_length: int
) -> DataFrame:
    """Pack all document tokens into training sequences. See `assemble_sequences` for the output schema."""
    chunks = split_into_chunks(documents, tokenizer_path, eos_token_id, sequence_length)
    return assemble_sequences(assign_chunks_to_sequences(chunks, sequence_length))


def split_into_chunks(
    documents: DataFrame, tokenizer_path: str, eos_token_id: int, sequence_length: int
) -> DataFrame:
    """Tokenize each document, append `eos_token_id` and split the result into chunks of `sequence_length` tokens.

    Returns `doc_id`, `piece` (0-based chunk index), `start`, `length`, and `ids` as little-endian 32-bit integers. Only
    a document's last chunk may be shorter. A null or empty text yields just the EOS token. Each row is split
    independently, even if its id is null or duplicated.
    """
    chunk_bytes = sequence_length * ID_TYPE.itemsize

    def split_ids(ids: Column) -> Column:
        return F.transform(
            F.sequence(F.lit(1), F.length(ids), F.lit(chunk_bytes)),
            lambda pos: F.substring(ids, pos, chunk_bytes),
        )

    tokenized_df = documents.select(
        "doc_id", token_ids("text", tokenizer_path, eos_token_id).alias("whole")
    )
    return tokenized_df.select(
        "doc_id",
        F.posexplode_outer(evaluate_once(F.col("whole"), split_ids)).alias(
            "piece", "ids"
        ),
    ).select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * sequence_length).alias("start"),
        F.expr(f"length(ids) div {ID_TYPE.itemsize}").alias("length"),
        "ids",
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, sequence_length: int, max_chunks: int = 5
) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` in it, both contiguous from 0.

    Other columns pass through. `max_chunks` limits only the fitted patterns; sequences packed from the remaining chunks
    may hold more. Duplicate rows each get a slot. Raises `ValueError` if a length is null or out of range.
    """
    sort_cols = ["length", "doc_id", "piece"]
    row_id_col = temp_column_name()
    slot_col = temp_column_name()
    # Range-partition on the full sort key to avoid skew when most chunks have the same length.
    ranked_df = (
        materialize(chunks)
        .repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
    )
    ranked_df = materialize(
        ranked_df.withColumn(row_id_col, F.monotonically_increasing_id())
    )
    valid_length = F.when(
        F.col("length").between(1, sequence_length), F.col("length")
    ).otherwise(0)
    # Partitions are sorted by length, so the group count is at most the number of lengths plus partitions.
    groups = (
        ranked_df.groupBy(F.shiftright(row_id_col, _ROW_BITS), valid_length)
        .count()
        .collect()
    )
    partition_ids, lengths, counts = np.array(groups, np.int64).reshape(-1, 3).T
    if not lengths.all():
        raise ValueError(f"every piece must have from 1 to {sequence_length} tokens")

    histogram = np.bincount(lengths, counts, sequence_length + 1).astype(np.int64)
    slots = _Slots(
        plan_sequences(histogram, max_chunks),
        np.bincount(partition_ids, counts).astype(np.int64),
    )
    broadcast_slots = chunks.sparkSession.sparkContext.broadcast(slots)
    slot = apply_arrow_udf(
        lambda row_ids: broadcast_slots.value.of(row_ids),
        "struct<sequence_id: long, offset: long>",
        F.col(row_id_col),
    )
    assigned_df = ranked_df.withColumn(slot_col, slot)
    return assigned_df.withColumns(
        {name: F.col(slot_col)[name] for name in ("sequence_id", "offset")}
    ).drop(row_id_col, slot_col)


def assemble_sequences(assigned_df: DataFrame) -> DataFrame:
    """Return one row per `sequence_id`, with its concatenated `ids` and ordered `pieces` for building attention masks."""
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "length", "doc_id", "piece", "ids"))
    )
    sequences_df = assigned_df.groupBy("sequence_id").agg(sorted_chunks.alias("parts"))
    return sequences_df.select(
        "sequence_id",
        F.aggregate("parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)).alias(
            "ids"
        ),
        F.transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


class _Slots:
    """The slots of a packing plan, sorted by length so that the n-th shortest chunk maps to the n-th slot."""

    def __init__(self, plan: list[PackingPattern], partition_sizes: np.ndarray):
        blocks, sequence_id = [], 0
        for parts, repeats in plan:
            offset = 0
            for length, count in parts:
                blocks.append((length, sequence_id, offset, count, repeats))
                offset += length * count
            sequence_id += repeats
        table = np.array(sorted(blocks), np.int64).reshape(-1, 5)
        self._lengths, self._sequences, self._offsets, self._counts, repeats = table.T
        self._first_ranks = lengths_to_offsets(self._counts * repeats)
        self._range_starts = lengths_to_offsets(partition_sizes)

    def of(self, row_ids: pa.Array) -> pa.StructArray:
        partition_ids, row_offsets = np.divmod(row_ids.to_numpy(), 1 << _ROW_BITS)
        ranks = self._range_starts[partition_ids] + row_offsets
        blocks = np.searchsorted(self._first_ranks, ranks, "right") - 1
        repeat_index, slot_index = np.divmod(
            ranks - self._first_ranks[blocks], self._counts[blocks]
        )
        slots = [
            self._sequences[blocks] + repeat_index,
            self._offsets[blocks] + slot_index * self._lengths[blocks],
        ]
        return pa.StructArray.from_arrays(slots, ["sequence_id", "offset"])
