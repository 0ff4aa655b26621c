"""Write a tokenized corpus as compact binary files, and read it back.

Token ids are replaced by their frequency rank and encoded with `varbyte`, so the most common tokens take one byte.
A corpus is a folder with the following layout. All numbers are little-endian.

    ranks.bin       the token id for each rank, as uint32
    shards/*.svb    documents sorted by ascending `doc_id`, within each file and across files in name order
    manifest/       Parquet, written last: each shard's `name`, `documents`, `tokens`, and global token offset, `start`

A shard contains the 8-byte `MAGIC`, a uint64 document count, one `INDEX_ENTRY_DTYPE` record per document, all control
bytes, and then all data bytes. Every document starts on a new control byte, so it can be decoded independently.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import pairwise
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm import varbyte
from martwright.llm.arrays import lengths_to_offsets, slice_by_size
from martwright.llm.batches import (
    MAX_BATCH_BYTES,
    Batches,
    binary_array,
    split_batches,
    get_binary_buffers,
    map_batches,
    encode_utf8,
)
from martwright.llm.tokenizing import (
    ID_TYPE,
    TOKENIZE_BATCH_BYTES,
    Encoder,
    broadcast_encoder,
)
from martwright.operators.ranking import with_running_totals
from martwright.session import materialize
from martwright.storage.files import FileSystem

MAGIC = b"MWTOKEN1"
INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("tokens", "<u4"), ("data_bytes", "<u4")]
)
SHARD_BYTES = 32 << 20

_ENCODED_SCHEMA = "doc_id long, tokens long, control binary, data binary"


def write_token_files(
    documents: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> None:
    """Tokenize each text in full, append `end_id`, and write the ids to a new folder accessible to all executors.

    Token frequencies are counted across all documents, with ties broken by ascending token id. A null or empty text
    produces only `end_id`. Rows with a null `doc_id` are dropped. Rows that share a `doc_id` are all written, ordered by
    their encoded content. Task retries are idempotent. Raises `FileExistsError` if the folder is not empty.
    """
    spark = documents.sparkSession
    file_system = FileSystem(spark, folder)
    if file_system.count(folder):
        raise FileExistsError(f"{folder} is not empty")
    folder = file_system.absolute(folder)

    get_encoder = broadcast_encoder(spark, tokenizer_path)
    texts_df = documents.where("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("long"), encode_utf8().alias("text")
    )
    encoded_df = materialize(
        map_batches(
            texts_df,
            lambda batches: _tokenize_batches(batches, get_encoder(), end_id),
            _ENCODED_SCHEMA,
        ),
        "zstd",
    )
    ids_by_rank = _ids_by_rank(encoded_df)
    file_system.write_bytes(f"{folder}/ranks.bin", ids_by_rank.tobytes())
    file_system.make_folder(f"{folder}/shards")

    ranked_df = map_batches(
        encoded_df,
        lambda batches: _remap_ids_to_ranks(batches, ids_by_rank),
        _ENCODED_SCHEMA,
    )
    sorted_df = ranked_df.repartitionByRange("doc_id").sortWithinPartitions(
        *ranked_df.columns
    )
    shards_df = map_batches(
        sorted_df,
        lambda batches: _write_shards(batches, folder, shard_bytes),
        "name string, documents long, tokens long",
    )
    manifest_df, _ = with_running_totals(
        materialize(shards_df), ["name"], {"end": "tokens"}
    )
    manifest_df.selectExpr(
        "name", "documents", "tokens", "end - tokens AS start"
    ).write.parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids` (little-endian 32-bit integers)."""
    folder = FileSystem(spark, folder).absolute(folder)
    manifest_df = spark.read.parquet(f"{folder}/manifest").select("name", "start")
    manifest_df = manifest_df.repartitionByRange(max(1, manifest_df.count()), "name")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_batches(
        manifest_df, lambda batches: _read_shards(batches, folder), schema
    )


class Shard:
    """Reader for one shard file, given as bytes or a memory map. `shard[n]` returns the n-th document's token ids."""

    def __init__(self, content: bytes | np.ndarray, ids_by_rank: np.ndarray):
        content = np.frombuffer(content, np.uint8)
        if content[:8].tobytes() != MAGIC:
            raise ValueError("not a shard of token ids")
        body_offset = (
            16 + int.from_bytes(content[8:16], "little") * INDEX_ENTRY_DTYPE.itemsize
        )
        self.entries = content[16:body_offset].view(INDEX_ENTRY_DTYPE)
        self._control = body_offset + lengths_to_offsets(
            varbyte.control_size(self.entries["tokens"])
        )
        self._data = self._control[-1] + lengths_to_offsets(self.entries["data_bytes"])
        if self._data[-1] != len(content):
            raise ValueError(
                f"the shard has {len(content)} bytes instead of {self._data[-1]}"
            )
        self._content = content
        self._ids_by_rank = ids_by_rank

    def __len__(self) -> int:
        return len(self.entries)

    def __getitem__(self, number: int) -> np.ndarray:
        control, data = (
            self._content[offsets[number] : offsets[number + 1]]
            for offsets in (self._control, self._data)
        )
        return self._ids_by_rank.take(
            varbyte.decode(control, data, int(self.entries["tokens"][number]))
        )


def _encode_batch(doc_ids: pa.Array, token_arrays: list[np.ndarray]) -> pa.RecordBatch:
    control, data = (
        [part.tobytes() for part in parts]
        for parts in zip(*map(varbyte.encode, token_arrays))
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids,
            "tokens": list(map(len, token_arrays)),
            "control": control,
            "data": data,
        }
    )


def _decode_batch(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for count, control, data in zip(
        *(batch[name].to_pylist() for name in ("tokens", "control", "data"))
    ):
        yield varbyte.decode(
            np.frombuffer(control, np.uint8), np.frombuffer(data, np.uint8), count
        )


def _tokenize_batches(
    batches: Batches, encoder: Encoder, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, TOKENIZE_BATCH_BYTES):
        ids, offsets = encoder.encode(batch["text"], end_id)
        yield _encode_batch(
            batch["doc_id"], [ids[start:end] for start, end in pairwise(offsets)]
        )


def _ids_by_rank(encoded_df: DataFrame) -> np.ndarray:
    """Collect the distinct token ids, most frequent first. The result is bounded by the tokenizer's vocabulary size."""
    frequencies = (
        map_batches(encoded_df, _count_token_frequencies, "id long, uses long")
        .groupBy("id")
        .agg(F.sum("uses"))
        .toArrow()
    )
    ids, counts = (column.to_numpy() for column in frequencies.columns)
    return ids[np.lexsort([ids, -counts])].astype(ID_TYPE)


def _count_token_frequencies(batches: Batches) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(0, np.int64)
    for batch in split_batches(batches):
        batch_counts = np.bincount(
            np.concatenate(list(_decode_batch(batch))), minlength=len(counts)
        )
        counts = batch_counts + np.pad(counts, (0, len(batch_counts) - len(counts)))
    yield pa.record_batch({"id": np.flatnonzero(counts), "uses": counts[counts > 0]})


def _remap_ids_to_ranks(
    batches: Batches, ids_by_rank: np.ndarray
) -> Iterator[pa.RecordBatch]:
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, ID_TYPE)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))
    for batch in split_batches(batches):
        yield _encode_batch(
            batch["doc_id"], [ranks.take(ids) for ids in _decode_batch(batch)]
        )


def _write_shards(
    batches: Batches, folder: str, shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(folder)
    for shard_index, table in enumerate(_split_into_shards(batches, shard_bytes)):
        entries = np.empty(table.num_rows, INDEX_ENTRY_DTYPE)
        entries["doc_id"], entries["tokens"] = table["doc_id"], table["tokens"]
        entries["data_bytes"] = pc.binary_length(table["data"])
        name = f"{TaskContext.get().partitionId():07d}-{shard_index:05d}.svb"
        # Write to a temporary file and rename it when complete, so task attempts cannot corrupt each other's output.
        temp_path = f"{root}/shards/.{name}.{uuid.uuid4().hex}"
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            stream.write(MAGIC + len(entries).to_bytes(8, "little") + entries.tobytes())
            for chunk in (*table["control"].chunks, *table["data"].chunks):
                stream.write(get_binary_buffers(chunk)[0])
        file_system.move(temp_path, f"{root}/shards/{name}")
        yield pa.record_batch(
            {
                "name": [name],
                "documents": [len(entries)],
                "tokens": [int(entries["tokens"].sum())],
            }
        )


def _split_into_shards(batches: Batches, shard_bytes: int) -> Iterator[pa.Table]:
    """Start a new shard at the first document past each multiple of `shard_bytes`, regardless of batch boundaries."""
    buffered_batches = []
    current_shard = 0
    bytes_seen = 0
    for batch in filter(len, batches):
        offsets = bytes_seen + lengths_to_offsets(
            pc.binary_length(batch["data"]).to_numpy()
        )
        shard_indices, starts = np.unique(
            offsets[:-1] // shard_bytes, return_index=True
        )
        for shard_index, (start, end) in zip(
            shard_indices, pairwise([*starts, batch.num_rows])
        ):
            if shard_index != current_shard:
                yield pa.Table.from_batches(buffered_batches)
                buffered_batches, current_shard = [], shard_index
            buffered_batches.append(batch[start:end])
        bytes_seen = offsets[-1]
    if buffered_batches:
        yield pa.Table.from_batches(buffered_batches)


def _read_shards(batches: Batches, folder: str) -> Iterator[pa.RecordBatch]:
    file_system, root = _resolve_file_system(folder)

    def read_file(name: str) -> bytes:
        with file_system.open_input_stream(
            f"{root}/{name}", compression=None
        ) as stream:
            return stream.read()

    ids_by_rank = np.frombuffer(read_file("ranks.bin"), ID_TYPE)
    for manifest_row in (row for batch in batches for row in batch.to_pylist()):
        shard = Shard(read_file(f"shards/{manifest_row['name']}"), ids_by_rank)
        doc_ids, token_counts = (
            shard.entries[name].astype(np.int64) for name in ("doc_id", "tokens")
        )
        starts = manifest_row["start"] + lengths_to_offsets(token_counts)
        for chunk in slice_by_size(token_counts, MAX_BATCH_BYTES):
            ids = np.concatenate(
                [shard[doc_index] for doc_index in range(chunk.start, chunk.stop)]
            )
            columns = [
                doc_ids[chunk],
                starts[chunk],
                token_counts[chunk],
                binary_array(ids, lengths_to_offsets(token_counts[chunk])),
            ]
            yield pa.record_batch(columns, names=["doc_id", "start", "n_tokens", "ids"])


def _resolve_file_system(folder: str) -> tuple[fs.FileSystem, str]:
    """Return the Arrow file system and path for a qualified Hadoop URI. Hadoop leaves paths unescaped and uses `s3a` for S3."""
    if urlparse(folder).scheme == "file":
        return fs.LocalFileSystem(), os.path.normpath(folder.removeprefix("file:"))
    return fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
