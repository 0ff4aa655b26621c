"""Shuffle large numbers of small records by bucket, where one Spark row per record would cost several times their size.

Records are NumPy structured arrays with a `bucket` field and an optional trailing `text` field of bytes. Each task
buffers several megabytes of records, then serializes each bucket's records into one compressed row, called a *block*.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.arrays import is_group_start, sort_with_indices
from martwright.llm.batches import Batches, map_batches

# Maximum number of buckets per shuffle, which keeps blocks large. More buckets require additional shuffle stages.
FAN_OUT = 16_384

_MAX_BUFFER_BYTES = 24 << 20

Producer = Callable[[Batches], Iterable[np.ndarray]]


class Exchange:
    """Shuffles records of a single dtype into `buckets` groups."""

    def __init__(self, record_type: np.dtype, buckets: int, fan_out: int = FAN_OUT):
        self.record_type = record_type
        self._buckets = buckets
        self._number_bytes = (
            record_type.fields["text"][1]
            if "text" in record_type.names
            else record_type.itemsize
        )
        self._strides = [1]
        while self._strides[0] * fan_out < buckets:
            self._strides.insert(0, self._strides[0] * fan_out)

    def records(self, **fields: np.ndarray | int) -> np.ndarray:
        """Build a record array from the given fields, zero-filling the rest."""
        records = np.zeros(len(fields["bucket"]), self.record_type)
        for name, values in fields.items():
            records[name] = values
        return records

    def shuffle(self, df: DataFrame, producer: Producer) -> DataFrame:
        """Run `producer` on each partition and shuffle its records by bucket. Read the result with `groups`."""
        for stride in self._strides[:-1]:
            # Intermediate groups are split again later, so they can be salted across tasks.
            blocks_df = self._dealt(df, producer, stride).withColumn(
                "salt", F.spark_partition_id() % stride
            )
            df = blocks_df.repartition("bucket", "salt").sortWithinPartitions("bucket")
            producer = partial(self.groups, limit=_MAX_BUFFER_BYTES)
        # With only a few buckets per partition, hash partitioning would be skewed, so assign them round-robin.
        num_partitions = min(
            self._buckets, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        )
        blocks_df = self._dealt(df, producer, stride=1).repartitionById(
            num_partitions, F.col("bucket").cast("int")
        )
        return blocks_df.sortWithinPartitions("bucket")

    def groups(self, batches: Batches, limit: float = np.inf) -> Iterator[np.ndarray]:
        """Yield each bucket's records from a shuffled partition, unordered, splitting at roughly `limit` bytes."""
        buffer = []
        buffered_bytes = 0
        current_bucket = None
        decompress = zstandard.ZstdDecompressor().decompress
        for batch in batches:
            for bucket, block in zip(batch["bucket"].to_pylist(), batch["records"]):
                if buffer and (bucket != current_bucket or buffered_bytes > limit):
                    yield self._joined(buffer)
                    buffered_bytes = 0
                buffer.append(decompress(block.as_buffer()))
                buffered_bytes = buffered_bytes + len(buffer[-1])
                current_bucket = bucket
        if buffer:
            yield self._joined(buffer)

    def _dealt(self, df: DataFrame, producer: Producer, stride: int) -> DataFrame:
        def serialize_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
            buffer, buffered_bytes = [], 0
            for records in producer(batches):
                buffer.append(records)
                if (
                    buffered_bytes := buffered_bytes + records.nbytes
                ) > _MAX_BUFFER_BYTES:
                    yield self._blocks(np.concatenate(buffer), stride)
                    buffer, buffered_bytes = [], 0
            if buffered_bytes:
                yield self._blocks(np.concatenate(buffer), stride)

        return map_batches(df, serialize_partition, "bucket long, records binary")

    def _blocks(self, records: np.ndarray, stride: int) -> pa.RecordBatch:
        """Serialize records into blocks, byte-transposing the numeric fields for much better compression."""
        group_ids = records["bucket"] // stride
        record_bytes = records.view(np.uint8).reshape(-1, records.itemsize)
        order, group_ids = sort_with_indices(group_ids.astype(np.int64))
        starts = np.flatnonzero(is_group_start(group_ids))
        compress = zstandard.ZstdCompressor(level=1).compress
        blocks = []
        for start, end in pairwise([*starts, len(records)]):
            numeric, text = np.hsplit(
                record_bytes.take(order[start:end], axis=0), [self._number_bytes]
            )
            blocks.append(
                compress(
                    np.ascontiguousarray(numeric.T).tobytes()
                    + np.ascontiguousarray(text).tobytes()
                )
            )
        return pa.record_batch(
            {"bucket": group_ids[starts], "records": pa.array(blocks, pa.binary())}
        )

    def _joined(self, blocks: list[bytes]) -> np.ndarray:
        """Deserialize decompressed blocks into one record array. Empties `blocks` to free memory."""
        record_size = self.record_type.itemsize
        numeric_size = self._number_bytes
        rows = np.empty((sum(map(len, blocks)) // record_size, record_size), np.uint8)
        start = 0
        while blocks:
            block = np.frombuffer(blocks.pop(), np.uint8)
            count = len(block) // record_size
            rows[start : start + count, :numeric_size] = (
                block[: count * numeric_size].reshape(numeric_size, count).T
            )
            rows[start : start + count, numeric_size:] = block[
                count * numeric_size :
            ].reshape(count, record_size - numeric_size)
            start += count
        return rows.view(self.record_type).ravel()
