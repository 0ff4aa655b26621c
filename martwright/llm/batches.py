"""Helpers for running NumPy code on size-limited Arrow batches inside Spark tasks."""

from __future__ import annotations

import io
import os
import re
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets, slice_by_size
from martwright.session import new_scratch_path
from martwright.storage.files import FileSystem

Batches = Iterable[pa.RecordBatch]

# Intermediate arrays are several times the size of the text, so tasks split Spark's batches into smaller ones.
MAX_BATCH_BYTES = 2 << 20

_shipped_to = weakref.WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors without installing it. Clusters load it from the shared directory."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parents[1]
    # If the package is not a directory, it was shipped as a `--py-files` archive and executors already have it.
    if sc in _shipped_to or not package_dir.is_dir():
        return
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        paths = str(package_dir.parent), sc.environment.get("PYTHONPATH")
        sc.environment["PYTHONPATH"] = os.pathsep.join(filter(None, paths))
    else:
        buffer = io.BytesIO()
        path = new_scratch_path(spark, "library") + ".zip"
        with zipfile.ZipFile(buffer, "w") as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        FileSystem(spark, path).write_bytes(path, buffer.getvalue())
        sc.addPyFile(path)
    _shipped_to.add(sc)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this library to the executors and apply `func` with `mapInArrow`."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), schema)


def apply_arrow_udf(
    func: Callable[..., pa.Array],
    result_type: str,
    *columns: Column,
    bite: int = MAX_BATCH_BYTES,
) -> Column:
    """Apply `func` to `columns` as an Arrow UDF, passing it about `bite` bytes of text per call."""

    def apply_in_batches(*arrays: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            list(arrays), names=[str(i) for i in range(len(arrays))]
        )
        return pa.concat_arrays(
            [func(*sub_batch.columns) for sub_batch in split_batches([batch], bite)]
        )

    ship_library(SparkSession.active())
    return F.arrow_udf(apply_in_batches, result_type)(*columns)


def split_batches(
    batches: Batches, limit: int = MAX_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds at most about `limit` bytes of text. An oversized row gets its own batch."""
    for batch in batches:
        for row_slice in slice_by_size(sum(map(_sizes, batch.columns)), limit):
            yield batch[row_slice]


def _sizes(values: pa.Array) -> np.ndarray:
    """Return the string or binary size of each value in bytes, including nested values. Other types count as one."""
    if values.type in (pa.binary(), pa.large_binary(), pa.string(), pa.large_string()):
        return pc.binary_length(values).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_struct(values.type):
        return sum(map(_sizes, values.flatten()))
    if pa.types.is_list(values.type):
        offsets = lengths_to_offsets(values.value_lengths().fill_null(0).to_numpy())
        return np.diff(lengths_to_offsets(_sizes(values.flatten()))[offsets])
    return np.ones(len(values), np.int64)


def encode_utf8(column: Column | str = "text") -> Column:
    """Encode a string column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(column, F.lit("")).cast("binary")


def get_binary_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a binary array's concatenated bytes and the offsets delimiting its values."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting `data` at `offsets`, which are in elements rather than bytes."""
    byte_offsets = pa.py_buffer(offsets.astype(np.int64) * data.itemsize)
    values = pa.Array.from_buffers(
        pa.large_binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )
    return values.cast(pa.binary())


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row. Inside a lambda, Spark would recompute it per element."""
    return F.transform(F.array(value), lambda element: func(element))[0]


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def join_result_column(
    documents: DataFrame, results: DataFrame, column: str
) -> tuple[DataFrame, str]:
    """Left-join `column` from `results`, which must be unique on `doc_id`. Return the DataFrame and the column's alias."""
    join_key = temp_column_name()
    result_col = temp_column_name()
    lookup_df = results.select(
        F.col("doc_id").alias(join_key), F.col(column).alias(result_col)
    )
    return (
        documents.join(lookup_df, F.col("doc_id") == F.col(join_key), "left").drop(
            join_key
        ),
        result_col,
    )
