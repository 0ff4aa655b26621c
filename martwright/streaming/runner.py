"""Run streaming jobs against a warehouse with exactly-once micro-batch processing.

Late data is always accepted, so no watermark could bound a state store. Jobs keep their state in warehouse tables
instead, where each batch reads only the days it affects. State, results and the batch ID are committed in one
transaction, so a batch that Spark retries after a failure is recognised by its ID and skipped.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from martwright.errors import WarehouseError
from martwright.session import run_concurrently, new_scratch_path
from martwright.sources.inbox import HIDDEN_NAME_GLOB, file_key_columns
from martwright.storage.files import FileSystem, escape_glob
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.tables import Table

log = logging.getLogger(__name__)

# By default Spark skips files over a week older than the latest one, but moved files keep their modification time.
MAX_FILE_AGE = "365000d"

UPLOADS_PER_BATCH = 10_000

# Each level scanned for hidden directories costs one extra file listing per batch.
ALWAYS_WATCHED_LEVELS = 4

_FILE_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)


@dataclass(frozen=True)
class StreamingJob:
    """A job that reads rows with the `source` schema and calls `apply` on each micro-batch to update `tables`."""

    name: str
    source: Table
    tables: tuple[Table, ...]
    apply: Callable[[Transaction, DataFrame], object]

    @property
    def progress_note(self) -> str:
        return f"streams/{self.name}"

    def process(self, warehouse: Warehouse, batch_df: DataFrame, batch_id: int) -> None:
        with warehouse.transaction() as transaction:
            if batch_id <= transaction.note(self.progress_note, -1):
                log.info(
                    "stream %s: batch %d was published before and is skipped",
                    self.name,
                    batch_id,
                )
                return
            self.apply(transaction, batch_df)
            transaction.set_note(self.progress_note, batch_id)


def read_parquet_stream(
    spark: SparkSession, path: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Read the Parquet files that land under `path` as a stream with the table's schema."""
    return _file_stream_reader(spark, files_per_batch).schema(table.ddl).parquet(path)


def read_upload_stream(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream metadata of the files that land under `path`, for a `FolderInbox`. File contents are not read yet.

    Hidden directories (prefixed with `_` or `.`) are included at any depth. If the first one at a level deeper than
    `ALWAYS_WATCHED_LEVELS` is created while the stream is running, its files are only picked up after a restart.
    """
    fs = FileSystem(spark, path)
    root = fs.absolute(path)
    hidden_globs = _hidden_path_globs(fs, escape_glob(root))
    reader = (
        _file_stream_reader(spark, files_per_batch or UPLOADS_PER_BATCH)
        .format("binaryFile")
        .schema(_FILE_LISTING_SCHEMA)
    )
    files = reader.load(f"{escape_glob(root)}/{{*,{','.join(hidden_globs)}}}")
    uri = F.col("_metadata.file_path")
    return files.select(uri.alias("uri"), *file_key_columns(uri, root))


def start(
    job: StreamingJob,
    warehouse: Warehouse,
    stream_df: DataFrame,
    available_now: bool = False,
    interval: timedelta = timedelta(0),
) -> StreamingQuery:
    """Start the job's streaming query, resuming from its checkpoint in this warehouse.

    With `available_now`, the query stops after processing all available input. Otherwise batches are triggered at
    least `interval` apart. Each batch rewrites the days it affects, so prefer fewer, larger batches for large tables.
    """
    checkpoint = f"{warehouse.root}/_streams/{job.name}"
    with warehouse.transaction() as transaction:
        # Without the checkpoint, batch IDs would restart at 0 and new batches would be skipped as already committed.
        if transaction.note(
            job.progress_note
        ) is not None and not warehouse.files.exists(checkpoint):
            raise WarehouseError(
                f"stream {job.name} has published batches, but its checkpoint {checkpoint} is gone"
            )
        transaction.create(*job.tables)
    trigger = (
        {"availableNow": True}
        if available_now
        else {"processingTime": f"{interval.total_seconds()} seconds"}
    )
    writer = stream_df.writeStream.foreachBatch(
        partial(job.process, warehouse)
    ).trigger(**trigger)
    return writer.start(checkpointLocation=checkpoint)


def replay(
    job: StreamingJob, warehouse: Warehouse, batches: Sequence[DataFrame]
) -> None:
    """Replay stored rows through a job by moving them into a new landing directory one batch at a time.

    The query is stopped and restarted from its checkpoint before the last batch.
    """
    spark = warehouse.spark
    scratch_dir = new_scratch_path(spark, "replay")
    pending_dir = f"{scratch_dir}/waiting"
    landing_dir = f"{scratch_dir}/landing"
    indices = range(len(batches))
    run_concurrently(
        spark,
        *(partial(batches[i].write.parquet, f"{pending_dir}/{i}") for i in indices),
    )
    fs = FileSystem(spark, scratch_dir)
    fs.make_folder(landing_dir)
    for run_indices in (indices[:-1], indices[-1:]):
        query = start(
            job, warehouse, read_parquet_stream(spark, landing_dir, job.source)
        )
        try:
            for i in run_indices:
                fs.move(f"{pending_dir}/{i}", f"{landing_dir}/{i}")
                query.processAllAvailable()
        finally:
            query.stop()


def _hidden_path_globs(fs: FileSystem, root: str) -> Iterator[str]:
    """Yield hidden-path globs relative to `root`: always for the top levels, and for deeper levels with a match."""
    for depth in count(1):
        prefix = "*/" * depth
        always_watched = depth < ALWAYS_WATCHED_LEVELS
        if always_watched or fs.has_match(f"{root}/{prefix}{HIDDEN_NAME_GLOB}"):
            yield prefix + HIDDEN_NAME_GLOB
        elif not fs.has_match(f"{root}/{prefix}*"):
            return


def _file_stream_reader(
    spark: SparkSession, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.options(recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )
