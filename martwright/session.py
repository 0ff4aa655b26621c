"""Spark session setup, and helpers for materialization, checkpointing and concurrent actions."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from martwright.errors import WarehouseError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

SETTINGS = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every shuffle partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # One run generates several hundred classes, and streaming queries generate the same ones for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Recording the Python call site of every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. Resource sizing is left to `spark-submit` or `settings`."""
    builder = SparkSession.builder.appName("martwright").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local sessions fall back to a temporary one."""
    folder = spark.conf.get(CHECKPOINT_SETTING, None)
    sc = spark.sparkContext
    if not folder and not sc.getCheckpointDir():
        if not sc.master.startswith("local"):
            raise WarehouseError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="martwright-"))
    return (folder or sc.getCheckpointDir()).rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path in the shared folder."""
    return f"{get_shared_folder(spark)}/martwright/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute `df` once by writing it to Parquet in the shared folder and reading it back.

    The result survives executor loss, supports column pruning, and gives the planner size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "rows")
    df.write.parquet(path, compression=compression)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint `df` to the shared folder, truncating its lineage and preserving its partitioning."""
    spark = df.sparkSession
    folder = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(folder)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently to make use of idle cores.

    Returns their results in order. If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def gather_counts(
    spark: SparkSession, *actions: Callable[[], Mapping[str, int]]
) -> dict[str, int]:
    """Run actions concurrently and merge the named row counts they return into one dict."""
    return {
        name: count
        for counts in run_concurrently(spark, *actions)
        for name, count in counts.items()
    }
