"""Entry points that run each job end to end against the tables at a location.

Each job runs on a working copy in the shared folder, and its committed output is read back from there.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.errors import MissingInputError
from martwright.functions.dates import date_literal, is_in_dates
from martwright.loads.queries import RUN_DATE
from martwright.marts.refresh import rebuild_marts
from martwright.operators.grouping import union_all
from martwright.plans import bootstrap, drills
from martwright.plans.backfill import run_backfill
from martwright.plans.catch_up import run_catch_up
from martwright.plans.corrections import run_corrections
from martwright.session import run_concurrently, materialize, new_scratch_path
from martwright.sources.catalog import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Warehouse
from martwright.tables import (
    DDS_TABLES,
    MART_CLIENT_SPEND_REPORT,
    MART_TABLES,
    MONEY,
    RAW_CLIENTS,
    RAW_ORDERS,
    RAW_TABLES,
    Table,
)

log = logging.getLogger(__name__)

Job = Callable[[Warehouse, Snapshot], object]


def warehouse_bootstrap(spark: SparkSession, location: str) -> DataFrame:
    """Create a warehouse, import the existing tables, rerun the setup, and return each table's row count."""
    warehouse = create_scratch_warehouse(spark)
    bootstrap.create_warehouse(warehouse)
    bootstrap.import_tables(warehouse, open_tables(spark, location))
    bootstrap.create_warehouse(warehouse)
    return bootstrap.row_counts(warehouse.snapshot())


def _run_on_copy(spark: SparkSession, location: str, job: Job) -> Warehouse:
    """Run the job on a working copy and return the copy, which is unchanged if the job fails on a missing input."""
    source = open_tables(spark, location)
    warehouse = create_working_copy(source, *DDS_TABLES)
    _try_run_job(job, warehouse, source)
    return warehouse


def _try_run_job(job: Job, warehouse: Warehouse, source: Snapshot) -> bool:
    try:
        job(warehouse, source)
    except MissingInputError as error:
        log.error("the run failed and published nothing: %s", error)
        return False
    return True
