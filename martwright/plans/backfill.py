"""Backfill a range of daily files in one job, using the latest dimension extracts."""

from __future__ import annotations

from datetime import date
from functools import partial

from martwright.loads.dimensions import merge_dimensions
from martwright.loads.staged import list_staged_files
from martwright.loads.staging import DAILY_TABLES, MASTER_TABLES
from martwright.plans.steps import apply_daily_files, mark_completed, read_deliveries
from martwright.session import run_concurrently, gather_counts
from martwright.storage.runs import DEFAULT_POLICY, LeasePolicy, exclusive_run
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Warehouse
from martwright.tables import DIMENSION_TABLES, STAGING_TABLES, WAREHOUSE_TABLES


def run_backfill(
    warehouse: Warehouse,
    source: Snapshot,
    first: date = date.min,
    last: date = date.max,
    policy: LeasePolicy = DEFAULT_POLICY,
) -> dict[str, int]:
    """Merge the latest extracts, overwrite each day from `first` to `last` that has a file, and rebuild all four marts.

    Dimensions with no staged extract are left unchanged, as are a day's facts if the corresponding file is missing.
    All changes are committed atomically. Returns the number of rows written per table, and also per day for facts.
    """
    spark = warehouse.spark
    with exclusive_run(warehouse, "backfill", policy=policy) as run:
        staged = list_staged_files(source, *STAGING_TABLES)
        extracts = {
            table: staged[table] for table in MASTER_TABLES if staged[table].days
        }
        daily_files = {
            table: staged[table].between(first, last) for table in DAILY_TABLES
        }
        with run.transaction() as transaction:
            transaction.create(*WAREHOUSE_TABLES)
            checks, deliveries = run_concurrently(
                spark,
                lambda: merge_dimensions(transaction, extracts),
                lambda: read_deliveries(spark, daily_files),
            )
            dimensions = transaction.read_all(*DIMENSION_TABLES)
            load = partial(
                apply_daily_files,
                transaction,
                deliveries,
                *dimensions,
                rebuild_marts=True,
            )
            counts = gather_counts(spark, *checks, load)
            complete_days = set.intersection(
                *(set(files.days) for files in daily_files.values())
            )
            if complete_days:
                mark_completed(transaction, max(complete_days))
        run.counts.update(counts)
    return run.counts
