"""Fault injection drills that verify daily run recovery on your own cluster and file system.

The drills perform real runs, so use a working copy of the warehouse.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import DataFrame

from martwright.errors import ConcurrentChange, RunInProgress, WarehouseError
from martwright.plans.daily import JOB, resume_daily, run_daily
from martwright.storage.runs import LeasePolicy, Run
from martwright.storage.snapshot import Folder, Snapshot
from martwright.storage.warehouse import Warehouse
from martwright.tables import DDS_FACT_ADVERTISING, FACT_TABLES, Table


class PlannedStop(WarehouseError):
    """Raised by a drill to abort a run on purpose."""


class DrillFailed(WarehouseError):
    """Raised when the warehouse does not behave as a drill expects."""


def run_restart_drill(warehouse: Warehouse, source: Snapshot, run_date: date) -> None:
    """Abort a run while it is replacing the advertising facts, then resume it from warehouse state alone."""

    def inject_failure() -> None:
        raise PlannedStop(
            f"stopped while replacing {run_date} in {DDS_FACT_ADVERTISING.name}"
        )

    before = warehouse.snapshot()
    with _expect_error(PlannedStop):
        run_daily(_FaultInjectingWarehouse(warehouse, inject_failure), source, run_date)
    if any(
        warehouse.snapshot().folders(table) != before.folders(table)
        for table in FACT_TABLES
    ):
        raise DrillFailed("readers can see facts of the attempt that was stopped")
    resume_daily(Warehouse(warehouse.spark, warehouse.root), run_date)


def run_concurrency_drill(
    warehouse: Warehouse, source: Snapshot, run_date: date
) -> None:
    """Simulate three overlapping runs: the first's lease expires, the second takes over, and the third is locked out.

    When the first run resumes, it must not be able to commit.
    """

    def start_third_run() -> None:
        with _expect_error(RunInProgress):
            run_daily(warehouse, source, run_date)

    expired_run = Run(warehouse, JOB, run_date, LeasePolicy(lifetime=timedelta(0)))
    expired_run.acquire()
    run_daily(_FaultInjectingWarehouse(warehouse, start_third_run), source, run_date)
    with _expect_error(ConcurrentChange), expired_run.transaction() as transaction:
        transaction.truncate(DDS_FACT_ADVERTISING)


class _FaultInjectingWarehouse(Warehouse):
    """A warehouse that calls `fault_hook` after new advertising facts are written but before they are committed."""

    def __init__(self, warehouse: Warehouse, fault_hook: Callable[[], None]):
        super().__init__(warehouse.spark, warehouse.root)
        self._incident = fault_hook

    def write_unpublished(
        self, table: Table, df: DataFrame, one_period: bool
    ) -> tuple[list[Folder], int]:
        result = super().write_unpublished(table, df, one_period)
        if table is DDS_FACT_ADVERTISING:
            self._incident()
        return result


@contextmanager
def _expect_error(error: type[WarehouseError]) -> Iterator[None]:
    try:
        yield
    except error:
        return
    raise DrillFailed(f"{error.__name__} was expected, but did not occur")
