"""Merge late-arriving advertising lines, which the daily run drops, into the facts and refresh the marts."""

from __future__ import annotations

from datetime import date

from martwright.functions.dates import get_distinct_months
from martwright.functions.text import has_date_mismatch
from martwright.loads.late_lines import (
    FACTS_WITH_LATENESS,
    validate_late_lines,
    merge_late_lines,
)
from martwright.loads.staged import list_staged_files
from martwright.marts.refresh import (
    PLATFORM_MART,
    refresh_daily_mart,
    refresh_monthly_marts,
)
from martwright.operators.joins import anti_join_ids
from martwright.operators.periods import distinct_days
from martwright.session import gather_counts, materialize
from martwright.storage.runs import DEFAULT_POLICY, LeasePolicy, exclusive_run
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Warehouse
from martwright.tables import (
    DIMENSION_TABLES,
    REJ_LATE_LINES,
    STG_AD_STATS,
    WAREHOUSE_TABLES,
)


def run_corrections(
    warehouse: Warehouse,
    source: Snapshot,
    start_date: date = date.min,
    end_date: date = date.max,
    policy: LeasePolicy = DEFAULT_POLICY,
) -> dict[str, int]:
    """Upsert late lines from files dated `start_date` to `end_date` into loaded days, and refresh those days' marts.

    A day counts as loaded if it has facts. Late lines alone would leave any other day incomplete, so they are
    quarantined as `waiting` until a later run finds their day loaded. All other late lines that do not end up as facts
    are also quarantined with a reason. Reloading a day discards its corrections until this job is rerun.

    Dimensions are not modified. All changes commit atomically. Returns the number of rows written, by table name.
    """
    with exclusive_run(warehouse, "corrections", policy=policy) as run:
        files = list_staged_files(source, STG_AD_STATS)[STG_AD_STATS].between(
            start_date, end_date
        )
        with run.transaction() as transaction:
            transaction.create(*WAREHOUSE_TABLES)
            clients, campaigns = transaction.read_all(*DIMENSION_TABLES)
            late_lines = files.lines.where(has_date_mismatch())
            validated = materialize(
                validate_late_lines(late_lines, campaigns, _loaded_days(transaction))
            )
            days = merge_late_lines(
                transaction, validated.where("reason IS NULL"), campaigns
            )
            merged = transaction.read(FACTS_WITH_LATENESS, days).where("days_late > 0")
            rejected = (
                anti_join_ids(validated, "line_id", merged)
                .distinct()
                .fillna({"reason": "superseded"})
            )
            counts = gather_counts(
                warehouse.spark,
                lambda: refresh_daily_mart(transaction, PLATFORM_MART, campaigns, days),
                lambda: refresh_monthly_marts(
                    transaction, campaigns, clients, get_distinct_months(days)
                ),
                lambda: {
                    REJ_LATE_LINES.name: transaction.replace(
                        REJ_LATE_LINES, rejected, files.days
                    )
                },
            )
        run.counts.update(counts)
    return run.counts


def _loaded_days(snapshot: Snapshot) -> list[date]:
    periods = snapshot.known_periods(FACTS_WITH_LATENESS)
    return (
        distinct_days(snapshot.read(FACTS_WITH_LATENESS), "report_date")
        if periods is None
        else periods
    )
