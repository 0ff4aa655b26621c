"""Catch up on missed run dates, using the extracts available as of each date.

The result is equivalent to running the days sequentially, but without a job per day. Extracts are replayed into
versioned dimensions, and each fact is joined to the version that its daily run would have seen.
"""

from __future__ import annotations

import logging
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_array, is_in_dates, get_distinct_months
from martwright.loads import dimensions
from martwright.loads.dimensions import CAMPAIGNS, CLIENTS, Dimension
from martwright.loads.staged import StagedFiles, list_staged_files
from martwright.loads.staging import DAILY_TABLES, MASTER_TABLES
from martwright.plans.steps import (
    apply_daily_files,
    last_completed_date,
    mark_completed,
    read_deliveries,
)
from martwright.session import run_concurrently, gather_counts, materialize
from martwright.storage.runs import DEFAULT_POLICY, LeasePolicy, exclusive_run
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Transaction, Warehouse
from martwright.tables import (
    DM_AGENCY_FINANCE,
    DM_CLIENT_KPI,
    STAGING_TABLES,
    WAREHOUSE_TABLES,
    Table,
)

log = logging.getLogger(__name__)

StagedFilesByTable = Mapping[Table, StagedFiles]


@dataclass(frozen=True)
class Backlog:
    """The dates that are ready to run, and for each skipped date, the staging tables with missing input."""

    run_dates: list[date]
    skipped: dict[date, list[str]]


class _DimensionReplay(NamedTuple):
    """A dimension's versions over a batch of run dates, and a callback that writes its final state."""

    versions: DataFrame
    write_final_state: Callable[[], dict[str, int]]


def find_backlog(staged: StagedFilesByTable, after: date | None) -> Backlog:
    """Return the backlog. A date is runnable if it has both daily files and each extract dated on or before it."""
    file_dates = [day for table in DAILY_TABLES for day in staged[table].days]
    backlog = Backlog([], {})
    if not file_dates:
        return backlog
    start_ordinal = after.toordinal() + 1 if after else min(file_dates).toordinal()
    for day in map(
        date.fromordinal, range(start_ordinal, max(file_dates).toordinal() + 1)
    ):
        missing_tables = [
            table.name
            for table in MASTER_TABLES
            if not _extract_date_as_of(staged[table], day)
        ]
        missing_tables += [
            table.name for table in DAILY_TABLES if day not in staged[table].days
        ]
        if missing_tables:
            backlog.skipped[day] = missing_tables
        else:
            backlog.run_dates.append(day)
    return backlog


def run_catch_up(
    warehouse: Warehouse,
    source: Snapshot,
    days_per_commit: int = 92,
    policy: LeasePolicy = DEFAULT_POLICY,
) -> Backlog:
    """Process every date in `source` after the warehouse's last completed date, and return the backlog.

    Dates are committed in batches of `days_per_commit`. After a failure, a rerun resumes from the first uncommitted
    batch. The row counts recorded for the run cover all of its batches.
    """
    with exclusive_run(warehouse, "catch_up", policy=policy) as run:
        staged = list_staged_files(source, *STAGING_TABLES)
        backlog = find_backlog(staged, last_completed_date(warehouse.snapshot()))
        for day, missing_tables in backlog.skipped.items():
            log.warning("%s is skipped for lack of %s", day, ", ".join(missing_tables))
        with run.transaction() as transaction:
            transaction.create(*WAREHOUSE_TABLES)
        for run_dates in batched(backlog.run_dates, days_per_commit):
            with run.transaction() as transaction:
                counts = _run_days(transaction, staged, run_dates)
                mark_completed(transaction, run_dates[-1])
            if run.counts:
                completed_dates = [
                    day for day in backlog.run_dates if day <= run_dates[-1]
                ]
                counts = {
                    name: run.counts.get(name, 0) + count
                    for name, count in counts.items()
                }
                counts |= _recount_rewritten_tables(
                    transaction, staged, completed_dates
                )
            run.counts.update(counts)
    return backlog


def _recount_rewritten_tables(
    snapshot: Snapshot, staged: StagedFilesByTable, run_dates: Sequence[date]
) -> dict[str, int]:
    """Recount the tables where a batch overwrites earlier output, since summing batch counts would double-count."""
    periods = dict.fromkeys(
        (DM_CLIENT_KPI, DM_AGENCY_FINANCE), get_distinct_months(run_dates)
    )
    for dimension in (CLIENTS, CAMPAIGNS):
        periods |= {
            dimension.table: None,
            dimension.rejects: _merge_dates_by_extract(dimension, staged, run_dates),
        }
    return {
        table.name: snapshot.read(table, days).count()
        for table, days in periods.items()
    }


def _run_days(
    transaction: Transaction, staged: StagedFilesByTable, run_dates: Sequence[date]
) -> dict[str, int]:
    def replay_dimensions() -> tuple[_DimensionReplay, _DimensionReplay]:
        clients = _replay_dimension(
            transaction, CLIENTS, staged, run_dates, dimensions.judge_clients
        )

        def validate_campaigns(lines: DataFrame) -> DataFrame:
            return materialize(
                dimensions.validate_campaigns(
                    lines, clients.versions, as_of="applied_on"
                )
            )

        return clients, _replay_dimension(
            transaction, CAMPAIGNS, staged, run_dates, validate_campaigns
        )

    spark = transaction.spark
    files = {table: staged[table].only(run_dates) for table in DAILY_TABLES}
    (clients, campaigns), deliveries = run_concurrently(
        spark, replay_dimensions, lambda: read_deliveries(spark, files)
    )
    load = partial(
        apply_daily_files, transaction, deliveries, clients.versions, campaigns.versions
    )
    return gather_counts(
        spark, clients.write_final_state, campaigns.write_final_state, load
    )


def _replay_dimension(
    transaction: Transaction,
    dimension: Dimension,
    staged: StagedFilesByTable,
    run_dates: Sequence[date],
    validate: Callable[[DataFrame], DataFrame],
) -> _DimensionReplay:
    merge_dates = _merge_dates_by_extract(dimension, staged, run_dates)
    extracts = staged[dimension.staging].only(merge_dates)
    applied_on = F.map_from_arrays(
        date_array(merge_dates), F.array(*map(date_array, merge_dates.values()))
    )[F.col("file_date")]
    validated = validate(extracts.lines.withColumn("applied_on", F.explode(applied_on)))
    existing = transaction.read(dimension.table)

    def write_final_state() -> dict[str, int]:
        all_merge_dates = sorted(day for days in merge_dates.values() for day in days)
        final_state = dimensions.replay_extracts(
            dimension, existing, validated, all_merge_dates
        )
        dimensions.write_dimension(transaction, dimension, final_state)
        latest_validated = validated.where(
            is_in_dates("applied_on", (days[-1] for days in merge_dates.values()))
        )
        return dimensions.account_for_extracts(
            transaction, dimension, latest_validated, extracts.days
        )

    return _DimensionReplay(
        materialize(dimensions.build_replay_versions(dimension, existing, validated)),
        write_final_state,
    )


def _merge_dates_by_extract(
    dimension: Dimension, staged: StagedFilesByTable, run_dates: Sequence[date]
) -> dict[date, list[date]]:
    """Map each extract in use to the run dates on which merging it can change the dimension.

    Merging an extract is idempotent, except that a new client extract can make rejected campaign lines valid.
    """
    first_run_dates: dict[tuple[date, ...], date] = {}
    for day in run_dates:
        first_run_dates.setdefault(
            tuple(
                _extract_date_as_of(staged[table], day) for table in dimension.inputs
            ),
            day,
        )
    merge_dates = defaultdict(list)
    for (*_, extract_date), day in first_run_dates.items():
        merge_dates[extract_date].append(day)
    return dict(merge_dates)


def _extract_date_as_of(extracts: StagedFiles, day: date) -> date | None:
    index = bisect_right(extracts.days, day)
    return extracts.days[index - 1] if index else None
