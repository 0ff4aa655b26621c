"""Refresh the mart tables.

Daily marts are upserted, so existing rows are retained even if a reloaded day no longer has their platform or website.
Monthly marts are overwritten by month, so a client rename or manager change applies to the whole month.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import get_days_in_months
from martwright.loads.facts import AD_STATS, SITE_MONITORING, Feed
from martwright.marts import definitions
from martwright.operators.joins import join_null_safe
from martwright.session import run_concurrently, gather_counts, materialize
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Transaction
from martwright.tables import (
    DDS_FACT_ADVERTISING,
    DIMENSION_TABLES,
    DM_AGENCY_FINANCE,
    DM_CLIENT_KPI,
    DM_PLATFORM_STATS,
    DM_SITE_RELIABILITY,
    MONEY,
    Table,
)

log = logging.getLogger(__name__)

OPS_NAME_CONFLICTS = Table(
    "ops_namesakes",
    {
        "report_month": "date",
        "client_name": "string",
        "industry_count": "bigint",
        "client_count": "bigint",
        "first_client_id": "string",
        "total_spend": MONEY,
    },
    key=("report_month", "client_name"),
    period="report_month",
)


@dataclass(frozen=True)
class DailyMart:
    """A daily-grain mart that `compute` derives from a feed's facts and the dimension they reference."""

    table: Table
    feed: Feed
    compute: Callable[..., DataFrame]


PLATFORM_MART = DailyMart(DM_PLATFORM_STATS, AD_STATS, definitions.platform_stats)
SITE_MART = DailyMart(
    DM_SITE_RELIABILITY, SITE_MONITORING, definitions.site_reliability
)


def refresh_daily_mart(
    transaction: Transaction,
    mart: DailyMart,
    dimension: DataFrame,
    days: Collection[date] | None,
    keyed: bool = False,
) -> dict[str, int]:
    """Recompute the given days from the facts and upsert them. If `days` is None, rebuild the entire mart.

    Set `keyed` if those days were just loaded and are known to have one fact per key.
    """
    recomputed = mart.compute(
        transaction.read(mart.feed.table, days), dimension, keyed=keyed
    )
    row_count = (
        transaction.overwrite(mart.table, recomputed)
        if days is None
        else transaction.upsert(mart.table, recomputed, days)
    )
    return {mart.table.name: row_count}


def rebuild_marts(transaction: Transaction) -> dict[str, int]:
    """Rebuild all four marts from the stored facts and dimensions."""
    clients, campaigns = transaction.read_all(*DIMENSION_TABLES)
    return gather_counts(
        transaction.spark,
        lambda: refresh_daily_mart(transaction, PLATFORM_MART, campaigns, None),
        lambda: refresh_daily_mart(transaction, SITE_MART, clients, None),
        lambda: refresh_monthly_marts(transaction, campaigns, clients, None),
    )


def refresh_monthly_marts(
    transaction: Transaction,
    campaigns: DataFrame,
    clients: DataFrame,
    months: Collection[date] | None,
    as_of: Mapping[date, date] | None = None,
) -> dict[str, int]:
    """Recompute the given months (all if None) in both monthly marts, reading the facts once."""
    facts = transaction.read(
        DDS_FACT_ADVERTISING, None if months is None else get_days_in_months(months)
    )
    client_months = materialize(
        definitions.aggregate_client_months(facts, campaigns, clients, as_of)
    )
    kpi_count, finance_count = run_concurrently(
        transaction.spark,
        lambda: replace_client_kpi(transaction, client_months, months),
        lambda: transaction.replace(
            DM_AGENCY_FINANCE, definitions.compute_agency_finance(client_months), months
        ),
    )
    return {DM_CLIENT_KPI.name: kpi_count, DM_AGENCY_FINANCE.name: finance_count}


def replace_client_kpi(
    transaction: Transaction, client_months: DataFrame, months: Collection[date] | None
) -> int:
    """Overwrite the given months (all if None) in the client KPI mart and report names duplicated within a month."""
    row_count, conflict_count = run_concurrently(
        transaction.spark,
        lambda: transaction.replace(
            DM_CLIENT_KPI, definitions.compute_client_kpi(client_months), months
        ),
        lambda: transaction.replace(
            OPS_NAME_CONFLICTS,
            definitions.find_client_name_conflicts(client_months),
            months,
        ),
    )
    if conflict_count:
        log.warning(
            "%d times a client name has several rows in a month; see %s",
            conflict_count,
            OPS_NAME_CONFLICTS.name,
        )
    return row_count


def upsert_audit(mart: Table, before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the mart after an upsert, with `updated_at` replaced by each row's `action`: inserted, updated or kept."""
    previous = before.read(mart).select(*mart.key, F.col("updated_at").alias("earlier"))
    action = "CASE WHEN earlier IS NULL THEN 'inserted' WHEN earlier = updated_at THEN 'kept' ELSE 'updated' END"
    joined = join_null_safe(after.read(mart), previous, mart.key, "left")
    return joined.selectExpr(*mart.unstamped_columns, f"{action} AS action")
