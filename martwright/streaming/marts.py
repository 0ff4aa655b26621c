"""Marts that are updated incrementally with each micro-batch. Dimensions are read from the same warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from martwright.functions.dates import truncate_to_month
from martwright.marts import definitions
from martwright.marts.refresh import PLATFORM_MART, refresh_daily_mart
from martwright.operators.grouping import sum_columns
from martwright.operators.periods import distinct_days
from martwright.storage.warehouse import Transaction
from martwright.streaming.loading import AD_FACTS, upsert_ad_facts
from martwright.streaming.runner import StreamingJob
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    DM_AGENCY_FINANCE,
    DM_PLATFORM_STATS,
    MONEY,
    RAW_CLIENTS,
    RAW_ORDERS,
    STG_AD_STATS,
    Table,
)

OPS_CLIENT_TURNOVER = Table(
    "ops_client_turnover",
    {
        "report_month": "date",
        "manager": "string",
        "client_id": "string",
        "cost": "decimal(28,2)",
    },
    key=("report_month", "manager", "client_id"),
    period="report_month",
)

MART_CLIENT_SPEND_TOTALS = Table(
    "mart_client_spend_totals",
    {"client_name": "string", "total_spent": MONEY, "order_count": "bigint"},
    key=("client_name",),
)


def update_platform_stats(transaction: Transaction, lines: DataFrame) -> None:
    """Upsert the facts and recompute the changed days, so that superseded lines do not affect the averages."""
    if changed_days := upsert_ad_facts(transaction, lines):
        refresh_daily_mart(
            transaction,
            PLATFORM_MART,
            transaction.read(DDS_CAMPAIGNS),
            changed_days,
            keyed=True,
        )


def update_agency_finance(transaction: Transaction, facts: DataFrame) -> None:
    """Add the facts to each client's monthly turnover, then recompute the mart's affected months from those totals.

    This counts each client once even if it spans several batches, and rounds the commission only on the total.
    """
    months = distinct_days(facts, truncate_to_month("report_date"))
    batch_totals_df = definitions.aggregate_client_months(
        facts, *transaction.read_all(DDS_CAMPAIGNS, DDS_CLIENTS)
    )
    key = OPS_CLIENT_TURNOVER.key
    transaction.merge(
        OPS_CLIENT_TURNOVER,
        batch_totals_df,
        lambda df: df.groupBy(*key).agg(*sum_columns("cost")),
        months,
    )
    mart_df = definitions.compute_agency_finance(
        transaction.read(OPS_CLIENT_TURNOVER, months)
    )
    transaction.replace(DM_AGENCY_FINANCE, mart_df, months)


def update_client_spend(transaction: Transaction, orders: DataFrame) -> None:
    """Add the orders to the running totals per client name, without rereading earlier orders."""

    def sum_by_client(df: DataFrame) -> DataFrame:
        return df.groupBy("client_name").agg(*sum_columns("total_spent", "order_count"))

    batch_totals_df = definitions.compute_client_spend(
        orders, transaction.read(RAW_CLIENTS)
    )
    transaction.merge(
        MART_CLIENT_SPEND_TOTALS, batch_totals_df, sum_by_client, periods=None
    )


PLATFORM_STATS = StreamingJob(
    "platform_stats",
    STG_AD_STATS,
    (*AD_FACTS.tables, DM_PLATFORM_STATS),
    update_platform_stats,
)
AGENCY_FINANCE = StreamingJob(
    "agency_finance",
    DDS_FACT_ADVERTISING,
    (OPS_CLIENT_TURNOVER, DM_AGENCY_FINANCE),
    update_agency_finance,
)
CLIENT_SPEND = StreamingJob(
    "client_spend", RAW_ORDERS, (MART_CLIENT_SPEND_TOTALS,), update_client_spend
)

JOBS = (PLATFORM_STATS, AGENCY_FINANCE, CLIENT_SPEND)
