"""Mart definitions as transformations of facts and dimensions.

Inactive clients and campaigns are included to preserve historical spend. Strings are compared exactly, and nulls form
their own group. Sums ignore nulls and are null if all inputs are. Every function works on one day or the full history.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_mapping, truncate_to_month
from martwright.functions.exact import (
    checked_cast,
    cost_per,
    mean_of_quotients,
    money,
    rounded_mean,
)
from martwright.operators.grouping import sum_columns
from martwright.operators.joins import join_dimension

COMMISSION_RATE = "0.10"
AD_MEASURES = ("impressions", "clicks", "cost", "conversions")


def compute_commission(turnover: Column) -> Column:
    return money(turnover * F.expr(COMMISSION_RATE))


def site_status(server_errors: Column) -> Column:
    return F.when(server_errors > 0, "PROBLEM").otherwise("OK")


def platform_stats(
    facts: DataFrame, campaigns: DataFrame, *, keyed: bool = False
) -> DataFrame:
    """Compute mean click-through rate (percent), mean cost per click and total clicks per day and platform.

    Both means are unweighted averages of per-campaign ratios. Set `keyed` if the facts are unique per day and
    campaign, to skip hot key detection.
    """
    spread_by = () if keyed else ["id"]
    joined = join_dimension(
        facts,
        campaigns,
        "campaign_id",
        ["platform"],
        as_of="report_date",
        spread_by=spread_by,
    )
    operands = joined.selectExpr(
        "report_date",
        "platform",
        "clicks",
        "clicks * 100L AS ctr_dividend",
        "bigint(nullif(impressions, 0)) AS ctr_divisor",
        "bigint(cost * 100) AS cpc_dividend",
        "nullif(clicks, 0) * 100L AS cpc_divisor",
    )
    means = operands.groupBy("report_date", "platform").agg(
        mean_of_quotients("ctr_dividend", "ctr_divisor").alias("avg_ctr"),
        mean_of_quotients("cpc_dividend", "cpc_divisor").alias("avg_cpc"),
        F.sum("clicks").alias("clicks"),
    )
    return means.withColumns(
        {
            name: checked_cast(F.col(name), "decimal(10,2)")
            for name in ("avg_ctr", "avg_cpc")
        }
    )


def site_reliability(
    checks: DataFrame, clients: DataFrame, *measures: Column, keyed: bool = False
) -> DataFrame:
    """Compute mean load time, server errors and status per day and website, combining clients that share a website."""
    spread_by = () if keyed else ["id"]
    joined = join_dimension(
        checks,
        clients,
        "client_id",
        ["website"],
        as_of="check_date",
        spread_by=spread_by,
    )
    return joined.groupBy(F.col("check_date").alias("report_date"), "website").agg(
        rounded_mean("load_time_ms").alias("avg_load_time"),
        F.sum("server_errors").alias("total_errors"),
        site_status(F.sum("server_errors")).alias("status"),
        *measures,
    )


def with_campaign_client(
    df: DataFrame, campaigns: DataFrame, *attributes: str, spread_by: Sequence[str] = ()
) -> DataFrame:
    """Add `client_id` and the given campaign attributes, keeping only rows whose campaign has a client."""
    client_campaigns = campaigns.where("client_id IS NOT NULL")
    return join_dimension(
        df,
        client_campaigns,
        "campaign_id",
        ["client_id", *attributes],
        spread_by=spread_by,
    )


def aggregate_client_days(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Sum the advertising measures across campaigns, returning one row per client and day."""
    return (
        with_campaign_client(facts, campaigns, spread_by=["id"])
        .groupBy("client_id", "report_date")
        .agg(*sum_columns(*AD_MEASURES))
    )


def aggregate_campaign_months(facts: DataFrame) -> DataFrame:
    """Sum the advertising measures per month and campaign, so monthly metrics join aggregates instead of raw facts."""
    return facts.groupBy(truncate_to_month("report_date"), "campaign_id").agg(
        *sum_columns(*AD_MEASURES)
    )


def aggregate_client_months(
    facts: DataFrame,
    campaigns: DataFrame,
    clients: DataFrame,
    as_of: Mapping[date, date] | None = None,
) -> DataFrame:
    """Sum cost and conversions per month and client, adding client attributes. Both monthly marts derive from this.

    Aggregating before each join avoids skew: even a client with most of the campaigns joins as one row per month. For
    versioned dimensions, `as_of` maps each month to the date whose versions apply to the whole month.
    """
    return roll_up_to_clients(
        aggregate_campaign_months(facts), campaigns, clients, as_of
    )


def roll_up_to_clients(
    campaign_months: DataFrame,
    campaigns: DataFrame,
    clients: DataFrame,
    as_of: Mapping[date, date] | None = None,
) -> DataFrame:
    """Roll up monthly campaign totals to monthly client totals, adding client attributes."""
    with_as_of = campaign_months.withColumn(
        "as_of", date_mapping(as_of or {})[F.col("report_month")]
    )
    with_client = join_dimension(
        with_as_of, campaigns, "campaign_id", ["client_id"], as_of="as_of"
    )
    totals = with_client.groupBy("report_month", "as_of", "client_id").agg(
        *sum_columns("cost", "conversions")
    )
    return join_dimension(
        totals, clients, "client_id", ["name", "industry", "manager"], as_of="as_of"
    ).drop("as_of")


def compute_client_kpi(client_months: DataFrame) -> DataFrame:
    """Compute monthly spend, conversions and cost per lead by client name and industry."""
    return client_months.groupBy(
        "report_month", F.col("name").alias("client_name"), "industry"
    ).agg(
        money(F.sum("cost")).alias("total_spend"),
        F.sum("conversions").alias("total_conversions"),
        cost_per(F.sum("cost"), F.sum("conversions")).alias("cpl"),
    )


def find_client_name_conflicts(client_months: DataFrame) -> DataFrame:
    """Find client names with multiple industries in a month, which produce multiple rows in the client KPI mart."""
    per_industry = client_months.groupBy(
        "report_month", F.col("name").alias("client_name"), "industry"
    ).agg(
        F.count("*").alias("clients"),
        F.min("client_id").alias("first_id"),
        F.sum("cost").alias("cost"),
    )
    per_name = per_industry.groupBy("report_month", "client_name").agg(
        F.count("*").alias("industry_count"),
        F.sum("clients").alias("client_count"),
        F.min("first_id").alias("first_client_id"),
        money(F.sum("cost")).alias("total_spend"),
    )
    return per_name.where("industry_count > 1")


def compute_agency_finance(client_months: DataFrame) -> DataFrame:
    """Compute the number of clients with facts, turnover and commission per month and manager.

    Expects one row per month, manager and client.
    """
    turnover = money(F.sum("cost"))
    return client_months.groupBy("report_month", "manager").agg(
        F.count("*").alias("active_clients"),
        turnover.alias("turnover"),
        compute_commission(turnover).alias("commission"),
    )


def compute_client_spend(orders: DataFrame, clients: DataFrame) -> DataFrame:
    """Compute the total order amount and order count per client name.

    Clients with the same name are combined. Orders with unknown clients are dropped.
    """
    per_client = orders.groupBy("client_id").agg(
        F.sum("amount").alias("amount"), F.count("*").alias("orders")
    )
    with_name = join_dimension(
        per_client, clients, "client_id", ["name AS client_name"]
    )
    return with_name.groupBy("client_name").agg(
        money(F.sum("amount")).alias("total_spent"),
        F.sum("orders").alias("order_count"),
    )
