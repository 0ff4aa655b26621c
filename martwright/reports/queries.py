"""Report entry points that read their input tables from a given location."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martwright.marts.definitions import aggregate_client_months
from martwright.reports import (
    advertising,
    effectiveness,
    identity,
    orders,
    sites,
    spikes,
)
from martwright.sources.catalog import read_tables
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    DDS_FACT_SITE_HEALTH,
    RAW_CLIENTS,
    RAW_ORDERS,
)


def client_kpi_month_to_date(spark: SparkSession, location: str) -> DataFrame:
    """Return month-to-date spend, conversions and cost per lead by client and day, for budget pacing."""
    return advertising.month_to_date(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )


def client_spend_movement(spark: SparkSession, location: str) -> DataFrame:
    """Classify each client's month-over-month spend as new, returned, up, down, flat or lost."""
    return advertising.spend_movement(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )


def spend_subtotals(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly spend and weighted ratios by platform and industry, with all subtotals."""
    return advertising.spend_subtotals(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS, DDS_CLIENTS)
    )


def top_campaigns_per_client(spark: SparkSession, location: str) -> DataFrame:
    """Return the top three campaigns by spend for each client and month."""
    return advertising.top_campaigns(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )


def manager_client_concentration(spark: SparkSession, location: str) -> DataFrame:
    """Measure how much of each manager's monthly turnover is concentrated in a single client."""
    client_months = aggregate_client_months(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS, DDS_CLIENTS)
    )
    return advertising.client_concentration(client_months)


def campaign_fatigue(spark: SparkSession, location: str) -> DataFrame:
    """Return weekly click-through rate relative to each campaign's first week, to show when ads need refreshing."""
    return effectiveness.campaign_fatigue(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )


def conversion_by_load_time(spark: SparkSession, location: str) -> DataFrame:
    """Return conversion rate and cost per lead by industry and daily site load time bucket."""
    tables = read_tables(
        spark,
        location,
        DDS_FACT_ADVERTISING,
        DDS_CAMPAIGNS,
        DDS_FACT_SITE_HEALTH,
        DDS_CLIENTS,
    )
    return effectiveness.conversion_by_load_time(*tables)


def campaign_lifetime_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return lifetime metrics for every campaign."""
    return advertising.campaign_lifetimes(
        *read_tables(spark, location, DDS_CAMPAIGNS, DDS_FACT_ADVERTISING)
    )


def campaign_cost_spikes(spark: SparkSession, location: str) -> DataFrame:
    """Return the days on which a campaign's cost spiked relative to its rolling median."""
    return spikes.detect_cost_spikes(
        *read_tables(spark, location, DDS_FACT_ADVERTISING)
    )


def ad_spend_by_site_status(spark: SparkSession, location: str) -> DataFrame:
    """Return each client's monthly spend and cost per lead, split by daily site status."""
    tables = read_tables(
        spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS, DDS_FACT_SITE_HEALTH
    )
    return advertising.spend_by_site_status(*tables)


def approx_active_clients_rolling(spark: SparkSession, location: str) -> DataFrame:
    """Estimate distinct advertising clients over the trailing 30 days, per platform and day."""
    return advertising.rolling_active_clients(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )


def site_incident_episodes(spark: SparkSession, location: str) -> DataFrame:
    """Return each website's incidents with their duration and severity."""
    return sites.incident_episodes(
        *read_tables(spark, location, DDS_FACT_SITE_HEALTH, DDS_CLIENTS)
    )


def site_health_monthly(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly service-level metrics for every monitored client."""
    return sites.monthly_service(*read_tables(spark, location, DDS_FACT_SITE_HEALTH))


def approx_load_time_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p95 and p99 load times per industry and month, as a benchmark for clients."""
    return sites.load_time_percentiles(
        *read_tables(spark, location, DDS_FACT_SITE_HEALTH, DDS_CLIENTS)
    )


def client_spend_rating(spark: SparkSession, location: str) -> DataFrame:
    """Rank all client names by total spend and add the cumulative share of spend."""
    return orders.spend_ranking(*read_tables(spark, location, RAW_ORDERS, RAW_CLIENTS))


def client_order_summary(spark: SparkSession, location: str) -> DataFrame:
    """Return recency, frequency and spend (RFM) per client id."""
    return orders.order_summary(*read_tables(spark, location, RAW_CLIENTS, RAW_ORDERS))


def client_order_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Return ordering clients and their spend by monthly registration cohort and months since registration."""
    return orders.order_cohorts(*read_tables(spark, location, RAW_CLIENTS, RAW_ORDERS))


def client_identity_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group client accounts linked by a shared name or website."""
    return identity.identity_groups(*read_tables(spark, location, DDS_CLIENTS))
