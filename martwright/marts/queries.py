"""Queries for each mart and refresh strategy, run against the tables at a given location.

Marts are published to a scratch warehouse in the shared directory and read back from there.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from martwright.functions.dates import (
    get_days_in_months,
    is_in_dates,
    get_distinct_months,
)
from martwright.loads.dimensions import CAMPAIGNS, CLIENTS
from martwright.loads.facts import AD_STATS
from martwright.loads.preview import LoadPreview
from martwright.loads.queries import RUN_DATE
from martwright.loads.staged import StagedFiles
from martwright.marts import attribution, definitions, refresh
from martwright.session import run_concurrently, materialize
from martwright.sources.catalog import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Warehouse
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    DDS_FACT_SITE_HEALTH,
    DM_AGENCY_FINANCE,
    DM_CLIENT_KPI,
    DM_PLATFORM_STATS,
    DM_SITE_RELIABILITY,
)


def platform_stats(spark: SparkSession, location: str) -> DataFrame:
    """Return click-through rate, cost per click and clicks per platform for all stored days."""
    mart_df = definitions.platform_stats(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )
    return (
        create_scratch_warehouse(spark)
        .publish(DM_PLATFORM_STATS, mart_df)
        .drop("updated_at")
    )


def site_reliability(spark: SparkSession, location: str) -> DataFrame:
    """Return load time, server errors and status per website for all stored days."""
    mart_df = definitions.site_reliability(
        *read_tables(spark, location, DDS_FACT_SITE_HEALTH, DDS_CLIENTS)
    )
    return (
        create_scratch_warehouse(spark)
        .publish(DM_SITE_RELIABILITY, mart_df)
        .drop("updated_at")
    )


def client_kpi(spark: SparkSession, location: str) -> DataFrame:
    """Return spend, conversions and cost per lead by client name and industry for all stored months."""
    return _publish_client_kpi(
        create_scratch_warehouse(spark),
        _aggregate_stored_client_months(open_tables(spark, location)),
        None,
    )


def agency_finance(spark: SparkSession, location: str) -> DataFrame:
    """Return active clients, turnover and commission per manager for all stored months."""
    mart_df = definitions.compute_agency_finance(
        _aggregate_stored_client_months(open_tables(spark, location))
    )
    return (
        create_scratch_warehouse(spark)
        .publish(DM_AGENCY_FINANCE, mart_df)
        .drop("updated_at")
    )


def client_kpi_key_conflicts(spark: SparkSession, location: str) -> DataFrame:
    """Return client names that are not unique within a month because they appear in multiple industries."""
    return definitions.find_client_name_conflicts(
        _aggregate_stored_client_months(open_tables(spark, location))
    )


def platform_stats_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Reload and upsert the staged days, returning the platform mart with each row's upsert action."""
    return _upsert_staged_days(open_tables(spark, location), refresh.PLATFORM_MART)


def site_reliability_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Reload and upsert the staged days, returning the site mart with each row's upsert action."""
    return _upsert_staged_days(open_tables(spark, location), refresh.SITE_MART)


def client_kpi_month_replace(
    spark: SparkSession, location: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Reload `run_date` and overwrite its month in the client KPI mart. Other months keep their old client names."""
    source = open_tables(spark, location)
    warehouse = create_scratch_warehouse(spark)
    _, reloaded = run_concurrently(
        spark,
        lambda: _publish_client_kpi(
            warehouse, _aggregate_stored_client_months(source), None
        ),
        lambda: _aggregate_reloaded_client_months(
            LoadPreview(source, *CAMPAIGNS.inputs), AD_STATS.file_of(source, run_date)
        ),
    )
    return _publish_client_kpi(warehouse, reloaded, get_distinct_months([run_date]))


def agency_finance_refresh(spark: SparkSession, location: str) -> DataFrame:
    """Overwrite the months that have staged files and return the agency finance mart with a `refreshed` flag."""
    source = open_tables(spark, location)
    warehouse = create_scratch_warehouse(spark)
    preview = LoadPreview(source, *AD_STATS.inputs)
    files = preview.files[AD_STATS.staging]
    _, reloaded = run_concurrently(
        spark,
        lambda: warehouse.publish(
            DM_AGENCY_FINANCE,
            definitions.compute_agency_finance(_aggregate_stored_client_months(source)),
        ),
        lambda: _aggregate_reloaded_client_months(preview, files),
    )
    months = get_distinct_months(files.days)
    with warehouse.transaction() as transaction:
        transaction.replace(
            DM_AGENCY_FINANCE, definitions.compute_agency_finance(reloaded), months
        )
    mart_df = transaction.read(DM_AGENCY_FINANCE).drop("updated_at")
    return mart_df.withColumn("refreshed", is_in_dates("report_month", months))


def agency_finance_as_of(spark: SparkSession, location: str) -> DataFrame:
    """Return turnover and commission after a backfill, attributed to the client's manager as of each day."""
    source = open_tables(spark, location)
    preview = LoadPreview(source, *AD_STATS.inputs)
    campaigns = preview.merged(CAMPAIGNS)
    facts = preview.facts(AD_STATS, preview.files[AD_STATS.staging])
    manager_versions = attribution.build_manager_versions(
        *source.read_all(CLIENTS.table, CLIENTS.staging)
    )
    return attribution.compute_finance_as_of(facts, campaigns, manager_versions)


def _aggregate_stored_client_months(source: Snapshot) -> DataFrame:
    return definitions.aggregate_client_months(
        *source.read_all(DDS_FACT_ADVERTISING, DDS_CAMPAIGNS, DDS_CLIENTS)
    )


def _aggregate_reloaded_client_months(
    preview: LoadPreview, files: StagedFiles
) -> DataFrame:
    """Compute client totals for each affected month in full, after applying `files` and the latest extracts."""
    clients = preview.merged(CLIENTS)
    campaigns = preview.merged(CAMPAIGNS)
    facts = preview.facts(
        AD_STATS, files, stored_days=get_days_in_months(get_distinct_months(files.days))
    )
    return definitions.aggregate_client_months(facts, campaigns, clients)


def _publish_client_kpi(
    warehouse: Warehouse, client_months: DataFrame, months: Collection[date] | None
) -> DataFrame:
    with warehouse.transaction() as transaction:
        refresh.replace_client_kpi(transaction, materialize(client_months), months)
    return transaction.read(DM_CLIENT_KPI).drop("updated_at")


def _upsert_staged_days(source: Snapshot, mart: refresh.DailyMart) -> DataFrame:
    warehouse = create_scratch_warehouse(source.spark)
    feed = mart.feed
    preview = LoadPreview(source, *feed.inputs)
    _, dimension = run_concurrently(
        source.spark,
        lambda: warehouse.publish(
            mart.table, mart.compute(*source.read_all(feed.table, feed.dimension.table))
        ),
        lambda: preview.merged(feed.dimension),
    )
    before = warehouse.snapshot()
    files = preview.files[feed.staging]
    with warehouse.transaction() as transaction:
        transaction.upsert(
            mart.table,
            mart.compute(preview.delivered_facts(feed, files), dimension),
            files.days,
        )
    return refresh.upsert_audit(mart.table, before, warehouse.snapshot())
