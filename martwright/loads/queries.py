"""Dry runs of each load against the tables at a given location.

Each load runs in full on a working copy and reads its result back from there. The source tables are not modified.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.loads import dimensions, facts, history
from martwright.loads.dimensions import CAMPAIGNS, CLIENTS
from martwright.loads.facts import AD_STATS, SITE_MONITORING, FeedBatch, Feed
from martwright.loads.late_lines import FACTS_WITH_LATENESS, merge_late_lines
from martwright.loads.orders import reload_raw_tables
from martwright.loads.preview import LoadPreview
from martwright.loads.staged import list_staged_files
from martwright.operators.grouping import union_all
from martwright.operators.joins import lookup_join
from martwright.session import run_concurrently
from martwright.sources.catalog import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from martwright.sources.extracts import get_file_prefix
from martwright.sources.inbox import open_inbox
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DIMENSION_TABLES,
    RAW_CLIENTS,
    RAW_ORDERS,
    STG_CAMPAIGNS,
    STG_CLIENTS,
    Table,
)

RUN_DATE = date(2025, 12, 29)


def client_dim_merge(spark: SparkSession, location: str) -> DataFrame:
    """Merge the latest extract into the client dimension, applying inserts, updates, reactivations and soft deletes."""
    source = open_tables(spark, location)
    with create_working_copy(source, DDS_CLIENTS).transaction() as transaction:
        dimensions.load_dimensions(transaction, list_staged_files(source, STG_CLIENTS))
    return transaction.read(DDS_CLIENTS)


def campaign_dim_merge(spark: SparkSession, location: str) -> DataFrame:
    """Merge the latest extract into the campaign dimension. Clients are loaded first for referential integrity."""
    source = open_tables(spark, location)
    with create_working_copy(source, *DIMENSION_TABLES).transaction() as transaction:
        dimensions.load_dimensions(
            transaction, list_staged_files(source, STG_CLIENTS, STG_CAMPAIGNS)
        )
    return transaction.read(DDS_CAMPAIGNS)


def client_dim_replay(spark: SparkSession, location: str) -> DataFrame:
    """Replay all staged extracts in order onto the client dimension, counting deactivations and reactivations."""
    source = open_tables(spark, location)
    extracts = list_staged_files(source, STG_CLIENTS)[STG_CLIENTS]
    validated = dimensions.judge_clients(extracts.lines).withColumn(
        "applied_on", F.col("file_date")
    )
    replayed = dimensions.replay_extracts(
        CLIENTS, source.read(DDS_CLIENTS), validated, extracts.days
    )
    table = DDS_CLIENTS.extended(deactivations="bigint", reactivations="bigint")
    return create_scratch_warehouse(spark).publish(table, replayed)


def client_history_versions(spark: SparkSession, location: str) -> DataFrame:
    """Build the SCD Type 2 client history from the staged extracts, with one row per client and validity period."""
    extracts = list_staged_files(open_tables(spark, location), STG_CLIENTS)[STG_CLIENTS]
    return create_scratch_warehouse(spark).publish(
        history.DDS_CLIENT_HISTORY, history.build_version_history(CLIENTS, extracts)
    )


def campaign_extract_changes(spark: SparkSession, location: str) -> DataFrame:
    """Build a change feed of added, removed and changed campaigns from the staged extracts."""
    extracts = list_staged_files(open_tables(spark, location), STG_CAMPAIGNS)[
        STG_CAMPAIGNS
    ]
    return create_scratch_warehouse(spark).publish(
        history.DDS_CAMPAIGN_CHANGES,
        history.detect_extract_changes(CAMPAIGNS, extracts),
    )


def ad_facts_day_replace(
    spark: SparkSession, location: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the advertising facts after overwriting `run_date` with that day's file."""
    return _facts_after_load(spark, location, AD_STATS, run_date)


def site_facts_day_replace(
    spark: SparkSession, location: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the site health facts after overwriting `run_date` with that day's file."""
    return _facts_after_load(spark, location, SITE_MONITORING, run_date)


def ad_facts_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the advertising facts in a single job, overwriting each day that has a staged file."""
    return _facts_after_load(spark, location, AD_STATS, None)


def site_facts_strict_backfill(spark: SparkSession, location: str) -> DataFrame:
    """Backfill the site health facts, overwriting each day whose file is fully valid and rejecting other files."""
    feed = SITE_MONITORING
    preview = LoadPreview(open_tables(spark, location), *feed.inputs)
    with create_working_copy(preview.source, feed.table).transaction() as transaction:
        facts.load_days_strictly(
            transaction, feed, preview.files[feed.staging], preview.known_ids(CLIENTS)
        )
    return transaction.read(feed.table).select(*feed.table.key, *feed.measures)


def ad_late_lines_merge(spark: SparkSession, location: str) -> DataFrame:
    """Upsert all staged lines by report date and return the advertising facts with their arrival delay."""
    preview = LoadPreview(open_tables(spark, location), *AD_STATS.inputs)
    with create_working_copy(
        preview.source, AD_STATS.table
    ).transaction() as transaction:
        merge_late_lines(
            transaction,
            preview.source.read(AD_STATS.staging),
            preview.known_ids(CAMPAIGNS),
        )
    return transaction.read(FACTS_WITH_LATENESS).drop("id", "created_at")


def raw_tables_reload(spark: SparkSession, location: str) -> DataFrame:
    """Load the raw tables into a new warehouse twice, and return the orders with their clients' names."""
    warehouse = create_scratch_warehouse(spark)
    for _ in range(2):
        reload_raw_tables(
            warehouse, *read_tables(spark, location, RAW_CLIENTS, RAW_ORDERS)
        )
    client_names = warehouse.read(RAW_CLIENTS).selectExpr(
        "id AS client_id", "name AS client_name"
    )
    orders = lookup_join(
        warehouse.read(RAW_ORDERS),
        client_names,
        ["client_id"],
        spread_by=["id"],
        how="left",
    )
    return orders.select("id", "client_id", "client_name", "amount", "order_date")


def _facts_after_load(
    spark: SparkSession, location: str, feed: Feed, run_date: date | None
) -> DataFrame:
    source = open_tables(spark, location)
    preview = LoadPreview(source, *(feed.dimension.inputs if run_date else feed.inputs))
    files = feed.file_of(source, run_date) if run_date else preview.files[feed.staging]
    batch, known_ids = run_concurrently(
        spark,
        lambda: FeedBatch.of(feed, files),
        lambda: preview.known_ids(feed.dimension),
    )
    with create_working_copy(source, feed.table).transaction() as transaction:
        facts.load_feed_batch(transaction, batch, known_ids)
    return transaction.read(feed.table).select(*feed.table.key, *feed.measures)
