"""Queries that replay the stored rows at a location through each streaming job.

Rows arrive in several micro-batches, out of order where the job allows it, and the stream is restarted partway
through. Each job writes to a new warehouse in the shared directory, and the query returns the final table state.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.text import has_date_mismatch
from martwright.loads.dimensions import CAMPAIGNS, merge_extract
from martwright.loads.facts import AD_STATS
from martwright.loads.preview import LoadPreview
from martwright.operators.grouping import union_all
from martwright.operators.periods import distinct_days
from martwright.sources.catalog import (
    open_tables,
    create_scratch_warehouse,
    create_working_copy,
)
from martwright.sources.extracts import get_file_prefix
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Warehouse
from martwright.streaming import loading, marts, watching
from martwright.streaming.runner import StreamingJob, replay
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_SITE_HEALTH,
    DIMENSION_TABLES,
    DM_AGENCY_FINANCE,
    DM_PLATFORM_STATS,
    RAW_CLIENTS,
    Table,
)

NUM_BATCHES = 3


def stream_ad_facts_upsert(spark: SparkSession, location: str) -> DataFrame:
    """Stream the staged lines and return the upserted advertising facts, each with its source line ID."""
    facts = _replay_ad_lines(open_tables(spark, location), loading.AD_FACTS).read(
        AD_STATS.table
    )
    return facts.selectExpr(*AD_STATS.table.key, *AD_STATS.measures, "id AS line_id")


def stream_client_dim_merge(spark: SparkSession, location: str) -> DataFrame:
    """Stream the extract lines and return the client dimension, with each row's source extract date."""
    warehouse = _replay_job(
        open_tables(spark, location), loading.CLIENT_DIMENSION, DDS_CLIENTS
    )
    return warehouse.read(loading.CLIENTS_WITH_SOURCE).drop("updated_at", "source_line")


def stream_platform_stats(spark: SparkSession, location: str) -> DataFrame:
    """Stream the staged lines, including corrections, and return the daily platform mart."""
    warehouse = _replay_ad_lines(open_tables(spark, location), marts.PLATFORM_STATS)
    return warehouse.read(DM_PLATFORM_STATS).drop("updated_at")


def stream_agency_finance(spark: SparkSession, location: str) -> DataFrame:
    """Stream the advertising facts and return the monthly manager mart."""
    warehouse = _replay_job(
        open_tables(spark, location), marts.AGENCY_FINANCE, *DIMENSION_TABLES
    )
    return warehouse.read(DM_AGENCY_FINANCE).drop("updated_at")


def stream_client_spend(spark: SparkSession, location: str) -> DataFrame:
    """Stream the orders and return spend and order totals per client name."""
    warehouse = _replay_job(
        open_tables(spark, location), marts.CLIENT_SPEND, RAW_CLIENTS
    )
    return warehouse.read(marts.MART_CLIENT_SPEND_TOTALS)


def stream_site_status_alerts(spark: SparkSession, location: str) -> DataFrame:
    """Stream the site checks in chronological batches of complete days and return the resulting alerts."""
    source = open_tables(spark, location)
    warehouse = create_scratch_warehouse(spark)
    days = distinct_days(source.read(DDS_FACT_SITE_HEALTH), "check_date")
    bounds = pairwise(len(days) * i // NUM_BATCHES for i in range(NUM_BATCHES + 1))
    replay(
        watching.SITE_ALERTS,
        warehouse,
        [source.read(DDS_FACT_SITE_HEALTH, days[low:high]) for low, high in bounds],
    )
    return warehouse.read(watching.OPS_SITE_ALERTS)


def stream_feed_health(spark: SparkSession, location: str) -> DataFrame:
    """Return total, date-mismatched and malformed advertising line counts per arrival hour."""
    return _replay_job(open_tables(spark, location), watching.FEED_HEALTH).read(
        watching.OPS_FEED_HEALTH
    )


def _split_into_batches(source: Snapshot, table: Table) -> list[DataFrame]:
    """Hash-partition the table's rows into batches to simulate out-of-order arrival."""
    df = source.read(table)
    bucket = F.pmod(F.xxhash64(*table.key or ["line_id"]), F.lit(NUM_BATCHES))
    return [df.where(bucket == i) for i in range(NUM_BATCHES)]


def _replay_job(source: Snapshot, job: StreamingJob, *seed_tables: Table) -> Warehouse:
    warehouse = create_working_copy(source, *seed_tables)
    replay(job, warehouse, _split_into_batches(source, job.source))
    return warehouse


def _replay_ad_lines(source: Snapshot, job: StreamingJob) -> Warehouse:
    """Merge the latest extracts into the campaign dimension, then replay the advertising lines against it."""
    warehouse = create_scratch_warehouse(source.spark)
    extract = LoadPreview(source, *CAMPAIGNS.inputs).judged(CAMPAIGNS)
    warehouse.publish(
        DDS_CAMPAIGNS, merge_extract(CAMPAIGNS, source.read(DDS_CAMPAIGNS), extract)
    )
    replay(job, warehouse, _split_into_batches(source, job.source))
    return warehouse
