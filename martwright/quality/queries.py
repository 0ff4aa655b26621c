"""Entry points that run each data quality check against the tables at a location, without modifying them."""

from __future__ import annotations

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from martwright.loads.dimensions import (
    CAMPAIGNS,
    CLIENTS,
    Dimension,
    get_rejected_lines,
)
from martwright.loads.facts import AD_STATS, FEEDS, FeedBatch, write_rejected_lines
from martwright.loads.preview import LoadPreview
from martwright.quality import deliveries, feeds, impact, spelling, stored
from martwright.quality.deliveries import union_with_table_name
from martwright.session import run_concurrently
from martwright.sources.catalog import (
    open_tables,
    read_tables,
    create_scratch_warehouse,
)
from martwright.storage.snapshot import Snapshot
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    DDS_FACT_SITE_HEALTH,
    RAW_ORDERS,
    STAGING_TABLES,
    STG_AD_STATS,
    STG_CAMPAIGNS,
    STG_CLIENTS,
    Table,
)

_FEEDS = {feed.staging: feed for feed in FEEDS}

# Maps each staging table with a foreign key to the key column and the dimension it references.
_REFERENCES = {
    STG_CAMPAIGNS: ("client_id", CLIENTS),
    **{feed.staging: (feed.key, feed.dimension) for feed in FEEDS},
}


def staging_column_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum length of every staged text column."""
    return deliveries.profile_columns(open_tables(spark, location), *STAGING_TABLES)


def staged_duplicate_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return the keys that are duplicated within a staged file."""
    source = open_tables(spark, location)
    keys = {
        STG_CLIENTS: "id",
        STG_CAMPAIGNS: "id",
        **{feed.staging: feed.key for feed in FEEDS},
    }
    return _check_tables(
        spark,
        keys,
        lambda table: deliveries.find_duplicate_keys(
            source.read(table), table, keys[table]
        ),
    )


def staged_orphan_references(spark: SparkSession, location: str) -> DataFrame:
    """Return the client and campaign ids that staged lines reference but no dimension or extract contains."""
    source = open_tables(spark, location)
    return _check_tables(spark, _REFERENCES, partial(_find_orphan_ids, source))


def orphan_id_suggestions(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged orphan ids that match a known id ignoring case and spaces, so they can be fixed upstream."""
    source = open_tables(spark, location)

    def find_suggestions(table: Table) -> DataFrame:
        _, dimension = _REFERENCES[table]
        suggestions = spelling.suggest_ids(
            _find_orphan_ids(source, table), _known_ids(source, dimension)
        )
        return suggestions.select("missing_id", "line_count", "suggested_id")

    return _check_tables(spark, _REFERENCES, find_suggestions)


def staged_file_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Return each staged file's arrival times, days overdue, and whether it arrived out of order."""
    source = open_tables(spark, location)
    load_times = {
        table: source.read(table).select("file_date", "loaded_at")
        for table in STAGING_TABLES
    }
    return feeds.file_arrivals(union_with_table_name(load_times))


def platform_delivery_shortfalls(spark: SparkSession, location: str) -> DataFrame:
    """Return the advertising files with less than half of a platform's baseline fact count."""
    preview = LoadPreview(open_tables(spark, location), *AD_STATS.inputs)
    files = preview.files[AD_STATS.staging]
    campaigns = preview.merged(CAMPAIGNS)
    return feeds.find_platform_shortfalls(
        preview.delivered_facts(AD_STATS, files), campaigns, files.days
    )


def ad_line_lateness(spark: SparkSession, location: str) -> DataFrame:
    """Return the lateness distribution of advertising lines, which shows the lookback window a run needs."""
    return deliveries.lateness_distribution(*read_tables(spark, location, STG_AD_STATS))


def approx_flooding_campaigns(spark: SparkSession, location: str) -> DataFrame:
    """Return the campaigns that account for roughly 1% or more of a daily advertising file."""
    return deliveries.find_heavy_hitters(
        *read_tables(spark, location, STG_AD_STATS), AD_STATS.key
    )


def dim_lines_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine the lines of the latest extracts that the merges reject, and return them with their reasons."""
    preview = LoadPreview(open_tables(spark, location), *CAMPAIGNS.inputs)
    dimensions = {dimension.staging: dimension for dimension in (CLIENTS, CAMPAIGNS)}

    def quarantine_rejects(staging: Table) -> DataFrame:
        dimension = dimensions[staging]
        transaction.append(
            dimension.rejects,
            get_rejected_lines(preview.judged(dimension)),
            one_period=True,
        )
        return transaction.read(dimension.rejects).select("line_id", "id", "reason")

    with create_scratch_warehouse(spark).transaction() as transaction:
        return _check_tables(spark, dimensions, quarantine_rejects)


def fact_lines_quarantine(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine the advertising and monitoring lines that the loads reject, and return them with their reasons."""
    preview = LoadPreview(open_tables(spark, location), *CAMPAIGNS.inputs, *_FEEDS)

    def quarantine_rejects(staging: Table) -> DataFrame:
        feed = _FEEDS[staging]
        write_rejected_lines(
            transaction,
            FeedBatch.of(feed, preview.files[staging]),
            preview.known_ids(feed.dimension),
        )
        rejected = transaction.read(feed.rejects).withColumnRenamed(
            feed.key, "key_value"
        )
        return rejected.select(
            "line_id", "file_date", "key_value", "reason", "bad_column"
        )

    with create_scratch_warehouse(spark).transaction() as transaction:
        return _check_tables(spark, _FEEDS, quarantine_rejects)


def dim_deactivation_preview(spark: SparkSession, location: str) -> DataFrame:
    """Return the clients and campaigns that the latest extracts would soft-delete, with their spend."""
    return impact.preview_deactivations(
        LoadPreview(open_tables(spark, location), *CAMPAIGNS.inputs)
    )


def commission_reassignments(spark: SparkSession, location: str) -> DataFrame:
    """Return the monthly turnover and commission that the latest extracts would reassign between managers."""
    return impact.preview_commission_reassignments(
        LoadPreview(open_tables(spark, location), *CAMPAIGNS.inputs)
    )


def ad_fact_restatements(spark: SparkSession, location: str) -> DataFrame:
    """Return the changes that reloading previously loaded days would make to the advertising facts."""
    return impact.preview_restatements(
        LoadPreview(open_tables(spark, location), *AD_STATS.inputs)
    )


def fact_load_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile each daily file's staged row count with its loaded and dropped row counts."""
    preview = LoadPreview(open_tables(spark, location), *STAGING_TABLES)
    return _check_tables(
        spark, _FEEDS, lambda staging: impact.reconcile_load(preview, _FEEDS[staging])
    )


def ad_funnel_violations(spark: SparkSession, location: str) -> DataFrame:
    """Return the stored advertising facts that violate the funnel constraints or predate their campaign."""
    return stored.find_funnel_violations(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )


def monitoring_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Return the date ranges in which a monitored site has no stored health check."""
    return stored.monitoring_gaps(
        *read_tables(spark, location, DDS_FACT_SITE_HEALTH, DDS_CLIENTS)
    )


def mart_reconciliation(spark: SparkSession, location: str) -> DataFrame:
    """Reconcile both monthly marts with the facts."""
    return stored.reconcile_marts(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS, DDS_CLIENTS)
    )


def dimension_spelling_variants(spark: SparkSession, location: str) -> DataFrame:
    """Return the dimension attribute values that differ from a more frequent value only in case or spaces."""
    source = open_tables(spark, location)
    columns = {DDS_CLIENTS: CLIENTS.attributes, DDS_CAMPAIGNS: ["platform", "type"]}
    return _check_tables(
        spark,
        columns,
        lambda table: spelling.find_spelling_variants(
            source.read(table), columns[table]
        ),
    )


def repeated_orders(spark: SparkSession, location: str) -> DataFrame:
    """Return suspected duplicate orders and the amount by which they would inflate the spend report."""
    return stored.repeated_orders(*read_tables(spark, location, RAW_ORDERS))


def warehouse_constraint_audit(spark: SparkSession, location: str) -> DataFrame:
    """Count the stored rows that violate each constraint a database would have enforced."""
    return stored.audit_constraints(open_tables(spark, location))


def _check_tables(
    spark: SparkSession, tables: Collection[Table], search: Callable[[Table], DataFrame]
) -> DataFrame:
    """Run `search` on the tables concurrently and union the results."""
    results = run_concurrently(spark, *(partial(search, table) for table in tables))
    return union_with_table_name(dict(zip(tables, results, strict=True)))


def _known_ids(source: Snapshot, dimension: Dimension) -> DataFrame:
    return (
        source.read(dimension.table)
        .select("id")
        .union(source.read(dimension.staging).select("id"))
    )


def _find_orphan_ids(source: Snapshot, table: Table) -> DataFrame:
    column, dimension = _REFERENCES[table]
    return deliveries.find_orphan_references(
        source.read(table), column, _known_ids(source, dimension)
    )
