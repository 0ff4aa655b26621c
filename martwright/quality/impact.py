"""Dry-run impact analysis: preview the effect of the staged files without loading them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.exact import money, money_or_zero
from martwright.functions.text import are_numbers, has_date_mismatch
from martwright.loads.dimensions import CAMPAIGNS, CLIENTS, Dimension
from martwright.loads.facts import AD_STATS, Feed
from martwright.loads.preview import LoadPreview
from martwright.marts.definitions import aggregate_campaign_months, compute_commission
from martwright.operators.grouping import sum_columns
from martwright.operators.joins import join_dimension, lookup_join
from martwright.operators.periods import distinct_days


def preview_deactivations(preview: LoadPreview) -> DataFrame:
    """Return the active clients and campaigns missing from the latest extracts, with their stored spend."""
    aggregations = F.sum("cost").alias("cost"), F.max("report_date").alias(
        "report_date"
    )
    per_campaign = (
        preview.source.read(AD_STATS.table)
        .groupBy(F.col("campaign_id").alias("id"))
        .agg(*aggregations)
    )
    with_client = join_dimension(
        per_campaign, preview.source.read(CAMPAIGNS.table), "id", ["client_id"]
    )
    per_client = with_client.groupBy(F.col("client_id").alias("id")).agg(*aggregations)

    def find_deactivations(dimension: Dimension, spend: DataFrame) -> DataFrame:
        extract_ids = (
            preview.files[dimension.staging].newest().lines.select("id").distinct()
        )
        missing = (
            preview.source.read(dimension.table)
            .where("is_active")
            .join(extract_ids, "id", "left_anti")
        )
        return missing.join(spend, "id", "left").select(
            F.lit(dimension.name).alias("dimension"),
            "id",
            money_or_zero("cost").alias("stored_cost"),
            F.col("report_date").alias("last_report_date"),
        )

    return find_deactivations(CLIENTS, per_client).unionByName(
        find_deactivations(CAMPAIGNS, per_campaign)
    )


def preview_commission_reassignments(preview: LoadPreview) -> DataFrame:
    """Return the turnover that would move between managers if its month were recomputed with the latest extracts.

    This happens when a client is assigned to a new manager, or a campaign to a new client.
    """
    clients = preview.merged(CLIENTS)
    campaigns = preview.merged(CAMPAIGNS)
    existing_clients, existing_campaigns = preview.source.read_all(
        CLIENTS.table, CAMPAIGNS.table
    )
    before = _campaign_managers(existing_campaigns, existing_clients, "from_manager")
    reassigned = before.join(
        _campaign_managers(campaigns, clients, "to_manager"), "id"
    ).where("NOT (from_manager <=> to_manager)")
    manager_cols = ["from_manager", "to_manager"]
    monthly = join_dimension(
        aggregate_campaign_months(preview.source.read(AD_STATS.table)),
        reassigned,
        "campaign_id",
        manager_cols,
    )
    reassignments = monthly.groupBy("report_month", *manager_cols).agg(
        F.count("*").alias("campaign_count"), money(F.sum("cost")).alias("turnover")
    )
    return reassignments.withColumn("commission", compute_commission(F.col("turnover")))


def preview_restatements(preview: LoadPreview) -> DataFrame:
    """Return the advertising facts that would be added, removed or changed by reloading previously loaded days."""
    feed, key = AD_STATS, list(AD_STATS.table.key)
    files = preview.files[feed.staging]
    existing = preview.source.read(feed.table, files.days)
    incoming = preview.delivered_facts(
        feed, files.only(distinct_days(existing, feed.day))
    )
    measures = F.struct(*feed.measures)
    joined = existing.select(*key, measures.alias("old")).join(
        incoming.select(*key, measures.alias("new")), key, "full"
    )
    return joined.where("NOT (old <=> new)").select(
        *key,
        F.expr(
            "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'changed' END AS change"
        ),
        F.col("old.cost").alias("old_cost"),
        F.col("new.cost").alias("new_cost"),
        money(F.expr("coalesce(new.cost, 0) - coalesce(old.cost, 0)")).alias(
            "cost_delta"
        ),
    )


def reconcile_load(preview: LoadPreview, feed: Feed) -> DataFrame:
    """Count each daily file's rows by load outcome, and flag files that would empty a previously loaded day.

    Lines are only aggregated, by id and then by key, which avoids joining each one to the line retained for its key.
    """
    lines = preview.source.read(feed.staging).withColumns(
        {"is_off": has_date_mismatch(), "is_sound": are_numbers(feed.measures)}
    )
    per_line = lines.groupBy(
        "line_id", "file_date", feed.key, "is_off", "is_sound"
    ).agg(F.count("*").alias("rows"))
    per_key = per_line.groupBy("file_date", feed.key).agg(
        F.expr("sum(rows) AS staged_rows"),
        F.expr("sum(rows - 1) AS copies"),
        F.expr("count_if(is_off) AS off_date"),
        F.expr("count_if(NOT is_off AND NOT is_sound) AS unsound"),
        F.expr("count_if(NOT is_off AND is_sound) AS sound"),
    )
    flagged = join_dimension(
        per_key,
        preview.known_ids(feed.dimension),
        feed.key,
        ["true AS is_known"],
        how="left",
    )
    per_file = flagged.groupBy("file_date").agg(
        *sum_columns("staged_rows", "copies", "off_date"),
        F.expr("sum(if(is_known, 0, sound + unsound)) AS orphan"),
        F.expr("sum(if(is_known, unsound, 0)) AS malformed"),
        F.expr("sum(if(is_known AND sound > 0, sound - 1, 0)) AS superseded"),
        F.expr("count_if(is_known AND sound > 0) AS loaded"),
    )
    existing = preview.source.read(feed.table, preview.files[feed.staging].days)
    existing = existing.groupBy(F.col(feed.day).alias("file_date")).agg(
        F.count("*").alias("stored_rows")
    )
    reconciliation = per_file.join(existing, "file_date", "left").fillna(
        {"stored_rows": 0}
    )
    return reconciliation.withColumn(
        "empties_day", F.expr("loaded = 0 AND stored_rows > 0")
    )


def _campaign_managers(
    campaigns: DataFrame, clients: DataFrame, manager_col: str
) -> DataFrame:
    """Return the `id` of each campaign with a known client, and that client's manager aliased as `manager_col`."""
    managers = clients.select(
        F.col("id").alias("client_id"), F.col("manager").alias(manager_col)
    )
    return lookup_join(campaigns, managers, ["client_id"], spread_by=["id"]).select(
        "id", manager_col
    )
