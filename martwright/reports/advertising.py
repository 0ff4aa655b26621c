"""Advertising spend reports. Client-level reports exclude facts whose campaign is unknown or has no client."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import truncate_to_month
from martwright.functions.exact import cost_per, money, money_or_zero, sum_or_zero
from martwright.marts.definitions import (
    AD_MEASURES,
    aggregate_campaign_months,
    aggregate_client_days,
    site_status,
    with_campaign_client,
)
from martwright.operators.grouping import sum_columns
from martwright.operators.joins import join_dimension
from martwright.operators.periods import latest_day

# 2**14 HyperLogLog registers keep the standard error of a distinct count below 1%.
_SKETCH_BITS = 14

_GROUPING_SETS = {
    "platform_industry": ["platform", "industry"],
    "platform": ["platform"],
    "industry": ["industry"],
    "total": [],
}


def month_to_date(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return daily spend and month-to-date spend, conversions and cost per lead for each client and day with facts."""
    mtd_window = Window.partitionBy(
        "client_id", F.trunc("report_date", "month")
    ).orderBy("report_date")
    running_totals = aggregate_client_days(facts, campaigns).select(
        "client_id",
        "report_date",
        money_or_zero("cost").alias("day_spend"),
        F.sum("cost").over(mtd_window).alias("mtd_spend"),
        F.coalesce(F.sum("conversions").over(mtd_window), F.lit(0)).alias(
            "mtd_conversions"
        ),
    )
    running_totals = running_totals.withColumn("mtd_spend", money_or_zero("mtd_spend"))
    return running_totals.withColumn(
        "mtd_cpl", cost_per(F.col("mtd_spend"), F.col("mtd_conversions"))
    )


def spend_movement(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Classify each client's month-over-month spend as new, returned, up, down, flat or lost."""
    campaign_months = with_campaign_client(aggregate_campaign_months(facts), campaigns)
    client_months = campaign_months.groupBy("client_id", "report_month").agg(
        money_or_zero(F.sum("cost")).alias("spend")
    )
    client_window = Window.partitionBy("client_id").orderBy("report_month")
    with_prev_next = client_months.withColumns(
        {
            "last_month": F.lag("report_month").over(client_window),
            "last_spend": F.lag("spend").over(client_window),
            "next_month": F.lead("report_month").over(client_window),
        }
    )
    # Emit one row per active client month, plus a 'lost' row for the next month if the client has no facts in it.
    movements = with_prev_next.selectExpr(
        "client_id",
        """stack(2,
            report_month, spend, if(last_month = add_months(report_month, -1), last_spend, 0),
            CASE WHEN last_month IS NULL THEN 'new'
                 WHEN last_month < add_months(report_month, -1) THEN 'returned'
                 WHEN spend > last_spend THEN 'up'
                 WHEN spend < last_spend THEN 'down'
                 ELSE 'flat' END,
            add_months(report_month, 1), CAST(0 AS decimal(18,2)), spend,
            if(next_month <=> add_months(report_month, 1), NULL, 'lost')
        ) AS (report_month, spend, previous_spend, movement)""",
    )
    return movements.where(
        F.col("movement").isNotNull()
        & (F.col("report_month") <= latest_day(facts, "report_date"))
    )


def spend_subtotals(
    facts: DataFrame, campaigns: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return monthly sums and ratios by platform and industry, by each alone, and overall, labeled by `level`."""
    campaign_months = with_campaign_client(
        aggregate_campaign_months(facts), campaigns, "platform"
    )
    client_totals = campaign_months.groupBy(
        "report_month", "platform", "client_id"
    ).agg(*sum_columns(*AD_MEASURES))
    with_industry = join_dimension(client_totals, clients, "client_id", ["industry"])
    grouping_sets = [["report_month", *columns] for columns in _GROUPING_SETS.values()]
    totals = with_industry.groupingSets(
        grouping_sets, "report_month", "platform", "industry"
    ).agg(
        F.grouping_id().cast("int").alias("level"),
        *sum_columns(*AD_MEASURES),
        F.count_distinct("client_id").alias("clients"),
    )
    return totals.select(
        "report_month",
        F.lit(list(_GROUPING_SETS))[F.col("level")].alias("level"),
        "platform",
        "industry",
        money(F.col("cost")).alias("spend"),
        "impressions",
        "clicks",
        "conversions",
        F.col("clients").alias("client_count"),
        F.expr("try_divide(100D * clicks, impressions) AS ctr"),
        F.expr("try_divide(double(cost), clicks) AS cpc"),
    )


def top_campaigns(facts: DataFrame, campaigns: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the `top_n` campaigns by spend for each client and month.

    Spark also applies the row number filter before the shuffle, so each task shuffles only its local top N per group.
    """
    campaign_months = with_campaign_client(
        aggregate_campaign_months(facts), campaigns, "platform"
    ).withColumns(
        {
            "spend": money_or_zero("cost"),
            "conversions": F.expr("coalesce(conversions, 0)"),
        }
    )
    rank_window = Window.partitionBy("report_month", "client_id").orderBy(
        F.desc("spend"), "campaign_id"
    )
    top_ranked = campaign_months.withColumn(
        "position", F.row_number().over(rank_window)
    ).where(F.col("position") <= top_n)
    report = top_ranked.select(
        "report_month",
        "client_id",
        "position",
        "campaign_id",
        "platform",
        "spend",
        "conversions",
    )
    return report.withColumn("cpl", cost_per(F.col("spend"), F.col("conversions")))


def client_concentration(client_months: DataFrame) -> DataFrame:
    """Return the top paying client, its share and the effective client count (inverse HHI) per month and manager."""
    paying_clients = client_months.where("cost > 0").withColumn(
        "spend", F.col("cost").cast("double")
    )
    return paying_clients.groupBy("report_month", "manager").agg(
        F.count("*").alias("paying_clients"),
        F.min_by("client_id", F.struct(-F.col("cost"), "client_id")).alias(
            "top_client_id"
        ),
        F.expr("max(spend) / sum(spend) AS top_client_share"),
        F.expr("sum(spend) * sum(spend) / sum(spend * spend) AS effective_clients"),
    )


def campaign_lifetimes(campaigns: DataFrame, facts: DataFrame) -> DataFrame:
    """Return lifetime metrics for every campaign, including those that never ran."""
    # A single numeric key ranks days by cost, then by earliest date. A struct key would force a sort-based aggregation.
    peak_date_expr = "max_by(report_date, cost * 1000000000 - unix_date(report_date))"
    lifetime_metrics = facts.groupBy("campaign_id").agg(
        F.count("*").alias("reported_days"),
        F.min("report_date").alias("first_date"),
        F.max("report_date").alias("last_date"),
        money(F.sum("cost")).alias("spend"),
        *sum_columns("clicks", "conversions"),
        F.expr(peak_date_expr).alias("peak_date"),
    )
    all_campaigns = campaigns.selectExpr("id AS campaign_id", "is_active", "start_date")
    summary = all_campaigns.join(lifetime_metrics, "campaign_id", "left").fillna(
        {"reported_days": 0}
    )
    return summary.withColumn(
        "launch_delay", F.datediff("first_date", "start_date")
    ).drop("start_date")


def spend_by_site_status(
    facts: DataFrame, campaigns: DataFrame, checks: DataFrame
) -> DataFrame:
    """Return each client's monthly advertising metrics, split by daily site status: OK, PROBLEM or UNCHECKED."""
    checks_by_day = checks.groupBy(
        "client_id", F.col("check_date").alias("report_date")
    )
    statuses = checks_by_day.agg(
        site_status(F.max("server_errors")).alias("site_status")
    )
    client_days = aggregate_client_days(facts, campaigns).join(
        statuses, ["client_id", "report_date"], "left"
    )
    return (
        client_days.fillna({"site_status": "UNCHECKED"})
        .groupBy("client_id", truncate_to_month("report_date"), "site_status")
        .agg(
            F.count("*").alias("days"),
            money(sum_or_zero("cost")).alias("spend"),
            sum_or_zero("clicks").alias("clicks"),
            sum_or_zero("conversions").alias("conversions"),
            cost_per(sum_or_zero("cost"), sum_or_zero("conversions")).alias("cpl"),
        )
    )


def rolling_active_clients(
    facts: DataFrame, campaigns: DataFrame, window_days: int = 30
) -> DataFrame:
    """Estimate distinct advertising clients over the trailing `window_days` days, per platform and day with facts.

    Each day is aggregated to a HyperLogLog sketch, so only sketches are replicated across the overlapping windows.
    """
    sketch = F.hll_sketch_agg(F.xxhash64("client_id"), _SKETCH_BITS).alias("clients")
    daily_sketches = (
        with_campaign_client(facts, campaigns, "platform", spread_by=["id"])
        .groupBy("platform", "report_date")
        .agg(sketch)
    )
    exploded = daily_sketches.withColumn(
        "age", F.explode(F.sequence(F.lit(0), F.lit(window_days - 1)))
    )
    rolling_counts = exploded.groupBy(
        "platform", F.date_add("report_date", "age").alias("report_date")
    ).agg(
        F.hll_sketch_estimate(F.hll_union_agg("clients")).alias("active_clients"),
        F.min("age").alias("youngest"),
    )
    return rolling_counts.where("youngest = 0").drop("youngest")
