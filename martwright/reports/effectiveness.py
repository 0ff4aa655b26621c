"""Reports on how site load time and ad fatigue affect advertising performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.exact import cost_per, money
from martwright.marts.definitions import aggregate_client_days
from martwright.operators.grouping import sum_columns
from martwright.operators.joins import join_dimension

# Inclusive lower bounds of the load time buckets, in milliseconds.
LOAD_TIME_BUCKETS = (0, 500, 1000, 2000, 5000)


def conversion_by_load_time(
    facts: DataFrame, campaigns: DataFrame, checks: DataFrame, clients: DataFrame
) -> DataFrame:
    """Return conversion rate and cost per lead by industry and bucket of the site's maximum daily load time."""
    checks_by_day = checks.where("load_time_ms >= 0").groupBy(
        "client_id", F.col("check_date").alias("report_date")
    )
    bucket = F.greatest(
        *(
            F.when(F.max("load_time_ms") >= lower_bound, lower_bound)
            for lower_bound in LOAD_TIME_BUCKETS
        )
    )
    daily_buckets = checks_by_day.agg(bucket.alias("load_time_from"))
    ad_metrics = aggregate_client_days(
        facts.where("clicks > 0 AND conversions >= 0"), campaigns
    )
    client_days = join_dimension(
        ad_metrics.join(daily_buckets, ["client_id", "report_date"]),
        clients,
        "client_id",
        ["industry"],
    )
    return client_days.groupBy("industry", "load_time_from").agg(
        F.count("*").alias("client_days"),
        money(F.sum("cost")).alias("spend"),
        *sum_columns("clicks", "conversions"),
        (100.0 * F.sum("conversions") / F.sum("clicks")).alias("conversion_rate"),
        cost_per(F.sum("cost"), F.sum("conversions")).alias("cpl"),
    )


def campaign_fatigue(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return actual clicks relative to those expected at first-week CTR, per platform and week since campaign start.

    Each campaign is its own baseline to avoid survivorship bias: weak campaigns end early, inflating later weeks' CTR.
    """
    valid_facts = facts.where("impressions > 0 AND clicks >= 0")
    with_campaign = join_dimension(
        valid_facts,
        campaigns,
        "campaign_id",
        ["platform", "start_date"],
        spread_by=["id"],
    )
    week = F.expr("int(datediff(report_date, start_date) div 7) AS week")
    facts_by_week = with_campaign.where("report_date >= start_date").groupBy(
        "campaign_id", "platform", week
    )
    baseline_ctr = F.max(F.expr("if(week = 0, clicks / impressions, NULL)")).over(
        Window.partitionBy("campaign_id")
    )
    campaign_weeks = (
        facts_by_week.agg(*sum_columns("impressions", "clicks"))
        .withColumn("first_rate", baseline_ctr)
        .where("first_rate > 0")
    )
    return campaign_weeks.groupBy("platform", "week").agg(
        F.count("*").alias("campaign_count"),
        *sum_columns("impressions", "clicks"),
        F.expr("sum(clicks) / sum(impressions * first_rate) AS relative_ctr"),
    )
