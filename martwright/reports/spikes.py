"""Detection of spikes in daily campaign cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.operators.ranking import exact_medians
from martwright.session import materialize

SPIKE_FACTOR = 3
HISTORY_DAYS = 14
MIN_HISTORY_DAYS = 7

# Campaigns averaging more facts per day than this over their lifetime count as skewed and use a join, not a window.
SKEW_THRESHOLD = 2


def detect_cost_spikes(
    facts: DataFrame, skew_threshold: float = SKEW_THRESHOLD
) -> DataFrame:
    """Return the days on which a campaign's cost exceeded three times its median over the previous two weeks.

    Requires at least a week of history. Loads keep one fact per campaign and day, which bounds the window partition
    size. Imported facts may duplicate that key any number of times, so skewed campaigns use a join instead.
    """
    costs = facts.where("cost IS NOT NULL").select(
        "id", "report_date", "campaign_id", "cost"
    )
    facts_per_day = F.expr(
        "count(1) / (datediff(max(report_date), min(report_date)) + 1) AS density"
    )
    skewed_keys = (
        costs.groupBy("campaign_id")
        .agg(facts_per_day)
        .where(F.col("density") > skew_threshold)
    )
    if skewed_keys.isEmpty():
        return _filter_spikes(_history_by_window(costs))

    skewed_keys = materialize(skewed_keys)
    non_skewed, skewed = (
        lookup_join(costs, skewed_keys, ["campaign_id"], ["id"], how)
        for how in ("left_anti", "left_semi")
    )
    return _filter_spikes(_history_by_window(non_skewed)).unionByName(
        _filter_spikes(_history_by_join(skewed))
    )


def _filter_spikes(costs_with_median: DataFrame) -> DataFrame:
    is_spike = f"history_days >= {MIN_HISTORY_DAYS} AND median > 0 AND cost > {SPIKE_FACTOR} * median"
    return costs_with_median.where(is_spike).selectExpr(
        "report_date",
        "campaign_id",
        "cost",
        "CAST(median AS decimal(19,3)) AS median_cost",
        "history_days",
    )


def _history_by_window(costs: DataFrame) -> DataFrame:
    lookback_window = (
        Window.partitionBy("campaign_id")
        .orderBy(F.unix_date("report_date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    middle_pair_sum = (
        "get(history, (history_days - 1) >> 1) + get(history, history_days >> 1)"
    )
    return (
        costs.withColumn("cents", F.expr("bigint(cost * 100)"))
        .withColumn(
            "history", F.sort_array(F.collect_list("cents").over(lookback_window))
        )
        .withColumn("history_days", F.size("history"))
        .withColumn("median", F.expr(f"({middle_pair_sum}) * 0.005"))
    )


def _history_by_join(costs: DataFrame) -> DataFrame:
    join_key = ["campaign_id", "report_date"]
    following_days = F.sequence(
        F.date_add("report_date", 1), F.date_add("report_date", HISTORY_DAYS)
    )
    medians = exact_medians(
        costs.withColumn("report_date", F.explode(following_days)), join_key, "cost"
    )
    baselines = materialize(
        medians.selectExpr(*join_key, "median", "int(size) AS history_days")
    )
    return lookup_join(costs, baselines, join_key, spread_by=["id"])
