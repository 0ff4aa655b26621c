"""Forecast each client's advertising spend for the next week.

Client-level history is a poor predictor because campaigns start and end frequently. Each campaign is therefore forecast
separately, as its typical daily cost times its expected spend days. Spend days depend on how long the campaign has been
inactive and are estimated from recent weeks. A campaign that is about to start is treated as a typical campaign.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_literal
from martwright.functions.exact import money_or_zero
from martwright.models.quality import Measures, record_quality
from martwright.session import materialize
from martwright.storage.warehouse import Transaction

DAYS_PER_WEEK = 7
HISTORY_DAYS = 28
TRAINING_WEEKS = 3

# Campaigns with no facts for at least this many days share a single bucket.
MAX_INACTIVE_DAYS = 6

# Prior strength, as a pseudo-count of campaigns. The prior assumes that an active campaign reports on four days out of
# five, and that each inactive day halves the probability that it is still running.
PRIOR_WEIGHT = 5
_PRIOR_SPEND_DAYS = [
    0.8 * DAYS_PER_WEEK / 2**inactive_days for inactive_days in range(MAX_INACTIVE_DAYS)
] + [0.0]


def forecast_week(
    facts: DataFrame, campaigns: DataFrame, week_start: date
) -> DataFrame:
    """Compute `forecast_spend` for the week beginning on `week_start`, for every client with earlier facts.

    Facts from that week do not affect the forecast. They are summed into `actual_spend` for backtesting against
    `baseline_spend`, the mean of the previous four weeks.
    """
    daily_facts = facts.where(
        F.col("report_date") < date_literal(week_start + timedelta(DAYS_PER_WEEK))
    )
    daily_facts = daily_facts.withColumn(
        "day", F.datediff("report_date", date_literal(week_start))
    )
    feature_exprs = [
        _weekly_features_expr(-DAYS_PER_WEEK * weeks_ago)
        for weeks_ago in range(TRAINING_WEEKS + 1)
    ]
    per_campaign = materialize(
        daily_facts.groupBy("campaign_id").agg(
            F.expr("min(day) < 0 AS has_run"),
            F.expr(
                f"sum(if(day BETWEEN -{HISTORY_DAYS} AND -1, cost, NULL)) AS recent_cost"
            ),
            F.expr(f"{feature_exprs[0]} AS coming"),
            F.expr(f"array({', '.join(feature_exprs[1:])}) AS past"),
        )
    )
    spend_days, typical_daily_cost = _fit_spend_model(
        per_campaign.select(F.inline("past"))
    )

    client_campaigns = campaigns.where("client_id IS NOT NULL").selectExpr(
        "id AS campaign_id", "client_id", "start_date"
    )
    start_offset = F.datediff("start_date", date_literal(week_start))
    existing_campaign_spend = (
        F.col("coming.level") * F.lit(spend_days)[F.col("coming.silence")]
    )
    new_campaign_spend = F.when(
        start_offset.between(0, DAYS_PER_WEEK - 1),
        (DAYS_PER_WEEK - start_offset)
        / DAYS_PER_WEEK
        * typical_daily_cost
        * spend_days[0],
    )
    per_client = client_campaigns.join(per_campaign, "campaign_id", "left").groupBy(
        "client_id"
    )
    totals = per_client.agg(
        F.bool_or("has_run").alias("has_run"),
        money_or_zero(F.sum("coming.spend")).alias("actual_spend"),
        F.sum(
            F.coalesce(existing_campaign_spend, new_campaign_spend, F.lit(0.0))
        ).alias("forecast_spend"),
        F.expr(
            f"double(coalesce(sum(recent_cost), 0)) * {DAYS_PER_WEEK} / {HISTORY_DAYS} AS baseline_spend"
        ),
    )
    return totals.where("has_run").drop("has_run")


def evaluate(transaction: Transaction, forecasts: DataFrame) -> Measures:
    """Record the sum of absolute errors of the forecast and of the baseline."""
    [metrics] = forecasts.selectExpr(
        "count(1) AS clients",
        "sum(abs(actual_spend - forecast_spend)) AS error",
        "sum(abs(actual_spend - baseline_spend)) AS baseline_error",
    ).collect()
    return record_quality(transaction, "spend_forecast", metrics.asDict())


def _weekly_features_expr(start_offset: int) -> str:
    """Build a SQL aggregate of a campaign's typical daily cost and inactive days before a week, and that week's spend.

    The week begins on day `start_offset`. Averaging square roots of non-negative costs keeps the daily cost estimate
    robust to a single spike or refund.
    """
    is_history = f"day BETWEEN {start_offset - HISTORY_DAYS} AND {start_offset - 1}"
    return f"""named_struct(
        'level', pow(avg(if({is_history} AND cost >= 0, sqrt(cost), NULL)), 2),
        'silence', least({start_offset - 1} - max(if({is_history}, day, NULL)), {MAX_INACTIVE_DAYS}),
        'spend', sum(if(day BETWEEN {start_offset} AND {start_offset + DAYS_PER_WEEK - 1}, cost, NULL)))"""


def _fit_spend_model(training_df: DataFrame) -> tuple[list[float], float]:
    """Estimate the expected spend days per week for each inactivity bucket, and a typical daily cost."""
    spend_days_expr = (
        f"least(greatest(coalesce(spend, 0) / level, 0), {2 * DAYS_PER_WEEK})"
    )
    by_inactivity = training_df.where("level > 0").groupBy("silence")
    bucket_stats = by_inactivity.agg(
        F.count("*"), F.sum(F.expr(spend_days_expr)), F.exp(F.avg(F.log("level")))
    ).collect()
    spend_days = list(_PRIOR_SPEND_DAYS)
    typical_daily_cost = 0.0
    for inactive_days, count, total, daily_cost in bucket_stats:
        spend_days[inactive_days] = (
            total + PRIOR_WEIGHT * _PRIOR_SPEND_DAYS[inactive_days]
        ) / (count + PRIOR_WEIGHT)
        typical_daily_cost = daily_cost if inactive_days == 0 else typical_daily_cost
    return spend_days, typical_daily_cost
