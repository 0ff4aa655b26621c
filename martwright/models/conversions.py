"""Predict a campaign's conversions from its clicks.

Conversions are modeled as Poisson counts with a per-click rate. The overall rate is adjusted by segment (platform, type
and industry), then by client, then by campaign. Each correction factor is the posterior mean under a gamma prior, so it
shrinks toward 1 when few conversions are expected. A new campaign therefore inherits its rate from its client and
segment. Fitting takes one pass over the facts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.models.quality import Measures, record_quality
from martwright.operators.grouping import sum_columns
from martwright.operators.joins import lookup_join
from martwright.session import materialize
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Transaction
from martwright.tables import Table

MODEL_CONVERSION_RATES = Table(
    "model_conversion_rates",
    {"campaign_id": "string", "rate": "double"},
    ("campaign_id",),
)

OVERALL_RATE = "models/conversions/overall_rate"

# Prior strength, as a pseudo-count added to both observed and expected conversions.
PRIOR_WEIGHT = 5

_CORRECTION_FACTOR = f"(conversions + {PRIOR_WEIGHT}) / (expected + {PRIOR_WEIGHT})"


def filter_valid_facts(facts: DataFrame) -> DataFrame:
    return facts.where("clicks > 0 AND conversions >= 0")


def fit(
    transaction: Transaction, facts: DataFrame, campaigns: DataFrame, clients: DataFrame
) -> None:
    """Fit a conversion rate for every campaign, including those without facts, and save the model."""
    totals = (
        filter_valid_facts(facts)
        .groupBy("campaign_id")
        .agg(*sum_columns("clicks", "conversions"))
    )
    features = campaigns.selectExpr(
        "id AS campaign_id", "client_id", "platform", "type"
    )
    features = lookup_join(
        features,
        clients.selectExpr("id AS client_id", "industry"),
        ["client_id"],
        ["campaign_id"],
        "left",
    )
    history = materialize(
        features.join(totals, "campaign_id", "full").fillna(
            0, ["clicks", "conversions"]
        )
    )
    [(overall_rate,)] = history.selectExpr(
        "coalesce(try_divide(sum(conversions), sum(clicks)), 0D)"
    ).collect()

    by_segment = materialize(
        _apply_group_correction(
            history.withColumn("rate", F.lit(overall_rate)),
            ["platform", "type", "industry"],
        )
    )
    by_client = _apply_group_correction(
        by_segment, ["client_id"], evidence="client_id IS NOT NULL"
    )
    by_campaign = by_client.withColumn("expected", F.expr("rate * clicks"))
    transaction.overwrite(
        MODEL_CONVERSION_RATES,
        by_campaign.selectExpr("campaign_id", f"rate * {_CORRECTION_FACTOR} AS rate"),
    )
    transaction.set_note(OVERALL_RATE, overall_rate)


def predict(model: Snapshot, facts: DataFrame) -> DataFrame:
    """Add `expected_conversions`. Campaigns not seen during training fall back to the overall rate."""
    with_rate = lookup_join(
        facts,
        model.read(MODEL_CONVERSION_RATES),
        ["campaign_id"],
        spread_by=["id"],
        how="left",
    )
    rate = F.coalesce("rate", F.lit(model.note(OVERALL_RATE)))
    return with_rate.withColumn("expected_conversions", F.col("clicks") * rate).drop(
        "rate"
    )


def evaluate(transaction: Transaction, predictions: DataFrame) -> Measures:
    """Record the mean absolute error of the model and of a baseline that always uses the overall rate."""
    baseline = F.col("clicks") * transaction.note(OVERALL_RATE)
    [metrics] = predictions.agg(
        F.count("*").alias("rows"),
        F.avg(F.abs(F.col("conversions") - F.col("expected_conversions"))).alias(
            "error"
        ),
        F.avg(F.abs(F.col("conversions") - baseline)).alias("baseline_error"),
    ).collect()
    return record_quality(transaction, "conversions", metrics.asDict())


def _apply_group_correction(
    history: DataFrame, group_cols: list[str], evidence: str = "true"
) -> DataFrame:
    """Scale each campaign's rate by its group's smoothed ratio of observed to expected conversions."""
    totals = (
        history.where(evidence)
        .groupBy(*group_cols)
        .agg(*sum_columns("conversions"), F.expr("sum(rate * clicks) AS expected"))
    )
    factors = totals.selectExpr(*group_cols, f"{_CORRECTION_FACTOR} AS factor")
    with_factor = lookup_join(
        history, factors, group_cols, spread_by=["campaign_id"], how="left"
    )
    return with_factor.withColumn("rate", F.expr("rate * coalesce(factor, 1)")).drop(
        "factor"
    )
