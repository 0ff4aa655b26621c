"""Predict the risk that a site has server errors on the next day.

The model uses three features: whether the site has errors today, its load time relative to its own baseline, and its
historical error rate. They interact: a slowdown without errors often precedes an incident, while errors at normal speed
are usually transient. The model is therefore a lookup table with one risk per feature combination, smoothed towards the
estimate of a coarser grouping where examples are sparse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.models.quality import Measures, record_quality
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Transaction
from martwright.tables import Table

# Bucket lower bounds: load time as a multiple of the site's baseline, and the fraction of its days with errors.
SLOWDOWN_BUCKETS = (1.15, 1.3, 1.5, 2.0, 4.0)
INCIDENT_RATE_BUCKETS = (0.02, 0.04, 0.07, 0.12)

# Smoothing strength: the prior counts as this many examples.
PRIOR_WEIGHT = 20

# Prior for the fraction of days with errors, which dominates while a site has little history.
PRIOR_ERROR_RATE = 0.05

# Each feature's maximum value, ordered from the coarsest feature to the finest.
FEATURES = {
    "has_errors": 1,
    "slowness": len(SLOWDOWN_BUCKETS),
    "proneness": len(INCIDENT_RATE_BUCKETS),
}

MODEL_INCIDENT_RISKS = Table(
    "model_incident_risks",
    {**dict.fromkeys(FEATURES, "int"), "risk": "double"},
    key=tuple(FEATURES),
)


def build_daily_features(checks: DataFrame) -> DataFrame:
    """Build the features and `next_day_problem` label per client and check date. Features use no future data."""
    daily_checks = checks.groupBy("client_id", "check_date").agg(
        F.max("server_errors").alias("server_errors"),
        F.log(F.max("load_time_ms")).alias("log_load_time"),
    )
    client_window = Window.partitionBy("client_id").orderBy("check_date")
    running_window = client_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    has_errors = F.expr("int((server_errors > 0) IS TRUE)")
    # Use a geometric mean so that a single timeout does not dominate the site's baseline.
    log_baseline = F.avg(F.when(has_errors == 0, F.col("log_load_time"))).over(
        running_window
    )
    error_days = F.sum(has_errors).over(running_window)
    total_days = F.count("*").over(running_window)
    is_next_day = F.lead("check_date").over(client_window) == F.date_add(
        "check_date", 1
    )
    features = daily_checks.select(
        "client_id",
        "check_date",
        F.when(is_next_day, F.lead("server_errors").over(client_window) > 0).alias(
            "next_day_problem"
        ),
        has_errors.alias("has_errors"),
        F.exp(F.col("log_load_time") - log_baseline).alias("slowness"),
        (
            (error_days + PRIOR_WEIGHT * PRIOR_ERROR_RATE) / (total_days + PRIOR_WEIGHT)
        ).alias("proneness"),
    )
    return features.withColumns(
        {
            "slowness": _bucketize("slowness", SLOWDOWN_BUCKETS),
            "proneness": _bucketize("proneness", INCIDENT_RATE_BUCKETS),
        }
    )


def fit(transaction: Transaction, features: DataFrame) -> None:
    """Estimate the risk of every feature combination from the labelled days, and save the model."""
    labelled = features.where("next_day_problem IS NOT NULL").groupBy(*FEATURES)
    counts = labelled.agg(
        F.count("*").alias("examples"), F.count_if("next_day_problem").alias("problems")
    )
    combinations = transaction.spark.range(1, numPartitions=1)
    for name, max_value in FEATURES.items():
        combinations = combinations.withColumn(
            name, F.explode(F.sequence(F.lit(0), F.lit(max_value)))
        )
    grid = combinations.join(counts, list(FEATURES), "left").fillna(
        0, ["examples", "problems"]
    )

    risk = F.lit(PRIOR_ERROR_RATE)
    for depth in range(1, len(FEATURES) + 1):
        window = Window.partitionBy(*list(FEATURES)[:depth])
        risk = (F.sum("problems").over(window) + PRIOR_WEIGHT * risk) / (
            F.sum("examples").over(window) + PRIOR_WEIGHT
        )
    transaction.overwrite(MODEL_INCIDENT_RISKS, grid.withColumn("risk", risk))


def predict(model: Snapshot, features: DataFrame) -> DataFrame:
    """Replace the feature columns with the predicted `risk`. The model always has 60 rows, so it is broadcast."""
    return features.join(
        F.broadcast(model.read(MODEL_INCIDENT_RISKS)), list(FEATURES)
    ).drop(*FEATURES)


def evaluate(transaction: Transaction, predictions: DataFrame) -> Measures:
    """Record the area under the ROC curve, the mean predicted risk and the observed incident rate."""
    per_risk = predictions.where("next_day_problem IS NOT NULL").groupBy("risk")
    counts = sorted(
        per_risk.agg(
            F.count_if("next_day_problem"), F.count_if(~F.col("next_day_problem"))
        ).collect()
    )
    positives = negatives = concordant_pairs = risk_sum = 0
    for risk, n_pos, n_neg in counts:
        concordant_pairs += n_pos * (negatives + n_neg / 2)
        positives = positives + n_pos
        negatives = negatives + n_neg
        risk_sum = risk_sum + risk * (n_pos + n_neg)
    row_count = positives + negatives
    measures = {
        "rows": row_count,
        "area_under_roc": (
            concordant_pairs / (positives * negatives)
            if positives and negatives
            else None
        ),
        "mean_risk": risk_sum / row_count if row_count else None,
        "problem_share": positives / row_count if row_count else None,
    }
    return record_quality(transaction, "incidents", measures)


def _bucketize(column: str, lower_bounds: Sequence[float]) -> Column:
    """Return the bucket index: the number of lower bounds at or below the value, or 0 for null."""
    return F.expr(
        " + ".join(f"int(({column} >= {bound}D) IS TRUE)" for bound in lower_bounds)
    )
