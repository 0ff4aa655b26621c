"""Cost-per-click benchmarks and spend response curves."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from martwright.errors import ConvergenceError
from martwright.operators.grouping import sum_columns
from martwright.operators.joins import join_dimension, lookup_join
from martwright.session import materialize

# Convergence tolerance for the per-platform mean residuals, relative to their initial size.
_TOLERANCE = 1e-11


def fit_response_curves(facts: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Fit a least-squares regression of ln(clicks) on ln(cost) for each platform and type in which both vary.

    The slope is the elasticity: the percentage change in clicks for a one percent increase in spend.
    """
    joined = join_dimension(
        _filter_paid_clicks(facts),
        campaigns,
        "campaign_id",
        ["platform", "type"],
        spread_by=["id"],
    )
    log_scaled = joined.withColumns({"x": F.log("cost"), "y": F.log("clicks")})
    regressions = log_scaled.groupBy("platform", "type").agg(
        F.count("*").alias("fact_count"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.regr_slope("y", "x").alias("elasticity"),
        F.regr_r2("y", "x").alias("r_squared"),
        F.expr("min(cost) < max(cost) AND min(clicks) < max(clicks) AS varies"),
    )
    return regressions.where("varies").drop("varies")


def fit_price_benchmark(
    facts: DataFrame, campaigns: DataFrame, max_steps: int | None = None
) -> DataFrame:
    """Return the actual cost per click and the `expected_cpc` for each client and platform.

    ln(cpc) is fitted by least squares as a client effect plus a platform effect. Given the platform effects, a client's
    effect is its mean residual, so only one equation per platform remains to be solved.

    In exact arithmetic this takes at most one iteration per platform. Raises ConvergenceError if the fit stalls or does
    not converge within `max_steps`, which defaults to twice the number of platforms plus 10.
    """
    totals = (
        _filter_paid_clicks(facts)
        .groupBy("campaign_id")
        .agg(*sum_columns("cost", "clicks"))
    )
    eligible = campaigns.where("client_id IS NOT NULL AND platform IS NOT NULL")
    groups = join_dimension(
        totals, eligible, "campaign_id", ["client_id", "platform"]
    ).groupBy("client_id", "platform")
    fitted = _with_residuals(
        groups.agg(F.expr("double(sum(cost)) / sum(clicks) AS cpc")), max_steps
    )
    return fitted.selectExpr(
        "client_id", "platform", "cpc", "cpc * exp(-residual) AS expected_cpc"
    )


def _filter_paid_clicks(facts: DataFrame) -> DataFrame:
    return facts.where("cost > 0 AND clicks > 0")


def _with_residuals(prices: DataFrame, max_steps: int | None) -> DataFrame:
    """Solve by preconditioned conjugate gradients, adding the `residual` and search `direction` as columns."""
    df = materialize(
        prices.withColumns(
            {"residual": _subtract_client_mean(F.log("cpc")), "direction": F.lit(0.0)}
        )
    )
    means, error, platform_count = _platform_means(df)
    threshold = max(error, 1.0) * _TOLERANCE**2
    beta = 0.0
    for _ in range(2 * platform_count + 10 if max_steps is None else max_steps):
        if error <= threshold:
            break
        direction = _subtract_client_mean(F.col("mean")) + beta * F.col("direction")
        joined = lookup_join(
            df, means, ["platform"], spread_by=["client_id"], row_counts="size"
        )
        joined = joined.withColumn("direction", direction).drop("mean", "size")
        df, curvature, _ = _materialize_with_totals(joined, "pow(direction, 2)")
        if not curvature > 0:
            break
        df = df.withColumn(
            "residual", F.col("residual") - error / curvature * F.col("direction")
        )
        previous_error, (means, error, _) = error, _platform_means(df)
        beta = error / previous_error
    if not error <= threshold:
        raise ConvergenceError(
            f"the fit of {platform_count} platform effects stopped at a squared error of {error:.3g}"
        )
    return df


def _subtract_client_mean(value: Column) -> Column:
    """Subtract the per-client mean. A client has at most one row per platform, so window partitions are small."""
    return value - F.avg(value).over(Window.partitionBy("client_id"))


def _platform_means(df: DataFrame) -> tuple[DataFrame, float, int]:
    means = df.groupBy("platform").agg(
        F.avg("residual").alias("mean"), F.count("*").alias("size")
    )
    return _materialize_with_totals(means, "size * pow(mean, 2)")


def _materialize_with_totals(df: DataFrame, expr: str) -> tuple[DataFrame, float, int]:
    """Materialize `df` and return it with the sum of `expr` and the row count."""
    metrics = Observation()
    df = materialize(
        df.observe(
            metrics,
            F.expr(f"coalesce(sum({expr}), 0D) AS total"),
            F.count("*").alias("rows"),
        )
    )
    return df, metrics.get["total"], metrics.get["rows"]
