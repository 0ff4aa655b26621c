"""Fit each model to the tables at a location. Model artifacts are saved to a new warehouse in the shared folder.

Predictive models are trained on the days before a cutoff date and evaluated on the days on or after it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.functions.dates import date_literal
from martwright.models import conversions, forecast, incidents, prices, segments
from martwright.operators.joins import lookup_join
from martwright.session import materialize
from martwright.sources.catalog import read_tables, create_scratch_warehouse
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    DDS_FACT_SITE_HEALTH,
)

CUTOFF = date(2025, 12, 1)


def conversion_model(
    spark: SparkSession, location: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return expected and actual conversions per campaign and day, on or after the cutoff."""
    facts, campaigns, clients = read_tables(
        spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS, DDS_CLIENTS
    )
    is_training = F.col("report_date") < date_literal(cutoff)
    with create_scratch_warehouse(spark).transaction() as model:
        conversions.fit(model, facts.where(is_training), campaigns, clients)
        predictions = conversions.predict(
            model, conversions.filter_valid_facts(facts.where(~is_training))
        )
        conversions.evaluate(model, predictions)
    return predictions.selectExpr(
        "report_date", "campaign_id", "conversions AS actual", "expected_conversions"
    )


def site_incident_risk(
    spark: SparkSession, location: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return the risk of next-day server errors and the actual outcome for each check on or after the cutoff."""
    [checks] = read_tables(spark, location, DDS_FACT_SITE_HEALTH)
    features = materialize(incidents.build_daily_features(checks))
    is_test = F.col("check_date") >= date_literal(cutoff)
    with create_scratch_warehouse(spark).transaction() as model:
        # Exclude the day before the cutoff to avoid leakage: its label comes from the cutoff date itself.
        incidents.fit(
            model, features.where(F.date_add("check_date", 1) < date_literal(cutoff))
        )
        test_set = lookup_join(
            checks.where(is_test),
            features.where(is_test),
            DDS_FACT_SITE_HEALTH.key,
            ["id"],
        )
        predictions = incidents.predict(model, test_set)
        incidents.evaluate(model, predictions)
    return predictions.select("client_id", "check_date", "next_day_problem", "risk")


def client_spend_forecast(
    spark: SparkSession, location: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each client's forecast and actual spend for the week starting at the cutoff."""
    facts, campaigns = read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    forecasts = materialize(forecast.forecast_week(facts, campaigns, cutoff))
    with create_scratch_warehouse(spark).transaction() as transaction:
        forecast.evaluate(transaction, forecasts)
    return forecasts.drop("baseline_spend")


def campaign_segments(spark: SparkSession, location: str) -> DataFrame:
    """Cluster campaigns into six segments by click-through rate, cost per click and daily spend."""
    assignments = segments.assign_segments(
        *read_tables(spark, location, DDS_FACT_ADVERTISING)
    )
    create_scratch_warehouse(spark).publish(
        segments.MODEL_CAMPAIGN_SEGMENTS, segments.describe_segments(assignments)
    )
    return assignments


def click_price_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Return the cost per click by client and platform, with the value expected from client and platform effects."""
    return prices.fit_price_benchmark(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )


def click_response_curves(spark: SparkSession, location: str) -> DataFrame:
    """Fit the response of clicks to spend for each platform and campaign type."""
    return prices.fit_response_curves(
        *read_tables(spark, location, DDS_FACT_ADVERTISING, DDS_CAMPAIGNS)
    )
