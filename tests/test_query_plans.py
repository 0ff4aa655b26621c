"""Tests for the physical plan properties that let queries scale to large tables."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame

from martwright import tables
from martwright.cli.commands import QUERIES
from martwright.functions.dates import get_days_in_months
from martwright.loads.facts import AD_STATS, facts_from_lines
from martwright.marts import definitions
from martwright.reports import queries as reports
from martwright.sources.catalog import open_tables


@pytest.fixture
def plan_of(capsys):
    def explain(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def source(spark, messy):
    return open_tables(spark, messy)


@pytest.mark.parametrize(
    "name",
    [name for name, query in QUERIES.items() if query.__module__ == reports.__name__],
)
def test_reports_avoid_forced_broadcasts_cross_joins_and_global_windows(
    spark, messy, as_if_large, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, messy))
    assert not re.search(r"Broadcast|CartesianProduct|EvalPython", plan)
    assert not re.search(
        r"windowspecdefinition\((\w+#\w+ (ASC|DESC)|specifiedwindowframe)", plan
    )


def test_monthly_fact_scan_uses_predicate_pushdown_and_column_pruning(source, plan_of):
    facts_df = source.read(
        tables.DDS_FACT_ADVERTISING, get_days_in_months([date(2025, 12, 1)])
    )
    client_months_df = definitions.aggregate_client_months(
        facts_df, *source.read_all(tables.DDS_CAMPAIGNS, tables.DDS_CLIENTS)
    )
    plan = plan_of(definitions.compute_agency_finance(client_months_df))
    assert (
        "GreaterThanOrEqual(report_date,2025-12-01), LessThanOrEqual(report_date,2025-12-31)"
        in plan
    )
    assert (
        "ReadSchema: struct<report_date:date,campaign_id:string,cost:decimal(18,2)>"
        in plan
    )


def test_hot_keys_are_partially_aggregated_before_single_shuffle(source, plan_of):
    plan = plan_of(
        facts_from_lines(
            AD_STATS, *source.read_all(tables.STG_AD_STATS, tables.DDS_CAMPAIGNS)
        )
    )
    assert plan.count("hashpartitioning") == 1
    assert "partial_max_by" in plan
    assert "Sort" not in plan


def test_top_campaigns_uses_partial_window_group_limit(spark, messy, plan_of):
    assert "row_number(), 3, Partial" in plan_of(
        reports.top_campaigns_per_client(spark, messy)
    )
