"""Tests for data mart business rules on small synthetic inputs."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from martwright import tables
from martwright.marts import definitions
from martwright.marts.refresh import (
    OPS_NAME_CONFLICTS,
    PLATFORM_MART,
    refresh_daily_mart,
    refresh_monthly_marts,
)
from tests.support.building import (
    make_ad_fact,
    campaign,
    make_client,
    make_df,
    make_site_check,
)
from tests.support.comparing import collect_sorted_rows

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


@pytest.fixture
def facts(spark):
    return lambda *rows: make_df(spark, tables.DDS_FACT_ADVERTISING, rows)


@pytest.fixture
def campaigns(spark):
    return make_df(
        spark,
        tables.DDS_CAMPAIGNS,
        [campaign("a"), campaign("b"), campaign("c", "c2", platform=None)],
    )


def test_platform_metrics_are_means_of_ratios(facts, campaigns):
    facts_df = facts(
        make_ad_fact(JANUARY, "a", "10", 1),
        make_ad_fact(JANUARY, "b", "100", 100),
        make_ad_fact(JANUARY, "c", "5", 0),
    )
    metrics = collect_sorted_rows(
        definitions.platform_stats(facts_df, campaigns),
        "platform",
        "avg_ctr",
        "avg_cpc",
        "clicks",
    )
    assert metrics == [
        (None, 0, None, 0),
        ("Search", Decimal("5.05"), Decimal("5.50"), 101),
    ]


def test_site_reliability_aggregates_clients_by_website(spark):
    clients_df = make_df(
        spark, tables.DDS_CLIENTS, [make_client("c1"), make_client("c2", active=False)]
    )
    checks = [
        make_site_check(JANUARY, "c1", None, 200),
        make_site_check(JANUARY, "c2", None, 201),
    ]
    mart_df = definitions.site_reliability(
        make_df(spark, tables.DDS_FACT_SITE_HEALTH, checks), clients_df
    )
    assert collect_sorted_rows(mart_df) == [(JANUARY, "acme.example", 201, None, "OK")]


def test_daily_refresh_retains_keys_missing_from_source_and_rolls_back_on_failure(
    warehouse, facts, campaigns
):
    def reload(*rows):
        with warehouse.transaction() as transaction:
            transaction.replace(tables.DDS_FACT_ADVERTISING, facts(*rows), [JANUARY])
            refresh_daily_mart(transaction, PLATFORM_MART, campaigns, [JANUARY])
        return transaction.write_time

    first_write_time = reload(
        make_ad_fact(JANUARY, "a", "10"), make_ad_fact(JANUARY, "c", "10")
    )
    second_write_time = reload(make_ad_fact(JANUARY, "a", None))
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        reload(make_ad_fact(JANUARY, "a", "1000000000"))
    mart_rows = collect_sorted_rows(
        warehouse.read(tables.DM_PLATFORM_STATS), "platform", "avg_cpc", "updated_at"
    )
    assert mart_rows == [
        (None, 1, first_write_time),
        ("Search", None, second_write_time),
    ]


def test_monthly_refresh_updates_names_only_in_refreshed_months(
    spark, warehouse, facts, campaigns
):
    def refresh(months, *clients):
        with warehouse.transaction() as transaction:
            refresh_monthly_marts(
                transaction,
                campaigns,
                make_df(spark, tables.DDS_CLIENTS, clients),
                months,
            )

    fact_rows = [
        make_ad_fact(JANUARY, "a", "0.05"),
        make_ad_fact(FEBRUARY, "a", "1"),
        make_ad_fact(date(2026, 2, 28), "c", "2"),
    ]
    warehouse.publish(tables.DDS_FACT_ADVERTISING, facts(*fact_rows))
    refresh(None, make_client("c1"))
    same_name_client = (
        "c2",
        "Renamed",
        None,
        "Finance",
        *make_client("c2", manager="Lee")[4:],
    )
    refresh([FEBRUARY], make_client("c1", "Renamed", manager="Lee"), same_name_client)
    names = collect_sorted_rows(
        warehouse.read(tables.DM_CLIENT_KPI), "report_month", "client_name"
    )
    assert names == [(JANUARY, "Acme"), (FEBRUARY, "Renamed"), (FEBRUARY, "Renamed")]
    finance_rows = collect_sorted_rows(
        warehouse.read(tables.DM_AGENCY_FINANCE),
        "manager",
        "active_clients",
        "commission",
    )
    assert finance_rows == [("Kim", 1, Decimal("0.01")), ("Lee", 2, Decimal("0.30"))]
    assert collect_sorted_rows(
        warehouse.read(OPS_NAME_CONFLICTS), "report_month", "client_name"
    ) == [(FEBRUARY, "Renamed")]
