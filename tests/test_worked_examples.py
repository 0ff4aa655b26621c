"""Tests that compare query output on small synthetic datasets with hand-calculated results."""

from datetime import date
from decimal import Decimal

import pytest

from martwright import tables
from martwright.cli.commands import QUERIES
from tests.support.building import (
    OLD_TIMESTAMP,
    make_ad_fact,
    arrival_time,
    campaign,
    make_client,
    make_site_check,
    staged,
    write_tables,
)
from tests.support.comparing import assert_same_rows, collect_sorted_rows


def jan(day: int) -> date:
    return date(2020, 1, day)


def make_client_fields(key: str | None, manager: str | None) -> tuple:
    """Return the field values for a client extract row."""
    return key, "Acme", None, None, manager


@pytest.fixture
def expect(spark, tmp_path):
    def assert_query_result(
        query_name: str, table_data: dict, expected: list[tuple], *columns: str
    ) -> None:
        assert_same_rows(
            collect_sorted_rows(
                QUERIES[query_name](spark, write_tables(tmp_path, table_data)), *columns
            ),
            expected,
        )

    return assert_query_result


CLIENT_EXTRACTS = [
    *staged(
        jan(1),
        make_client_fields("stays", "Kim"),
        make_client_fields("returns", "Kim"),
        make_client_fields(None, "Kim"),
    ),
    *staged(
        jan(2), make_client_fields("stays", "typo"), make_client_fields("stays", "Kim")
    ),
    *staged(
        jan(3), make_client_fields("stays", None), make_client_fields("returns", "Kim")
    ),
]


def test_replay_counts_deactivations_and_reactivations(expect):
    existing_clients = [make_client("leaves"), make_client("stays", active=False)]
    table_data = {
        tables.STG_CLIENTS: CLIENT_EXTRACTS,
        tables.DDS_CLIENTS: existing_clients,
    }
    last_arrival_time = arrival_time(jan(3))
    expected = [
        ("leaves", False, OLD_TIMESTAMP, 1, 0),
        ("returns", True, last_arrival_time, 1, 1),
        ("stays", True, last_arrival_time, 0, 1),
    ]
    expect(
        "client_dim_replay",
        table_data,
        expected,
        "id",
        "is_active",
        "updated_at",
        "deactivations",
        "reactivations",
    )


def test_scd2_version_closes_when_client_changes_or_is_missing(expect):
    expected = [
        ("returns", jan(1), jan(2), "Kim"),
        ("returns", jan(3), None, "Kim"),
        ("stays", jan(1), jan(3), "Kim"),
        ("stays", jan(3), None, None),
    ]
    table_data = {tables.STG_CLIENTS: CLIENT_EXTRACTS}
    expect(
        "client_history_versions",
        table_data,
        expected,
        "id",
        "valid_from",
        "valid_to",
        "manager",
    )


def test_campaign_extracts_produce_change_feed(expect):
    rows = [
        *staged(jan(1), ("a", "c1", "P", None, "x"), ("b", "c1", "P", "t", "x")),
        *staged(jan(2), ("a", "c2", "P", "t", "x")),
        *staged(jan(3), ("a", "c2", "P", "t", "x"), ("b", "c1", "P", "t", "x")),
    ]
    expected = [
        (jan(2), "a", "changed", "client_id,type"),
        (jan(2), "b", "removed", None),
        (jan(3), "b", "added", None),
    ]
    expect("campaign_extract_changes", {tables.STG_CAMPAIGNS: rows}, expected)


def test_reassigned_client_counts_for_both_managers(expect):
    table_data = {
        tables.DDS_CLIENTS: [make_client("c1", manager="Kim")],
        tables.DDS_CAMPAIGNS: [campaign("a")],
        tables.DDS_FACT_ADVERTISING: [
            make_ad_fact(jan(day), "a", "10.05") for day in (9, 10, 11)
        ],
        tables.STG_CLIENTS: staged(jan(10), make_client_fields("c1", "Lee")),
    }
    expected = [
        (jan(1), "Kim", 1, Decimal("10.05"), Decimal("1.01")),
        (jan(1), "Lee", 1, Decimal("20.10"), Decimal("2.01")),
    ]
    expect("agency_finance_as_of", table_data, expected)


def test_only_active_clients_have_open_monitoring_gaps(expect):
    checks = [
        make_site_check(jan(day), key) for day in (1, 4) for key in ("on", "off")
    ] + [make_site_check(jan(6), "other")]
    table_data = {
        tables.DDS_CLIENTS: [make_client("on"), make_client("off", active=False)],
        tables.DDS_FACT_SITE_HEALTH: checks,
    }
    expected = [
        ("off", jan(2), jan(3), 2, False),
        ("on", jan(2), jan(3), 2, False),
        ("on", jan(5), jan(6), 2, True),
    ]
    expect("monitoring_gaps", table_data, expected)


def test_incident_ends_on_healthy_or_unmonitored_day(expect):
    checks = [
        make_site_check(jan(day), "c1", errors, 100 * day)
        for day, errors in ((1, 2), (2, 3), (3, 0), (4, 1), (6, 1))
    ]
    table_data = {
        tables.DDS_CLIENTS: [make_client("c1", website="w")],
        tables.DDS_FACT_SITE_HEALTH: checks,
    }
    expected = [
        ("w", jan(1), jan(2), 2, 5, 200, True),
        ("w", jan(4), jan(4), 1, 1, 400, False),
        ("w", jan(6), jan(6), 1, 1, 600, False),
    ]
    expect("site_incident_episodes", table_data, expected)


def test_spelling_variant_maps_to_most_frequent_spelling(expect):
    platforms = ["Web Ads", "Web Ads", "webads", "Print", None]
    table_data = {
        tables.DDS_CAMPAIGNS: [
            campaign(str(i), platform=name) for i, name in enumerate(platforms)
        ]
    }
    expect(
        "dimension_spelling_variants",
        table_data,
        [("dds_campaigns", "platform", "webads", 1, "Web Ads")],
    )


def test_three_identical_orders_count_as_two_duplicates(expect):
    orders = [(key, 1, Decimal("2.50"), jan(1)) for key in (7, 5, 6)]
    orders += [
        (8, 1, Decimal("2.50"), jan(2)),
        (9, None, Decimal(1), jan(1)),
        (10, None, Decimal(1), jan(1)),
    ]
    expect(
        "repeated_orders",
        {tables.RAW_ORDERS: orders},
        [(1, jan(1), Decimal("2.50"), 3, 5, 5)],
    )


def test_client_concentration_with_three_to_one_spend_ratio(expect):
    table_data = {
        tables.DDS_CLIENTS: [make_client(key) for key in "abc"],
        tables.DDS_CAMPAIGNS: [campaign(key, key) for key in "abc"],
        tables.DDS_FACT_ADVERTISING: [
            make_ad_fact(jan(5), key, cost)
            for key, cost in zip("abc", ("25", "75", "-9"))
        ],
    }
    expect(
        "manager_client_concentration", table_data, [(jan(1), "Kim", 2, "b", 0.75, 1.6)]
    )


def test_fatigue_uses_first_week_of_each_campaign_as_baseline(expect):
    facts = [
        make_ad_fact(jan(7), "a", "1", 40),
        make_ad_fact(jan(8), "a", "1", 10),
        make_ad_fact(jan(1), "weak", "1", 2),
    ]
    table_data = {
        tables.DDS_CAMPAIGNS: [campaign("a"), campaign("weak")],
        tables.DDS_FACT_ADVERTISING: facts,
    }
    expect(
        "campaign_fatigue",
        table_data,
        [("Search", 0, 2, 2000, 42, 1.0), ("Search", 1, 1, 1000, 10, 0.25)],
    )


def test_conversions_are_bucketed_by_same_day_load_time(expect):
    table_data = {
        tables.DDS_CLIENTS: [make_client("c1")],
        tables.DDS_CAMPAIGNS: [campaign("a")],
        tables.DDS_FACT_ADVERTISING: [
            make_ad_fact(jan(day), "a", "10", 20, conversions)
            for day, conversions in ((1, 3), (2, 0), (3, 9))
        ],
        tables.DDS_FACT_SITE_HEALTH: [
            make_site_check(jan(1), "c1", 0, 499),
            make_site_check(jan(2), "c1", 0, 500),
        ],
    }
    expected = [
        ("Retail", 0, 1, 10, 20, 3, 15.0, Decimal("3.33")),
        ("Retail", 500, 1, 10, 20, 0, 0.0, None),
    ]
    expect("conversion_by_load_time", table_data, expected)
