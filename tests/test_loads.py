"""Tests for warehouse loads on small synthetic inputs, including deliberately invalid rows."""

from datetime import date
from decimal import Decimal

import pytest

from martwright import tables
from martwright.errors import ConstraintViolationError, MissingInputError
from martwright.loads.dimensions import load_dimensions
from martwright.loads.facts import (
    AD_STATS,
    SITE_MONITORING,
    load_days,
    load_days_strictly,
)
from martwright.loads.late_lines import FACTS_WITH_LATENESS, merge_late_lines
from martwright.loads.orders import reload_raw_tables
from martwright.loads.staged import list_staged_files
from martwright.sources.catalog import create_working_copy
from tests.support.building import (
    OLD_TIMESTAMP,
    make_ad_fact,
    arrival_time,
    campaign,
    make_client,
    make_df,
    make_site_check,
    staged,
)
from tests.support.comparing import collect_sorted_rows

FIRST, SECOND, THIRD = (date(2026, 1, day) for day in (1, 2, 3))


def test_load_dimensions_upserts_reactivates_and_soft_deletes(given):
    client_rows = [
        ("back", "Old name", "w", "i", "m"),
        ("back", None, "w", "i", "m"),
        ("new", "New", "w", "i", "m"),
        ("typo", "x" * 256, "w", "i", "m"),
        (None, "Nobody", "w", "i", "m"),
    ]
    campaign_rows = [
        ("of new", "new", "p", "t", "2026-01-01"),
        ("of gone", "gone", "p", "t", "2026-01-01"),
        ("of stranger", "stranger", "p", "t", "2026-01-01"),
        ("undated", "new", "p", "t", "2026-02-30"),
    ]
    source = given(
        {
            tables.DDS_CLIENTS: [
                make_client("back", active=False),
                make_client("gone"),
                make_client("typo"),
            ],
            tables.STG_CLIENTS: staged(FIRST, *client_rows),
            tables.STG_CAMPAIGNS: staged(FIRST, *campaign_rows),
        }
    )
    warehouse = create_working_copy(source, *tables.DIMENSION_TABLES)
    for _ in range(2):
        with warehouse.transaction() as transaction:
            counts = load_dimensions(
                transaction,
                list_staged_files(source, tables.STG_CLIENTS, tables.STG_CAMPAIGNS),
            )
        assert counts == {
            "dds_clients": 4,
            "rej_clients": 3,
            "dds_campaigns": 2,
            "rej_campaigns": 2,
        }
        assert collect_sorted_rows(
            warehouse.read(tables.DDS_CLIENTS), "id", "name", "is_active", "updated_at"
        ) == [
            ("back", None, True, arrival_time(FIRST)),
            ("gone", "Acme", False, OLD_TIMESTAMP),
            ("new", "New", True, arrival_time(FIRST)),
            ("typo", "Acme", True, OLD_TIMESTAMP),
        ]
    rejected = collect_sorted_rows(warehouse.read(tables.REJ_CLIENTS), "id", "reason")
    assert rejected == [(None, "null_id"), ("back", "superseded"), ("typo", "too_long")]
    rejected = collect_sorted_rows(
        warehouse.read(tables.REJ_CAMPAIGNS), "start_date", "reason"
    )
    assert rejected == [("2026-01-01", "unknown_client"), ("2026-02-30", "bad_date")]


def test_load_days_overwrites_partition_even_without_valid_rows(given):
    rows = [
        ("2026-01-01", "a", "10", "1", "1", "0"),
        ("2026-01-01", "a", " 10 ", "+1", "12.345", "0"),
        ("2026-01-01", "a", "10", "1.0", "99", "0"),
        ("2026-01-01", "A", "10", "1", "99", "0"),
    ]
    source = given(
        {
            tables.DDS_CAMPAIGNS: [campaign("a"), campaign("b")],
            tables.DDS_FACT_ADVERTISING: [
                make_ad_fact(day, "b", "5") for day in (FIRST, SECOND, THIRD)
            ],
            tables.STG_AD_STATS: 2 * staged(FIRST, *rows) + staged(SECOND, rows[0]),
        }
    )
    with create_working_copy(source, AD_STATS.table).transaction() as transaction:
        files = list_staged_files(source, AD_STATS.staging)[AD_STATS.staging]
        counts = load_days(
            transaction, AD_STATS, files, source.read(tables.DDS_CAMPAIGNS)
        )
    facts = collect_sorted_rows(
        transaction.read(AD_STATS.table), "report_date", "campaign_id", "cost"
    )
    assert facts == [(FIRST, "a", Decimal("12.35")), (THIRD, "b", 5)]
    rejected = collect_sorted_rows(
        transaction.read(AD_STATS.rejects), "reason", "bad_column"
    )
    assert rejected == [
        ("malformed", "clicks"),
        ("off_date", None),
        ("orphan", None),
        ("superseded", None),
    ]
    assert (
        counts["dds_fact_advertising/2026-01-01"],
        counts["dds_fact_advertising/2026-01-02"],
    ) == (1, 0)


def test_strict_load_rejects_entire_file_and_reports_invalid_rows(given):
    def make_row(day: date, client_id: str, errors: str = "7") -> tuple:
        return str(day), client_id, "300", "100", errors

    source = given(
        {
            tables.DDS_CLIENTS: [make_client("a"), make_client("b")],
            tables.DDS_FACT_SITE_HEALTH: [
                make_site_check(day, "a") for day in (FIRST, SECOND, THIRD)
            ],
            tables.STG_SITE_MONITORING: [
                *staged(FIRST, make_row(FIRST, "a"), make_row(FIRST, "stranger", "nan"))
                * 2,
                *staged(SECOND, make_row(SECOND, "a"), make_row(SECOND, "b", "nan")),
                *staged(THIRD, make_row(THIRD, "a"), make_row(THIRD, "a")),
            ],
        }
    )
    feed = SITE_MONITORING
    with create_working_copy(source, feed.table).transaction() as transaction:
        files = list_staged_files(source, feed.staging)[feed.staging]
        assert load_days_strictly(
            transaction, feed, files, source.read(tables.DDS_CLIENTS)
        ) == [SECOND, THIRD]
    assert collect_sorted_rows(
        transaction.read(feed.table), "check_date", "server_errors"
    ) == [(FIRST, 7), (SECOND, 0), (THIRD, 0)]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            transaction.read(feed.rejects), "line_id", "reason"
        )
    ]
    assert reasons == [
        "orphan",
        "file_refused",
        "malformed",
        "repeated_key",
        "repeated_key",
    ]


def test_out_of_order_merge_keeps_latest_late_arriving_row(given):
    source = given(
        {
            tables.DDS_CAMPAIGNS: [campaign("a")],
            tables.DDS_FACT_ADVERTISING: [
                make_ad_fact(FIRST, "a", "1"),
                make_ad_fact(FIRST, "b", "1"),
            ],
            tables.STG_AD_STATS: [
                *staged(
                    SECOND,
                    ("2026-01-01", "a", "1", "1", "2", "0"),
                    ("2026-01-03", "a", "1", "1", "2", "0"),
                ),
                *staged(THIRD, ("2026-01-01", "a", "1", "1", "3", "0")),
            ],
        }
    )
    warehouse = create_working_copy(source, AD_STATS.table)
    campaigns_df = source.read(tables.DDS_CAMPAIGNS)
    for day in (THIRD, SECOND):
        with warehouse.transaction() as transaction:
            assert merge_late_lines(
                transaction, source.read(AD_STATS.staging, [day]), campaigns_df
            ) == [FIRST]
    facts = collect_sorted_rows(
        warehouse.read(FACTS_WITH_LATENESS), "campaign_id", "cost", "days_late"
    )
    assert facts == [("a", 3, 2), ("b", 1, None)]


def test_reload_raw_tables_is_atomic(spark, warehouse):
    clients_df = make_df(spark, tables.RAW_CLIENTS, [(1, "Acme", None)])
    orders_df = make_df(
        spark,
        tables.RAW_ORDERS,
        [(1, 1, None, None), (2, None, None, None), (3, 99, None, None)],
    )
    assert reload_raw_tables(warehouse, clients_df, orders_df) == {
        "raw_clients": 1,
        "raw_orders": 2,
        "rej_orders": 1,
    }
    last_commit = warehouse.manifest.latest()
    with pytest.raises(MissingInputError):
        reload_raw_tables(warehouse, clients_df.limit(0), orders_df)
    with pytest.raises(ConstraintViolationError):
        reload_raw_tables(warehouse, clients_df.union(clients_df), orders_df.limit(1))
    with pytest.raises(ConstraintViolationError, match="more than 100 characters"):
        reload_raw_tables(
            warehouse,
            make_df(spark, tables.RAW_CLIENTS, [(1, "n" * 101, None)]),
            orders_df,
        )
    assert warehouse.manifest.latest() == last_commit
