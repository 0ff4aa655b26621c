"""Tests for data quality checks, using synthetic data with injected errors."""

from datetime import date, timedelta
from decimal import Decimal

from martwright import tables
from martwright.quality import queries
from martwright.specifications import load_specification
from tests.support.building import (
    make_ad_fact,
    arrival_time,
    campaign,
    make_client,
    make_df,
    staged,
    write_tables,
)
from tests.support.comparing import assert_matches_sql, collect_sorted_rows

DAYS = FIRST, SECOND, THIRD = [date(2026, 1, day) for day in (1, 2, 3)]


def build_staged_ad_rows(day: date, *campaign_ids: str) -> list[tuple]:
    return staged(
        day,
        *((str(day), campaign_id, "10", "1", "1", "0") for campaign_id in campaign_ids),
    )


def test_misspelled_id_is_matched_to_canonical_id(spark, tmp_path):
    table_data = {
        tables.DDS_CAMPAIGNS: [campaign("CMP_1"), campaign(" CMP_1")],
        tables.STG_AD_STATS: build_staged_ad_rows(
            FIRST, "CMP_1", "cmp_1", "cmp_1", "CMP_1 ", "CMP_2"
        ),
    }
    location = write_tables(tmp_path, table_data)
    suggestions_df = queries.orphan_id_suggestions(spark, location)
    assert collect_sorted_rows(suggestions_df.drop("table_name")) == [
        ("CMP_1 ", 1, "CMP_1"),
        ("cmp_1", 2, "CMP_1"),
    ]
    assert_matches_sql(
        suggestions_df, location, load_specification("orphan_id_suggestions")
    )


def test_missing_platform_is_reported_on_each_outage_day_regardless_of_volume(
    spark, tmp_path
):
    large_platform_campaign_ids = [f"large {i}" for i in range(6)]
    days = [FIRST + timedelta(offset) for offset in range(12)]
    rows = [row for day in days[1:-1] for row in build_staged_ad_rows(day, "steady")]
    rows += [
        row
        for day in (days[0], days[-1])
        for row in build_staged_ad_rows(
            day, *large_platform_campaign_ids, "tiny", "steady"
        )
    ]
    campaigns = [
        *map(campaign, large_platform_campaign_ids),
        campaign("tiny", platform="Niche"),
        campaign("steady", platform=None),
    ]
    location = write_tables(
        tmp_path, {tables.DDS_CAMPAIGNS: campaigns, tables.STG_AD_STATS: rows}
    )
    outages = [("Niche", 0, 1.0, False), ("Search", 0, 6.0, True)]
    expected = [(day, *outage) for day in days[1:-1] for outage in outages]
    assert (
        collect_sorted_rows(queries.platform_delivery_shortfalls(spark, location))
        == expected
    )


def test_audit_reports_violations_per_constraint(spark, warehouse):
    fact = make_ad_fact(FIRST, "a", "1")
    invalid_data = {
        tables.DDS_CLIENTS: [
            make_client("c1", name="n" * 256),
            make_client("c1", manager="m" * 100),
        ],
        tables.DDS_CAMPAIGNS: [
            campaign("a", "nobody"),
            campaign("b", None),
            (*campaign("c")[:5], None, None),
        ],
        tables.DDS_FACT_ADVERTISING: [
            fact,
            (fact[0], SECOND, *fact[2:]),
            *(make_ad_fact(THIRD, "b", cost) for cost in "123"),
        ],
        tables.DM_AGENCY_FINANCE: [(FIRST, None, 1, None, None, None)] * 2,
    }
    for table, rows in invalid_data.items():
        warehouse.publish(
            tables.Table(table.name, table.columns), make_df(spark, table, rows)
        )
    audit_rows = collect_sorted_rows(
        queries.warehouse_constraint_audit(spark, warehouse.root)
    )
    assert len({row[:3] for row in audit_rows}) == len(audit_rows) == 8 + 8 + 7 + 3
    assert [row for row in audit_rows if row[3]] == [
        ("dds_campaigns", "foreign_key", "client_id", 1),
        ("dds_campaigns", "not_null", "is_active", 1),
        ("dds_clients", "max_length", "name", 1),
        ("dds_clients", "unique_key", "id", 2),
        ("dds_fact_advertising", "unique_key", "id", 2),
        ("dds_fact_advertising", "unique_key", "report_date, campaign_id", 3),
        ("dm_agency_finance", "unique_key", "report_month, manager", 2),
    ]


def test_late_file_is_flagged_as_overdue_and_out_of_order(spark, tmp_path):
    first_row, second_row, third_row = (
        build_staged_ad_rows(day, "a")[0] for day in DAYS
    )
    rows = [
        first_row,
        (*second_row[:-1], arrival_time(SECOND) + timedelta(3)),
        third_row,
    ]
    arrivals_df = queries.staged_file_arrivals(
        spark, write_tables(tmp_path, {tables.STG_AD_STATS: rows})
    )
    actual = collect_sorted_rows(
        arrivals_df, "file_date", "days_overdue", "was_overtaken"
    )
    assert actual == [(FIRST, 0, False), (SECOND, 3, True), (THIRD, 0, False)]


def test_manager_change_reassigns_historical_commission(spark, tmp_path):
    table_data = {
        tables.DDS_CLIENTS: [
            make_client("c1", manager="Kim"),
            make_client("c2", manager="Kim"),
        ],
        tables.DDS_CAMPAIGNS: [campaign("a", "c1"), campaign("b", "c2")],
        tables.DDS_FACT_ADVERTISING: [
            make_ad_fact(FIRST, "a", "10.05"),
            make_ad_fact(FIRST, "b", "99"),
        ],
        tables.STG_CLIENTS: staged(THIRD, ("c1", "Acme", None, None, "Lee")),
    }
    reassignments_df = queries.commission_reassignments(
        spark, write_tables(tmp_path, table_data)
    )
    assert collect_sorted_rows(reassignments_df) == [
        (FIRST, "Kim", "Lee", 1, Decimal("10.05"), Decimal("1.01"))
    ]
