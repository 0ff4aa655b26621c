"""End-to-end tests for job reruns, rejections, interruptions and alternative run modes. All data is synthetic."""

from datetime import date

import pytest

from martwright import tables
from martwright.plans import catch_up
from martwright.plans.backfill import run_backfill
from martwright.plans.bootstrap import create_warehouse, import_tables
from martwright.sources.catalog import create_working_copy
from tests.support.building import make_ad_fact, campaign, make_client, staged
from tests.support.comparing import collect_sorted_rows

DAYS = JAN_30, JAN_31, FEB_2 = date(2026, 1, 30), date(2026, 1, 31), date(2026, 2, 2)


def build_input_tables(end_date: date = date.max) -> dict:
    """Build input tables with up to three days of staged data.

    The second day's client extract renames one client and adds the missing client of an orphaned campaign row.
    """
    staging_data = {
        tables.STG_CLIENTS: [
            *staged(JAN_30, ("c1", "One", "one.example", "Retail", "Kim")),
            *staged(
                JAN_31,
                ("c1", "Uno", "uno.example", "Retail", "Lee"),
                ("c2", "Two", "two.example", None, "Lee"),
            ),
            *staged(FEB_2, ("c2", "Due", "two.example", None, "Kim")),
        ],
        tables.STG_CAMPAIGNS: staged(
            JAN_30,
            ("a", "c1", "P", "t", "2026-01-01"),
            ("b", "c2", "Q", "t", "2026-01-01"),
        ),
        tables.STG_AD_STATS: [
            row
            for day in DAYS
            for row in staged(
                day, *((str(day), key, "100", "5", "10.05", "2") for key in "ab")
            )
        ],
        tables.STG_SITE_MONITORING: [
            row
            for day in DAYS
            for row in staged(
                day, *((str(day), key, "300", "99", "1") for key in ("c1", "c2"))
            )
        ],
    }
    return {
        **{
            table: [row for row in rows if row[-2] <= end_date]
            for table, rows in staging_data.items()
        },
        tables.DDS_CLIENTS: [make_client("c1"), make_client("gone")],
        tables.DDS_CAMPAIGNS: [campaign("a")],
        tables.DDS_FACT_ADVERTISING: [
            make_ad_fact(date(2026, 1, 5), "a", "100"),
            make_ad_fact(JAN_30, "a", "999"),
        ],
    }


def test_backfill_loads_only_date_range_but_rebuilds_all_marts(given):
    source = given(build_input_tables())
    warehouse = create_working_copy(source, *tables.DDS_TABLES)
    counts = run_backfill(warehouse, source, first=JAN_31, last=JAN_31)
    assert (
        counts["dds_fact_advertising/2026-01-31"] == counts["dds_fact_advertising"] == 2
    )
    assert collect_sorted_rows(
        warehouse.read(tables.DDS_FACT_ADVERTISING, [JAN_30]), "cost"
    ) == [(999,)]
    assert warehouse.snapshot().known_periods(tables.DM_PLATFORM_STATS) == [
        date(2026, 1, 5),
        JAN_30,
        JAN_31,
    ]


def test_backfill_without_client_extract_does_not_deactivate_clients(given):
    source = given({**build_input_tables(), tables.STG_CLIENTS: []})
    warehouse = create_working_copy(source, *tables.DDS_TABLES)
    assert run_backfill(warehouse, source)["dds_fact_advertising"] == 3
    assert (
        collect_sorted_rows(warehouse.read(tables.DDS_CLIENTS))
        == build_input_tables()[tables.DDS_CLIENTS]
    )


def test_import_is_idempotent_and_preserves_rows(given, warehouse):
    source = given({**build_input_tables(), tables.RAW_CLIENTS: [(1, "n" * 300, None)]})
    for _ in range(2):
        create_warehouse(warehouse)
        import_tables(warehouse, source)
    assert collect_sorted_rows(
        warehouse.read(tables.DDS_FACT_ADVERTISING)
    ) == collect_sorted_rows(source.read(tables.DDS_FACT_ADVERTISING))
    assert collect_sorted_rows(warehouse.read(tables.RAW_CLIENTS)) == [
        (1, "n" * 300, None)
    ]
    assert len(warehouse.snapshot().tables()) == 15
