"""Tests for CSV round trips and sample data rules. The edge-case names are synthetic."""

from datetime import date

import pytest
from martwright.sources.extracts import ExtractFolder
from martwright.tables import (
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    STG_AD_STATS,
    STG_CLIENTS,
)
from tests.support.building import make_ad_fact, make_client, make_df
from tests.support.comparing import collect_sorted_rows
from tests.support.messy import NAMES

FIRST, SECOND = date(2026, 1, 1), date(2026, 1, 2)


def test_csv_round_trip_preserves_edge_case_names(spark, tmp_path):
    names = [
        *NAMES,
        "lone\rreturn",
        "\r",
        "\n",
        "\ttab",
        "\ufeffmark",
        "nul\0",
        '""',
        '\\"',
        "x" * 50_000,
    ]
    clients = [make_client(f"#{index:02}", name) for index, name in enumerate(names)]
    extracts = ExtractFolder(spark, str(tmp_path))
    assert extracts.write_master(STG_CLIENTS, make_df(spark, DDS_CLIENTS, clients))
    assert not extracts.write_master(STG_CLIENTS, make_df(spark, DDS_CLIENTS, []))
    assert [
        name
        for _, name in collect_sorted_rows(extracts.read(STG_CLIENTS), "id", "name")
    ] == [name or None for name in names]


def test_reexporting_a_day_overwrites_it(spark, tmp_path):
    extracts = ExtractFolder(spark, str(tmp_path))
    for facts in (
        [make_ad_fact(FIRST, "a", "-0.5"), make_ad_fact(SECOND, "a", "1")],
        [make_ad_fact(SECOND, "b", None)],
    ):
        facts_df = make_df(spark, DDS_FACT_ADVERTISING, facts).withColumnRenamed(
            "report_date", "date"
        )
        extracts.write_days(STG_AD_STATS, facts_df)
    exported = collect_sorted_rows(
        extracts.read(STG_AD_STATS), "date", "campaign_id", "cost"
    )
    assert exported == [("2026-01-01", "a", "-0.50"), ("2026-01-02", "b", None)]
