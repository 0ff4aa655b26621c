"""Report tests for what the messy-data comparison does not cover: approximations, row order, edge cases and skew."""

from bisect import bisect_left, bisect_right
from datetime import date, timedelta

import pytest

from martwright import tables
from martwright.quality.deliveries import find_heavy_hitters
from martwright.quality.queries import approx_flooding_campaigns
from martwright.reports import queries
from martwright.specifications import load_specification
from tests.support.building import make_ad_fact, campaign, write_tables
from tests.support.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
)


@pytest.fixture(params=["messy", "large_agency"])
def location(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_rolling_client_counts_are_within_tolerance(spark, location):
    exact_rows = fetch_sql_rows(
        location,
        f"""WITH seen AS (SELECT DISTINCT platform, report_date, client_id FROM ({load_specification("campaign_facts")}))
        SELECT DISTINCT platform, report_date, count(DISTINCT client_id) OVER (
            PARTITION BY platform ORDER BY report_date RANGE INTERVAL 29 DAYS PRECEDING) FROM seen""",
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            queries.approx_active_clients_rolling(spark, location)
        )
    }
    assert estimates == pytest.approx({row[:2]: row[2] for row in exact_rows}, rel=0.02)


def test_approx_load_time_percentiles_are_within_rank_tolerance(spark, location):
    exact_rows = fetch_sql_rows(
        location,
        """SELECT date_trunc('month', check_date)::DATE, industry, list(load_time_ms ORDER BY load_time_ms)
        FROM dds_fact_site_health JOIN dds_clients AS c ON c.id = client_id
        WHERE load_time_ms IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.approx_load_time_percentiles(spark, location)
        )
    }
    assert len(estimates) == len(exact_rows)
    for month, industry, load_times in exact_rows:
        check_count, *percentiles = estimates[month, industry]
        assert check_count == len(load_times)
        for quantile, estimate in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert estimate in load_times
            assert bisect_left(load_times, estimate) <= (quantile + 0.005) * check_count
            assert (
                bisect_right(load_times, estimate) >= (quantile - 0.005) * check_count
            )


def test_detects_all_heavy_hitter_campaigns(spark, location):
    exact_rows = fetch_sql_rows(
        location,
        """SELECT file_date, campaign_id, count(*), sum(count(*)) OVER (PARTITION BY file_date)
        FROM stg_ad_stats WHERE campaign_id IS NOT NULL GROUP BY file_date, campaign_id""",
    )
    exact_counts = {row[:2]: row[2:] for row in exact_rows}
    estimates = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(approx_flooding_campaigns(spark, location))
    }
    assert {
        key
        for key, (line_count, total) in exact_counts.items()
        if line_count >= 0.01 * total
    } <= set(estimates)
    for key, (estimate, total) in estimates.items():
        assert exact_counts[key] == (pytest.approx(estimate, abs=0.002 * total), total)
        assert exact_counts[key][0] >= 0.005 * total


def test_detects_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = "CASE WHEN id < 3000 THEN 'flood' WHEN id < 4400 THEN 'busy' ELSE string(id) END AS key"
    df = spark.range(300_000).selectExpr("DATE'2026-01-01' AS file_date", key_expr)
    assert collect_sorted_rows(find_heavy_hitters(df, "key"), "key", "line_count") == [
        ("flood", pytest.approx(3000, abs=600))
    ]


def test_client_spend_rating_is_sorted_by_rank(spark, small_agency, as_if_large):
    ranks = [
        row.spend_rank
        for row in queries.client_spend_rating(spark, small_agency).collect()
    ]
    assert ranks == sorted(ranks)


def test_classifies_all_spend_movement_types(spark, tmp_path):
    cost_by_month = {1: "5", 2: "5", 3: "9", 4: None, 6: "1"}
    facts = [
        make_ad_fact(date(2026, month, 9), "a", cost)
        for month, cost in cost_by_month.items()
    ]
    location = write_tables(
        tmp_path,
        {tables.DDS_FACT_ADVERTISING: facts, tables.DDS_CAMPAIGNS: [campaign("a")]},
    )
    movements = collect_sorted_rows(
        queries.client_spend_movement(spark, location), "report_month", "movement"
    )
    assert [movement for _, movement in movements] == [
        "new",
        "flat",
        "up",
        "down",
        "lost",
        "returned",
    ]


def test_detects_cost_spikes_with_multiple_facts_per_day(spark, tmp_path):
    days = [date(2026, 1, 1) + timedelta(offset) for offset in range(20)]
    regular_facts = [
        make_ad_fact(day, "usual", "100" if day.day == 12 else "1.01") for day in days
    ]
    skewed_facts = [
        make_ad_fact(day, "crowded", f"{i**3 + day.day}.01")
        for day in days
        for i in range(10)
    ]
    location = write_tables(
        tmp_path, {tables.DDS_FACT_ADVERTISING: regular_facts + skewed_facts}
    )
    spikes_df = queries.campaign_cost_spikes(spark, location)
    assert set(collect_sorted_rows(spikes_df, "campaign_id")) == {
        ("usual",),
        ("crowded",),
    }
    assert_matches_sql(spikes_df, location, load_specification("campaign_cost_spikes"))
