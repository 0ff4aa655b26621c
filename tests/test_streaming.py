"""Tests for streaming jobs with duplicates, late-arriving data and failures. All rows and files are synthetic."""

import os
import time
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from martwright import tables
from martwright.errors import WarehouseError
from martwright.streaming import loading, marts, watching
from martwright.streaming.runner import (
    replay,
    start,
    read_parquet_stream,
    read_upload_stream,
)
from tests.support.building import (
    campaign,
    make_df,
    make_site_check,
    staged,
    write_table,
)
from tests.support.comparing import collect_sorted_rows

FIRST, SECOND, THIRD = (date(2026, 1, day) for day in (1, 2, 3))


def feed(job, warehouse, *batches) -> None:
    replay(
        job, warehouse, [make_df(warehouse.spark, job.source, rows) for rows in batches]
    )


def test_keeps_correction_regardless_of_arrival_order_and_deduplicates(
    spark, warehouse
):
    warehouse.publish(
        tables.DDS_CAMPAIGNS, make_df(spark, tables.DDS_CAMPAIGNS, [campaign("a")])
    )
    original, corrected, malformed = staged(
        FIRST, *(("2026-01-01", "a", "100", clicks, "8", "0") for clicks in "12x")
    )
    feed(
        marts.PLATFORM_STATS,
        warehouse,
        [original, malformed],
        [corrected],
        [original, malformed],
    )
    assert collect_sorted_rows(
        warehouse.read(tables.DM_PLATFORM_STATS), "avg_cpc", "clicks"
    ) == [(4, 2)]
    assert collect_sorted_rows(
        warehouse.read(tables.REJ_AD_STATS), "clicks", "reason"
    ) == [("x", "malformed")]


def test_feed_health_deduplicates_across_batches(warehouse):
    valid, malformed = staged(
        FIRST, ("2026-01-01", "a", "1", "1", "1", "1"), (None, "a", "1", "1", None, "1")
    )
    feed(watching.FEED_HEALTH, warehouse, [malformed, malformed], [valid, malformed])
    counts = collect_sorted_rows(
        warehouse.read(watching.OPS_FEED_HEALTH),
        "line_count",
        "off_date_count",
        "malformed_count",
    )
    assert counts == [(2, 1, 1)]


def test_older_extract_does_not_overwrite_newer_extract(warehouse):
    older_extract = staged(
        FIRST, ("a", "Old", None, None, None), ("b", "Left", None, None, None)
    )
    newer_extract = staged(SECOND, ("a", "New", None, None, None))
    feed(loading.CLIENT_DIMENSION, warehouse, newer_extract, older_extract)
    assert collect_sorted_rows(
        warehouse.read(tables.DDS_CLIENTS), "name", "is_active"
    ) == [("Left", False), ("New", True)]


def test_alert_state_persists_across_batches(warehouse):
    batches = (
        [make_site_check(FIRST, "a", 3)],
        [make_site_check(SECOND, "a", 1)],
        [make_site_check(THIRD, "a", None)],
    )
    feed(watching.SITE_ALERTS, warehouse, *batches)
    assert collect_sorted_rows(warehouse.read(watching.OPS_SITE_ALERTS)) == [
        ("a", FIRST, "PROBLEM", None),
        ("a", THIRD, "OK", 2),
    ]


def test_batch_is_applied_exactly_once_after_failure_or_redelivery(
    spark, warehouse, tmp_path
):
    def fail_after_writing(transaction, batch_df):
        marts.update_client_spend(transaction, batch_df)
        raise OSError("made-up outage")

    job = marts.CLIENT_SPEND
    orders = [(1, 1, Decimal(5), None)]
    warehouse.publish(
        tables.RAW_CLIENTS, make_df(spark, tables.RAW_CLIENTS, [(1, "Acme", None)])
    )
    write_table(tmp_path / "landing" / "orders.parquet", job.source, orders)
    stream_df = read_parquet_stream(spark, str(tmp_path / "landing"), job.source)
    with pytest.raises(StreamingQueryException, match="outage"):
        start(
            replace(job, apply=fail_after_writing),
            warehouse,
            stream_df,
            available_now=True,
        ).awaitTermination()
    assert warehouse.read(marts.MART_CLIENT_SPEND_TOTALS).isEmpty()
    start(job, warehouse, stream_df, available_now=True).awaitTermination()
    job.process(warehouse, make_df(spark, job.source, orders), 0)
    assert collect_sorted_rows(warehouse.read(marts.MART_CLIENT_SPEND_TOTALS)) == [
        ("Acme", 5, 1)
    ]


def test_stream_restart_fails_when_checkpoint_is_missing(spark, warehouse, tmp_path):
    with warehouse.transaction() as transaction:
        transaction.set_note(marts.CLIENT_SPEND.progress_note, 0)
    with pytest.raises(WarehouseError, match="checkpoint"):
        start(
            marts.CLIENT_SPEND,
            warehouse,
            read_parquet_stream(spark, str(tmp_path), tables.RAW_ORDERS),
        )


def test_file_is_ingested_once_regardless_of_age_or_office(spark, warehouse, tmp_path):
    stream_df = read_upload_stream(spark, str(tmp_path / "uploads"))
    for office, days_old in (("north", 0), ("_hq", 30), ("north/_annex", 2)):
        path = tmp_path / "uploads" / office / "ad_stats_2026-01-01.csv"
        path.parent.mkdir(parents=True)
        path.write_text(f"campaign_id\n{office}\n")
        os.utime(path, (0, time.time() - days_old * 86400))
        start(
            loading.CSV_STAGING, warehouse, stream_df, available_now=True
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(tables.STG_AD_STATS), "campaign_id") == [
        ("_hq",),
        ("north",),
        ("north/_annex",),
    ]


def test_hidden_directories_are_ingested_at_any_depth(spark, warehouse, tmp_path):
    offices = ["a", "a/b/c/d/e/_f/g/.h"]
    for office in offices:
        (tmp_path / "uploads" / office).mkdir(parents=True)
        (tmp_path / "uploads" / office / "ad_stats_2026-01-01.csv").write_text(
            f"campaign_id\n{office}\n"
        )
        stream_df = read_upload_stream(spark, str(tmp_path / "uploads"))
        start(
            loading.CSV_STAGING, warehouse, stream_df, available_now=True
        ).awaitTermination()
    assert collect_sorted_rows(warehouse.read(tables.STG_AD_STATS), "campaign_id") == [
        (office,) for office in offices
    ]


def test_upsert_rewrites_only_days_with_new_or_updated_records(spark, warehouse):
    warehouse.publish(
        tables.DDS_CAMPAIGNS, make_df(spark, tables.DDS_CAMPAIGNS, [campaign("a")])
    )
    day1_rows, day2_rows = (
        staged(day, *((str(day), "a", "1", clicks, "1", "0") for clicks in "12"))
        for day in (FIRST, SECOND)
    )
    with warehouse.transaction() as transaction:
        transaction.create(*loading.AD_FACTS.tables)
        for rows, expected_days in (
            ([day1_rows[1], day2_rows[0]], [FIRST, SECOND]),
            ([*day1_rows, day2_rows[1]], [SECOND]),
        ):
            assert (
                loading.upsert_ad_facts(
                    transaction, make_df(spark, tables.STG_AD_STATS, rows)
                )
                == expected_days
            )
