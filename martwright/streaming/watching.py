"""Streaming jobs that monitor client site status and advertising feed health."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.text import are_numbers, has_date_mismatch
from martwright.loads.facts import AD_STATS
from martwright.marts.definitions import site_status
from martwright.operators.grouping import latest_per_key, sum_columns
from martwright.operators.joins import anti_join_ids
from martwright.operators.periods import distinct_days
from martwright.storage.warehouse import Transaction
from martwright.streaming.runner import StreamingJob
from martwright.tables import DDS_FACT_SITE_HEALTH, STG_AD_STATS, TIME, Table

_LINE_COUNTS = ("line_count", "off_date_count", "malformed_count")

OPS_LAST_SITE_ALERTS = Table(
    "ops_last_site_alerts",
    {"client_id": "string", "check_date": "date", "status": "string"},
    key=("client_id",),
)

OPS_SITE_ALERTS = Table(
    "ops_site_alerts",
    {**OPS_LAST_SITE_ALERTS.columns, "days_in_previous": "int"},
    key=("client_id", "check_date"),
    period="check_date",
)

OPS_SEEN_LINES = Table(
    "ops_seen_lines",
    {
        "line_id": "bigint",
        "file_date": "date",
        "arrival_date": "date",
        "hour_start": TIME,
        "is_off_date": "boolean",
        "is_malformed": "boolean",
    },
    key=("line_id",),
    period="arrival_date",
)

OPS_FEED_HEALTH = Table(
    "ops_feed_health",
    {
        "hour_start": TIME,
        **dict.fromkeys(_LINE_COUNTS, "bigint"),
        "oldest_file_date": "date",
    },
    key=("hour_start",),
)


def detect_status_changes(checks: DataFrame, last_alerts: DataFrame) -> DataFrame:
    """Return each client's daily status changes, starting from the status of its last alert, or OK if it has none."""
    daily = checks.groupBy("client_id", "check_date").agg(
        site_status(F.max("server_errors")).alias("status")
    )
    timeline = last_alerts.withColumn("is_new", F.lit(False)).unionByName(
        daily.withColumn("is_new", F.lit(True))
    )
    client_window = Window.partitionBy("client_id").orderBy("check_date")
    with_previous_status = timeline.withColumn(
        "before", F.lag("status", default="OK").over(client_window)
    )
    alerts = with_previous_status.where("status <> before OR NOT is_new")
    days_in_previous = F.datediff("check_date", F.lag("check_date").over(client_window))
    return (
        alerts.withColumn("days_in_previous", days_in_previous)
        .where("is_new")
        .select(*OPS_SITE_ALERTS.columns)
    )


def raise_site_alerts(transaction: Transaction, checks: DataFrame) -> None:
    """Append an alert for each site status change between OK and PROBLEM. Batches must be complete days, in order."""
    transaction.append(
        OPS_SITE_ALERTS,
        detect_status_changes(checks, transaction.read(OPS_LAST_SITE_ALERTS)),
    )
    keep_latest = partial(latest_per_key, key=["client_id"], order=["check_date"])
    transaction.merge(
        OPS_LAST_SITE_ALERTS,
        transaction.read_written(OPS_SITE_ALERTS),
        keep_latest,
        periods=None,
    )


def count_arrivals(transaction: Transaction, lines: DataFrame) -> None:
    """Deduplicate the lines and add them to the counts for their arrival hour.

    Duplicates share the same arrival time, so deduplication only needs the seen lines for this batch's arrival dates.
    """
    arrivals = lines.select(
        "line_id",
        "file_date",
        F.expr("date(loaded_at) AS arrival_date"),
        F.expr(
            "CAST(date(loaded_at) AS timestamp_ntz) + make_dt_interval(0, hour(loaded_at)) AS hour_start"
        ),
        has_date_mismatch().alias("is_off_date"),
        (~are_numbers(AD_STATS.measures)).alias("is_malformed"),
    )
    seen_ids = transaction.read(
        OPS_SEEN_LINES, distinct_days(arrivals, "arrival_date")
    ).selectExpr("line_id AS id")
    transaction.append(
        OPS_SEEN_LINES, anti_join_ids(arrivals, "line_id", seen_ids).distinct()
    )
    counts = transaction.read_written(OPS_SEEN_LINES).selectExpr(
        "hour_start",
        "1L AS line_count",
        "bigint(is_off_date) AS off_date_count",
        "bigint(is_malformed) AS malformed_count",
        "file_date AS oldest_file_date",
    )
    transaction.merge(OPS_FEED_HEALTH, counts, _aggregate_by_hour, periods=None)


def _aggregate_by_hour(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour_start").agg(
        *sum_columns(*_LINE_COUNTS), F.min("oldest_file_date").alias("oldest_file_date")
    )


SITE_ALERTS = StreamingJob(
    "site_alerts",
    DDS_FACT_SITE_HEALTH,
    (OPS_SITE_ALERTS, OPS_LAST_SITE_ALERTS),
    raise_site_alerts,
)
FEED_HEALTH = StreamingJob(
    "feed_health", STG_AD_STATS, (OPS_SEEN_LINES, OPS_FEED_HEALTH), count_arrivals
)

JOBS = (SITE_ALERTS, FEED_HEALTH)
