"""Merge late-arriving advertising records and corrections into the stored facts by their report date."""

from __future__ import annotations

import logging
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import is_in_dates, get_distinct_months
from martwright.functions.text import (
    are_numbers,
    first_malformed_column,
    parse_strict_date,
)
from martwright.loads.dimensions import with_known_flag
from martwright.loads.facts import AD_STATS
from martwright.operators.grouping import latest_per_key
from martwright.operators.joins import join_dimension
from martwright.operators.periods import distinct_days
from martwright.session import materialize
from martwright.storage.warehouse import Transaction
from martwright.tables import DDS_FACT_ADVERTISING

log = logging.getLogger(__name__)

# The fact table with each row's arrival delay, so later merges can tell whether an incoming record is newer.
FACTS_WITH_LATENESS = DDS_FACT_ADVERTISING.extended(days_late="int")

_PRECEDENCE = ("days_late", "id")


def with_lateness(lines: DataFrame) -> DataFrame:
    """Add the parsed `report_date` and the file's delay as `days_late`. Both are null if the date is invalid."""
    parsed = lines.withColumn("report_date", parse_strict_date(F.col("date")))
    return parsed.withColumn("days_late", F.datediff("file_date", "report_date"))


def validate_late_lines(
    lines: DataFrame, campaigns: DataFrame, loaded_days: Collection[date]
) -> DataFrame:
    """Validate lines whose date differs from their file date, adding a rejection `reason` (null if valid).

    `bad_column` is set for malformed lines. An otherwise valid line is marked `waiting` if its day is not loaded.
    """
    reason = (
        F.when(F.col("report_date").isNull(), "bad_date")
        .when(F.col("days_late") < 0, "future_date")
        .when(~F.col("is_known"), "orphan")
        .when(~are_numbers(AD_STATS.measures), "malformed")
        .when(~is_in_dates("report_date", loaded_days), "waiting")
    )
    validated = with_lateness(
        with_known_flag(lines, campaigns, AD_STATS.key)
    ).withColumn("reason", reason)
    bad_column = F.when(
        F.col("reason") == "malformed", first_malformed_column(AD_STATS.measures)
    )
    return validated.select(*lines.columns, "reason", bad_column.alias("bad_column"))


def get_latest_facts(lines: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Return the latest valid line per day and known campaign, ignoring lines dated after their file date."""
    valid_lines = with_lateness(lines).where(
        (F.col("days_late") >= 0) & are_numbers(AD_STATS.measures)
    )
    typed = valid_lines.select(
        F.col("line_id").alias("id"),
        "report_date",
        "campaign_id",
        *AD_STATS.typed_measures(),
        "days_late",
    )
    latest = latest_per_key(typed, FACTS_WITH_LATENESS.key, _PRECEDENCE)
    return join_dimension(latest, campaigns, "campaign_id", how="left_semi")


def merge_late_lines(
    transaction: Transaction, lines: DataFrame, campaigns: DataFrame
) -> list[date]:
    """Upsert the lines into the advertising facts, rewriting only the affected days. No rows are deleted.

    Returns the affected days, whose marts are now stale.
    """
    latest_facts = materialize(get_latest_facts(lines, campaigns))
    days = distinct_days(latest_facts, "report_date")
    transaction.upsert(FACTS_WITH_LATENESS, latest_facts, days, _PRECEDENCE)
    log.info("daily marts are out of date for: %s", ", ".join(map(str, days)))
    log.info(
        "monthly marts are out of date for: %s",
        ", ".join(f"{month:%Y-%m}" for month in get_distinct_months(days)),
    )
    return days
