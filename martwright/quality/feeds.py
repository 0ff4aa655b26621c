"""Timeliness and completeness checks for the feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_array
from martwright.operators.joins import join_dimension, join_null_safe
from martwright.session import materialize

# The baseline is the median of this many earlier files with data. A count below this share of it is a shortfall.
BASELINE_FILE_COUNT = 7
SHORTFALL_SHARE = 0.5

# Small counts often halve by chance, so a drop is significant only at this many Poisson standard deviations or more.
SIGNIFICANT_DEVIATIONS = 2


def file_arrivals(lines: DataFrame) -> DataFrame:
    """Return arrival times per `table_name` and `file_date`, flagging overdue and out-of-order files.

    A file is on time if it is complete by the day after its file date. `was_overtaken` means that a later day's file
    started arriving before this one finished, so applying files in arrival order would overwrite newer data.
    """
    files = lines.groupBy("table_name", "file_date").agg(
        F.min("loaded_at").alias("first_line_at"),
        F.max("loaded_at").alias("last_line_at"),
    )
    later_files = (
        Window.partitionBy("table_name")
        .orderBy(F.desc("file_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return files.select(
        "*",
        F.expr(
            "greatest(datediff(date(last_line_at), file_date) - 1, 0) AS days_overdue"
        ),
        (F.min("first_line_at").over(later_files) < F.col("last_line_at"))
        .eqNullSafe(True)
        .alias("was_overtaken"),
    )


def find_platform_shortfalls(
    facts: DataFrame, campaigns: DataFrame, file_dates: Sequence[date]
) -> DataFrame:
    """Return the files whose fact count for a platform is zero or far below its baseline.

    The daily mart retains the old row of a missing platform, so a broken exporter would not show up there. Files
    without the platform are excluded from its baseline, so an outage is reported for as long as it lasts.
    """
    enriched = join_dimension(facts, campaigns, "campaign_id", ["platform"])
    per_file = enriched.groupBy("platform", F.col("report_date").alias("file_date"))
    window = Window.partitionBy("platform").orderBy("file_date")
    recent_median = F.percentile("fact_count", 0.5).over(
        window.rowsBetween(1 - BASELINE_FILE_COUNT, 0)
    )
    counts = materialize(
        per_file.agg(F.count("*").alias("fact_count")).withColumn(
            "recent_median", recent_median
        )
    )
    date_spine = (
        counts.select("platform")
        .distinct()
        .withColumn("file_date", F.explode(date_array(file_dates)))
    )
    filled = join_null_safe(
        date_spine, counts, ["platform", "file_date"], "left"
    ).fillna({"fact_count": 0})
    baseline = F.last("recent_median", ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    shortfalls = filled.withColumn("usual_count", baseline).where(
        f"fact_count < {SHORTFALL_SHARE} * usual_count"
    )
    is_significant = f"usual_count - fact_count >= {SIGNIFICANT_DEVIATIONS} * sqrt(usual_count) AS is_significant"
    return shortfalls.selectExpr(
        "file_date", "platform", "fact_count", "usual_count", is_significant
    )
