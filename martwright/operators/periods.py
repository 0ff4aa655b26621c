"""Calendars and validity periods. A calendar has at most one entry per day, so it is safe to collect to the driver."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def distinct_days(df: DataFrame, column: Column | str) -> list[date]:
    """Return the distinct non-null values of a date column in ascending order."""
    return sorted(
        day for (day,) in df.select(column).distinct().collect() if day is not None
    )


def latest_day(df: DataFrame, column: str) -> Column:
    """Return the maximum of a date column as a scalar subquery, usable with any other DataFrame."""
    return df.agg(F.max(column)).scalar()


def to_scd2_versions(snapshots: DataFrame, attributes: Sequence[str]) -> DataFrame:
    """Convert (`id`, `valid_from`, attributes) rows to SCD type 2 versions, collapsing consecutive unchanged rows.

    Each id must have at most one row per `valid_from`. `valid_to` is the start of the id's next version, or null.
    """
    window = Window.partitionBy("id").orderBy("valid_from")
    values = F.struct(*attributes)
    changes = snapshots.withColumn(
        "_changed", ~values.eqNullSafe(F.lag(values).over(window))
    ).where("_changed")
    return changes.select(
        "id",
        "valid_from",
        F.lead("valid_from").over(window).alias("valid_to"),
        *attributes,
    )
