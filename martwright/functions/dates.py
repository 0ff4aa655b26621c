"""Days, months and write times, as Python values and as literals that no session time zone can shift."""

from __future__ import annotations

import calendar
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def date_literal(day: date) -> Column:
    return F.expr(_date_sql(day))


def time_literal(moment: datetime) -> Column:
    return F.expr(f"TIMESTAMP_NTZ'{moment.isoformat(' ')}'")


def date_array(days: Iterable[date]) -> Column:
    return F.expr(f"CAST(array({', '.join(map(_date_sql, days))}) AS array<date>)")


def date_mapping(days: Mapping[date, date]) -> Column:
    """A literal map from day to day, for calendars that are known before the job starts."""
    return F.map_from_arrays(date_array(days.keys()), date_array(days.values()))


def is_in_dates(column: str, days: Iterable[date]) -> Column:
    """A filter on a date column, in a form that Parquet scans can push down."""
    days = sorted(set(days))
    if not days:
        return F.lit(False)
    if (days[-1] - days[0]).days == len(days) - 1:
        return F.expr(
            f"`{column}` >= {_date_sql(days[0])} AND `{column}` <= {_date_sql(days[-1])}"
        )
    return F.expr(f"`{column}` IN ({', '.join(map(_date_sql, days))})")


def truncate_to_month(column: str) -> Column:
    """The first day of the column's month, named `report_month`."""
    return F.trunc(column, "month").alias("report_month")


def get_distinct_months(days: Iterable[date]) -> list[date]:
    return sorted({day.replace(day=1) for day in days})


def get_days_in_months(months: Iterable[date]) -> list[date]:
    return [
        month.replace(day=day)
        for month in months
        for day in range(1, calendar.monthrange(month.year, month.month)[1] + 1)
    ]


def _date_sql(day: date) -> str:
    return f"DATE'{day.isoformat()}'"
