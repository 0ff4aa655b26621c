"""Strict validation and parsing of staged string columns.

Spark's built-in casts are lenient: they accept `2026-1-5` as a date and `12e2` as a decimal. Such values indicate a
broken feed, so a value must match a strict pattern before it is cast.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]++)? *+\z"
DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def is_number(column: str, data_type: str) -> Column:
    """Check whether the value is a plain number that fits `data_type` (after rounding, for decimals). Never null."""
    text = F.col(column)
    pattern = DECIMAL_PATTERN if data_type.startswith("decimal") else INTEGER_PATTERN
    return text.try_cast(data_type).isNotNull() & text.rlike(pattern)


def are_numbers(column_types: Mapping[str, str]) -> Column:
    """Check whether every column holds a valid number for its target type. Never null."""
    return reduce(
        and_, (is_number(name, data_type) for name, data_type in column_types.items())
    )


def first_malformed_column(column_types: Mapping[str, str]) -> Column:
    """Return the name of the first column that is not a valid number for its target type, or null if all are valid."""
    return F.coalesce(
        *(
            F.when(~is_number(name, data_type), name)
            for name, data_type in column_types.items()
        )
    )


def parse_strict_date(text: Column) -> Column:
    """Parse a date in exact yyyy-MM-dd format, in the years 1 to 9999. Return null for any other value."""
    return F.when(text.rlike(DATE_PATTERN), text.try_cast("date"))


def has_date_mismatch() -> Column:
    """Check whether a staged record's `date` differs from its `file_date`. Never null."""
    return F.expr("NOT (`date` <=> CAST(file_date AS string))")


def is_too_long(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any column exceeds its maximum length in code points. Never null."""
    conditions = (
        f"(length(`{name}`) > {limit}) IS TRUE" for name, limit in max_lengths.items()
    )
    return F.expr(" OR ".join(conditions) or "false")
