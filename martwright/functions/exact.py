"""Arithmetic that is exact to the cent. Results are rounded once, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.tables import MONEY


def checked_cast(value: Column, data_type: str) -> Column:
    """Cast a value, failing the job if it does not fit, whether or not the session is in ANSI mode."""
    cast_error = F.when(
        value.isNotNull(), F.raise_error(f"a value does not fit {data_type}")
    )
    return F.coalesce(value.try_cast(data_type), cast_error)


def money(value: Column) -> Column:
    return checked_cast(value, MONEY)


def sum_or_zero(column: Column | str) -> Column:
    return F.coalesce(F.sum(column), F.lit(0))


def money_or_zero(column: Column | str) -> Column:
    return money(F.coalesce(column, F.lit(0)))


def cost_per(spend: Column, count: Column) -> Column:
    """Divide `spend` by `count`, rounded to the cent. Return null if `count` is zero."""
    return F.try_divide(money(spend), count).cast(MONEY)


def rounded_mean(column: str) -> Column:
    """Aggregate an integer column to its mean, rounded to an integer. For example, 200 and 201 give 201."""
    total = f"sum(`{column}`)"
    count = f"count(`{column}`)"
    rounding_offset = f"if({total} < 0, -{count}, {count})"
    return F.expr(
        f"CAST((2 * {total} + {rounding_offset}) div nullif(2 * {count}, 0) AS int)"
    )


def mean_of_quotients(dividend: str, divisor: str) -> Column:
    """Aggregate two bigint columns to the mean of `dividend / divisor`, rounded to two decimal places.

    Rows with a null operand are skipped, and divisors must be nonzero. Per-row decimal division takes nearly twice as
    long, and doubles miss rounding ties. Instead, long division splits each quotient into an integer part and two groups
    of seven decimal digits, which are summed as integers. Adding one unit in the last place per row offsets truncation.
    """
    first_remainder = f"{dividend} % {divisor} * {10**7}L"
    second_remainder = f"{first_remainder} % {divisor} * {10**7}L"
    integer_sum, high_sum, low_sum = (
        f"sum({part} div {divisor})"
        for part in (dividend, first_remainder, second_remainder)
    )
    total = f"({integer_sum} * {10**14}BD + {high_sum} * {10**7}BD + {low_sum})"
    count = f"count({dividend}, {divisor})"
    rounding_offset = f"if({total} < 0, -{count}, {count}) * {10**12 // 2 + 1}BD"
    return F.expr(
        f"(({total} + {rounding_offset}) div (nullif({count}, 0) * {10**12}BD)) * 0.01"
    )
