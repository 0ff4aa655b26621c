"""Tests comparing column expressions with plain Python. The malformed numbers, dates and CSV inputs are synthetic."""

import csv
import io
import math
import random
import re
from datetime import date
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from martwright.functions.csv import count_fields, split_fields, split_records
from martwright.functions.dates import (
    get_days_in_months,
    is_in_dates,
    get_distinct_months,
)
from martwright.functions.draws import RowRandomGenerator
from martwright.functions.exact import (
    checked_cast,
    cost_per,
    mean_of_quotients,
    rounded_mean,
)
from martwright.functions.text import is_number, is_too_long, parse_strict_date
from martwright.tables import MONEY
from tests.support import messy
from tests.support.building import make_df
from tests.support.comparing import collect_sorted_rows


def round_half_up(value: Fraction, scale: int = 2) -> Fraction:
    """Round to `scale` decimal places, with ties rounded away from zero."""
    unscaled = math.floor(abs(value) * 10**scale + Fraction(1, 2))
    return Fraction(-unscaled if value < 0 else unscaled, 10**scale)


def evaluate_expression(spark, expression, texts) -> dict:
    return dict(
        make_df(spark, {"text": "string"}, [(text,) for text in texts])
        .select("text", expression)
        .collect()
    )


def test_is_number_accepts_only_plain_32_bit_integers(spark):
    valid = [*messy.EDGE_CASE_INTEGERS, "2147483647", "-2147483648"]
    invalid = [*messy.INVALID_INTEGERS, "-2147483649"]
    assert evaluate_expression(spark, is_number("text", "int"), valid + invalid) == {
        text: text in valid for text in valid + invalid
    }


@pytest.mark.parametrize(
    ("data_type", "limit"), [(MONEY, 10**16), ("decimal(5,2)", 1000)]
)
def test_decimals_must_fit_after_rounding(spark, data_type, limit):
    def parse_decimal(text):
        if (
            re.fullmatch(r" *[+-]?[0-9]+(\.[0-9]+)? *", text or "")
            and abs(round_half_up(Fraction(text))) < limit
        ):
            return round_half_up(Fraction(text))
        return None

    texts = [
        *messy.EDGE_CASE_DECIMALS,
        *messy.INVALID_DECIMALS,
        "999.994",
        "-999.995",
        "9" * 16 + ".994",
    ]
    cast_expr = F.when(is_number("text", data_type), F.col("text").try_cast(data_type))
    assert evaluate_expression(spark, cast_expr, texts) == {
        text: parse_decimal(text) for text in texts
    }


def test_parse_strict_date_accepts_only_valid_iso_dates(spark):
    valid = ["0001-01-01", "1582-10-10", "2024-02-29", "9999-12-31"]
    invalid = [*messy.INVALID_DATES, "1500-02-29", "2025-12-29\n", "+2025-12-29"]
    expected = {
        **dict.fromkeys(invalid),
        **{text: date.fromisoformat(text) for text in valid},
    }
    assert (
        evaluate_expression(spark, parse_strict_date(F.col("text")), valid + invalid)
        == expected
    )


def test_is_too_long_counts_code_points(spark):
    results = evaluate_expression(
        spark, is_too_long({"text": 2}), ["\U0001f600" * 2, "abc", "a  ", None]
    )
    assert list(results.values()) == [False, True, True, False]


def test_mean_of_quotients_matches_exact_arithmetic(spark):
    rng = random.Random(1)
    divisors = [-8, 2, 3, 6, 7, 8, 40, 200, 600, 100 * (2**31 - 1)]
    groups = [
        [
            (rng.randint(-bound, bound), rng.choice(divisors))
            for _ in range(rng.randint(1, 3))
        ]
        for bound in (9, 10**9)
        for _ in range(1000)
    ]
    groups.append([(1, 300), (1, 150)])
    rows = [
        (group_id, *pair)
        for group_id, group in enumerate(groups)
        for pair in (*group, (None, 3), (3, None))
    ]
    grouped = make_df(
        spark, {"number": "int", "a": "bigint", "b": "bigint"}, rows
    ).groupBy("number")
    expected = [
        round_half_up(sum(Fraction(*pair) for pair in group) / len(group))
        for group in groups
    ]
    assert collect_sorted_rows(
        grouped.agg(mean_of_quotients("a", "b").alias("mean"))
    ) == list(enumerate(expected))


def test_rounded_mean_rounds_half_away_from_zero(spark):
    rows = [
        (1, 200),
        (1, 201),
        (2, -200),
        (2, -201),
        (3, None),
        (4, 2**31 - 1),
        (4, 2**31 - 1),
        (4, None),
    ]
    means_df = (
        make_df(spark, {"key": "int", "value": "int"}, rows)
        .groupBy("key")
        .agg(rounded_mean("value").alias("mean"))
    )
    assert collect_sorted_rows(means_df) == [
        (1, 201),
        (2, -201),
        (3, None),
        (4, 2**31 - 1),
    ]


def test_cost_per_rounds_once_and_returns_null_for_zero_count(spark):
    rows = [
        (Decimal("0.05"), 2),
        (Decimal("-0.05"), 2),
        (Decimal("49999999.99"), 10**10),
        (Decimal(1), 0),
    ]
    costs_df = make_df(spark, {"spend": MONEY, "leads": "bigint"}, rows).select(
        cost_per(F.col("spend"), F.col("leads"))
    )
    assert [cost for (cost,) in costs_df.collect()] == [
        Decimal("0.03"),
        Decimal("-0.03"),
        0,
        None,
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_checked_cast_raises_on_overflow_regardless_of_ansi_mode(
    spark, configure, ansi
):
    configure("spark.sql.ansi.enabled", ansi)
    with pytest.raises(SparkRuntimeException, match="does not fit"):
        spark.range(999, 1001).select(
            checked_cast(F.col("id"), "decimal(5,2)")
        ).collect()


def test_csv_parsing_round_trips_csv_writer_output(spark):
    rng = random.Random(2)

    def generate_field() -> str:
        return "".join(
            rng.choices(
                ["a", "я", ",", '"', "\n", "\r\n", " ", "\\"], k=rng.randrange(4)
            )
        )

    records_by_text = {}
    for _ in range(300):
        records = [
            [generate_field() for _ in range(rng.randint(1, 4))]
            for _ in range(rng.randrange(4))
        ]
        text, quoting = io.StringIO(), rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            text, lineterminator=rng.choice(["\n", "\r\n", "\n\r\n"]), quoting=quoting
        ).writerows(records)
        records_by_text[text.getvalue()] = records
    assert (
        evaluate_expression(
            spark,
            F.transform(split_records(F.col("text")), split_fields),
            records_by_text,
        )
        == records_by_text
    )
    field_counts = {
        text: [len(record) for record in records]
        for text, records in records_by_text.items()
    }
    assert (
        evaluate_expression(
            spark,
            F.transform(split_records(F.col("text")), count_fields),
            records_by_text,
        )
        == field_counts
    )


def test_long_csv_field_is_not_truncated(spark):
    text = 'a,"' + 'x""\n' * 100_000 + '"'
    [records] = evaluate_expression(
        spark, F.transform(split_records(F.col("text")), split_fields), [text]
    ).values()
    assert records == [["a", 'x"\n' * 100_000]]


@pytest.mark.parametrize("numbers", [[], [3], [3, 4, 5], [3, 5, 5]])
def test_is_in_dates_matches_only_selected_dates(spark, numbers):
    dates_df = make_df(
        spark,
        {"day": "date"},
        [(day,) for day in get_days_in_months([date(2024, 2, 1)])],
    )
    selected_dates = [date(2024, 2, number) for number in numbers]
    assert [
        day
        for (day,) in collect_sorted_rows(
            dates_df.where(is_in_dates("day", selected_dates))
        )
    ] == sorted(set(selected_dates))


def test_distinct_months_and_days_in_months():
    months = get_distinct_months(
        [date(2024, 2, 29), date(2023, 12, 5), date(2024, 2, 1)]
    )
    assert months == [date(2023, 12, 1), date(2024, 2, 1)]
    assert len(get_days_in_months(months)) == 31 + 29


def test_random_integers_are_uniform_and_independent_of_partitioning(spark):
    def count_by_value(num_partitions: int) -> list[tuple]:
        random_col = RowRandomGenerator("id", "seed").integer("die", 1, 6).alias("die")
        return collect_sorted_rows(
            spark.range(6000, numPartitions=num_partitions).groupBy(random_col).count()
        )

    counts = count_by_value(1)
    assert counts == count_by_value(7)
    assert [value for value, count in counts if 900 < count < 1100] == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
