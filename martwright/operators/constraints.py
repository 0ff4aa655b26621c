"""Checks for unique and foreign key constraints, which Parquet does not enforce."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.errors import ConstraintViolationError
from martwright.operators.joins import join_dimension
from martwright.tables import Table


def find_duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, each with its `row_count`. Nulls compare equal."""
    return df.groupBy(*key).agg(F.count("*").alias("row_count")).where("row_count > 1")


def find_orphan_keys(children: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Return the non-null values of `column` with no matching `id` in `parents`, each with its `row_count`."""
    key_counts = (
        children.where(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count("*").alias("row_count"))
    )
    # Avoid an anti join: the optimizer might push it below the aggregate, before hot keys are reduced to one row.
    flagged = join_dimension(
        key_counts, parents, column, ["true AS is_known"], how="left"
    )
    return flagged.where("is_known IS NULL").drop("is_known")


def count_and_check_unique(df: DataFrame, table: Table) -> int:
    """Return the row count. Raises ConstraintViolationError if the table's key is not unique in `df`."""
    per_key = df.groupBy(*table.key).agg(F.count("*").alias("rows"))
    [(row_count, key_count)] = per_key.agg(F.sum("rows"), F.count("*")).collect()
    if key_count != (row_count or 0):
        raise ConstraintViolationError(
            f"{table.name}: {row_count} rows have only {key_count} different keys"
        )
    return key_count


def count_by_period_and_check_unique(df: DataFrame, table: Table) -> dict[date, int]:
    """Return the row count per period, checking key uniqueness in the same pass."""
    per_key = df.groupBy(*table.key).agg(F.count("*").alias("rows"))
    per_period = (
        per_key.groupBy(table.period).agg(F.sum("rows"), F.max("rows")).collect()
    )
    for period, _, max_rows_per_key in per_period:
        if max_rows_per_key > 1:
            raise ConstraintViolationError(
                f"{table.name}: the key {', '.join(table.key)} is not unique on {period}"
            )
    return {period: row_count for period, row_count, _ in per_period}
