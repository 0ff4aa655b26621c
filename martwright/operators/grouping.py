"""Aggregation, deduplication and union helpers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union the DataFrames by column name. With `fill_missing`, missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=fill_missing),
        dfs,
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.expr(f"sum(`{name}`) AS `{name}`") for name in columns]


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row by `order`. Tied rows must be exact duplicates.

    This uses an aggregate rather than a window, so each task reduces a hot key to one row before the shuffle. A single
    order column must not be null; with multiple order columns, nulls sort first.
    """
    value_columns = [name for name in rows.columns if name not in (*key, *order)]
    if len(order) == 1:
        # Aggregating per column keeps numeric values in a hash aggregate; a struct would force a sort.
        latest_values = (
            F.expr(f"max_by(`{name}`, `{order[0]}`) AS `{name}`")
            for name in value_columns
        )
        return rows.groupBy(*key).agg(F.max(order[0]).alias(order[0]), *latest_values)
    return (
        rows.groupBy(*key)
        .agg(F.max(F.struct(*order, *value_columns)).alias("_last"))
        .select(*key, "_last.*")
    )
