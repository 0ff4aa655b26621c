"""Running totals, ranks and medians that avoid the single-task bottleneck of global or very large windows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.session import checkpoint, materialize

Number = int | Decimal


def with_running_totals(
    df: DataFrame, order: Sequence[Column | str], totals: Mapping[str, str]
) -> tuple[DataFrame, dict[str, Number]]:
    """For each `name: column` in `totals`, add the running total of `column` through the current row as `name`.

    Rows are range-partitioned by `order`. Each partition is summed independently and offset by the total of the
    preceding partitions, so only one row per partition is collected to the driver.

    `order` must be unique across rows, and the columns must be integers or decimals; nulls count as zero. Returns the
    DataFrame and the grand totals by name.
    """
    # Range boundaries are sampled, so checkpoint to keep them stable across later steps and retries.
    partitioned = checkpoint(
        df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id())
    )
    subtotals = partitioned.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    subtotal_rows = subtotals.collect()
    dtypes = dict(subtotals.dtypes)
    window = (
        Window.partitionBy("_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    running_totals, grand_totals = {}, {}
    for name, column in totals.items():
        by_partition = {row["_range"]: row[name] or 0 for row in subtotal_rows}
        partition_totals = (
            by_partition.get(index, 0)
            for index in range(max(by_partition, default=0) + 1)
        )
        *offsets, grand_totals[name] = accumulate(partition_totals, initial=0)
        offset = F.expr(
            f"CAST(array({', '.join(map(str, offsets))}) AS array<{dtypes[name]}>)[_range]"
        )
        running_totals[name] = offset + F.coalesce(F.sum(column).over(window), F.lit(0))
    return partitioned.withColumns(running_totals).drop("_range"), grand_totals


def with_row_numbers(
    df: DataFrame, order: Sequence[Column | str], output_column: str
) -> tuple[DataFrame, int]:
    """Number the rows from 1 in the given order. Returns the DataFrame and its row count."""
    numbered, totals = with_running_totals(
        df.withColumn("_one", F.lit(1)), order, {output_column: "_one"}
    )
    return numbered.drop("_one"), totals[output_column]


def with_rank_and_cumulative_sum(
    df: DataFrame, column: str
) -> tuple[DataFrame, Number]:
    """Add the `rank` and cumulative sum (`sum_so_far`) of `column` in descending order.

    Tied rows share both values. Nulls rank last and have a null sum. Also returns the column's grand total.
    """
    df = materialize(df)
    per_value = df.groupBy(column).agg(
        F.count("*").alias("size"), F.sum(column).alias("amount")
    )
    cumulative, totals = with_running_totals(
        per_value, [F.desc(column)], {"last_place": "size", "so_far": "amount"}
    )
    ranks = cumulative.selectExpr(
        column,
        "last_place - size + 1 AS rank",
        "if(amount IS NULL, NULL, so_far) AS sum_so_far",
    )
    return lookup_join(df, ranks, [column], spread_by=df.columns), totals["so_far"]


def exact_medians(df: DataFrame, key: Sequence[str], column: str) -> DataFrame:
    """Return the exact `median` and count (`size`) of a column's non-null values per key, for groups of any size."""
    counts = (
        df.where(F.col(column).isNotNull())
        .groupBy(*key, column)
        .agg(F.count("*").alias("copies"))
    )
    cumulative, _ = with_running_totals(
        counts, [*key, column], {"last_place": "copies"}
    )
    groups = cumulative.groupBy(*key).agg(
        F.expr("min(last_place - copies) AS start"), F.sum("copies").alias("size")
    )
    joined = lookup_join(cumulative, groups, key, spread_by=[column])
    lower_median, upper_median = (
        F.min(F.when(F.expr(f"last_place - start >= {position}"), F.col(column)))
        for position in ("(size + 1) div 2", "size div 2 + 1")
    )
    return joined.groupBy(*key, "size").agg(
        ((lower_median + upper_median) / 2).alias("median")
    )
