"""Write DataFrames to new folders, enforcing the table's declared schema."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from martwright.errors import ConstraintViolationError
from martwright.functions.dates import get_distinct_months, time_literal
from martwright.functions.exact import checked_cast
from martwright.storage.snapshot import Folder
from martwright.tables import Table


def conform_to_schema(df: DataFrame, table: Table, write_time: datetime) -> DataFrame:
    """Select the table's columns by name, in their declared order and types. Fails if a value does not fit its type."""
    input_types = dict(df.dtypes)

    def resolve_column(name: str, data_type: str) -> Column | str:
        if name in input_types:
            return (
                name
                if input_types[name] == data_type
                else checked_cast(F.col(name), data_type).alias(name)
            )
        if name == table.stamp:
            return time_literal(write_time).alias(name)
        if name in table.defaults:
            return F.expr(f"CAST({table.defaults[name]} AS {data_type}) AS `{name}`")
        raise ConstraintViolationError(f"{table.name}: the rows have no column {name}")

    return df.select(
        *(resolve_column(name, data_type) for name, data_type in table.columns.items())
    )


def write_folders(
    df: DataFrame, table: Table, path: str, one_period: bool
) -> tuple[list[Folder], int]:
    """Write the DataFrame and return the output folders and the row count.

    Multi-period data is partitioned by month, with files clustered and sorted by period. Adaptive query execution
    splits large periods and coalesces small ones, so files are evenly sized regardless of data skew.
    """
    partition_by_month = table.period is not None and not one_period
    observation = Observation()
    if partition_by_month:
        df = df.hint("rebalance", table.period).observe(
            observation, *_write_metrics(table)
        )
        df = df.withColumn(
            "month", F.trunc(table.period, "month")
        ).sortWithinPartitions("month", table.period)
        df.write.partitionBy("month").parquet(path)
    else:
        df.observe(observation, *_write_metrics(table)).write.parquet(path)

    metrics = observation.get
    raise_on_violations(table, metrics)
    periods = (
        frozenset(map(date.fromisoformat, metrics["periods"])) if table.period else None
    )
    if partition_by_month:
        folders = [
            Folder(
                f"{path}/month={month}",
                frozenset(day for day in periods if day.replace(day=1) == month),
            )
            for month in get_distinct_months(periods)
        ]
    else:
        folders = [Folder(path, periods)] if metrics["rows"] else []
    return folders, metrics["rows"]


def violation_counts(table: Table) -> list[Column]:
    """Return aggregates that count the rows violating the table's not-null and maximum length constraints."""
    required_columns = dict.fromkeys(filter(None, (*table.required, table.period)))
    null_predicate = (
        " OR ".join(f"`{name}` IS NULL" for name in required_columns) or "false"
    )
    length_checks = (
        f"count_if(length(`{name}`) > {limit}) AS `long_{name}`"
        for name, limit in table.max_lengths.items()
    )
    return [
        F.expr(expr)
        for expr in (f"count_if({null_predicate}) AS incomplete", *length_checks)
    ]


def raise_on_violations(table: Table, counts: Mapping[str, int]) -> None:
    """Raise ConstraintViolationError unless all `violation_counts` are zero."""
    if counts["incomplete"]:
        raise ConstraintViolationError(
            f"{table.name}: {counts['incomplete']} rows lack a required value"
        )
    for name, limit in table.max_lengths.items():
        if row_count := counts[f"long_{name}"]:
            raise ConstraintViolationError(
                f"{table.name}: {name} has more than {limit} characters in {row_count} rows"
            )


def _write_metrics(table: Table) -> list[Column]:
    """Return the metrics to observe during a write, avoiding a second pass over the data."""
    period_metrics = (
        [F.collect_set(table.period).cast("array<string>").alias("periods")]
        if table.period
        else []
    )
    return [F.count("*").alias("rows"), *violation_counts(table), *period_metrics]
