"""Helpers for comparing Spark results with expected rows and DuckDB query results."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_SPARK_TYPES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted by their non-float values with nulls first."""
    return sort_rows(map(tuple, df.select(*columns or df.columns).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        rows,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def connect_duckdb(location: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in `location`."""
    connection = duckdb.connect()
    for path in Path(location).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def fetch_sql_rows(location: str, query: str) -> list[tuple]:
    with connect_duckdb(location) as connection:
        return connection.execute(query).fetchall()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order: floats within a 1e-9 tolerance, all other values exactly."""
    unexpected = sort_rows((Counter(actual) - Counter(expected)).elements())
    missing = sort_rows((Counter(expected) - Counter(actual)).elements())
    are_close = len(unexpected) == len(missing) and all(
        all(map(_is_close, *pair)) for pair in zip(unexpected, missing)
    )
    assert (
        are_close
    ), f"{len(unexpected)} surplus rows: {unexpected[:4]}\n{len(missing)} missing rows: {missing[:4]}"


def assert_matches_sql(df: DataFrame, location: str, query: str) -> None:
    """Assert that the DataFrame has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(location) as connection:
        expected = connection.sql(query)
        duckdb_types = (str(data_type).lower() for data_type in expected.types)
        assert df.dtypes == [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(expected.columns, duckdb_types)
        ]
        assert_same_rows(collect_sorted_rows(df), expected.fetchall())


def _is_close(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right
