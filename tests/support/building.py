"""Builders for small test input tables. All rows are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from martwright.sources.catalog import INPUT_TABLES
from martwright.tables import Table

OLD_TIMESTAMP = datetime(2020, 1, 1)

_FACT_IDS = count(1)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_df(
    spark: SparkSession, schema: Table | Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a DataFrame from tuples in the schema's column order."""
    table = schema if isinstance(schema, Table) else Table("rows", schema)
    return spark.createDataFrame(_to_arrow_table(table, rows), table.ddl)


def write_table(path: Path, table: Table, rows: Iterable[Sequence]) -> None:
    """Write rows, given as tuples in the table's column order, to a single Parquet file."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(table, rows), path)


def write_tables(
    directory: Path, rows_by_table: Mapping[Table, Iterable[Sequence]]
) -> str:
    """Write all input tables and return their directory. Tables missing from `rows_by_table` are written empty."""
    for table in INPUT_TABLES:
        write_table(
            directory / f"{table.name}.parquet", table, rows_by_table.get(table, ())
        )
    return str(directory)


def write_uploads(root: Path, files: dict[str, str]) -> str:
    """Write each text file to its relative path under `root` and return the root directory."""
    for relative_path, content in files.items():
        (root / relative_path).parent.mkdir(parents=True, exist_ok=True)
        (root / relative_path).write_bytes(content.encode())
    return str(root)


def staged(file_date: date, *records: Sequence[str | None]) -> list[tuple]:
    """Build staging rows for one source file, assigning line IDs in record order."""
    line_ids = count(file_date.toordinal() * 10**6)
    return [
        (next(line_ids), *record, file_date, arrival_time(file_date))
        for record in records
    ]


def arrival_time(file_date: date) -> datetime:
    return datetime.combine(file_date + timedelta(1), time(3))


def make_client(
    key: str,
    name: str = "Acme",
    website: str = "acme.example",
    manager: str = "Kim",
    active=True,
) -> tuple:
    """Build a row for an existing client."""
    return key, name, website, "Retail", manager, active, OLD_TIMESTAMP


def campaign(
    key: str, client_id: str | None = "c1", platform: str | None = "Search"
) -> tuple:
    """Build a row for an existing campaign."""
    return key, client_id, platform, "text", OLD_TIMESTAMP.date(), True, OLD_TIMESTAMP


def make_ad_fact(
    day: date,
    campaign_id: str,
    cost: str | None,
    clicks: int | None = 10,
    conversions: int = 1,
) -> tuple:
    """Build a row for an existing advertising fact."""
    return (
        next(_FACT_IDS),
        day,
        campaign_id,
        1000,
        clicks,
        cost and Decimal(cost),
        conversions,
        OLD_TIMESTAMP,
    )


def make_site_check(
    day: date,
    client_id: str,
    server_errors: int | None = 0,
    load_time: int | None = 300,
) -> tuple:
    """Build a row for an existing site check."""
    return (
        next(_FACT_IDS),
        day,
        client_id,
        load_time,
        Decimal(100),
        server_errors,
        OLD_TIMESTAMP,
    )


def _to_arrow_table(table: Table, rows: Iterable[Sequence]) -> pa.Table:
    schema = pa.schema(
        (name, _arrow_type(data_type)) for name, data_type in table.columns.items()
    )
    return pa.Table.from_pylist(
        [dict(zip(table.columns, row, strict=True)) for row in rows], schema
    )


def _arrow_type(data_type: str) -> pa.DataType:
    return _ARROW_TYPES.get(data_type) or pa.decimal128(
        *map(int, re.findall(r"\d+", data_type))
    )
