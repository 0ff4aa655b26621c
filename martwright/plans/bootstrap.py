"""Create a warehouse and migrate existing tables into it."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.grouping import union_all
from martwright.session import gather_counts
from martwright.sources.jdbc import Database
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Warehouse
from martwright.tables import DDS_TABLES, RAW_TABLES, WAREHOUSE_TABLES, Table


def create_warehouse(warehouse: Warehouse) -> None:
    """Create any missing namespaces and tables. Existing ones are left unchanged, so this is idempotent."""
    for table in WAREHOUSE_TABLES:
        warehouse.files.make_folder(warehouse.path_of(table))
    with warehouse.transaction() as transaction:
        transaction.create(*WAREHOUSE_TABLES)


def import_tables(warehouse: Warehouse, source: Snapshot | Database) -> dict[str, int]:
    """Copy the dimension, fact and raw tables from `source` unchanged, skipping target tables that are not empty."""
    with warehouse.transaction() as transaction:

        def copy_table(table: Table) -> dict[str, int]:
            if transaction.folders(table):
                return {}
            return {
                table.name: transaction.append(
                    table.without_limits(), source.read(table)
                )
            }

        return gather_counts(
            warehouse.spark,
            *(partial(copy_table, table) for table in (*DDS_TABLES, *RAW_TABLES)),
        )


def row_counts(snapshot: Snapshot) -> DataFrame:
    """Return the row count of every warehouse table."""
    names = F.explode(F.lit([table.name for table in WAREHOUSE_TABLES]))
    zeros = snapshot.spark.range(1, numPartitions=1).select(
        names.alias("table_name"), F.lit(0).alias("rows")
    )
    ones = (
        snapshot.read(table).selectExpr(f"'{table.name}' AS table_name", "1 AS rows")
        for table in WAREHOUSE_TABLES
    )
    return (
        union_all([zeros, *ones])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )
