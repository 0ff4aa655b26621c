"""Open tables by location and create working copies of them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from martwright.session import new_scratch_path
from martwright.storage.snapshot import (
    Folder,
    Snapshot,
    build_manifest_entry,
    table_manifest_key,
)
from martwright.storage.warehouse import Warehouse
from martwright.tables import DDS_TABLES, INBOX_FILES, RAW_TABLES, STAGING_TABLES, Table

log = logging.getLogger(__name__)

INPUT_TABLES = (INBOX_FILES, *STAGING_TABLES, *DDS_TABLES, *RAW_TABLES)


def open_tables(spark: SparkSession, location: str) -> Snapshot:
    """Return a snapshot of `location`, which is either a warehouse or a folder with one `<table>.parquet` per table."""
    warehouse = Warehouse(spark, location)
    if warehouse.manifest.latest():
        return warehouse.snapshot()
    entries = {}
    for table in INPUT_TABLES:
        path = f"{warehouse.root}/{table.name}.parquet"
        if warehouse.files.exists(path):
            entries[table_manifest_key(table)] = build_manifest_entry(
                table, [Folder(path)], warehouse.root
            )
    return Snapshot(spark, warehouse.root, entries)


def read_tables(spark: SparkSession, location: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables with their declared schemas from a single snapshot of `location`."""
    return open_tables(spark, location).read_all(*tables)


def create_scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared folder."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    log.info("tables that this query writes go to %s", warehouse.root)
    return warehouse


def create_working_copy(source: Snapshot, *tables: Table) -> Warehouse:
    """Shallow clone the given tables of `source` into a new warehouse in the shared folder.

    No data is copied, and changes to the clone never affect the source.
    """
    warehouse = create_scratch_warehouse(source.spark)
    with warehouse.transaction() as transaction:
        for table in tables:
            transaction.attach(table, source)
    return warehouse
