"""Read and write CSV extracts using the file names that the loader expects."""

from __future__ import annotations

import logging
import re
import uuid
from fnmatch import fnmatchcase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.storage.files import FileSystem
from martwright.storage.manifest import MANIFEST_FOLDER, Manifest
from martwright.storage.snapshot import Snapshot, empty_dataframe
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    DDS_FACT_ADVERTISING,
    DDS_FACT_SITE_HEALTH,
    STG_AD_STATS,
    STG_CAMPAIGNS,
    STG_CLIENTS,
    STG_SITE_MONITORING,
    Table,
)

log = logging.getLogger(__name__)

_EXPORT_PREFIX = "export-"
_EXPORT_PATTERN = f"{_EXPORT_PREFIX}[0-9a-f]{{32}}"
_EXTRACT_PREFIX = "file="

# Matches the path suffix of an exported part file, capturing the extract name and the part file name.
EXPORTED_PART_PATTERN = f"{_EXPORT_PATTERN}/{_EXTRACT_PREFIX}([^/]+)/([^/]+)$"

# RFC 4180. By default Spark would escape with backslashes, trim spaces and write an empty string as two quotes.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_file_prefix(staging_table: Table) -> str:
    """Return the file name prefix of a staging table's extracts."""
    return staging_table.name.removeprefix("stg_")


class ExtractFolder:
    """A folder of extracts, such as `clients.csv` or `ad_stats_2026-01-08.csv`.

    An extract is an `export-<id>/file=<name>` folder of part files, each with a header. As in a warehouse, a manifest
    tracks the current version, so a new export replaces the old one atomically and a failed export is never visible.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._files = FileSystem(spark, root)
        self._root = self._files.absolute(root)
        self._manifest = Manifest(self._files, self._root)

    def write_master(self, staging_table: Table, df: DataFrame) -> bool:
        """Write the client or campaign extract unless it already exists. Returns whether it was written."""
        name = f"{get_file_prefix(staging_table)}.csv"
        if name in self._extracts():
            log.info("%s exists in %s and is reused", name, self._root)
            return False
        path = f"{_new_export_name()}/{_EXTRACT_PREFIX}{name}"
        _cast_to_strings(df, staging_table).write.csv(
            f"{self._root}/{path}", lineSep="\n", **_CSV_OPTIONS
        )
        return (
            self._manifest.update(lambda entries: {name: path, **entries})[name] == path
        )

    def write_days(self, staging_table: Table, df: DataFrame) -> list[str]:
        """Write one extract per `date` in `df`, replacing any existing one for that date. Returns the extract names."""
        export_name = _new_export_name()
        with_file_name = _cast_to_strings(df, staging_table).withColumn(
            "file", F.format_string(f"{get_file_prefix(staging_table)}_%s.csv", "date")
        )
        writer = with_file_name.hint("rebalance", "file").write.partitionBy("file")
        writer.csv(f"{self._root}/{export_name}", lineSep="\n", **_CSV_OPTIONS)
        partitions = [
            name
            for name in self._files.names(f"{self._root}/{export_name}")
            if name.startswith(_EXTRACT_PREFIX)
        ]
        new_entries = {
            name.removeprefix(_EXTRACT_PREFIX): f"{export_name}/{name}"
            for name in partitions
        }
        self._manifest.update(lambda entries: {**entries, **new_entries})
        return list(new_entries)

    def read(self, staging_table: Table) -> DataFrame:
        """Read a staging table's current extracts as strings. The read fails if a header does not match the schema."""
        prefix = get_file_prefix(staging_table)
        patterns = f"{prefix}.csv", f"{prefix}_????-??-??.csv"
        paths = [
            path
            for name, path in self._extracts().items()
            if any(fnmatchcase(name, p) for p in patterns)
        ]
        csv_table = Table(prefix, dict.fromkeys(staging_table.text_columns, "string"))
        if not paths:
            return empty_dataframe(self._spark, csv_table)
        return self._spark.read.csv(
            paths, csv_table.ddl, multiLine=True, enforceSchema=False, **_CSV_OPTIONS
        )

    def current_paths(self) -> list[str]:
        """Return paths covering the folder's contents, excluding failed and superseded exports."""
        return (
            list(self._extracts().values()) if self._manifest.latest() else [self._root]
        )

    def _extracts(self) -> dict[str, str]:
        """Map names to paths for externally added files and current exports."""
        unmanaged_names = (
            name
            for name in self._files.names(self._root)
            if not _is_managed_entry(name)
        )
        relative_paths = {
            name: name for name in unmanaged_names
        } | self._manifest.latest()
        return {name: f"{self._root}/{path}" for name, path in relative_paths.items()}


def export_tables(snapshot: Snapshot, folder: str) -> list[str]:
    """Export active clients, active campaigns and all facts as CSV. Returns the names of the extracts written."""
    extracts = ExtractFolder(snapshot.spark, folder)
    written = []
    for staging_table, dimension_table in (
        (STG_CLIENTS, DDS_CLIENTS),
        (STG_CAMPAIGNS, DDS_CAMPAIGNS),
    ):
        if extracts.write_master(
            staging_table, snapshot.read(dimension_table).where("is_active")
        ):
            written.append(f"{get_file_prefix(staging_table)}.csv")
    for staging_table, fact_table in (
        (STG_AD_STATS, DDS_FACT_ADVERTISING),
        (STG_SITE_MONITORING, DDS_FACT_SITE_HEALTH),
    ):
        written += extracts.write_days(
            staging_table,
            snapshot.read(fact_table).withColumnRenamed(fact_table.period, "date"),
        )
    return written


def _is_managed_entry(name: str) -> bool:
    return name == MANIFEST_FOLDER or bool(re.fullmatch(_EXPORT_PATTERN, name))


def _new_export_name() -> str:
    return f"{_EXPORT_PREFIX}{uuid.uuid4().hex}"


def _cast_to_strings(df: DataFrame, staging_table: Table) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST(`{name}` AS string) AS `{name}`"
            for name in staging_table.text_columns
        )
    )
