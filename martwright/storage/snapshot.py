"""Point-in-time reads of warehouse tables."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping, Set
from dataclasses import dataclass
from datetime import date
from typing import Any
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import MissingTableError
from martwright.functions.dates import is_in_dates
from martwright.operators.grouping import union_all
from martwright.storage.manifest import Entries
from martwright.tables import Table

_TABLES_PREFIX = "tables/"
_NOTES_PREFIX = "notes/"


@dataclass(frozen=True)
class Folder:
    """A folder of Parquet files that is part of a table.

    Attributes:
        periods: the days or months for which it holds current data; None if unknown, as for attached files.
        replaced: periods that it may still contain, but that a later write has replaced.
    """

    path: str
    periods: frozenset[date] | None = None
    replaced: frozenset[date] = frozenset()

    def may_hold(self, periods: Set[date]) -> bool:
        return bool(
            periods - self.replaced if self.periods is None else periods & self.periods
        )

    def lies_within(self, periods: frozenset[date]) -> bool:
        """Return whether all rows in the files, including replaced rows, are known to fall within `periods`."""
        return self.periods is not None and self.periods | self.replaced <= periods

    def without(self, periods: frozenset[date]) -> Folder | None:
        """Return a copy with `periods` marked as replaced, or None if no current periods remain."""
        if self.periods is None:
            return Folder(self.path, None, self.replaced | periods)
        remaining = self.periods - periods
        return (
            Folder(self.path, remaining, self.replaced | (self.periods & periods))
            if remaining
            else None
        )

    def to_json(self, root: str) -> dict[str, Any]:
        """Serialize the folder. A path under `root` is stored as relative so the warehouse can be copied or moved."""
        return {
            "path": self.path.removeprefix(f"{root}/"),
            "periods": None if self.periods is None else sorted(map(str, self.periods)),
            "replaced": sorted(map(str, self.replaced)),
        }

    @classmethod
    def from_json(cls, entry: Mapping[str, Any], root: str) -> Folder:
        return cls(
            path=(
                entry["path"]
                if urlsplit(entry["path"]).scheme
                else f"{root}/{entry['path']}"
            ),
            periods=(
                None
                if entry["periods"] is None
                else frozenset(map(date.fromisoformat, entry["periods"]))
            ),
            replaced=frozenset(map(date.fromisoformat, entry["replaced"])),
        )


class Snapshot:
    """The tables and metadata notes of one manifest version. Reads are isolated from later commits."""

    def __init__(self, spark: SparkSession, root: str, entries: Entries):
        self.spark = spark
        self.root = root
        self._entries = entries

    def has(self, table: Table) -> bool:
        return table_manifest_key(table) in self._entries

    def tables(self) -> list[Table]:
        """Return every table in the snapshot, with all columns that have been written to it."""
        return [
            Table(
                key.removeprefix(_TABLES_PREFIX),
                entry["columns"],
                period=entry["period"],
            )
            for key, entry in self._entries.items()
            if key.startswith(_TABLES_PREFIX)
        ]

    def note(self, name: str, default: Any = None) -> Any:
        """Return a small metadata value committed with the tables, such as a job's progress."""
        return self._entries.get(note_manifest_key(name), default)

    def folders(self, table: Table) -> list[Folder]:
        if not self.has(table):
            raise MissingTableError(f"there is no table {table.name} in {self.root}")
        return [
            Folder.from_json(entry, self.root)
            for entry in self._entries[table_manifest_key(table)]["folders"]
        ]

    def known_periods(self, table: Table) -> list[date] | None:
        """Return the days or months that the table has rows for, or None if determining them requires a scan."""
        periods = [folder.periods for folder in self.folders(table)]
        return None if None in periods else sorted(frozenset().union(*periods))

    def read(self, table: Table, periods: Collection[date] | None = None) -> DataFrame:
        """Read the table with its declared schema, optionally filtered to the given days or months.

        Folders that contain none of the requested periods are pruned before file listing.
        """
        requested = None if periods is None else frozenset(periods)
        folders = [
            folder
            for folder in self.folders(table)
            if requested is None or folder.may_hold(requested)
        ]
        if not folders:
            return empty_dataframe(self.spark, table)

        df = union_all(
            self._scan(table, paths, replaced)
            for paths, replaced in group_scan_paths(folders, requested)
        )
        if requested is None or all(
            folder.lies_within(requested) for folder in folders
        ):
            return df
        return df.where(is_in_dates(table.period, requested))

    def read_all(self, *tables: Table) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def register_views(self) -> None:
        """Register every table as a temporary view of the same name, for use in `spark.sql`."""
        for table in self.tables():
            self.read(table).createOrReplaceTempView(table.name)

    def _scan(self, table: Table, paths: list[str], replaced: set[date]) -> DataFrame:
        df = self.spark.read.schema(table.ddl).parquet(*paths)
        return df.where(~is_in_dates(table.period, replaced)) if replaced else df


def group_scan_paths(
    folders: list[Folder], periods: frozenset[date] | None = None
) -> list[tuple[list[str], set[date]]]:
    """Group paths into a few scans, each with its periods to exclude, so query plans do not grow with table history.

    Folders share a scan unless one holds current data for a period that was replaced in another.
    """
    groups: list[tuple[list[Folder], set[date]]] = []
    for folder in folders:
        stale = folder.replaced if periods is None else folder.replaced & periods
        for members, replaced in groups:
            if not folder.may_hold(replaced) and not (
                stale and any(member.may_hold(stale) for member in members)
            ):
                members.append(folder)
                replaced.update(stale)
                break
        else:
            groups.append(([folder], set(stale)))
    return [
        ([member.path for member in members], replaced) for members, replaced in groups
    ]


def empty_dataframe(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer can prune from joins and unions."""
    columns = ", ".join(
        f"CAST(NULL AS {data_type}) AS `{name}`"
        for name, data_type in table.columns.items()
    )
    return spark.sql(f"SELECT {columns} LIMIT 0")


def table_manifest_key(table: Table) -> str:
    return _TABLES_PREFIX + table.name


def note_manifest_key(name: str) -> str:
    return _NOTES_PREFIX + name


def build_manifest_entry(
    table: Table, folders: Iterable[Folder], root: str
) -> dict[str, Any]:
    """Build the table's entry for the manifest under `root`."""
    folder_entries = [folder.to_json(root) for folder in folders]
    return {
        "columns": dict(table.columns),
        "period": table.period,
        "folders": folder_entries,
    }
