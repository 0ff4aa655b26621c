"""A warehouse: a folder of Parquet tables that jobs modify in transactions.

Plain Parquet does not support merges, and a job that fails while overwriting a partition leaves it partially written.
Each write therefore goes to a new folder and becomes visible only once the manifest references it. Files are never
modified or deleted, so readers get snapshot isolation and orphan files from failed jobs are never read.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from martwright.errors import ConcurrentChange, ConstraintViolationError
from martwright.functions.dates import utc_now
from martwright.operators.joins import upsert
from martwright.storage.files import FileSystem
from martwright.storage.manifest import Entries, Manifest
from martwright.storage.snapshot import (
    Folder,
    Snapshot,
    build_manifest_entry,
    note_manifest_key,
    table_manifest_key,
)
from martwright.storage.views import CATALOG_NAMESPACE, refresh_views
from martwright.storage.writer import conform_to_schema, write_folders
from martwright.tables import Table

ACTIVE_RUN = "active_run"

ConflictResolver = Callable[[DataFrame], DataFrame]


class Warehouse:
    """The tables under `root`, which need not exist yet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.files = FileSystem(spark, root)
        self.root = self.files.absolute(root)
        self.manifest = Manifest(self.files, self.root)

    def snapshot(self) -> Snapshot:
        return Snapshot(self.spark, self.root, self.manifest.latest())

    def read(self, table: Table, periods: Collection[date] | None = None) -> DataFrame:
        """Read the latest committed version of the table."""
        return self.snapshot().read(table, periods)

    @contextmanager
    def transaction(self, run_id: str | None = None) -> Iterator[Transaction]:
        """Open a transaction that commits atomically if the block exits without an error.

        If `run_id` is given, the commit succeeds only if that run is still the active one.
        """
        transaction = Transaction(self, run_id)
        yield transaction
        if note_manifest_key(CATALOG_NAMESPACE) in self.manifest.update(
            transaction.applied_to
        ):
            refresh_views(self.snapshot())

    def publish(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite one table in its own transaction and return the committed data."""
        with self.transaction() as transaction:
            transaction.overwrite(table, df)
        return transaction.read(table)

    def write_unpublished(
        self, table: Table, df: DataFrame, one_period: bool
    ) -> tuple[list[Folder], int]:
        return write_folders(
            df, table, f"{self.path_of(table)}/{uuid.uuid4().hex}", one_period
        )

    def unused_folders(self) -> list[str]:
        """List the table folders that the manifest no longer references, for an operator to expire.

        A running job may still be reading or writing one of them.
        """
        snapshot, unused = self.snapshot(), []
        for table in snapshot.tables():
            referenced = [folder.path for folder in snapshot.folders(table)]
            candidates = (
                f"{self.path_of(table)}/{name}"
                for name in self.files.names(self.path_of(table))
            )
            unused += [
                candidate
                for candidate in candidates
                if not any(p.startswith(candidate) for p in referenced)
            ]
        return unused

    def path_of(self, table: Table) -> str:
        return f"{self.root}/{table.namespace}/{table.name}"


class Transaction(Snapshot):
    """Uncommitted changes, visible only to the transaction's own reads. Multiple threads may write through it.

    Write methods create the table if it does not exist and return the number of rows written.
    """

    def __init__(self, warehouse: Warehouse, run_id: str | None):
        self._base = warehouse.manifest.latest()
        super().__init__(warehouse.spark, warehouse.root, dict(self._base))
        self.write_time = utc_now()
        self._warehouse = warehouse
        self._run_id = run_id
        self._lock = threading.Lock()

    def create(self, *tables: Table) -> None:
        """Create each table if it does not already exist."""
        for table in tables:
            self._entries.setdefault(
                table_manifest_key(table), build_manifest_entry(table, [], self.root)
            )

    def attach(self, table: Table, source: Snapshot) -> None:
        """Shallow clone the table from `source`. Its files are not copied, and later writes do not modify them."""
        self._set(table, source.folders(table))

    def set_note(self, name: str, value: Any) -> None:
        self._entries[note_manifest_key(name)] = value

    def truncate(self, table: Table) -> None:
        self._set(table, [])

    def overwrite(self, table: Table, df: DataFrame) -> int:
        new_folders, row_count = self._write(table, df)
        self._set(table, new_folders)
        return row_count

    def append(self, table: Table, df: DataFrame, one_period: bool = False) -> int:
        """Append rows. If they all belong to a single period, set `one_period` to skip the clustering shuffle."""
        new_folders, row_count = self._write(table, df, one_period)
        self._extend(table, new_folders, replacing=frozenset())
        return row_count

    def replace(
        self, table: Table, df: DataFrame, periods: Collection[date] | None
    ) -> int:
        """Overwrite only the given days or months (all if None). A given period with no rows in `df` is emptied."""
        if periods is None:
            return self.overwrite(table, df)
        periods = frozenset(periods)
        new_folders, row_count = self._write(table, df, one_period=len(periods) <= 1)
        unexpected_periods = sorted(
            period for folder in new_folders for period in folder.periods - periods
        )
        if unexpected_periods:
            raise ConstraintViolationError(
                f"{table.name}: rows for {unexpected_periods[0]}, which is not being replaced"
            )
        self._extend(table, new_folders, replacing=periods)
        return row_count

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        periods: Collection[date],
        precedence: Sequence[str] = (),
    ) -> int:
        """Upsert rows by key within the given periods. Retained rows keep their original write time.

        With `precedence`, an existing row that sorts after the incoming row by those columns is not overwritten.
        """
        self.create(table)
        existing_df = self.read(table, periods)
        updates_df = conform_to_schema(df, table, self.write_time)
        return self.replace(
            table, upsert(existing_df, updates_df, table.key, precedence), periods
        )

    def merge(
        self,
        table: Table,
        df: DataFrame,
        resolve: ConflictResolver,
        periods: Collection[date] | None,
    ) -> int:
        """Overwrite the periods (all if None) with `resolve` applied to the union of their existing rows and `df`."""
        self.create(table)
        combined_df = self.read(table, periods).unionByName(
            conform_to_schema(df, table, self.write_time)
        )
        return self.replace(table, resolve(combined_df), periods)

    def read_written(self, table: Table) -> DataFrame:
        """Read only the rows that this transaction has written to the table."""
        base_snapshot = Snapshot(self.spark, self.root, self._base)
        base_paths = (
            {folder.path for folder in base_snapshot.folders(table)}
            if base_snapshot.has(table)
            else set()
        )
        new_folders = [
            folder for folder in self.folders(table) if folder.path not in base_paths
        ]
        return Snapshot(
            self.spark,
            self.root,
            {
                table_manifest_key(table): build_manifest_entry(
                    table, new_folders, self.root
                )
            },
        ).read(table)

    def applied_to(self, latest: Entries) -> Entries:
        """Return `latest` with this transaction's changes applied, preserving concurrent changes to other tables."""
        if (
            self._run_id
            and (latest.get(note_manifest_key(ACTIVE_RUN)) or {}).get("run_id")
            != self._run_id
        ):
            raise ConcurrentChange(f"run {self._run_id} is no longer the active one")
        changes = {
            key: value
            for key, value in self._entries.items()
            if value != self._base.get(key)
        }
        for key, value in changes.items():
            if latest.get(key) not in (self._base.get(key), value):
                raise ConcurrentChange(f"{key} was changed by somebody else")
        return {**latest, **changes}

    def _set(self, table: Table, folders: Iterable[Folder]) -> None:
        self._entries[table_manifest_key(table)] = build_manifest_entry(
            table, folders, self.root
        )

    def _extend(
        self, table: Table, new_folders: list[Folder], replacing: frozenset[date]
    ) -> None:
        with self._lock:
            self.create(table)
            retained = filter(
                None, (folder.without(replacing) for folder in self.folders(table))
            )
            # Retained rows may have additional columns, which must be preserved in the manifest schema.
            self._set(
                table.extended(**self._entries[table_manifest_key(table)]["columns"]),
                [*retained, *new_folders],
            )

    def _write(
        self, table: Table, df: DataFrame, one_period: bool = False
    ) -> tuple[list[Folder], int]:
        return self._warehouse.write_unpublished(
            table, conform_to_schema(df, table, self.write_time), one_period
        )
