"""Access staged lines by the date of their source file."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.grouping import union_all
from martwright.storage.snapshot import Snapshot
from martwright.tables import Table


@dataclass(frozen=True)
class StagedFiles:
    """The files of one staging table for the given days, in ascending order. A file may be empty."""

    source: Snapshot
    table: Table
    days: tuple[date, ...]

    @property
    def lines(self) -> DataFrame:
        return self.source.read(self.table, self.days)

    def only(self, days: Iterable[date]) -> StagedFiles:
        return StagedFiles(self.source, self.table, tuple(sorted(set(days))))

    def newest(self) -> StagedFiles:
        return self.only(self.days[-1:])

    def between(self, start_date: date, end_date: date) -> StagedFiles:
        return self.only(day for day in self.days if start_date <= day <= end_date)


def list_staged_files(source: Snapshot, *tables: Table) -> dict[Table, StagedFiles]:
    """List the files of each staging table. Dates missing from the manifest are found in one scan of `file_date`."""
    days = {table.name: source.known_periods(table) for table in tables}
    tables_to_scan = [table for table in tables if days[table.name] is None]
    if tables_to_scan:
        file_dates = union_all(
            source.read(table).select(F.lit(table.name).alias("name"), "file_date")
            for table in tables_to_scan
        )
        date_rows = file_dates.distinct().collect()
        days.update(
            {
                table.name: [day for name, day in date_rows if name == table.name]
                for table in tables_to_scan
            }
        )
    return {
        table: StagedFiles(source, table, tuple(sorted(days[table.name])))
        for table in tables
    }
