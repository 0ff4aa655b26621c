"""Preview the result of loading the staged files without modifying any table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.dates import is_in_dates
from martwright.loads.dimensions import (
    CLIENTS,
    Dimension,
    validate_campaigns,
    judge_clients,
    merge_extract,
)
from martwright.loads.facts import Feed, facts_from_lines
from martwright.loads.staged import StagedFiles, list_staged_files
from martwright.session import materialize
from martwright.storage.snapshot import Snapshot
from martwright.tables import Table


class LoadPreview:
    """A view of `source` with its latest extracts applied. `staging_tables` lists the staging tables to be used."""

    def __init__(self, source: Snapshot, *staging_tables: Table):
        self.source = source
        self.files = list_staged_files(source, *staging_tables)
        self._merged: dict[Dimension, DataFrame] = {}

    def judged(self, dimension: Dimension) -> DataFrame:
        """Return the lines of the latest extract with their rejection reason (null if valid)."""
        lines = self.files[dimension.staging].newest().lines
        return (
            judge_clients(lines)
            if dimension is CLIENTS
            else validate_campaigns(lines, self._ids(CLIENTS))
        )

    def merged(self, dimension: Dimension) -> DataFrame:
        """Return the merged dimension, materialized once so that Spark knows its size when planning joins."""
        if dimension not in self._merged:
            stored = self.source.read(dimension.table)
            self._merged[dimension] = materialize(
                merge_extract(dimension, stored, self.judged(dimension))
            )
        return self._merged[dimension]

    def known_ids(self, dimension: Dimension) -> DataFrame:
        """Return only the `id` column of the merged dimension, which is cheaper than a full merge."""
        return (
            self._merged[dimension].select("id")
            if dimension in self._merged
            else materialize(self._ids(dimension))
        )

    def delivered_facts(self, feed: Feed, files: StagedFiles) -> DataFrame:
        return facts_from_lines(feed, files.lines, self.known_ids(feed.dimension))

    def facts(
        self,
        feed: Feed,
        files: StagedFiles,
        stored_days: Collection[date] | None = None,
    ) -> DataFrame:
        """Union the facts from `files` with the stored facts for other days (limited to `stored_days` if given)."""
        retained_facts = self.source.read(feed.table, stored_days).where(
            ~is_in_dates(feed.day, files.days)
        )
        return retained_facts.drop(feed.table.stamp).unionByName(
            self.delivered_facts(feed, files)
        )

    def _ids(self, dimension: Dimension) -> DataFrame:
        valid_lines = self.judged(dimension).where("reason IS NULL")
        return (
            self.source.read(dimension.table)
            .select("id")
            .union(valid_lines.select("id"))
            .distinct()
        )
