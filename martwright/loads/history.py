"""Derive change history from successive full extracts, since the dimension merge overwrites earlier values.

Lines are not validated: the last line per extract and non-null id is kept, and values are compared as strings. After
deduplication an id has at most one row per extract, so window partitions are bounded by the number of extract dates.
"""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martwright.functions.dates import date_mapping, is_in_dates
from martwright.loads.dimensions import CLIENTS, Dimension
from martwright.loads.staged import StagedFiles
from martwright.operators.grouping import latest_per_key
from martwright.tables import Table

DDS_CLIENT_HISTORY = Table(
    "dds_client_history",
    {
        "id": "string",
        "valid_from": "date",
        "valid_to": "date",
        **dict.fromkeys(CLIENTS.attributes, "string"),
    },
    key=("id", "valid_from"),
)

DDS_CAMPAIGN_CHANGES = Table(
    "dds_campaign_changes",
    {
        "file_date": "date",
        "id": "string",
        "change": "string",
        "changed_columns": "string",
    },
    key=("file_date", "id"),
    period="file_date",
)


def build_version_history(dimension: Dimension, extracts: StagedFiles) -> DataFrame:
    """Build SCD Type 2 history: one row per run of consecutive extracts in which an id has the same attributes.

    `valid_to` is the date of the first extract after the run, or null. An id that reappears starts a new version.
    """
    id_window = Window.partitionBy("id").orderBy("file_date")
    is_new_version = F.expr("CAST(NOT (previous <=> current) AS int)")
    runs = _with_adjacent_extracts(dimension, extracts).withColumn(
        "run", F.sum(is_new_version).over(id_window)
    )
    versions = runs.groupBy("id", "run", *dimension.attributes).agg(
        F.min("file_date").alias("valid_from"),
        F.max_by("next_extract", "file_date").alias("valid_to"),
    )
    return versions.select("id", "valid_from", "valid_to", *dimension.attributes)


def detect_extract_changes(dimension: Dimension, extracts: StagedFiles) -> DataFrame:
    """Diff consecutive extracts, returning the `added`, `removed` and `changed` ids and the changed columns."""
    changed_columns_sql = ", ".join(
        f"if(previous.`{name}` <=> `{name}`, NULL, '{name}')"
        for name in dimension.attributes
    )
    events = _with_adjacent_extracts(dimension, extracts).selectExpr(
        "id",
        f"""stack(2,
            file_date,
            CASE WHEN previous IS NULL THEN 'added' WHEN NOT (previous <=> current) THEN 'changed' END,
            if(previous IS NULL, NULL, concat_ws(',', {changed_columns_sql})),
            next_extract, if(stays, NULL, 'removed'), NULL
        ) AS (file_date, change, changed_columns)""",
    )
    changes = events.where(
        F.col("change").isNotNull() & is_in_dates("file_date", extracts.days[1:])
    )
    return changes.select("file_date", "id", "change", "changed_columns")


def _with_adjacent_extracts(dimension: Dimension, extracts: StagedFiles) -> DataFrame:
    """Return one row per extract and id, with current and previous attributes and whether it is in the next extract."""
    lines = extracts.lines.where("id IS NOT NULL").select(
        "file_date", "id", "line_id", *dimension.attributes
    )
    next_date_map = date_mapping(dict(pairwise(extracts.days)))
    deduplicated = latest_per_key(lines, ["file_date", "id"], ["line_id"]).withColumns(
        {
            "next_extract": next_date_map[F.col("file_date")],
            "current": F.struct(*dimension.attributes),
        }
    )
    id_window = Window.partitionBy("id").orderBy("file_date")
    is_consecutive = F.lag("next_extract").over(id_window) == F.col("file_date")
    return deduplicated.withColumns(
        {
            "previous": F.when(is_consecutive, F.lag("current").over(id_window)),
            "stays": F.lead("file_date")
            .over(id_window)
            .eqNullSafe(F.col("next_extract")),
        }
    )
