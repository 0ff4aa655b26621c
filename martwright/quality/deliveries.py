"""Pre-load data quality checks on staged lines. Duplicate copies of a line share its `line_id`."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.text import has_date_mismatch
from martwright.loads.late_lines import with_lateness
from martwright.operators.constraints import find_orphan_keys
from martwright.operators.grouping import union_all
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import with_running_totals
from martwright.session import materialize
from martwright.storage.snapshot import Snapshot
from martwright.tables import Table

# A frequent-items sketch of this size has an error below 0.1% of its input line count.
_TRACKED_KEYS = 3000


def profile_columns(source: Snapshot, *tables: Table) -> DataFrame:
    """Return the row, null, blank and exact distinct counts and the maximum length of each text column."""
    columns = [(table, name) for table in tables for name in table.text_columns]

    def unpivot(table: Table) -> DataFrame:
        pairs = ", ".join(
            f"{columns.index((table, name))}, `{name}`" for name in table.text_columns
        )
        return source.read(table).selectExpr(
            f"stack({len(table.text_columns)}, {pairs}) AS (number, value)", "1 AS n"
        )

    # Add a zero-weight placeholder row per column so that the columns of empty tables are still listed.
    column_indexes = source.spark.range(len(columns), numPartitions=1)
    placeholders = column_indexes.selectExpr(
        "int(id) AS number", "NULL AS value", "0 AS n"
    )
    per_value = (
        union_all([*map(unpivot, tables), placeholders])
        .groupBy("number", "value")
        .agg(F.sum("n").alias("n"))
    )
    profile = per_value.groupBy("number").agg(
        F.expr("sum(n) AS row_count"),
        F.expr("sum(if(value IS NULL, n, 0)) AS null_count"),
        F.expr("sum(if(trim(value) = '', n, 0)) AS blank_count"),
        F.expr("count(value) AS distinct_count"),
        F.expr("max(length(value)) AS max_length"),
    )
    return profile.select(
        F.lit([table.name for table, _ in columns])[F.col("number")].alias(
            "table_name"
        ),
        F.lit([name for _, name in columns])[F.col("number")].alias("column_name"),
        *profile.columns[1:],
    )


def find_duplicate_keys(lines: DataFrame, table: Table, key: str) -> DataFrame:
    """Return the keys duplicated within a file, with their line counts and numbers of distinct versions.

    Lines of a daily file that are dated another day are excluded. The few duplicate keys are identified first, so
    that only their lines need to be compared.
    """
    keyed = lines.where(F.col(key).isNotNull())
    if "date" in table.columns:
        keyed = keyed.where(~has_date_mismatch())
    group_keys = ["file_date", key]
    flagged_keys = keyed.groupBy(*group_keys).agg(
        F.expr("min(line_id) < max(line_id) AS is_repeated")
    )
    duplicate_keys = materialize(flagged_keys.where("is_repeated").select(*group_keys))
    duplicate_lines = lookup_join(
        keyed, duplicate_keys, group_keys, spread_by=["line_id"], how="left_semi"
    )
    return duplicate_lines.groupBy("file_date", F.col(key).alias("key_value")).agg(
        F.count_distinct("line_id").alias("line_count"),
        F.count_distinct(F.struct(*table.text_columns)).alias("version_count"),
        F.max("line_id").alias("last_line_id"),
    )


def find_orphan_references(
    lines: DataFrame, column: str, known_ids: DataFrame
) -> DataFrame:
    """Return the values of `column` missing from `known_ids`, with their line counts and first and last file dates."""
    orphan_keys = materialize(
        find_orphan_keys(lines, column, known_ids.distinct()).select(column)
    )
    orphan_lines = lookup_join(
        lines, orphan_keys, [column], spread_by=["line_id"], how="left_semi"
    )
    return orphan_lines.groupBy(F.col(column).alias("missing_id")).agg(
        F.count_distinct("line_id").alias("line_count"),
        F.min("file_date").alias("first_file_date"),
        F.max("file_date").alias("last_file_date"),
    )


def lateness_distribution(ad_lines: DataFrame) -> DataFrame:
    """Return line and campaign counts by `days_late`, with the cumulative share of lines."""
    dated = with_lateness(ad_lines).where("days_late IS NOT NULL")
    deduplicated = dated.select("days_late", "campaign_id", "line_id").distinct()
    per_campaign = deduplicated.groupBy("days_late", "campaign_id").agg(
        F.count("*").alias("lines")
    )
    per_delay = per_campaign.groupBy("days_late").agg(
        F.sum("lines").alias("line_count"),
        F.count("campaign_id").alias("campaign_count"),
    )
    running, totals = with_running_totals(
        per_delay, ["days_late"], {"so_far": "line_count"}
    )
    return running.select(
        *per_delay.columns,
        F.try_divide("so_far", F.lit(totals["so_far"])).alias("cumulative_share"),
    )


def find_heavy_hitters(lines: DataFrame, key: str) -> DataFrame:
    """Return the keys that account for at least 1% of their file, with approximate line counts.

    Tasks shuffle one sketch per file instead of the lines. The 0.75% cutoff leaves a margin wider than the sketch's
    error, so no key above 1% is missed and no key below 0.5% is reported.
    """
    keyed = lines.where(F.col(key).isNotNull())
    top_keys = F.expr(f"approx_top_k(`{key}`, 200, {_TRACKED_KEYS}) AS leaders")
    per_file = keyed.groupBy("file_date").agg(
        top_keys, F.count("*").alias("total_lines")
    )
    exploded = per_file.select(
        "file_date", F.inline("leaders").alias(key, "line_count"), "total_lines"
    )
    return exploded.where("line_count >= 0.0075 * total_lines")


def union_with_table_name(dfs_by_table: Mapping[Table, DataFrame]) -> DataFrame:
    """Union the per-table results, adding a leading `table_name` column."""
    return union_all(
        df.selectExpr(f"'{table.name}' AS table_name", "*")
        for table, df in dfs_by_table.items()
    )
