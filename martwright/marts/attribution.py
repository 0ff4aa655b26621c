"""Point-in-time attribution of turnover to the client's manager on each day, rather than the current manager."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from martwright.functions.dates import date_literal, truncate_to_month
from martwright.marts.definitions import compute_agency_finance, aggregate_client_days
from martwright.operators.grouping import latest_per_key, sum_columns
from martwright.operators.joins import join_dimension
from martwright.operators.periods import to_scd2_versions


def build_manager_versions(
    stored_clients: DataFrame, extract_lines: DataFrame
) -> DataFrame:
    """Build SCD Type 2 manager history: the stored manager, followed by each extract's last line for the client."""
    initial_versions = stored_clients.select(
        "id", date_literal(date.min).alias("valid_from"), "manager"
    )
    assignments = extract_lines.where("id IS NOT NULL").selectExpr(
        "id", "file_date AS valid_from", "line_id", "manager"
    )
    deduplicated = latest_per_key(assignments, ["id", "valid_from"], ["line_id"]).drop(
        "line_id"
    )
    return to_scd2_versions(initial_versions.unionByName(deduplicated), ["manager"])


def compute_finance_as_of(
    facts: DataFrame, campaigns: DataFrame, manager_versions: DataFrame
) -> DataFrame:
    """Compute the agency finance mart from manager history. A client reassigned mid-month counts for both managers."""
    client_days = aggregate_client_days(facts, campaigns)
    attributed = join_dimension(
        client_days,
        manager_versions,
        "client_id",
        ["manager"],
        as_of="report_date",
        how="left",
    )
    return compute_agency_finance(
        attributed.groupBy(
            truncate_to_month("report_date"), "manager", "client_id"
        ).agg(*sum_columns("cost"))
    )
