"""Merge full extracts into the client and campaign dimensions.

An extract is a snapshot of all records active on its date. The last valid line for each id is upserted and marked
active. A stored id missing from the extract is soft-deleted and otherwise unchanged. An id that appears only in invalid
lines is left as is, so that a typo never deactivates a client.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.functions.dates import date_array, date_literal
from martwright.functions.text import is_too_long, parse_strict_date
from martwright.loads.staged import StagedFiles
from martwright.operators.constraints import count_and_check_unique
from martwright.operators.grouping import latest_per_key
from martwright.operators.joins import is_versioned, lookup_join, anti_join_ids
from martwright.operators.periods import to_scd2_versions
from martwright.session import run_concurrently, gather_counts, materialize
from martwright.storage.warehouse import Transaction
from martwright.tables import (
    DDS_CAMPAIGNS,
    DDS_CLIENTS,
    REJ_CAMPAIGNS,
    REJ_CLIENTS,
    STG_CAMPAIGNS,
    STG_CLIENTS,
    Table,
)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Dimension:
    """A dimension table with its staging and reject tables."""

    name: str
    staging: Table
    table: Table
    rejects: Table
    parent: Dimension | None = None

    @property
    def inputs(self) -> tuple[Table, ...]:
        """The staging tables that a merge depends on."""
        return (*(self.parent.inputs if self.parent else ()), self.staging)

    @property
    def attributes(self) -> list[str]:
        return [name for name in self.staging.text_columns if name != "id"]


CLIENTS = Dimension("clients", STG_CLIENTS, DDS_CLIENTS, REJ_CLIENTS)
CAMPAIGNS = Dimension(
    "campaigns", STG_CAMPAIGNS, DDS_CAMPAIGNS, REJ_CAMPAIGNS, parent=CLIENTS
)


def with_known_flag(
    lines: DataFrame, dimension: DataFrame, join_key: str, as_of: str = "file_date"
) -> DataFrame:
    """Add `is_known` to staged lines: whether the id in `join_key` existed in the dimension on the `as_of` date."""
    if is_versioned(dimension):
        ids = dimension.groupBy(F.col("id").alias(join_key)).agg(
            F.min("valid_from").alias("known_since")
        )
    else:
        ids = dimension.select(
            F.col("id").alias(join_key), date_literal(date.min).alias("known_since")
        )
    joined = lookup_join(lines, ids, [join_key], spread_by=["line_id"], how="left")
    return joined.withColumn(
        "is_known", F.expr(f"(known_since <= `{as_of}`) IS TRUE")
    ).drop("known_since")


def judge_clients(lines: DataFrame) -> DataFrame:
    """Validate client lines, adding a reject `reason` that is null for valid lines."""
    return lines.withColumn("reason", _common_reject_reason(CLIENTS))


def validate_campaigns(
    lines: DataFrame, clients: DataFrame, as_of: str = "file_date"
) -> DataFrame:
    """Validate campaign lines, adding a reject `reason` that is null for valid lines. `client_id` is nullable."""
    reason = (
        _common_reject_reason(CAMPAIGNS)
        .when(parse_strict_date(F.col("start_date")).isNull(), "bad_date")
        .when(F.expr("client_id IS NOT NULL AND NOT is_known"), "unknown_client")
    )
    return (
        with_known_flag(lines, clients, "client_id", as_of)
        .withColumn("reason", reason)
        .drop("is_known")
    )


def merge_extract(
    dimension: Dimension, target: DataFrame, judged: DataFrame
) -> DataFrame:
    """Merge one extract into `target`. `judged` holds the extract's lines with their validation results."""
    is_in_extract = F.expr("count(applied_on) > 0 AS is_named")
    per_id = _aggregate_by_id(
        dimension,
        target,
        judged.withColumnRenamed("file_date", "applied_on"),
        is_in_extract,
    )
    is_active = F.expr("has_winner OR (is_named AND was_active)")
    return per_id.withColumn("is_active", is_active).select(*dimension.table.columns)


def replay_extracts(
    dimension: Dimension,
    target: DataFrame,
    judged: DataFrame,
    replay_dates: Sequence[date],
) -> DataFrame:
    """Apply a series of extracts to `target` in one shuffle instead of one merge per extract.

    `replay_dates` are the ascending dates on which extracts are applied. Each line in `judged` has its date in
    `applied_on`. The result has the dimension's columns plus each id's `deactivations` and `reactivations` counts.
    """
    per_id = _aggregate_by_id(
        dimension,
        target,
        judged,
        F.expr("collect_set(applied_on) AS named_on"),
        F.expr("collect_set(if(is_valid, applied_on, NULL)) AS valid_on"),
    )

    def build_state(
        is_active: Column, deactivations: Column, reactivations: Column
    ) -> Column:
        counts = deactivations.alias("deactivations"), reactivations.alias(
            "reactivations"
        )
        return F.struct(is_active.alias("is_active"), *counts)

    def update_state(state: Column, day: Column) -> Column:
        # is_active is null until the id is inserted into the dimension.
        was_active = state["is_active"]
        unchanged = was_active.isNull() | F.array_contains("named_on", day)
        is_active = (
            F.when(F.array_contains("valid_on", day), True)
            .when(unchanged, was_active)
            .otherwise(False)
        )
        deactivated, reactivated = (
            F.when(transition, 1).otherwise(0)
            for transition in (was_active & ~is_active, ~was_active & is_active)
        )
        return build_state(
            is_active,
            state["deactivations"] + deactivated,
            state["reactivations"] + reactivated,
        )

    zero = F.lit(0).cast("bigint")
    final_state = F.aggregate(
        date_array(replay_dates),
        build_state(F.col("was_active"), zero, zero),
        update_state,
    )
    replayed = per_id.withColumn("_final", final_state).select("*", "_final.*")
    return replayed.select(*dimension.table.columns, "deactivations", "reactivations")


def build_replay_versions(
    dimension: Dimension, target: DataFrame, judged: DataFrame
) -> DataFrame:
    """Build SCD Type 2 versions of each id's attributes across the dates replayed by `replay_extracts`."""
    valid = judged.where("reason IS NULL").select(
        "id", "applied_on", "line_id", *_cast_attributes(dimension)
    )
    latest = latest_per_key(valid, ["id", "applied_on"], ["line_id"]).drop("line_id")
    initial = target.select(
        "id", date_literal(date.min).alias("applied_on"), *dimension.attributes
    )
    return to_scd2_versions(
        initial.unionByName(latest).withColumnRenamed("applied_on", "valid_from"),
        dimension.attributes,
    )


def get_rejected_lines(judged: DataFrame) -> DataFrame:
    """Return all distinct lines except the last valid one per extract and id. Valid rejects are marked `superseded`."""
    latest = (
        judged.where("reason IS NULL")
        .groupBy("file_date", "id")
        .agg(F.max("line_id").alias("line_id"))
    )
    rejected = anti_join_ids(judged, "line_id", latest.selectExpr("line_id AS id"))
    return rejected.distinct().fillna({"reason": "superseded"})


def load_dimensions(
    transaction: Transaction, staged: Mapping[Table, StagedFiles]
) -> dict[str, int]:
    """Merge the latest extract of each given staging table, clients first. Returns written row counts by table name."""
    return gather_counts(transaction.spark, *merge_dimensions(transaction, staged))


def merge_dimensions(
    transaction: Transaction, staged: Mapping[Table, StagedFiles]
) -> list[Callable[[], dict[str, int]]]:
    """Write the merged dimensions and return the checks that must run before they are published."""
    pending_checks = []
    for dimension in (CLIENTS, CAMPAIGNS):
        if dimension.staging not in staged:
            continue
        extract = staged[dimension.staging].newest()
        if dimension is CLIENTS:
            validated = judge_clients(extract.lines)
        else:
            validated = materialize(
                validate_campaigns(extract.lines, transaction.read(DDS_CLIENTS))
            )
        write_dimension(
            transaction,
            dimension,
            merge_extract(dimension, transaction.read(dimension.table), validated),
        )
        pending_checks.append(
            partial(
                account_for_extracts, transaction, dimension, validated, extract.days
            )
        )
    return pending_checks


def write_dimension(
    transaction: Transaction, dimension: Dimension, merged: DataFrame
) -> None:
    """Overwrite the dimension table without enforcing length limits.

    Over-length lines have already been rejected, and a previously imported over-length row must not block every merge.
    """
    transaction.overwrite(dimension.table.without_limits(), merged)


def account_for_extracts(
    transaction: Transaction,
    dimension: Dimension,
    judged: DataFrame,
    days: Sequence[date],
) -> dict[str, int]:
    """Check key uniqueness in the newly written dimension, and write the rejected lines of the extracts for `days`."""
    row_count, rejected_count = run_concurrently(
        transaction.spark,
        lambda: count_and_check_unique(
            transaction.read(dimension.table), dimension.table
        ),
        lambda: transaction.replace(
            dimension.rejects, get_rejected_lines(judged), days
        ),
    )
    log.info(
        "%s now has %d rows; %d lines were rejected",
        dimension.table.name,
        row_count,
        rejected_count,
    )
    return {dimension.table.name: row_count, dimension.rejects.name: rejected_count}


def _common_reject_reason(dimension: Dimension) -> Column:
    # An over-length client_id matches no client, so it is reported as unknown_client instead of too_long.
    limits = {
        name: limit
        for name, limit in dimension.table.max_lengths.items()
        if name != "client_id"
    }
    return F.when(F.col("id").isNull(), "null_id").when(is_too_long(limits), "too_long")


def _cast_attributes(dimension: Dimension) -> list[Column | str]:
    types = dimension.table.columns
    return [
        parse_strict_date(F.col(name)).alias(name) if types[name] == "date" else name
        for name in dimension.attributes
    ]


def _aggregate_by_id(
    dimension: Dimension, target: DataFrame, judged: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return one row per id that is in `target` or has a valid line, with its latest attributes and `aggregates`."""
    existing = target.select(
        "id",
        F.col("is_active").alias("was_active"),
        F.struct(*dimension.attributes, "updated_at").alias("_values"),
    )
    incoming = judged.where("id IS NOT NULL").select(
        "id",
        "applied_on",
        "line_id",
        F.expr("reason IS NULL AS is_valid"),
        F.struct(
            *_cast_attributes(dimension), F.col("loaded_at").alias("updated_at")
        ).alias("_values"),
    )
    # The existing row has null applied_on and line_id, so it sorts before every valid line. Invalid lines are ignored.
    latest_values = "max_by(_values, if(is_valid IS NOT FALSE, struct(applied_on, line_id), NULL)) AS _values"
    flags = (
        "bool_or(is_valid IS TRUE) AS has_winner",
        "bool_or(was_active) AS was_active",
    )
    candidates = existing.unionByName(incoming, allowMissingColumns=True)
    per_id = candidates.groupBy("id").agg(
        *map(F.expr, (latest_values, *flags)), *aggregates
    )
    return (
        per_id.where("has_winner OR was_active IS NOT NULL")
        .select("*", "_values.*")
        .drop("_values")
    )
