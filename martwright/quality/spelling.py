"""Find values that differ only in case or spaces. Loads and marts compare text exactly and treat them as distinct."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.session import materialize


def normalize_text(column: str) -> Column:
    """Lowercase the text and remove its spaces."""
    return F.lower(F.replace(column, F.lit(" ")))


def suggest_ids(orphans: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return the orphans whose `missing_id` matches a known `id` after normalization, with that id as `suggested_id`.

    If several ids match, the shortest is suggested, with ties broken by code point order.
    """
    best_match = F.expr("min(struct(length(id), id)).id AS suggested_id")
    candidates = (
        known_ids.where("id IS NOT NULL")
        .groupBy(normalize_text("id").alias("plain"))
        .agg(best_match)
    )
    normalized = orphans.withColumn("plain", normalize_text("missing_id"))
    return lookup_join(
        normalized, candidates, ["plain"], spread_by=["missing_id"]
    ).drop("plain")


def find_spelling_variants(dimension: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the spelling variants that split a mart row, with the most frequent spelling as `usual_value`."""
    unpivoted = dimension.unpivot([], list(columns), "column_name", "value").where(
        "value IS NOT NULL"
    )
    counts = unpivoted.groupBy("column_name", "value").agg(
        F.count("*").alias("row_count")
    )
    counts = materialize(counts.withColumn("plain", normalize_text("value")))
    group_keys = ["column_name", "plain"]
    most_frequent = counts.groupBy(*group_keys).agg(
        F.expr("min(struct(-row_count, value)).value AS usual_value")
    )
    variants = lookup_join(
        counts, most_frequent, group_keys, spread_by=["value"]
    ).where("value <> usual_value")
    return variants.select("column_name", "value", "row_count", "usual_value")
