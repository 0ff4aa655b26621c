"""Disambiguate documents with duplicate ids, which arise when crawls or shards are merged."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import temp_column_name, encode_utf8
from martwright.operators.joins import lookup_join
from martwright.operators.ranking import with_row_numbers
from martwright.session import materialize


def find_duplicate_ids(documents: DataFrame) -> DataFrame:
    """Return each duplicated `doc_id` with its row `count`. Reads only the id column."""
    return (
        documents.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .count()
        .where("count > 1")
    )


def apply_with_unique_ids(
    documents: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a transform that requires one text per `doc_id` and passes other columns through.

    Distinct texts that share an id are treated as separate documents, ordered by SHA-256 digest. If there are any such
    collisions, the transform receives order-preserving surrogate keys in place of the ids. Null ids stay null.
    """
    if not _has_id_collisions(documents):
        return transform(documents)
    join_keys = ["doc_id", "digest"]
    temp_id_col = temp_column_name()
    df = documents.select(
        "doc_id", F.sha2(encode_utf8(), 256).alias("digest"), F.struct("*").alias("row")
    )
    id_mapping_df, _ = with_row_numbers(
        df.select(*join_keys).dropna().distinct(), join_keys, "number"
    )
    df = lookup_join(
        df, materialize(id_mapping_df), join_keys, spread_by=join_keys, how="left"
    )
    df = df.select("row.*", F.col("number").alias(temp_id_col))
    rekeyed_df = materialize(
        df.withColumns({"doc_id": F.col(temp_id_col), temp_id_col: F.col("doc_id")})
    )
    return (
        transform(rekeyed_df).withColumn("doc_id", F.col(temp_id_col)).drop(temp_id_col)
    )


def _has_id_collisions(documents: DataFrame) -> bool:
    """Check whether any id maps to multiple distinct texts. Reads the texts only if there are duplicate ids."""
    if find_duplicate_ids(documents).isEmpty():
        return False
    return not find_duplicate_ids(
        documents.select("doc_id", F.xxhash64(encode_utf8())).distinct()
    ).isEmpty()
