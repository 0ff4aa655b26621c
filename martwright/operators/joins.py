"""Joins that handle skewed keys, null keys and slowly changing dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.operators.skew import (
    SALT,
    fits_broadcast,
    hot_key_hashes_from_counts,
    find_hot_key_hashes,
    replicate_hot_keys,
    salt_hot_keys,
)
from martwright.session import materialize

VALIDITY = ("valid_from", "valid_to")

# Maximum number of 64-bit words in a Bloom filter, which caps its size at 8 MB.
BLOOM_FILTER_WORDS = 1 << 20


def is_versioned(dimension: DataFrame) -> bool:
    """Return whether the dimension is SCD type 2, with `valid_from` and an exclusive `valid_to` (null if current)."""
    return set(VALIDITY) <= set(dimension.columns)


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    on: str,
    attributes: Sequence[str] = (),
    as_of: str | None = None,
    how: str = "inner",
    spread_by: Sequence[str] = (),
) -> DataFrame:
    """Add dimension attributes to `df` by joining its column `on` to the dimension's `id`.

    For a versioned dimension, each row matches the version that was valid on the date in its column `as_of`.

    Unless `df` is already reduced to a few rows per id, pass `spread_by`, the columns used to salt hot keys.
    """
    versioned = is_versioned(dimension)
    lookup = dimension.selectExpr(
        "id AS _id", *attributes, *(VALIDITY if versioned else ())
    )
    condition = f"`{on}` = _id"
    if versioned:
        condition += (
            f" AND valid_from <= `{as_of}` AND (valid_to <= `{as_of}`) IS NOT TRUE"
        )
    if (
        spread_by
        and not fits_broadcast(lookup)
        and (hot_hashes := find_hot_key_hashes(df, [on]))
    ):
        df = salt_hot_keys(df, [on], hot_hashes, spread_by)
        lookup = replicate_hot_keys(lookup, ["_id"], hot_hashes).withColumnRenamed(
            SALT, "_id_salt"
        )
        condition += f" AND {SALT} = _id_salt"
    return df.join(lookup, F.expr(condition), how).drop(
        "_id", SALT, "_id_salt", *VALIDITY
    )


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    row_counts: str | None = None,
) -> DataFrame:
    """Join `df`, which may be arbitrarily skewed, to a lookup table with one row per key. The join is null-safe.

    The lookup table is broadcast if it fits the session's threshold. Otherwise, hot keys are salted by `spread_by`.
    Finding them takes an extra pass over `df`, unless `row_counts` names a lookup column with each key's row count.
    """
    if fits_broadcast(lookup):
        return join_null_safe(df, F.broadcast(lookup), key, how)
    if hot_hashes := (
        hot_key_hashes_from_counts(lookup, key, row_counts)
        if row_counts
        else find_hot_key_hashes(df, key)
    ):
        df = salt_hot_keys(df, key, hot_hashes, spread_by)
        lookup = replicate_hot_keys(lookup, key, hot_hashes)
        key = [*key, SALT]
    return join_null_safe(df, lookup, key, how).drop(SALT)


def selective_lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    row_counts: str,
) -> DataFrame:
    """Run an inner `lookup_join` in which few rows match, filtering out unmatched rows before the shuffle."""
    lookup = materialize(lookup)
    if not fits_broadcast(lookup):
        df = df.where(_bloom_filter_predicate(lookup, key))
    return lookup_join(df, lookup, key, spread_by, row_counts=row_counts)


def _bloom_filter_predicate(lookup: DataFrame, key: Sequence[str]) -> Column:
    """Build a Bloom filter predicate. Each key sets three bits of one word; overfilling adds false positives."""
    word_count = min(lookup.count() // 4 + 1, BLOOM_FILTER_WORDS)
    key_hash = f"xxhash64({', '.join(key)})"
    word_index = F.expr(f"int(pmod({key_hash} >> 18, {word_count}))")
    mask = F.expr(
        " | ".join(f"1L << int({key_hash} >> {shift} & 63)" for shift in (0, 6, 12))
    )
    zero_words = lookup.sparkSession.range(word_count).selectExpr(
        "int(id) AS word", "0L AS bits"
    )
    words = (
        zero_words.union(lookup.select(word_index, mask))
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits"))
    )
    bitset = words.agg(
        F.sort_array(F.collect_list(F.struct("word", "bits")))["bits"]
    ).scalar()
    return F.get(bitset, word_index).bitwiseAND(mask) == mask


def with_group_minimum(
    df: DataFrame, key: Sequence[str], column: str, output_column: str
) -> DataFrame:
    """Add the per-group minimum of `column`. Unlike a window, this does not move a whole group into one task."""
    return lookup_join(
        df,
        df.groupBy(*key).agg(F.min(column).alias(output_column)),
        key,
        spread_by=[column],
    )


def anti_join_ids(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Return the rows whose `column`, a non-null bigint, has no matching `id` in `ids`.

    This anti join is designed for dense ids. They are packed into a bitmap, 64 per row, so that even tens of
    millions fit within the broadcast threshold and `df` need not be shuffled.
    """
    bitmap = ids.groupBy(F.shiftright("id", 6).alias("_word")).agg(
        F.expr("bit_or(1L << int(id & 63)) AS _bits")
    )
    if not fits_broadcast(bitmap):
        # Spark overestimates the size of the aggregate; materializing it provides the actual size.
        bitmap = materialize(bitmap)
    joined = lookup_join(
        df.withColumn("_word", F.shiftright(column, 6)),
        bitmap,
        ["_word"],
        spread_by=[column],
        how="left",
    )
    return joined.where(f"NOT (bit_get(_bits, int(`{column}` & 63)) <=> 1)").drop(
        "_word", "_bits"
    )


def join_null_safe(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality. Each key column appears once in the result."""
    aliases = {name: f"_right_{name}" for name in key}
    condition = " AND ".join(
        f"`{name}` <=> `{alias}`" for name, alias in aliases.items()
    )
    joined = left.join(right.withColumnsRenamed(aliases), F.expr(condition), how)
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, alias) for name, alias in aliases.items()}
        )
    return joined.drop(*aliases.values())


def upsert(
    existing: DataFrame,
    updates: DataFrame,
    key: Sequence[str],
    precedence: Sequence[str] = (),
) -> DataFrame:
    """Upsert `updates` into `existing` by key. An update replaces the whole row, even where its values are null.

    With `precedence`, an existing row is kept if it sorts after its update by those columns. Nulls sort first.
    """
    value_columns = [name for name in existing.columns if name not in key]
    joined = join_null_safe(
        existing.select(*key, F.struct(*value_columns).alias("_stored")),
        updates.select(*key, F.struct(*value_columns).alias("_fresh")),
        key,
        "full",
    )
    resolved_row = F.coalesce("_fresh", "_stored")
    if precedence:
        old, new = (
            F.struct(*(f"{side}.{name}" for name in precedence))
            for side in ("_stored", "_fresh")
        )
        resolved_row = F.when(old > new, F.col("_stored")).otherwise(resolved_row)
    return joined.select(*key, resolved_row.alias("_row")).select(*key, "_row.*")
