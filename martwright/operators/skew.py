"""Hot key detection and salting for arbitrarily skewed joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"
SALT_BUCKETS = 512

# A key is hot if it accounts for more than 1 / HOT_KEY_LIMIT of the rows, so this also bounds the number of hot keys.
HOT_KEY_LIMIT = 1000


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate is within the broadcast threshold, in which case skew is harmless."""
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()


def find_hot_key_hashes(df: DataFrame, key: Sequence[str]) -> list[int]:
    """Return the `xxhash64` of each hot key with enough rows to fill the salt buckets. Only sketches are shuffled."""
    hashes = df.select(F.xxhash64(*key).alias("hash"))
    [(row_count, top_hashes)] = hashes.selectExpr(
        "count(1)", f"approx_top_k(hash, {HOT_KEY_LIMIT})"
    ).collect()
    return [
        key_hash
        for key_hash, count in top_hashes
        if count > max(row_count / HOT_KEY_LIMIT, SALT_BUCKETS)
    ]


def hot_key_hashes_from_counts(
    key_counts: DataFrame, key: Sequence[str], count_column: str
) -> list[int]:
    """Return hot key hashes from precomputed per-key counts, avoiding the scan that `find_hot_key_hashes` needs."""
    hot_keys = (
        key_counts.where(F.col(count_column) > SALT_BUCKETS)
        .orderBy(F.desc(count_column))
        .limit(HOT_KEY_LIMIT)
    )
    return [key_hash for (key_hash,) in hot_keys.select(F.xxhash64(*key)).collect()]


def salt_hot_keys(
    df: DataFrame, key: Sequence[str], hot_hashes: list[int], spread_by: Sequence[str]
) -> DataFrame:
    """Salt the large side of a join, distributing hot key rows across the salt buckets by a hash of `spread_by`.

    The hash includes the source partition id, so even exact duplicates are spread out. Unlike a random salt, it is
    stable across task retries.
    """
    bucket = F.pmod(F.hash(*spread_by, F.spark_partition_id()), F.lit(SALT_BUCKETS))
    return df.withColumn(
        SALT, F.when(F.xxhash64(*key).isin(hot_hashes), bucket).otherwise(0)
    )


def replicate_hot_keys(
    lookup: DataFrame, key: Sequence[str], hot_hashes: list[int]
) -> DataFrame:
    """Replicate the lookup side's hot key rows to every salt bucket. Key types must match the salted side."""
    last_bucket = F.when(F.xxhash64(*key).isin(hot_hashes), SALT_BUCKETS - 1).otherwise(
        0
    )
    return lookup.withColumn(SALT, F.explode(F.sequence(F.lit(0), last_bucket)))
