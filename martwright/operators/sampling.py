"""Sampling an exact number of rows."""

from __future__ import annotations

from fractions import Fraction
from math import floor

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.functions.draws import RowRandomGenerator

BUCKETS = 64
SORT_LIMIT = 10_000


def exact_sample(
    df: DataFrame, key: str, share: float, seed: str, sort_limit: int = SORT_LIMIT
) -> DataFrame:
    """Sample exactly the fraction `share` of the rows without replacement, rounded to the nearest row.

    Each row gets a random score from its unique `key` and the seed, and the lowest scores are selected. To avoid a full
    sort, histograms narrow down the cutoff score until at most `sort_limit` candidates remain. Only those are sorted.
    """
    if not 0 <= share <= 1:
        raise ValueError(f"share must be between 0 and 1, not {share}")
    score = RowRandomGenerator(key, seed).uniform("ticket")

    def filter_range(low: float, width: float) -> DataFrame:
        return df.where((score >= low) & (score < low + width))

    def compute_histogram(low: float, width: float) -> list[int]:
        counts = dict(
            filter_range(low, width)
            .groupBy(F.floor((score - low) * (BUCKETS / width)))
            .count()
            .collect()
        )
        return [counts.get(bucket, 0) for bucket in range(BUCKETS)]

    low, width = 0.0, 1.0
    counts = compute_histogram(low, width)
    remaining = floor(Fraction(str(share)) * sum(counts) + Fraction(1, 2))
    while True:
        width /= BUCKETS
        for candidate_count in counts:
            if remaining <= candidate_count:
                break
            low, remaining = low + width, remaining - candidate_count
        # If all candidates fall in one bucket, their scores are tied and narrowing further would not help.
        if candidate_count <= sort_limit or candidate_count == sum(counts):
            return df.where(score < low).unionByName(
                filter_range(low, width).orderBy(score, key).limit(remaining)
            )
        counts = compute_histogram(low, width)
