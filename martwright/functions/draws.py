"""Pseudorandom values derived from a hash of the row key, so they are stable across retries and repartitioning."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_FRACTION_BITS = 53


class RowRandomGenerator:
    """Per-row random generator, deterministic for a given key and seed. Each `salt` yields an independent value."""

    def __init__(self, key: Column | str, seed: str):
        self._key = key
        self._seed = seed

    def uniform(self, salt: str, low: float = 0.0, high: float = 1.0) -> Column:
        """Return a uniformly distributed double between `low` (inclusive) and `high` (exclusive)."""
        bits = F.shiftrightunsigned(
            F.xxhash64(F.lit(f"{self._seed}/{salt}"), self._key), 64 - _FRACTION_BITS
        )
        return low + bits * ((high - low) / 2**_FRACTION_BITS)

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between `low` and `high`, both inclusive."""
        return low + F.floor(self.uniform(salt) * (high - low + 1))
