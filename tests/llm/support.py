"""Helpers for generating synthetic text and building test DataFrames."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = ("ka", "lo", "mi", "né", "ru", "sta", "ven", "zö", "Ti", "pra", "qu", "ix")

EDGE_CASE_TEXTS = (
    None,
    "",
    " ",
    "\n",
    "\t\r\n\x0b\x0c ",
    "one",
    "Ünï ÇÖDE 漢字 🙂 x y",
    "nul\x00byte",
    "a" * 300,
)


def make_df(spark: SparkSession, rows: Iterable[tuple], ddl: str) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema)


def random_text(rng: random.Random, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the name as its value."""
    return df.withColumns({name: F.lit(name) for name in names})
