"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the table directory. All stages but the last preserve
the document schema, including any extra columns. Null text is treated as empty and dropped in stage 1. Stage 3 drops
rows with a null ID and deduplicates repeated rows. Empty input produces no chunks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.decontamination import drop_contaminated_documents
from martwright.llm.lines import drop_repeated_lines
from martwright.llm.quality import select_by_quality
from martwright.llm.queries import (
    BENCHMARK_WINDOW_WORDS,
    BOILERPLATE_DOCUMENTS,
    CLEAN_GRADE,
    MAX_BIT_DISTANCE,
    SHINGLE_WORDS,
    compute_chunk_placements,
    train_quality_model,
    read_documents,
    read_table,
)
from martwright.llm.simhash import drop_near_duplicates
from martwright.session import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop blank documents and those that a classifier trained on `labels` marks as low quality or toxic."""
    return select_by_quality(
        docs,
        train_quality_model(docs, read_table(spark, sf_dir, "labels")),
        CLEAN_GRADE,
    )


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more documents and recompute `n_chars`."""
    cleaned = drop_repeated_lines(
        docs, BOILERPLATE_DOCUMENTS, keep_first=False, with_counts=False
    )
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest ID in each group of near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated with text from the `benchmark` table."""
    return drop_contaminated_documents(
        docs, read_table(spark, sf_dir, "benchmark"), BENCHMARK_WINDOW_WORDS
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence."""
    return compute_chunk_placements(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", strip_boilerplate),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
