"""Run the operators with production settings on a directory containing one `<table>.parquet` per table.

Results contain digests instead of texts and id lists, so runs are cheap to store and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.batches import encode_utf8
from martwright.llm.decontamination import find_contamination
from martwright.llm.lines import drop_repeated_lines
from martwright.llm.ordinal import OrdinalModel
from martwright.llm.packing import split_into_chunks, assign_chunks_to_sequences
from martwright.llm.quality import fit_quality_model, is_selected, score_quality
from martwright.llm.simhash import find_near_duplicate_groups
from martwright.llm.substrings import remove_repeated_passages
from martwright.llm.token_files import read_token_files, write_token_files
from martwright.llm.tokenizing import resolve_tokenizer_path
from martwright.llm.urls import (
    ALLOW,
    BLOCK,
    ListedRule,
    classify_urls,
    mine_rules,
    generate_weak_labels,
)
from martwright.session import new_scratch_path

CORPUS_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_LENGTH = 4096
PACKED_END_ID = 1
STORED_END_ID = 2

SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BOILERPLATE_DOCUMENTS = 10
BENCHMARK_WINDOW_WORDS = 10
PASSAGE_BYTES = 50

TOXIC_GRADE, JUNK_GRADE, CLEAN_GRADE = 0, 1, 2

URL_LIST = (
    ListedRule(BLOCK, "net", "/"),
    ListedRule(ALLOW, "example.net", "/en/"),
    ListedRule(BLOCK, "example.com", "/de/"),
    ListedRule(ALLOW, "org", "/fr/"),
)
# Hostname keywords for common types of spam. Used only for weak labeling; they do not block URLs directly.
SPAM_HOST_WORDS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "xxx",
)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def read_documents(spark: SparkSession, location: str) -> DataFrame:
    """Read the documents table, repartitioning it if there are too few partitions for the available cores."""
    documents = read_table(spark, location, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(parallelism, "doc_id")
        if 2 * documents.rdd.getNumPartitions() <= parallelism
        else documents
    )


def compute_chunk_placements(documents: DataFrame) -> DataFrame:
    """Return each document chunk's position in the training sequences, with a checksum of its token ids."""
    chunks = split_into_chunks(
        documents,
        resolve_tokenizer_path(CORPUS_TOKENIZER),
        PACKED_END_ID,
        SEQUENCE_LENGTH,
    )
    return assign_chunks_to_sequences(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def train_quality_model(documents: DataFrame, labels: DataFrame) -> OrdinalModel:
    """Train a three-grade model from the `toxic` and `quality` flags, ignoring labels whose grade is ambiguous."""
    grade = F.when(F.col("toxic") == 1, TOXIC_GRADE).when(
        F.col("quality") == 0, JUNK_GRADE
    )
    grade = grade.when((F.col("toxic") == 0) & (F.col("quality") == 1), CLEAN_GRADE)
    return fit_quality_model(documents, labels.select("doc_id", grade.alias("grade")))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Pack all documents into as few sequences of 4,096 tokens as possible."""
    return compute_chunk_placements(read_documents(spark, location))


def simhash_groups(spark: SparkSession, location: str) -> DataFrame:
    """Group documents into connected components, linking SimHash fingerprints within Hamming distance 4."""
    groups = find_near_duplicate_groups(
        read_documents(spark, location), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return groups.select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove passages of 50 or more bytes that also appear in a document with a smaller id."""
    return remove_repeated_passages(
        read_documents(spark, location), PASSAGE_BYTES
    ).select(
        "doc_id",
        F.length(encode_utf8()).cast("long").alias("n_bytes"),
        (F.length(encode_utf8()) - F.length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def boilerplate_lines(spark: SparkSession, location: str) -> DataFrame:
    """Remove lines that appear in ten or more documents."""
    cleaned = drop_repeated_lines(
        read_documents(spark, location), BOILERPLATE_DOCUMENTS, keep_first=False
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        F.sha2(encode_utf8(), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count the words in each document covered by a word 10-gram that also appears in a benchmark item."""
    documents = read_documents(spark, location)
    benchmark = read_table(spark, location, "benchmark")
    contamination = find_contamination(
        documents, benchmark, BENCHMARK_WINDOW_WORDS
    ).select("doc_id", "contamination.*")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def stored_tokens(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents' token ids to binary files in the shared scratch directory and summarize their contents."""
    output_dir = new_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, location),
        output_dir,
        resolve_tokenizer_path(CORPUS_TOKENIZER),
        STORED_END_ID,
    )
    return (
        read_token_files(spark, output_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def url_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Classify each page's URL with the allow/block list, falling back to rules mined from weakly labeled URLs."""
    pages = read_table(spark, location, "pages")
    # Every page being classified is labeled, so confidence is exact even for rare tokens. A minimum support threshold
    # would only let spam through.
    mined_rules = mine_rules(
        generate_weak_labels(pages, URL_LIST, SPAM_HOST_WORDS), min_single_count=1
    )
    return classify_urls(pages, URL_LIST, mined_rules)


def quality_grades(spark: SparkSession, location: str) -> DataFrame:
    """Score documents on a scale of toxic (0), junk (1) and clean (2), and set `keep` for those likely to be clean."""
    documents = read_documents(spark, location)
    scored = score_quality(
        documents,
        train_quality_model(documents, read_table(spark, location, "labels")),
        CLEAN_GRADE,
    )
    keep = is_selected(F.col("tail_probability")).alias("keep")
    return scored.select("doc_id", "expected_grade", "tail_probability", keep)
