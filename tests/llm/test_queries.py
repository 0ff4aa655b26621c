"""Run the operators on full tables with production settings and compare with SQL or plain Python references."""

from __future__ import annotations

import zlib
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from martwright.llm import queries
from martwright.llm.__main__ import main
from martwright.llm.quality import is_selected, score_quality
from martwright.specifications import load_specification
from tests.support.comparing import (
    assert_matches_sql,
    collect_sorted_rows,
    fetch_sql_rows,
)
from tests.support.faults import simulate_executor_loss


@pytest.fixture(scope="module")
def location(data_folder) -> str:
    return str(data_folder / "sf0.001")


def token_ids_by_document(
    location: str, tokenizer_path: str, end_id: int
) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    rows = fetch_sql_rows(
        location, "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
    )
    encoded = {
        doc_id: tokenizer.encode(text, add_special_tokens=False).ids
        for doc_id, text in rows
    }
    return {doc_id: np.array([*ids, end_id], "<u4") for doc_id, ids in encoded.items()}


@pytest.mark.parametrize(
    "name", ["boilerplate_lines", "benchmark_overlap", "repeated_passages"]
)
def test_query_matches_sql_after_executor_loss(spark, location, name):
    result_df = getattr(queries, name)(spark, location)
    simulate_executor_loss(spark)
    assert_matches_sql(result_df, location, load_specification(name))


def test_listed_url_verdicts_match_sql(spark, location):
    verdicts_df = queries.url_verdicts(spark, location).withColumn(
        "verdict", F.expr("if(rule IS NULL, NULL, verdict)")
    )
    assert_matches_sql(
        verdicts_df.drop("mined_rule", "confidence"),
        location,
        load_specification("listed_url_verdicts"),
    )


def test_packed_sequences_match_tokenizer_ids(spark, location, word_tokenizer):
    expected = [
        (
            doc_id,
            start // 4096,
            start,
            len(ids[start:][:4096]),
            zlib.crc32(ids[start:][:4096]),
        )
        for doc_id, ids in token_ids_by_document(location, word_tokenizer, 1).items()
        for start in range(0, len(ids), 4096)
    ]
    packed_df = queries.packed_sequences(spark, location)
    simulate_executor_loss(spark)
    assert (
        collect_sorted_rows(
            packed_df, "doc_id", "piece", "start", "length", "ids_crc32"
        )
        == expected
    )
    assert (
        len(set(collect_sorted_rows(packed_df, "sequence_id")))
        <= sum(piece[3] for piece in expected) // 4096 + 2
    )


def test_stored_tokens_cli_matches_tokenizer_ids(
    spark, location, word_tokenizer, tmp_path
):
    ids_by_doc = token_ids_by_document(location, word_tokenizer, 2)
    offsets = accumulate(map(len, ids_by_doc.values()), initial=0)
    expected = [
        (doc_id, offset, len(ids), zlib.crc32(ids))
        for (doc_id, ids), offset in zip(ids_by_doc.items(), offsets)
    ]
    main(["stored_tokens", location, f"{tmp_path}/report"])
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/report")) == expected


def test_quality_model_selects_clean_held_out_documents(spark, large_agency):
    documents_df, labels_df = (
        queries.read_table(spark, large_agency, name)
        for name in ("documents", "labels")
    )
    model = queries.train_quality_model(documents_df, labels_df.where("doc_id % 4 > 0"))
    scored_df = score_quality(
        documents_df.join(labels_df.where("doc_id % 4 = 0"), "doc_id"),
        model,
        queries.CLEAN_GRADE,
    )
    selection_rate = F.avg(is_selected(F.col("tail_probability")).cast("int"))
    rates_by_label = dict(
        scored_df.groupBy(F.expr("quality = 1 AND toxic = 0"))
        .agg(selection_rate)
        .collect()
    )
    assert rates_by_label[True] > 0.99 and rates_by_label[False] < 0.06
