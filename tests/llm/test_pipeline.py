"""End-to-end pipeline tests on synthetic clean, low-quality and toxic text, with data for each stage to remove."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from martwright.session import materialize
from tests.llm.support import make_df, random_text, with_extra_columns
from tests.support.comparing import collect_sorted_rows

DOCUMENTS_SCHEMA = "doc_id long, text string, n_chars long"
LABELS_SCHEMA = "doc_id long, quality int, toxic int"


@pytest.fixture
def tables(spark, tmp_path):
    def write_inputs(
        documents: list[tuple], labels: list[tuple], benchmark: list[tuple]
    ) -> str:
        df = with_extra_columns(
            make_df(spark, documents, DOCUMENTS_SCHEMA),
            "n_lines",
            "fingerprint",
            "tail_probability",
            "piece",
        )
        df.write.parquet(f"{tmp_path}/documents.parquet")
        make_df(spark, labels, LABELS_SCHEMA).write.parquet(
            f"{tmp_path}/labels.parquet"
        )
        make_df(spark, benchmark, "item_id long, text string").write.parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_removes_only_targeted_content(spark, tables):
    rng = random.Random(7)
    clean_texts = {doc_id: random_text(rng, 200) for doc_id in range(60)}
    question = random_text(rng, 12)
    texts = {
        doc_id: f"{text}\nAll rights reserved" for doc_id, text in clean_texts.items()
    }
    texts |= {
        doc_id: random_text(rng, 200).replace(" ", "## ") + "\nAll rights reserved"
        for doc_id in range(100, 120)
    }
    texts |= {
        doc_id: random_text(rng, 200) + " nitwit" * 9 + "\nAll rights reserved"
        for doc_id in range(200, 220)
    }
    labels = [
        (doc_id, int(doc_id // 100 != 1), int(doc_id >= 200))
        for doc_id in texts
        if doc_id % 10
    ] + [(0, None, 0)]
    texts |= {
        300: texts[1].replace(" ", "  ", 5),
        301: f"{random_text(rng, 200)} {question}",
        302: None,
        303: "",
    }
    rows = [*texts.items(), (2, texts[2]), (None, texts[3])]
    location = tables(
        [(doc_id, text, None) for doc_id, text in rows], labels, [(1, question)]
    )

    stage_dfs = [spark.read.parquet(f"{location}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], location)))
    remaining_bad_ids = [
        {doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")} - set(clean_texts)
        for df in stage_dfs[1:]
    ]
    assert remaining_bad_ids == [
        {None, 300, 301},
        {None, 300, 301},
        {301},
        set(),
        set(),
    ]
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    expected = [(doc_id, text, len(text)) for doc_id, text in clean_texts.items()]
    assert collect_sorted_rows(stage_dfs[-2], "doc_id", "text", "n_chars") == expected
    assert collect_sorted_rows(stage_dfs[-1], "doc_id") == [row[:1] for row in expected]


def test_empty_tables(spark, tables):
    assert corpus_pipeline.run(spark, tables([], [], [])).collect() == []
