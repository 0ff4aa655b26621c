from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from martwright.llm import decontamination
from martwright.llm.decontamination import (
    cut_contaminated_spans,
    drop_contaminated_documents,
    find_contamination,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text, with_extra_columns
from tests.support.comparing import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(
    text: str | None, items: list[tuple[int | None, str | None]], ngram_size: int
) -> tuple:
    words = split_words(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = split_words(item_text)
        length = min(ngram_size, len(item_words))
        ngrams = {
            item_words[i : i + length] for i in range(len(item_words) - length + 1)
        } - {()}
        for i in (i for i in range(len(words)) if words[i : i + length] in ngrams):
            matched_positions.update(range(i, i + length))
            item_ids.add(item_id)
    return len(words), len(matched_positions), sorted(map(str, item_ids - {None}))


@pytest.mark.parametrize("slice_bytes", [1 << 20, 700])
def test_contamination_matches_brute_force_with_single_or_sliced_broadcast(
    spark, corpus, slice_bytes
):
    rng = random.Random(3)
    items = list(
        enumerate(
            [
                *(random_text(rng, size) for size in (1, 3, 9, 10, 11, 25, 40, 60)),
                *EDGE_CASE_TEXTS,
            ],
            start=5,
        )
    )
    items += [items[5], (100, items[5][1]), (None, "nameless item")]

    def sample_excerpt() -> str:
        excerpt = (rng.choice(items)[1] or "")[rng.choice([0, 0, 9]) :]
        return excerpt.replace(" ", rng.choice([" ", ",\n", "_"])).replace("k", "K")

    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{sample_excerpt()} {random_text(rng, 2)}-{sample_excerpt()}"
            for _ in range(80)
        ),
    ]
    texts += [*items[3][1].split(" ", 1), f"{random_text(rng, 20_000)} {items[6][1]}"]
    result = find_contamination(
        corpus(enumerate(texts), 1),
        make_df(spark, items, ITEMS_SCHEMA),
        slice_bytes=slice_bytes,
    )
    columns = (
        "doc_id",
        "contamination.n_words",
        "contamination.n_hit",
        "contamination.item_ids",
    )
    assert collect_sorted_rows(result, *columns) == [
        (doc_id, *brute_force(text, items, 10)) for doc_id, text in enumerate(texts)
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "hash_stretches",
        lambda data, starts, ends: np.zeros(len(starts), np.uint64),
    )
    items = {"1": b"a b", "2": b"b a", "3": b"A b", "4": b"a b c", "5": b"z"}
    index = decontamination._NgramIndex(
        pa.table({"item_id": list(items), "text": list(items.values())}), 10
    )
    first_positions, last_positions, ngram_ids = index.occurrences(
        decontamination._NormalizedWords(pa.array([b"x y A, b"]))
    )
    assert set(zip(first_positions, last_positions)) == {(2, 3)}
    assert sorted(index.item_ids(ngram_ids)) == ["1", "3"]


def test_shared_preamble_reports_each_item_id_once(spark, corpus):
    preamble = "which of the following is the best answer to the question"
    items = [(item_id, f"{preamble} q{item_id}") for item_id in range(3000)]
    result = find_contamination(
        corpus([(1, f"{preamble}? " * 2000)]), make_df(spark, items, ITEMS_SCHEMA)
    )
    [(n_hit, item_ids)] = collect_sorted_rows(
        result, "contamination.n_hit", "contamination.item_ids"
    )
    assert (n_hit, item_ids) == (11 * 2000, sorted(map(str, range(3000))))


def test_removes_contaminated_spans_or_documents_and_keeps_duplicates_and_null_text(
    spark, corpus
):
    rows = [
        (1, "é: One, two; THREE! end"),
        (2, "one two"),
        (2, "one two"),
        (None, "one two three"),
        (3, None),
    ]
    documents = with_extra_columns(corpus(rows), "contamination", "spans")
    benchmark = make_df(spark, [(1, "one two three")], ITEMS_SCHEMA)
    cleaned = cut_contaminated_spans(documents, benchmark)
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (None, ""),
        (1, "é: ! end"),
        *rows[1:3],
        (3, None),
    ]
    uncontaminated_rows = collect_sorted_rows(
        drop_contaminated_documents(documents, benchmark)
    )
    assert uncontaminated_rows == [
        (*row, "contamination", "spans") for row in (*rows[1:3], rows[4])
    ]


def test_empty_tables(spark, corpus):
    assert collect_sorted_rows(
        drop_contaminated_documents(
            corpus([(1, "text")]), make_df(spark, [], ITEMS_SCHEMA)
        )
    ) == [(1, "text")]
    assert (
        collect_sorted_rows(
            find_contamination(corpus([]), make_df(spark, [(1, "text")], ITEMS_SCHEMA))
        )
        == []
    )
