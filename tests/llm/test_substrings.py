from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from martwright.llm.batches import map_batches
from martwright.llm.buckets import Exchange
from martwright.llm.run_index import RunIndex
from martwright.llm.substrings import remove_repeated_passages, find_repeated_spans
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_extra_columns

STRINGS = st.lists(
    st.tuples(st.integers(0, 2), st.text("ab\x00", min_size=1, max_size=20)),
    min_size=1,
    max_size=12,
)


def as_matrix(
    strings: list[tuple[int, str]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    matrix = np.array(
        [list(text.encode().ljust(20, b"\0")) for _, text in strings], np.uint8
    )
    return (
        matrix,
        np.array([len(text) for _, text in strings]),
        np.array([collection for collection, _ in strings]),
    )


def brute_force(
    rows: list[tuple[int, str | None]], window_size: int
) -> dict[int, list[tuple[int, int]]]:
    seen, spans = set(), {}
    for doc_id, text in sorted(dict(rows).items()):
        data = (text or "").encode()
        windows, duplicate_mask = [
            data[i : i + window_size] for i in range(len(data) - window_size + 1)
        ], bytearray(len(data))
        for i, window in enumerate(windows):
            if window in seen:
                duplicate_mask[i : i + window_size] = b"x" * window_size
        seen.update(windows)
        if doc_spans := [match.span() for match in re.finditer(b"x+", duplicate_mask)]:
            spans[doc_id] = doc_spans
    return spans


def make_repetitive_corpus(seed: int) -> list[tuple[int, str | None]]:
    rng = random.Random(seed)
    passages = [random_text(rng, rng.randint(4, 40)) for _ in range(12)]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ab" * 400,
        "xx" + "ab" * 90,
        random_text(rng, 30_000) + passages[0],
    ]
    for _ in range(150):
        parts = (
            rng.choice(passages)[rng.randint(0, 30) :] + random_text(rng, 3)
            for _ in range(3)
        )
        texts.append(random_text(rng, 5) + "".join(parts))
    texts += [texts[-1]] * 40
    return list(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))


@settings(max_examples=200, deadline=None, database=None)
@given(STRINGS, STRINGS, st.integers(1, 25))
def test_matching_statistics_returns_longest_matches_within_collection(
    strings, patterns, limit
):
    actual = RunIndex(*as_matrix(strings)).matching_statistics(
        *as_matrix(patterns), limit
    )
    for row, (collection, pattern) in zip(actual, patterns):
        indexed_text = "|".join(
            text for text_collection, text in strings if text_collection == collection
        )
        offsets = range(len(pattern) + 1)
        expected = [
            max(end - start for end in offsets if pattern[start:end] in indexed_text)
            for start in range(len(pattern))
        ]
        assert row[: len(pattern)].tolist() == [
            min(length, limit) for length in expected
        ]


def test_duplicates_do_not_increase_index_run_count():
    single_index, repeated_index = (
        RunIndex(*as_matrix([(0, "abracadabra")] * copies)) for copies in (1, 200)
    )
    assert (repeated_index.size, repeated_index.runs) == (
        200 * single_index.size,
        single_index.runs,
    )


@pytest.mark.parametrize(
    ("size", "hot_occurrences"), [(50, 2048), (50, 3), (5, 20), (121, 2048)]
)
def test_repeated_spans_match_brute_force(corpus, size, hot_occurrences):
    rows = make_repetitive_corpus(size)
    actual = find_repeated_spans(corpus(rows), size, hot_occurrences).collect()
    assert {doc_id: list(map(tuple, spans)) for doc_id, spans in actual} == brute_force(
        rows, size
    )


def test_handles_edge_case_rows_and_column_name_collisions(corpus):
    passage = "x" * 24 + "0123456789" + "y" * 15
    rows = [
        *[(1, passage + "é")] * 2,
        (None, passage + "é"),
        (2, f"<{passage}è>"),
        (3, None),
        (4, passage),
    ]
    actual = remove_repeated_passages(
        with_extra_columns(corpus(rows), "spans", "kept", "bucket")
    ).collect()
    assert sorted(
        (row.doc_id or 0, bytes(row.kept), list(map(tuple, row.removed)))
        for row in actual
    ) == [
        (0, f"{passage}é".encode(), []),
        (1, f"{passage}é".encode(), []),
        (1, f"{passage}é".encode(), []),
        (2, b"<\xa8>", [(1, 51)]),
        (3, b"", []),
        (4, passage.encode(), []),
    ]
    assert {(row.spans, row.bucket) for row in actual} == {("spans", "bucket")}


def test_spans_are_removed_per_text_when_doc_ids_collide(corpus):
    passage, other_passage = (random_text(random.Random(seed), 30) for seed in (1, 2))
    result_df = remove_repeated_passages(
        corpus(
            [
                (1, passage),
                (2, f"<{passage}>"),
                (2, other_passage),
                (3, f"[{other_passage}]"),
            ]
        )
    )
    actual = sorted(
        (row.doc_id, bytes(row.kept).decode()) for row in result_df.collect()
    )
    assert actual == [(1, passage), (2, "<>"), (2, other_passage), (3, "[]")]


def test_empty_input_returns_no_rows(corpus):
    assert remove_repeated_passages(corpus([])).collect() == []


def test_multi_stage_exchange_groups_records_by_bucket(spark):
    exchange = Exchange(
        np.dtype([("bucket", "<u4"), ("value", "<i8")]), buckets=50, fan_out=4
    )

    def emit_records(batches):
        for values in (batch["id"].to_numpy() for batch in batches):
            yield exchange.records(bucket=values % 50, value=values)

    def collect_bucket_values(batches):
        for records in exchange.groups(batches):
            yield pa.record_batch({"values": [sorted(records["value"].tolist())]})

    groups_df = map_batches(
        exchange.shuffle(spark.range(1000), emit_records),
        collect_bucket_values,
        "values array<long>",
    )
    assert sorted(row["values"] for row in groups_df.collect()) == [
        list(range(start, 1000, 50)) for start in range(50)
    ]
