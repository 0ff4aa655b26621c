from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm.packing import pack_documents, assign_chunks_to_sequences
from martwright.llm.patterns import (
    enumerate_patterns,
    fit_repeats,
    plan_sequences,
    round_repeats,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text, with_extra_columns
from tests.support.comparing import sort_rows, collect_sorted_rows

PIECES_SCHEMA = "doc_id long, piece int, length long"


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 3, 50, 10**12]), min_size=1, max_size=20),
    st.integers(1, 5),
)
def test_packing_plan_covers_histogram_exactly(counts, max_chunks):
    histogram = np.array([0, *counts])
    packed_counts = np.zeros(len(counts) + 1, np.int64)
    for parts, repeats in plan_sequences(histogram, max_chunks):
        assert repeats > 0 and sum(length * count for length, count in parts) <= len(
            counts
        )
        for length, count in parts:
            packed_counts[length] += count * repeats
    assert packed_counts.tolist() == histogram.tolist()


def test_least_squares_finds_patterns_missed_by_best_fit():
    # Best-fit decreasing would pack 5 + 5 together and need 1,084 sequences.
    assert plan_sequences(np.bincount([5, 4, 3] * 1000, minlength=13), 3)[0] == (
        ((5, 1), (4, 1), (3, 1)),
        1000,
    )


def test_fitted_patterns_cover_most_of_large_corpus_with_minimal_padding():
    lengths = np.random.default_rng(1).lognormal(5.5, 1, 500_000).astype(int) % 2048 + 1
    histogram = np.bincount(lengths, minlength=2049)
    patterns = enumerate_patterns(histogram, 5)
    min_sequences = lengths.sum() / 2048
    fitted, _ = round_repeats(patterns, fit_repeats(patterns, histogram), histogram)
    assert sum(pattern.repeats for pattern in fitted) > 0.8 * min_sequences
    assert (
        sum(pattern.repeats for pattern in plan_sequences(histogram))
        < 1.001 * min_sequences
    )


def test_packing_round_trips_all_document_tokens(corpus, word_tokenizer):
    rng = random.Random(2)
    tokenizer = Tokenizer.from_file(word_tokenizer)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 63,
        "a " * 64,
        random_text(rng, 5000),
        *(random_text(rng, n) for n in range(40)),
    ]
    rows = [*enumerate(texts), (None, "nameless")]
    chunks_by_doc = defaultdict(dict)
    for _, ids, parts in pack_documents(
        with_extra_columns(corpus(rows), "ids", "length"), word_tokenizer, 1, 64
    ).collect():
        assert len(ids) == 4 * sum(part.length for part in parts) <= 4 * 64
        for offset, length, doc_id, chunk_index in parts:
            chunks_by_doc[doc_id][chunk_index] = np.frombuffer(ids, "<u4")[
                offset : offset + length
            ].tolist()
    for doc_id, text in rows:
        expected = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert chunks_by_doc[doc_id] == {
            i // 64: expected[i : i + 64] for i in range(0, len(expected), 64)
        }


def test_equal_length_and_duplicate_chunks_get_distinct_slots(spark, as_if_large):
    rows = [
        *((doc_id, 0, 3) for doc_id in range(900)),
        *[(None, 0, 7)] * 100,
        *[(5, 0, 4)] * 400,
    ]
    assignments = assign_chunks_to_sequences(
        with_extra_columns(make_df(spark, rows, PIECES_SCHEMA), "offset", "count"), 10
    )
    assert collect_sorted_rows(assignments, "doc_id", "piece", "length") == sort_rows(
        rows
    )
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        assignments, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert end_offsets == dict.fromkeys(range(500), 10)


@pytest.mark.parametrize("length", [None, 11])
def test_rejects_null_or_oversized_chunk_length(spark, length):
    with pytest.raises(ValueError, match="from 1 to 10"):
        assign_chunks_to_sequences(make_df(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_empty_corpus(corpus, word_tokenizer):
    assert pack_documents(corpus([]), word_tokenizer, 1, 64).collect() == []
