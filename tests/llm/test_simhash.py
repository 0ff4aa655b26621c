from __future__ import annotations

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from martwright.llm.simhash import (
    drop_near_duplicates,
    compute_simhash,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text, with_extra_columns
from tests.support.comparing import collect_sorted_rows


def reference_fingerprint(text: str) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda match: match[0].lower(), text)
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while not np.array_equal(
        labels, next_labels := np.where(adjacency, labels, len(labels)).min(axis=1)
    ):
        labels = next_labels
    return labels.tolist()


def flip_random_bits(
    rng: random.Random, value: int, count: int, among: int = 64
) -> int:
    return value ^ sum(1 << bit for bit in rng.sample(range(among), count))


def test_simhash_matches_reference_implementation():
    rng = random.Random(1)
    for text in (
        *EDGE_CASE_TEXTS[1:],
        "a b c d e",
        "a a a a a a b",
        *(random_text(rng, size) for size in (3, 4, 40_000)),
    ):
        assert compute_simhash(text.encode(), 4) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    ("max_distance", "segments"), [(4, None), (4, 2), (3, 6), (0, None)]
)
def test_groups_match_brute_force_with_chains_skew_and_duplicates(
    spark, as_if_large, max_distance, segments
):
    rng = random.Random(max_distance)
    values = [rng.getrandbits(64) for _ in range(100)]
    values += [
        flip_random_bits(rng, value, rng.randint(0, max_distance + 2))
        for value in values * 3
    ]
    for _ in range(20):
        values.append(flip_random_bits(rng, values[-1], max_distance))
    values += [
        flip_random_bits(rng, values[0], rng.randint(1, 14), among=30)
        for _ in range(700)
    ] + [0] * 600
    rng.shuffle(values)
    fingerprints = np.array(values, np.uint64)
    fingerprints_df = make_df(
        spark,
        enumerate(fingerprints.view(np.int64).tolist()),
        "doc_id long, fingerprint long",
    )
    actual = collect_sorted_rows(
        group_fingerprints(fingerprints_df, max_distance, segments),
        "doc_id",
        "component_id",
    )
    assert actual == list(enumerate(reference_components(fingerprints, max_distance)))


def test_keeps_one_document_per_near_duplicate_group(corpus):
    base_text, other_text = (random_text(random.Random(seed), 3000) for seed in (1, 2))
    rows = [
        (5, base_text),
        (3, base_text + " end"),
        (4, other_text),
        (4, other_text),
        (None, "lost"),
        (7, None),
        (6, " \n"),
    ]
    documents_df = with_extra_columns(
        corpus(rows), "fingerprint", "component_id", "node"
    )
    groups = collect_sorted_rows(
        find_near_duplicate_groups(documents_df), "doc_id", "component_id"
    )
    assert groups == [(3, 3), (4, 4), (4, 4), (5, 3), (6, 6), (7, 6)]
    deduplicated = collect_sorted_rows(
        drop_near_duplicates(documents_df), "doc_id", "fingerprint"
    )
    assert deduplicated == [(doc_id, "fingerprint") for doc_id in (3, 4, 6)]


def test_duplicate_doc_id_does_not_merge_unrelated_texts(corpus, as_if_large):
    text_a, text_b, text_c = (
        random_text(random.Random(seed), 3000) for seed in (1, 2, 3)
    )
    rows = [
        (0, text_a + " end"),
        (1, text_a),
        (1, text_b),
        (1, text_c),
        *[(1, text_c + " ")] * 3,
        (2, text_b),
    ]
    documents_df = with_extra_columns(corpus(rows), "row", "count")
    assert set(
        collect_sorted_rows(
            find_near_duplicate_groups(documents_df), "doc_id", "component_id"
        )
    ) == {(0, 0), (1, 0), (1, 1), (2, 1)}
    deduplicated = collect_sorted_rows(drop_near_duplicates(documents_df))
    assert deduplicated == sorted(
        (*row, "row", "count") for row in (rows[0], rows[2], rows[4])
    )


def test_empty_input_returns_no_rows(corpus):
    assert collect_sorted_rows(drop_near_duplicates(corpus([]))) == []
