from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from martwright.llm.sketches import (
    DEFAULT_CELLS,
    compare_corpora,
    compare_fingerprints,
    compare_versions,
    fingerprint,
    paragraph_digest,
)
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text, with_extra_columns
from tests.support.comparing import collect_sorted_rows

VERSIONS_SCHEMA = "old string, new string"


def digests(text: str | None) -> set[int]:
    return {
        paragraph_digest(line)
        for line in (text or "").split("\n")
        if line.encode().strip()
    }


def test_version_diffs_match_paragraph_set_differences(spark):
    rng = random.Random(5)
    paragraphs = [random_text(rng, 6) for _ in range(20_000)]
    rows = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\nb\na", " b\r\n\na")
    ] * 2
    for size in (*range(1, 60), 10_000):
        rows.append(
            tuple("\n".join(rng.sample(paragraphs[: 2 * size], size)) for _ in range(2))
        )
    diff_df = compare_versions(
        with_extra_columns(make_df(spark, rows, VERSIONS_SCHEMA), "change", "cells"),
        "old",
        "new",
        "change",
    )
    actual = diff_df.collect()
    assert len(actual) == len(rows)
    for old, new, change, _ in actual:
        before, after = digests(old), digests(new)
        assert (change.removed, change.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert change.likeness == (
            len(before & after) / len(before | after) if before | after else 1
        )
        assert (change.old_fingerprint == change.new_fingerprint) == (before == after)
    assert {DEFAULT_CELLS, 2 * DEFAULT_CELLS, 4 * DEFAULT_CELLS} < {
        row.change.cells for row in actual
    }


def test_stored_fingerprints_decode_small_edit_but_not_full_rewrite(spark):
    lines = [f"paragraph {number}" for number in range(5000)]
    old = "\n".join(lines)
    versions_df = make_df(
        spark,
        [
            (old, old.replace("paragraph 77\n", "edited\n")),
            (old, old.upper()),
            (old, None),
        ],
        VERSIONS_SCHEMA,
    )
    fingerprints_df = versions_df.select(
        fingerprint("old").alias("old"),
        F.when(versions_df.new.isNotNull(), fingerprint("new")).alias("new"),
    )
    edit_diff, rewrite_diff, null_diff = (
        row[0]
        for row in fingerprints_df.select(compare_fingerprints("old", "new")).collect()
    )
    assert tuple(edit_diff) == (
        [paragraph_digest("paragraph 77")],
        [paragraph_digest("edited")],
        4999,
        4999 / 5001,
    )
    assert rewrite_diff is None and null_diff is None


def test_stored_fingerprints_are_comparable_only_when_sizes_match(spark):
    sizes_df = make_df(
        spark,
        [(1, 24, 24), (2, 48, 48), (3, 24, 48), (4, 24, 24)],
        "id int, old int, new int",
    ).coalesce(1)
    old, new = (
        F.when(F.col(column) == 24, fingerprint(F.lit(text), 24)).otherwise(
            fingerprint(F.lit(text), 48)
        )
        for column, text in (("old", "a\nb"), ("new", "a"))
    )
    actual = collect_sorted_rows(
        sizes_df.select(
            "id", compare_fingerprints(old, new)["likeness"].alias("likeness")
        )
    )
    assert actual == [(1, 0.5), (2, 0.5), (3, None), (4, 0.5)]


def test_compare_corpora_sizes_sketches_per_document(corpus, as_if_large):
    long_text = "\n".join(f"paragraph {number}" for number in range(40))
    old = {**dict(enumerate(EDGE_CASE_TEXTS)), 20: long_text, 21: long_text, 22: "gone"}
    new = {
        **dict(enumerate(EDGE_CASE_TEXTS[::-1])),
        20: long_text + "\nmore",
        21: long_text.upper(),
        23: "new",
    }
    corpus_dfs = (
        with_extra_columns(
            corpus([*version.items(), *version.items(), (None, "x")]), "old", "rows"
        )
        for version in (old, new)
    )
    actual = collect_sorted_rows(
        compare_corpora(*corpus_dfs), "doc_id", "removed", "added", "cells"
    )
    assert [row[0] for row in actual] == sorted({*old, *new})
    for doc_id, removed, added, cells in actual:
        before = digests(old.get(doc_id))
        after = digests(new.get(doc_id))
        assert (removed, added, cells > DEFAULT_CELLS) == (
            sorted(before - after),
            sorted(after - before),
            doc_id == 21,
        )


def test_handles_empty_input_and_rejects_invalid_cell_count(spark, corpus):
    assert compare_corpora(corpus([]), corpus([])).collect() == []
    assert (
        compare_versions(
            make_df(spark, [], VERSIONS_SCHEMA), "old", "new", "change"
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="multiple"):
        fingerprint("old", cells=10)
