from __future__ import annotations

import random
from collections import defaultdict

import pytest

from martwright.llm.lines import drop_repeated_lines, build_keep_bitmaps
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_extra_columns
from tests.support.comparing import collect_sorted_rows


def brute_force(
    rows: list[tuple[int, str | None]], min_documents: int, keep_first: bool
) -> list[tuple]:
    locations_by_line = defaultdict(list)
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            locations_by_line[line.encode().strip().lower()].append((doc_id, position))
    frequent = (
        locations
        for key, locations in locations_by_line.items()
        if key and len(dict(locations)) >= min_documents
    )
    dropped = {
        location
        for locations in frequent
        for location in sorted(locations)[keep_first:]
    }
    result = []
    for doc_id, text in sorted(rows):
        lines = (text or "").split("\n")
        retained_lines = [
            line
            for position, line in enumerate(lines)
            if (doc_id, position) not in dropped
        ]
        result.append(
            (
                doc_id,
                text and "\n".join(retained_lines),
                len(lines),
                len(lines) - len(retained_lines),
            )
        )
    return result


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(2, True), (10, False), (1, True), (70, True)]
)
def test_line_dedup_matches_brute_force_across_ranges_and_batches(
    corpus, configure, as_if_large, min_documents, keep_first
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(min_documents)
    lines = [
        *(random_text(rng, 3) for _ in range(60)),
        *["Menu", " menu\r", "MENU\x0b"] * 10,
        "É",
        "é",
        " ",
        "",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("\n".join(rng.choices(lines, k=rng.randint(1, 9))) for _ in range(120)),
    ]
    rows = list(enumerate([*texts, "again\n" * 40, "\n".join(lines * 20)], start=-5))
    actual = collect_sorted_rows(
        drop_repeated_lines(corpus(rows), min_documents, keep_first)
    )
    assert actual == brute_force(rows, min_documents, keep_first)


def test_keep_bitmap_stores_only_run_boundaries(corpus):
    rows = [(1, "a\nb"), (2, "\n".join(["a", "b", *map(str, range(100_000)), "a"]))]
    assert collect_sorted_rows(build_keep_bitmaps(corpus(rows))) == [
        (2, [0, 2, 100_002, 100_003])
    ]


def test_removes_alternating_duplicate_lines_from_long_document(corpus):
    lines = [str(i) for i in range(150_000)]
    cleaned = drop_repeated_lines(corpus([(1, "menu"), (2, "\nmenu\n".join(lines))]))
    assert collect_sorted_rows(cleaned, "doc_id", "text") == [
        (1, "menu"),
        (2, "\n".join(lines)),
    ]


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(corpus):
    documents = with_extra_columns(
        corpus([(1, "a\nb"), (1, "a\nb"), (None, "a\nb"), (2, "b")]),
        "flips",
        "position",
        "n_lines",
    )
    result = drop_repeated_lines(documents)
    assert collect_sorted_rows(result, "doc_id", "text", "n_lines") == [
        (None, "a\nb", 2),
        *[(1, "a\nb", 2)] * 2,
        (2, "", 1),
    ]
    assert result.columns == [*documents.columns, "n_dropped"]


def test_drops_correct_lines_when_different_texts_share_doc_id(corpus, as_if_large):
    rows = [
        (1, "menu\nfirst"),
        (1, "menu\nfirst"),
        (1, "second\nmenu"),
        (None, "menu"),
        (1, None),
        (2, "third"),
    ]
    documents = with_extra_columns(corpus(rows), "digest", "number", "row")
    result = drop_repeated_lines(documents, keep_first=False, with_counts=False)
    expected = [
        (None, "menu"),
        (1, None),
        (1, "first"),
        (1, "first"),
        (1, "second"),
        (2, "third"),
    ]
    assert collect_sorted_rows(result) == [
        (*row, "digest", "number", "row") for row in expected
    ]
    assert result.dtypes == documents.dtypes


def test_empty_corpus(corpus):
    assert collect_sorted_rows(drop_repeated_lines(corpus([]))) == []
