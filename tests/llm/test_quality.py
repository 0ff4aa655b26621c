"""Tests for quality scoring. All low-quality and toxic texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest

from martwright.llm.ordinal import SparseRows, fit_ordinal
from martwright.llm.quality import fit_quality_model, score_quality, select_by_quality
from tests.llm.support import EDGE_CASE_TEXTS, make_df, random_text, with_extra_columns
from tests.support.comparing import collect_sorted_rows

RATINGS_SCHEMA = "doc_id long, grade int"


def make_graded_texts(seed: int, count: int) -> list[tuple[str, int]]:
    rng, texts = random.Random(seed), []
    for grade in rng.choices([1, 3, 4], k=count):
        text = random_text(rng, rng.randint(20, 60))
        texts.append(
            ({1: f"{text} nitwit", 3: text.replace(" ", "$$ "), 4: text}[grade], grade)
        )
    return texts


def test_fit_ordinal_recovers_true_weights_and_thresholds():
    rng = np.random.default_rng(1)
    weights = np.array([0, 2.0, -1.5, 1.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    dense_features = np.column_stack(
        [np.ones(20_000, bool), rng.random((20_000, 3)) < 0.4]
    )
    grades = np.searchsorted(
        thresholds, dense_features @ weights + rng.logistic(size=len(dense_features))
    )
    column_indices = np.nonzero(dense_features)[1]
    features = SparseRows(
        np.append(0, np.cumsum(dense_features.sum(axis=1))),
        column_indices,
        np.ones(len(column_indices), np.float32),
    )
    model = fit_ordinal([features], grades, width=4, ridge=1e-6, steps=200)
    np.testing.assert_allclose(
        [*model.weights, *model.thresholds], [*weights, *thresholds], atol=0.12
    )
    assert model.expected_grade(model.at_least(features)).mean() == pytest.approx(
        grades.mean(), abs=0.02
    )


def test_model_predicts_held_out_grades_and_scores_edge_cases(spark, corpus):
    training = make_graded_texts(1, 300)
    held_out = make_graded_texts(2, 100) + [(random_text(random.Random(3), 50_000), 4)]
    texts, grades = ([*enumerate(column)] for column in zip(*training))
    ratings_df = make_df(
        spark,
        [*grades, *grades[:9], (0, 4), (None, 1), (5, None), (999, 2)],
        RATINGS_SCHEMA,
    )
    model = fit_quality_model(
        with_extra_columns(corpus([*texts, *texts[:9], (None, "x")]), "grade", "size"),
        ratings_df,
    )
    assert model.grades.tolist() == [1, 3, 4]

    documents_df = with_extra_columns(
        corpus(enumerate([*(text for text, _ in held_out), *EDGE_CASE_TEXTS])),
        "expected_grade",
    )
    scores = sorted(
        score_quality(documents_df, model, 4)
        .select("doc_id", "expected_grade", "tail_probability")
        .collect()
    )
    assert all(
        1 <= grade <= 4 and 0 <= tail_probability <= 1
        for _, grade, tail_probability in scores
    )
    assert (
        np.mean(
            [
                round(score.expected_grade) == grade
                for score, (_, grade) in zip(scores, held_out)
            ]
        )
        > 0.95
    )
    selected_ids = {
        doc_id
        for doc_id, _ in collect_sorted_rows(
            select_by_quality(documents_df, model, 4), "doc_id", "expected_grade"
        )
    }
    assert selected_ids & set(range(len(held_out) + 5)) == {
        doc_id for doc_id, (_, grade) in enumerate(held_out) if grade == 4
    }


def test_model_generalizes_to_unseen_form_of_predictive_word(spark, corpus):
    rng = random.Random(4)
    suffixes = ("s", "ted", "tery", "tish", "ty")
    texts = [
        random_text(rng, 40) + f" nitwit{rng.choice(suffixes)}" * (n % 2)
        for n in range(200)
    ]
    model = fit_quality_model(
        corpus(enumerate(texts)),
        make_df(spark, [(n, 1 - n % 2) for n in range(200)], RATINGS_SCHEMA),
    )
    clean_text = random_text(rng, 40)
    assert collect_sorted_rows(
        select_by_quality(
            corpus([(1, clean_text), (2, f"{clean_text} Nitwitdom")]), model, 1
        ),
        "doc_id",
    ) == [(1,)]


@pytest.mark.parametrize("bound", [{"max_examples": 4}, {"max_bytes": 45}])
def test_training_sample_respects_size_limits(spark, corpus, bound):
    documents_df = corpus((n, "ten bytes.") for n in range(30))
    ratings_df = make_df(spark, enumerate(range(30)), RATINGS_SCHEMA)
    assert len(fit_quality_model(documents_df, ratings_df, **bound).grades) == 4


def test_oversized_and_duplicate_documents_do_not_exhaust_sample_budget(spark, corpus):
    rows = [(n, "ten bytes." if n % 2 else "long " * 500) for n in range(30)] + [
        (1, "ten bytes.")
    ] * 500
    model = fit_quality_model(
        corpus(rows),
        make_df(spark, enumerate(range(30)), RATINGS_SCHEMA),
        max_bytes=2000,
    )
    assert model.grades.tolist() == list(range(1, 30, 2))


def test_handles_single_grade_empty_ratings_and_empty_corpus(spark, corpus):
    documents_df = corpus([(1, "text"), (2, None)])
    constant_model, untrained_model = (
        fit_quality_model(documents_df, make_df(spark, rows, RATINGS_SCHEMA))
        for rows in ([(1, 2), (2, 2)], [])
    )
    assert (
        collect_sorted_rows(
            score_quality(documents_df, constant_model, 3),
            "expected_grade",
            "tail_probability",
        )
        == [(2, 0)] * 2
    )
    assert (
        collect_sorted_rows(
            score_quality(documents_df, untrained_model, 3),
            "expected_grade",
            "tail_probability",
        )
        == [(None, None)] * 2
    )
    assert collect_sorted_rows(select_by_quality(documents_df, untrained_model, 3)) == [
        (1, "text")
    ]
    assert collect_sorted_rows(select_by_quality(corpus([]), constant_model, 2)) == []
