"""Train an ordinal quality model on hashed text features and score a corpus with it.

The features are words, stems and style features: word shapes (the character classes and punctuation in each word),
repetitiveness and shortness. Feature extraction runs on Spark. The model is fitted on a bounded sample of the rated
documents and has a fixed size, so scoring takes a single scan with no shuffle.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import (
    is_group_start,
    hash_stretches,
    mix64,
    lengths_to_offsets,
    find_true_runs,
)
from martwright.llm.batches import (
    Batches,
    split_batches,
    apply_arrow_udf,
    get_binary_buffers,
    map_batches,
    temp_column_name,
    encode_utf8,
)
from martwright.llm.ordinal import OrdinalModel, SparseRows, fit_ordinal
from martwright.session import materialize

FEATURE_BITS = 20

# Stem by truncating to a byte prefix, so word forms unseen in training share a feature with forms that were seen.
_STEM_BYTES = 6

# Reserve the lowest feature indices for style features to avoid hash collisions with rare words.
_TRAIT_FEATURES = 1 << 16
_TRAIT_VALUE = 0.1
_STEPS = np.array([1 / 16, 1 / 8, 1 / 4, 1 / 2, 3 / 4, 7 / 8])
_SCORES_SCHEMA = "struct<expected_grade: double, tail_probability: double>"

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_LETTER = np.array([byte >= 0x80 or chr(byte).isalpha() for byte in range(256)])
_CHAR_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    *string.punctuation,
)
_CHAR_CLASS_BITS = np.array(
    [
        sum(
            (chr(byte) in char_class) << bit
            for bit, char_class in enumerate(_CHAR_CLASSES)
        )
        for byte in range(256)
    ]
)


def fit_quality_model(
    documents: DataFrame,
    ratings: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 48 << 20,
    ridge: float = 0.001,
    steps: int = 200,
) -> OrdinalModel:
    """Fit an ordinal model to the numeric `grade` of each `doc_id` in `ratings`. Higher grades are better.

    The model trains on full texts, sampled by a hash of the id. The sample is capped at `max_examples` documents and
    `max_bytes` of text to bound the data collected to the driver. Texts larger than 1% of `max_bytes` are sampled
    last, so they cannot use up the budget ahead of smaller ones.

    Ratings with a null or no matching document are ignored. A document with several ratings gets the lowest. Documents
    are deduplicated by id, keeping the text that sorts first. With only one distinct grade, the model always predicts
    it. With no training examples, the model has no grades.
    """
    labels = (
        ratings.select("doc_id", "grade")
        .dropna()
        .groupBy("doc_id")
        .agg(F.min("grade").alias("grade"))
    )
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.join(documents.select("doc_id"), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    texts = documents.select("doc_id", encode_utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    texts = texts.select(
        F.col("doc_id").cast("long"), F.col("grade").cast("double"), "text"
    )
    texts = texts.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))
    schema = (
        "doc_id long, grade double, size long, columns array<int>, values array<float>"
    )
    examples = materialize(map_batches(texts, _featurize_batches, schema))

    priority_order = [F.col("size") > max_bytes // 100, *sample_order]
    sizes = (
        examples.select("doc_id", "size").orderBy(*priority_order).limit(max_examples)
    )
    within_budget = sizes.withColumn(
        "total", F.sum("size").over(Window.orderBy(*priority_order))
    ).where(F.col("total") <= max_bytes)
    sample = (
        examples.join(F.broadcast(within_budget.select("doc_id")), "doc_id")
        .toArrow()
        .sort_by("doc_id")
    )
    feature_blocks = [_rows(batch) for batch in sample.to_batches(2048) if len(batch)]
    return fit_ordinal(
        feature_blocks, sample["grade"].to_numpy(), 1 << FEATURE_BITS, ridge, steps
    )


def score_quality(
    documents: DataFrame, model: OrdinalModel, min_grade: float
) -> DataFrame:
    """Add `expected_grade` and `tail_probability`, the probability that the grade is at least `min_grade`.

    Each row is scored independently on its full text. Null text is treated as empty. Both scores are null if the model
    has no grades.
    """
    scores_col = temp_column_name()
    scored = documents.withColumn(
        scores_col, _predict_scores(documents, model, min_grade)
    )
    return scored.withColumns(
        {
            field: F.col(scores_col)[field]
            for field in scored.schema[scores_col].dataType.names
        }
    ).drop(scores_col)


def is_selected(
    tail_probability: Column, text: Column | str = "text", min_probability: float = 0.5
) -> Column:
    """Return whether the text is non-blank and `tail_probability` (1.0 if null) is at least `min_probability`."""
    return F.coalesce(text, F.lit("")).rlike(r"\S") & (
        F.coalesce(tail_probability, F.lit(1.0)) >= min_probability
    )


def select_by_quality(
    documents: DataFrame,
    model: OrdinalModel,
    min_grade: float,
    min_probability: float = 0.5,
) -> DataFrame:
    """Filter documents with `is_selected`, leaving their columns unchanged."""
    tail_probability = _predict_scores(documents, model, min_grade)["tail_probability"]
    return documents.where(
        is_selected(tail_probability, min_probability=min_probability)
    )


def extract_text_features(texts: pa.Array) -> SparseRows:
    """Extract hashed features from UTF-8 texts.

    Words and stems are weighted by the square root of their relative frequency, so a few informative terms still
    matter in a long text. Style features are thermometer-encoded, with one feature per `_STEPS` threshold reached, to
    distinguish dominant patterns from occasional ones.
    """
    data, offsets = get_binary_buffers(texts)
    all_rows = np.arange(len(texts))

    starts, ends = find_true_runs(_IS_LETTER.take(data), offsets)
    lowercased = _LOWER_CASE.take(data)
    word_counts = np.diff(np.searchsorted(starts, offsets))
    word_rows, word_columns, word_freqs = _compute_term_frequencies(
        word_counts, _word_feature_indices(hash_stretches(lowercased, starts, ends))
    )
    stem_hashes = mix64(
        hash_stretches(lowercased, starts, np.minimum(ends, starts + _STEM_BYTES))
    )
    stem_rows, stem_columns, stem_freqs = _compute_term_frequencies(
        word_counts, _word_feature_indices(stem_hashes)
    )

    starts, _ = find_true_runs(data > ord(" "), offsets)
    char_class_masks = (
        np.bitwise_or.reduceat(_CHAR_CLASS_BITS.take(data), starts)
        if len(starts)
        else starts
    )
    shape_rows, shapes, shape_freqs = _compute_term_frequencies(
        np.diff(np.searchsorted(starts, offsets)), char_class_masks
    )

    max_word_freqs = np.zeros(len(texts))
    np.maximum.at(max_word_freqs, word_rows, word_freqs)
    repetition_ratios = 1 - np.bincount(word_rows, minlength=len(texts)) / np.maximum(
        word_counts, 1
    )
    text_stats = [
        np.ones(len(texts)),
        max_word_freqs,
        repetition_ratios,
        4 / np.maximum(word_counts, 1),
    ]
    style_rows = np.concatenate([shape_rows, *(all_rows for _ in text_stats)])
    style_ids = np.append(
        shapes, np.repeat(-1 - np.arange(len(text_stats)), len(texts))
    )
    active_indices, threshold_indices = np.nonzero(
        np.concatenate([shape_freqs, *text_stats])[:, None] >= _STEPS
    )
    style_columns = (
        mix64(style_ids[active_indices] * len(_STEPS) + threshold_indices)
        % _TRAIT_FEATURES
    ).view(np.int64)

    rows = np.concatenate([style_rows[active_indices], word_rows, stem_rows])
    order = np.argsort(rows, kind="stable")
    columns = np.concatenate([style_columns, word_columns, stem_columns]).astype(
        np.int32
    )
    values = np.concatenate(
        [
            np.full(len(active_indices), _TRAIT_VALUE),
            np.sqrt(word_freqs),
            np.sqrt(stem_freqs),
        ]
    )
    return SparseRows(
        lengths_to_offsets(np.bincount(rows)),
        columns[order],
        values.astype(np.float32)[order],
    )


def _word_feature_indices(hashes: np.ndarray) -> np.ndarray:
    return _TRAIT_FEATURES + (hashes % ((1 << FEATURE_BITS) - _TRAIT_FEATURES)).view(
        np.int64
    )


def _compute_term_frequencies(
    lengths: np.ndarray, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, term id and relative frequency of each distinct term in each text.

    `lengths` holds the number of terms per text. Term ids must be below 2^40.
    """
    keys = np.sort(np.repeat(np.arange(len(lengths)) << 40, lengths) | terms)
    group_starts = np.flatnonzero(is_group_start(keys))
    rows, distinct_terms = np.divmod(keys[group_starts], 1 << 40)
    return rows, distinct_terms, np.diff(group_starts, append=len(keys)) / lengths[rows]


def _featurize_batches(batches: Batches) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        offsets, *fields = extract_text_features(batch["text"])
        columns, values = (
            pa.ListArray.from_arrays(offsets.astype(np.int32), field)
            for field in fields
        )
        features = {
            "size": np.diff(get_binary_buffers(batch["text"])[1]),
            "columns": columns,
            "values": values,
        }
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "grade": batch["grade"], **features}
        )


def _rows(examples: pa.RecordBatch) -> SparseRows:
    columns, values = (
        examples[name].flatten().to_numpy() for name in ("columns", "values")
    )
    return SparseRows(
        lengths_to_offsets(examples["columns"].value_lengths().to_numpy()),
        columns,
        values,
    )


def _predict_scores(
    documents: DataFrame, model: OrdinalModel, min_grade: float
) -> Column:
    if not len(model.grades):
        return F.lit(None).cast(_SCORES_SCHEMA)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array) -> pa.StructArray:
        local_model = broadcast_model.value
        tail_probs_by_grade = local_model.at_least(extract_text_features(texts))
        tail_probability = np.pad(tail_probs_by_grade, ((0, 0), (0, 1)))[
            :, np.searchsorted(local_model.grades, min_grade)
        ]
        scores = [local_model.expected_grade(tail_probs_by_grade), tail_probability]
        return pa.StructArray.from_arrays(
            scores, ["expected_grade", "tail_probability"]
        )

    return apply_arrow_udf(score_batch, _SCORES_SCHEMA, encode_utf8())
