"""Format conversation pairs for preference training.

A pair has `chosen` and `rejected` columns, each an array of turns with `role` and `text` fields. Their common prefix is
the prompt, which is rendered once. The remaining turns on each side form a completion, in which only assistant turns
contribute to the loss. Single-row pairs are processed without a shuffle. A pair too long for one row is supplied as
ordered parts, and still has one prompt and one completion per side.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martwright.llm.arrays import lengths_to_offsets
from martwright.llm.batches import apply_arrow_udf, temp_column_name
from martwright.llm.spans import SPANS_SCHEMA
from martwright.llm.tokenizing import Encoder, broadcast_encoder
from martwright.operators.joins import lookup_join
from martwright.session import materialize

SIDES = ("chosen", "rejected")
PART_KEY = ["conv_id", "part"]
TURNS_PER_PART = 1024

_TOKENS_SCHEMA = "struct<ids: array<int>, mask: array<boolean>>"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as `opening` + role + `separator` + text + `closing`."""

    opening: str = "<|im_start|>"
    separator: str = "\n"
    closing: str = "<|im_end|>\n"
    assistant: str = "assistant"
    unknown_role: str = "unknown"


def collect_turns(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """Aggregate (`conv_id`, `turn`, `role`, `text`) rows into an ordered `turns` array per `conv_id` and `part`.

    A conversation with at most `turns_per_part` distinct turn numbers has a single part, 0. Longer ones may be split
    into several parts, each with fewer than twice that many. Parts are ordered chunks, not standalone conversations,
    so format pairs built from them with `format_preference_parts`.

    Identical rows are deduplicated. Rows with the same turn number are ordered by role and text, and null turn numbers
    sort first. Rows with a null `conv_id` are dropped.
    """
    block_key = ["conv_id", "block"]
    block = F.floor(F.col("turn") / turns_per_part).alias("block")
    df = turns.where("conv_id IS NOT NULL").select(
        "conv_id", block, "turn", "role", "text"
    )
    block_counts = df.select(*block_key, "turn").distinct().groupBy(*block_key).count()
    preceding_turns = F.sum("count").over(
        Window.partitionBy("conv_id").orderBy("block")
    ) - F.col("count")
    part_lookup = materialize(
        block_counts.select(
            *block_key, F.floor(preceding_turns / turns_per_part).alias("part")
        ).where("part > 0")
    )
    df = lookup_join(df, part_lookup, block_key, spread_by=["turn"], how="left").fillna(
        {"part": 0}
    )

    numbered_turns = F.sort_array(F.collect_set(F.struct("turn", "role", "text")))
    ordered_turns = F.transform(numbered_turns, lambda turn: turn.dropFields("turn"))
    return df.groupBy(*PART_KEY).agg(ordered_turns.alias("turns"))


def format_preferences(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Replace each pair's conversations with rendered text, passing other columns through.

    - `prompt_turns` and `prompt`: the number of turns in the common prefix, and their rendered text.
    - `chosen` and `rejected`: the rendered completions. Appending one to the prompt gives that full conversation.
    - `chosen_spans` and `rejected_spans`: loss spans in the completion, as zero-based code point offsets with an
      exclusive `end`. They cover each assistant turn's text and closing, and are never found by searching for markers.
    - `usable`: whether both sides have at least one loss span. False for identical conversations.
    - With a tokenizer: `prompt_ids`, plus `<side>_ids` and `<side>_mask` for each side. No token crosses a span
      boundary, and special token strings inside a turn are tokenized as plain text.

    Null conversations and null texts are treated as empty. A null role or turn gets the template's `unknown_role`.
    """
    df = pairs.withColumns(
        {side: _normalize_turns(F.col(side), template) for side in SIDES}
    )
    df = df.withColumn("prompt_turns", _count_common_turns())
    is_usable = (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0)
    return _render_pairs(df, F.col("prompt_turns"), is_usable, template, tokenizer_path)


def format_preference_parts(
    pairs: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Format multi-part pairs like `format_preferences`, given one row per non-null `conv_id` and `part`.

    Both sides must be split at the same turns. The first differing turn is computed once for the whole pair.

    - Texts, token ids and masks are possibly empty chunks. Concatenate them in `part` order to get the full pair.
    - Span offsets are relative to the chunk in the same row.
    - `prompt_turns` and `usable` apply to the whole pair, and `parts` is its row count.

    Only small per-part summaries are partitioned by `conv_id`, so no task has to hold a whole conversation.
    """

    def find_last_assistant_index(side: str) -> Column:
        indices = F.transform(
            side, lambda turn, i: F.when(turn["role"] == template.assistant, i)
        )
        return F.coalesce(F.array_max(indices), F.lit(-1)).alias(f"{side}_answer")

    df = pairs.withColumns(
        {side: _normalize_turns(F.col(side), template) for side in SIDES}
    )
    size = F.greatest(*map(F.size, SIDES)).alias("size")
    part_stats = df.select(
        *PART_KEY,
        size,
        _count_common_turns().alias("common"),
        *map(find_last_assistant_index, SIDES),
    )
    pair_window = Window.partitionBy("conv_id")
    prefix_length = F.col("common")
    stats_col = temp_column_name()
    first_differing_part = F.min(
        F.when(prefix_length < F.col("size"), F.col("part"))
    ).over(pair_window)
    part_stats = part_stats.withColumn(
        "common",
        F.when(F.col("part") > first_differing_part, 0).otherwise(prefix_length),
    )
    chosen_has_response, rejected_has_response = (
        F.bool_or(F.col(f"{side}_answer") >= prefix_length).over(pair_window)
        for side in SIDES
    )
    stats_struct = F.struct(
        prefix_length,
        F.sum(prefix_length).over(pair_window).cast("int").alias("prompt_turns"),
        (chosen_has_response & rejected_has_response).alias("usable"),
        F.count("*").over(pair_window).alias("parts"),
    )

    df = df.join(
        part_stats.select(*PART_KEY, stats_struct.alias(stats_col)).hint(
            "shuffle_hash"
        ),
        PART_KEY,
    )
    df = df.withColumn("prompt_turns", F.col(stats_col)["prompt_turns"])
    df = _render_pairs(
        df,
        F.col(stats_col)["common"],
        F.col(stats_col)["usable"],
        template,
        tokenizer_path,
    )
    return df.withColumn("parts", F.col(stats_col)["parts"]).drop(stats_col)


def _count_common_turns() -> Column:
    matches = F.concat(
        F.zip_with(*SIDES, lambda chosen, rejected: chosen.eqNullSafe(rejected)),
        F.array(F.lit(False)),
    )
    return (F.array_position(matches, False) - 1).cast("int")


def _render_pairs(
    df: DataFrame,
    prefix_length: Column,
    is_usable: Column,
    template: ChatTemplate,
    tokenizer_path: str | None,
) -> DataFrame:
    """Render the first `prefix_length` turns of each row as its prompt and the rest as its completions."""
    segment_cols = {name: temp_column_name() for name in ("prompt", *SIDES)}
    turns = {side: F.slice(side, prefix_length + 1, F.size(side)) for side in SIDES} | {
        "prompt": F.slice("chosen", 1, prefix_length)
    }
    df = df.withColumns(
        {
            segment_cols[name]: _split_turns(turns[name], template)
            for name in segment_cols
        }
    )

    df = df.withColumns(
        {
            name: F.array_join(F.col(temp_col)["text"], "")
            for name, temp_col in segment_cols.items()
        }
    )
    df = df.withColumns(
        {f"{side}_spans": _loss_mask_spans(F.col(segment_cols[side])) for side in SIDES}
    )
    df = df.withColumn("usable", is_usable)
    if tokenizer_path:
        get_encoder = broadcast_encoder(
            df.sparkSession, tokenizer_path, literal_specials=True
        )
        for name, temp_col in segment_cols.items():
            df = df.withColumn(
                temp_col,
                apply_arrow_udf(
                    lambda segments: _tokenize_with_mask(segments, get_encoder()),
                    _TOKENS_SCHEMA,
                    F.col(temp_col),
                ),
            )
            fields = ("ids", "mask") if name in SIDES else ("ids",)
            df = df.withColumns(
                {f"{name}_{field}": F.col(temp_col)[field] for field in fields}
            )
    return df.drop(*segment_cols.values())


def _normalize_turns(turns: Column, template: ChatTemplate) -> Column:
    def fill_nulls(turn: Column) -> Column:
        role = F.coalesce(turn["role"], F.lit(template.unknown_role))
        text = F.coalesce(turn["text"], F.lit(""))
        return F.struct(role.alias("role"), text.alias("text"))

    return F.coalesce(F.transform(turns, fill_nulls), F.array())


def _split_turns(turns: Column, template: ChatTemplate) -> Column:
    """Split each turn into header and body segments, each with its `text` and a `learnt` loss mask flag."""

    def split_turn(turn: Column) -> Column:
        header = F.concat(
            F.lit(template.opening), turn["role"], F.lit(template.separator)
        )
        body = F.concat(turn["text"], F.lit(template.closing))
        return F.array(
            F.struct(header.alias("text"), F.lit(False).alias("learnt")),
            F.struct(
                body.alias("text"), (turn["role"] == template.assistant).alias("learnt")
            ),
        )

    return F.flatten(F.transform(turns, split_turn))


def _loss_mask_spans(segments: Column) -> Column:
    def accumulate_spans(acc: Column, segment: Column) -> Column:
        end = acc["at"] + F.length(segment["text"])
        updated_spans = F.array_append(
            acc["spans"], F.struct(acc["at"].alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("at"),
            F.when(segment["learnt"], updated_spans)
            .otherwise(acc["spans"])
            .alias("spans"),
        )

    initial_state = F.struct(
        F.lit(0).alias("at"), F.array().cast(SPANS_SCHEMA).alias("spans")
    )
    return F.aggregate(segments, initial_state, accumulate_spans)["spans"]


def _tokenize_with_mask(segments: pa.ListArray, encoder: Encoder) -> pa.StructArray:
    texts, loss_flags = segments.flatten().flatten()
    ids, offsets = encoder.encode(texts)
    mask = np.repeat(loss_flags.to_numpy(zero_copy_only=False), np.diff(offsets))
    row_offsets = offsets[lengths_to_offsets(segments.value_lengths().to_numpy())]
    columns = [
        pa.ListArray.from_arrays(row_offsets, values)
        for values in (ids.astype(np.int32), mask)
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "mask"])
