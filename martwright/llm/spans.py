"""Spans to remove from a text: sorted, disjoint, zero-based ranges with an exclusive `end`."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from martwright.llm.batches import evaluate_once

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


def build_span_lists(
    offsets: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    **extra_fields: np.ndarray,
) -> pa.Array:
    """Build one list of spans, with optional extra fields, for each pair of consecutive offsets."""
    fields = {
        "start": starts.astype(np.int32),
        "end": ends.astype(np.int32),
        **extra_fields,
    }
    spans = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), spans)


def remove_spans(data: Column, spans: Column) -> Column:
    """Return the bytes of `data` that are not covered by any span."""

    def concat_remaining_bytes(value: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"])
        ends = F.concat(spans["start"], F.array(F.length(value)))
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(value, start + 1, end - start).cast(
                "string"
            ),
        )
        return F.array_join(parts, "").cast("binary")

    return evaluate_once(data, concat_remaining_bytes)
