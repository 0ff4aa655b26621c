"""Record each model's evaluation metrics on held-out data."""

from __future__ import annotations

import logging
from collections.abc import Mapping

import pyarrow as pa

from martwright.storage.warehouse import Transaction
from martwright.tables import TIME, Table

log = logging.getLogger(__name__)

MODEL_QUALITY = Table(
    "model_quality",
    {"model": "string", "measure": "string", "value": "double", "measured_at": TIME},
    key=("measured_at", "model", "measure"),
    stamp="measured_at",
)

Measures = Mapping[str, float | None]


def record_quality(
    transaction: Transaction, model_name: str, measures: Measures
) -> Measures:
    """Log the measures, append them to the quality table, and return them."""
    log.info("%s model: %s", model_name, measures)
    values = pa.array(measures.values(), pa.float64())
    arrow_table = pa.table(
        {
            "model": [model_name] * len(measures),
            "measure": list(measures),
            "value": values,
        }
    )
    transaction.append(MODEL_QUALITY, transaction.spark.createDataFrame(arrow_table))
    return measures
