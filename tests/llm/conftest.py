from __future__ import annotations

from collections.abc import Callable, Iterable

import pytest
from pyspark.sql import DataFrame

from martwright.llm.tokenizing import resolve_tokenizer_path
from tests.llm.support import make_df


@pytest.fixture
def corpus(spark) -> Callable[..., DataFrame]:
    """Return a factory that builds a repartitioned document DataFrame from (doc_id, text) pairs."""

    def make_corpus(
        rows: Iterable[tuple[int | None, str | None]], partitions: int = 3
    ) -> DataFrame:
        return make_df(spark, rows, "doc_id long, text string").repartition(partitions)

    return make_corpus


@pytest.fixture(scope="session")
def word_tokenizer() -> str:
    return resolve_tokenizer_path("word_bpe_49k.json")


@pytest.fixture(scope="session")
def byte_tokenizer() -> str:
    return resolve_tokenizer_path("byte_bpe_50k.json")
