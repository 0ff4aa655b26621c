from __future__ import annotations

from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from martwright.llm.tokenizing import Encoder, resolve_tokenizer_path

EDGE_CASE_FRAGMENTS = [
    *"  \n\n\t\r\x00\x1c\x7f\x85\xa0 　́̈.,!#%&*'<|>×÷1²_",
    *(
        "the",
        "The",
        "é",
        "É",
        "ß",
        "ÿ",
        "İ",
        "Σ",
        "'s",
        "'ll",
        "漢",
        "🙂",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]
TEXTS = st.lists(
    st.lists(
        st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=2), max_size=14
    ).map("".join),
    max_size=4,
)


@cache
def pair_for(name: str, literal_specials: bool) -> tuple[Encoder, Tokenizer]:
    tokenizer_json = Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = literal_specials
    return Encoder(tokenizer_json, literal_specials, capacity=100), tokenizer


def encode_texts(encoder: Encoder, texts: list[str], end_id: int) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), end_id)
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@pytest.mark.parametrize("literal_specials", [False, True])
@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None, database=None)
@given(TEXTS)
def test_per_word_encoding_matches_tokenizer_ids(name, literal_specials, texts):
    encoder, tokenizer = pair_for(name, literal_specials)
    assert encode_texts(encoder, texts, 7) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 7] for text in texts
    ]


def test_encodes_full_texts_when_tokenizer_merges_across_spaces():
    tokenizer = Tokenizer(models.BPE({"e": 0, " ": 1, "e ": 2}, [("e", " ")]))
    assert encode_texts(Encoder(tokenizer.to_str()), ["e e", ""], 9) == [[2, 0, 9], [9]]
