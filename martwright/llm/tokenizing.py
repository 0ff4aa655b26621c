"""Encode text as token ids using a tokenizer file from the `tokenizers` library.

Most tokenizers never merge across word boundaries, and most words in a corpus repeat. Each worker therefore caches
token ids by word and only tokenizes cache misses, which is several times faster and yields the same ids.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from martwright.llm.arrays import lengths_to_offsets, slice_by_size
from martwright.llm.batches import (
    binary_array,
    apply_arrow_udf,
    get_binary_buffers,
    encode_utf8,
)

# The dtype used to serialize token ids into binary columns.
ID_TYPE = np.dtype("<u4")

TOKENIZE_BATCH_BYTES = 6 << 20
WORD_CACHE_SIZE = 750_000
_UNCACHED_TEXT_BATCH_SIZE = 1 << 16

# Fast path: words of ASCII and Latin-1 letters are normalised per character and passed directly to the tokenizer model.
_LETTERS = "".join(
    letter
    for letter in map(chr, (*range(0x80), *range(0xC0, 0x100)))
    if letter.isalpha()
)
_PLAIN_WORD = re.compile(f" ?[{_LETTERS}]+")

# Word-by-word encoding is enabled only if it matches whole-text encoding on this probe.
_PROBE_TEXT = (
    "It's  one of the\n tests , isn't it?! 12 345 \t'll camelCase.\nNext,line\n\nΣ ΟΔΟΣ e\u0301 \u0301a\u00a0 b 漢 字 "
    f"{_LETTERS} {' '.join(_LETTERS)} a.b c%%% d... . . in the end  "
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def token_ids(text: Column | str, tokenizer_path: str, eos_id: int) -> Column:
    """Encode the full text plus `eos_id` as little-endian 32-bit token ids. Null text is treated as empty."""
    get_encoder = broadcast_encoder(SparkSession.active(), tokenizer_path)
    return apply_arrow_udf(
        lambda texts: binary_array(*get_encoder().encode(texts, eos_id)),
        "binary",
        encode_utf8(text),
        bite=TOKENIZE_BATCH_BYTES,
    )


def broadcast_encoder(
    spark: SparkSession, path: str, literal_specials: bool = False
) -> Callable[[], Encoder]:
    """Broadcast the tokenizer and return a getter for the per-worker encoder. Only the driver needs the file."""
    definition = spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
    return lambda: _get_worker_encoder(definition.value, literal_specials)


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str, literal_specials: bool) -> Encoder:
    # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition, literal_specials)


class Encoder:
    """A tokenizer with a bounded word cache. It never adds special tokens, truncates or pads.

    With `literal_specials`, special token strings in the input are encoded as ordinary text.
    """

    def __init__(
        self,
        definition: str,
        literal_specials: bool = False,
        capacity: int = WORD_CACHE_SIZE,
    ):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = literal_specials
        self._capacity = 0
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        self._uses = np.zeros(0, np.int64)

        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        # Never split before a byte that could start whitespace or a special token. 0xC2 and 0xE1 to 0xE3 are the UTF-8
        # lead bytes of non-ASCII whitespace.
        self._opens_word = np.arange(256) > ord(" ")
        self._opens_word[
            [0xC2, 0xE1, 0xE2, 0xE3, *(token.encode()[0] for token in special_tokens)]
        ] = False
        self._closes_word = np.isin(
            np.arange(256),
            list(set(b"!#$%&*,.") - set("".join(special_tokens).encode())),
        )
        self._spelling = {ord(letter): self._prepared(letter) for letter in _LETTERS}
        self._spelling[ord(" ")] = self._prepared(" a").removesuffix(
            self._prepared("a")
        )

        self._by_words = True
        probe = " a ".join([_PROBE_TEXT, *special_tokens, _PROBE_TEXT])
        ids, _ = self.encode(pa.array([probe.encode()]))
        self._by_words = (
            ids.tolist() == self._tokenizer.encode(probe, add_special_tokens=False).ids
        )
        # Enable the cache only after the probe, whose ids may have been wrong.
        self._capacity = capacity

    def encode(
        self, texts: pa.Array, eos_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode UTF-8 texts, appending `eos_id` to each if given. Return the flattened ids and per-text offsets."""
        data, offsets = get_binary_buffers(texts)
        bounds = (
            self._word_bounds(data, offsets) if self._by_words else np.unique(offsets)
        )
        id_lists = self._look_up(binary_array(data, bounds))
        ids = id_lists.flatten().to_numpy()
        offsets = id_lists.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        if eos_id is None:
            return ids, offsets
        return np.insert(ids, offsets[1:], eos_id), offsets + np.arange(len(offsets))

    def _prepared(self, text: str) -> str:
        """Apply the tokenizer's normalizer and pre-tokenizer to `text`."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        text = text if normalizer is None else normalizer.normalize_str(text)
        return (
            text
            if pre_tokenizer is None
            else "".join(piece for piece, _ in pre_tokenizer.pre_tokenize_str(text))
        )

    def _word_bounds(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Find word boundaries: before a leading space, before trailing punctuation, and after a single line feed."""
        is_boundary = np.zeros(len(data) + 1, bool)
        candidates = np.flatnonzero(data[1:-1] < ord("0")) + 1
        prev = data[candidates - 1]
        curr = data[candidates]
        before_word = self._opens_word[data[candidates + 1]]
        after_letter = ((prev | 0x20) >= ord("a")) & ((prev | 0x20) <= ord("z"))
        is_boundary[candidates] = (curr == ord(" ")) & before_word | self._closes_word[
            curr
        ] & after_letter
        is_boundary[
            candidates[
                (curr == ord("\n")) & before_word & (prev > ord(" ")) & (prev < 0x7F)
            ]
            + 1
        ] = True
        is_boundary[offsets - 1] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        num_cached = len(self._words)
        dict_encoded = pa.concat_arrays([self._words, words]).dictionary_encode()
        indices = dict_encoded.indices[num_cached:]
        self._words = dict_encoded.dictionary
        uncached = self._words[num_cached:]
        batches = slice_by_size(
            pc.binary_length(uncached).to_numpy(), _UNCACHED_TEXT_BATCH_SIZE
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._tokenize(uncached[batch]) for batch in batches)]
        )
        self._uses = np.pad(self._uses, (0, len(uncached))) + np.bincount(
            indices, minlength=len(self._words)
        )
        id_lists = self._ids.take(indices)
        self._forget()
        return id_lists

    def _tokenize(self, words: pa.Array) -> pa.ListArray:
        texts = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        plain_mask = [self._by_words and _PLAIN_WORD.fullmatch(text) for text in texts]
        other_texts = [
            text for text, is_plain in zip(texts, plain_mask) if not is_plain
        ]
        encoded = iter(
            self._tokenizer.encode_batch_fast(other_texts, add_special_tokens=False)
        )
        model = self._tokenizer.model
        id_lists = [
            (
                [token.id for token in model.tokenize(text.translate(self._spelling))]
                if is_plain
                else next(encoded).ids
            )
            for text, is_plain in zip(texts, plain_mask)
        ]
        offsets = lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, np.fromiter(chain.from_iterable(id_lists), ID_TYPE)
        )

    def _forget(self) -> None:
        """Evict the least frequently used words when over capacity. A long word counts as several entries."""
        weights = pc.binary_length(self._words).to_numpy() // 32 + 1
        if weights.sum() > self._capacity:
            order = np.argsort(
                -np.minimum(self._uses, 255).astype(np.int16), kind="stable"
            )
            retained = order[np.cumsum(weights[order]) <= self._capacity * 3 // 4]
            self._words, self._ids, self._uses = (
                self._words.take(retained),
                self._ids.take(retained),
                self._uses[retained],
            )
