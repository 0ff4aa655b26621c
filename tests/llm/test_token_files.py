from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from martwright.llm import varbyte
from martwright.llm.token_files import Shard, read_token_files, write_token_files
from tests.llm.support import EDGE_CASE_TEXTS, random_text, with_extra_columns
from tests.support.comparing import collect_sorted_rows


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from([0, 255, 256, 2**16 - 1, 2**16, 2**24, 2**32 - 1])
        | st.integers(0, 2**32 - 1)
    )
)
def test_varbyte_round_trips_with_minimal_bytes(values):
    control, data = varbyte.encode(np.array(values, np.uint32))
    assert len(data) == sum(max(1, -(-value.bit_length() // 8)) for value in values)
    assert varbyte.decode(control, data, len(values)).tolist() == values


def test_varbyte_control_and_data_byte_layout():
    control, data = varbyte.encode(np.array([1, 0x0302, 0x060504, 0x0A090807, 0x0C0B]))
    assert (control.tolist(), data.tolist()) == ([0b11100100, 0b01], list(range(1, 13)))


def test_token_files_store_all_ids_in_document_order(
    spark, corpus, as_if_large, byte_tokenizer, tmp_path
):
    rng = random.Random(4)
    tokenizer = Tokenizer.from_file(byte_tokenizer)
    output_dir = tmp_path / "my tokens"
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 50_000),
        *(random_text(rng, size) for size in range(60)),
    ]
    rows = sorted(zip(rng.sample(range(-(2**62), 2**62, 2**40), len(texts)), texts))
    rows.append(rows[-1])
    documents_df = with_extra_columns(
        corpus([*rows, (None, "nameless")]), "tokens", "data"
    )
    write_token_files(
        documents_df, str(output_dir), byte_tokenizer, end_id=70_000, shard_bytes=500
    )

    expected = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 70_000]
        for _, text in rows
    ]
    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted_rows(read_token_files(spark, str(output_dir))) == [
        (doc_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for (doc_id, _), offset, ids in zip(rows, offsets, expected)
    ]

    ids_by_rank = np.fromfile(output_dir / "ranks.bin", "<u4")
    token_counts = Counter(token for ids in expected for token in ids)
    assert ids_by_rank.tolist() == sorted(
        token_counts, key=lambda token: (-token_counts[token], token)
    )
    shard_paths = sorted((output_dir / "shards").iterdir())
    shards = [Shard(np.memmap(path, mode="r"), ids_by_rank) for path in shard_paths]
    assert len(shards) > 8
    assert [
        shard[i].tolist() for shard in shards for i in range(len(shard))
    ] == expected

    with pytest.raises(ValueError, match="bytes instead of"):
        Shard(shard_paths[0].read_bytes()[:-1], ids_by_rank)
    with pytest.raises(FileExistsError):
        write_token_files(documents_df, str(output_dir), byte_tokenizer, end_id=0)


def test_empty_corpus_round_trips(spark, corpus, word_tokenizer, tmp_path):
    write_token_files(corpus([]), str(tmp_path), word_tokenizer, end_id=2)
    assert collect_sorted_rows(read_token_files(spark, str(tmp_path))) == []
