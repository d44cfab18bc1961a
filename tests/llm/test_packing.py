from __future__ import annotations

import math
import os
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.samples import edge_case_texts, create_texts_df, with_conflicting_columns
from tests.support import assert_rows_equal, create_df, to_tuples
from wordcast.llm.packing import assemble_sequences, best_two_fit, pack
from wordcast.llm.tokens import tokenize


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_swaps_shortest_chunk_for_two_that_fit_better():
    lengths = [5, 4, 3, 3, 3, 2]
    sequences = best_two_fit(lengths, 10)
    assert [sorted(lengths[i] for i in sequence) for sequence in sequences] == [
        [2, 3, 5],
        [3, 3, 4],
    ]


@given(st.lists(st.integers(0, 30), max_size=60))
@settings(deadline=None)
def test_each_chunk_is_packed_once_within_capacity(lengths):
    sequences = best_two_fit(lengths, 30)
    assert sorted(i for sequence in sequences for i in sequence) == list(
        range(len(lengths))
    )
    assert all(sum(lengths[i] for i in sequence) <= 30 for sequence in sequences)


def test_pooled_packing_is_contiguous_and_near_optimal(spark):
    rng = Random(0)
    rows = [(n, min(int(rng.lognormvariate(5, 1)) + 1, 1000)) for n in range(2000)] + [
        (7, 111)
    ] * 1000
    rows += [(None, None), (None, 0)]
    packed_df = pack(
        with_conflicting_columns(create_df(spark, rows, "doc_id long, length int")),
        1000,
        pool_pieces=800,
    )
    result = to_tuples(
        packed_df.select("sequence_id", "offset", "doc_id", "length", "pool")
    )
    assert_rows_equal([row[2:] for row in result], [(*row, "extra") for row in rows])
    seq_lengths = defaultdict(int)
    for sequence_id, offset, length in sorted(
        (row[0], row[1], row[3] or 0) for row in result
    ):
        assert offset == seq_lengths[sequence_id]
        seq_lengths[sequence_id] += length
    assert max(seq_lengths.values()) <= 1000 and len(seq_lengths) <= 1.01 * math.ceil(
        sum(seq_lengths.values()) / 1000
    )


@pytest.mark.parametrize(
    ("name", "by_word"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_chunk_token_ids_match_tokenizer(spark, name, by_word):
    rng = Random(1)
    fragments = [
        *"aesSΣİ't1.<≮ \n\t\x0b\x1c\x85\u00a0\u0301\u0338\u200b😀",
        "<|endoftext|>",
        "'ll",
    ]
    rows = [
        *((n, "".join(rng.choices(fragments, k=60))) for n in range(900)),
        (900, "a\x01b \x01"),
        *edge_case_texts(),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        chunks = enumerate(np.split(ids, range(500, len(ids), 500)))
        expected += [
            (doc_id, index, 500 * index, len(chunk), chunk.tobytes())
            for index, chunk in chunks
        ]
    assert_rows_equal(
        tokenize(
            create_texts_df(spark, rows), get_tokenizer_path(name), 1, 500, by_word
        ),
        expected,
    )


def test_by_word_rejects_whitespace_sensitive_tokenizer(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize(
            create_texts_df(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            1,
            500,
            by_word=True,
        )


def test_sequences_concatenate_chunks_in_order(spark):
    chunks_df = create_df(
        spark,
        [(1, 1, b"aaaa"), (2, 2, b"bbbbBBBB")],
        "doc_id long, length long, ids binary",
    )
    assert_rows_equal(
        assemble_sequences(pack(chunks_df, 3)),
        [(0, 3, [2, 1], [0, 2], b"bbbbBBBBaaaa")],
    )
    with pytest.raises(ValueError, match="1 pieces"):
        pack(chunks_df, 1)


def test_empty_input(spark):
    assert_rows_equal(
        pack(
            tokenize(
                create_texts_df(spark, []),
                get_tokenizer_path("word_bpe_49k.json"),
                1,
                8,
            ),
            8,
        ),
        [],
    )
