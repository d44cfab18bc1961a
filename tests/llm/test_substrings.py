from __future__ import annotations

import math
from collections import Counter
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.samples import (
    apply_random_edits,
    edge_case_texts,
    prose,
    create_texts_df,
    words,
)
from tests.support import assert_rows_equal, to_tuples
from wordcast.functions.arrays import sizes_to_offsets
from wordcast.llm.fm_index import UNKNOWN, FmIndex, WaveletTree, suffix_array
from wordcast.llm.substrings import remove_repeats

SYMBOL_ROWS = st.lists(st.lists(st.integers(0, 3), max_size=40), max_size=4)


def to_ragged_array(rows: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([s for row in rows for s in row], np.int64), sizes_to_offsets(
        np.array(list(map(len, rows)), np.int64)
    )


def brute_force(rows: list[tuple], window: int) -> list[tuple]:
    def sliding_windows(text: str | None) -> list[tuple]:
        return list(zip(*(words(text)[offset:] for offset in range(window))))

    first_doc_ids = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda row: -row[0]
    ):
        first_doc_ids.update(dict.fromkeys(sliding_windows(text), doc_id))
    results = []
    for doc_id, text in rows:
        starts = [
            i
            for i, ngram in enumerate(sliding_windows(text))
            if doc_id is not None and first_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window)
        }
        results.append(
            (
                doc_id,
                [
                    word
                    for i, word in enumerate(words(text))
                    if i not in removed_positions
                ],
                len(removed_positions),
            )
        )
    return results


def assert_matches_brute_force(
    spark, rows: list[tuple], window: int, **options: int
) -> None:
    result = to_tuples(
        remove_repeats(create_texts_df(spark, rows), window, **options).select(
            "doc_id", "text", "n_removed"
        )
    )
    assert_rows_equal(
        [(doc_id, words(text), n_removed) for doc_id, text, n_removed in result],
        brute_force(rows, window),
    )


@given(st.lists(st.integers(0, 2), min_size=1, max_size=60))
@settings(deadline=None)
def test_suffix_array_sorts_suffixes(text):
    assert suffix_array(np.array(text)).tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )


def test_wavelet_tree_rank_is_exact_and_size_is_within_one_bit_per_symbol_of_entropy():
    rng = np.random.default_rng(0)
    sequence = rng.zipf(1.4, 5000) % 900
    tree = WaveletTree(sequence)
    symbols = rng.integers(sequence.max() + 1, size=500)
    positions = rng.integers(5001, size=(1, 500))
    assert tree.rank(symbols, positions)[0].tolist() == [
        (sequence[:pos] == s).sum() for s, pos in zip(symbols, positions[0])
    ]
    entropy = sum(
        count * math.log2(5000 / count) for count in Counter(sequence.tolist()).values()
    )
    assert tree.bits < entropy + 5000


@given(SYMBOL_ROWS, SYMBOL_ROWS, st.integers(1, 9))
@settings(deadline=None)
def test_matching_statistics_return_longest_match_lengths(
    indexed_rows, query_rows, limit
):
    query_rows = [row * 5 for row in query_rows]
    substrings = {
        tuple(row[i : i + n])
        for row in indexed_rows
        for i in range(len(row))
        for n in range(limit + 1)
    } | {()}
    expected = [
        max(
            len(substring)
            for n in range(limit + 1)
            if (substring := tuple(row[i : i + n])) in substrings
        )
        for row in query_rows
        for i in range(len(row))
    ]
    encoded_rows = [
        [symbol if (symbol,) in substrings else UNKNOWN for symbol in row]
        for row in query_rows
    ]
    assert (
        FmIndex(*to_ragged_array(indexed_rows))
        .matching_statistics(*to_ragged_array(encoded_rows), limit)
        .tolist()
        == expected
    )


def test_near_duplicates_shared_passages_and_edge_cases_match_brute_force(
    spark, like_a_cluster
):
    rng = Random(1)
    passage = prose(rng, 60)
    original = prose(rng, 400)
    texts = [
        prose(rng, rng.randrange(30)) + passage + prose(rng, rng.randrange(30))
        for _ in range(150)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(12)) for _ in range(40)]
    texts += [prose(rng, 9) + passage[:length] for length in (12, 13, 14)] + [
        prose(rng, 20) * 3
    ]
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark,
        [*enumerate(map(" ".join, texts)), *edge_case_texts()],
        13,
        shard_words=2000,
    )


def test_finds_duplicate_windows_missing_from_anchor_source(spark):
    rng = Random(2)
    assert_matches_brute_force(
        spark,
        [(doc_id, " ".join(prose(rng, 60, vocabulary=3))) for doc_id in range(80)],
        8,
    )


def test_preserves_whitespace_and_extra_columns(spark):
    rows = [(1, " a b c  d"), (2, "x\ty\n\na b\nc d z  b c d")]
    result = remove_repeats(create_texts_df(spark, rows), window=3).select(
        "doc_id", "text", "spans", "version", "`a.b`"
    )
    spans = [{"start": 2, "end": 6}, {"start": 7, "end": 10}]
    assert_rows_equal(
        result,
        [
            (1, " a b c  d", [], "extra", "extra"),
            (2, "x\ty\n\nz  ", spans, "extra", "extra"),
        ],
    )


def test_empty_input(spark):
    assert_matches_brute_force(spark, [], 13)
