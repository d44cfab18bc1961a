"""Tests for n-gram counting and the probability formula, on a corpus small enough to check by hand."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests import brute
from tests.support import (
    assert_rows_equal,
    create_corpus_df,
    create_df,
    hebrew,
    to_tuples,
)
from wordcast.functions.smoothing import LOWER_SLOTS, SLOTS
from wordcast.functions.text import HEBREW, TRIGRAM
from wordcast.operators import audits, model, ranking
from wordcast.operators.counting import (
    NgramCounts,
    compute_corpus_total,
    count_records,
    expand_prefixes,
    split_by_order,
)

RECORDS = [
    ("a b c", 4),
    ("a b c", 3),
    ("a b d", 2),
    ("a b ,", 1),
    ("a 7 c", 2),
    ("( a b", 9),
    ("a a a", 2),
    ("c b b", 1),
    ("c a b", 6),
    ("b c a", 5),
    ("b d a", 1),
    ("b c x", 2),
    ("b c y", 2),
    ("d e a", 1),
    ("d e b", 3),
]

# Each row is (trigram, c1, n1, c2, n2, n3, p), listed in the model's sort order.
EXPECTED = [
    ("a a a", 14, 14, 2, 2, 2, 0.7501602887109409),
    ("a b c", 10, 7, 10, 9, 7, 0.7091451514562028),
    ("a b d", 10, 4, 10, 1, 2, 0.16943937391482336),
    ("b c a", 7, 14, 9, 6, 5, 0.604539405952228),
    ("b c x", 7, 0, 9, 0, 2, 0.15050553051641963),
    ("b c y", 7, 0, 9, 0, 2, 0.15050553051641963),
    ("b d a", 4, 14, 1, 0, 1, 0.7029497660674943),
    ("c a b", 14, 10, 6, 10, 6, 0.9028960409157569),
    ("c b b", 10, 10, 1, 0, 1, 0.6817318922151724),
    ("d e a", 0, 14, 4, 0, 1, None),
    ("d e b", 0, 10, 4, 0, 3, None),
]


@pytest.fixture(scope="module")
def records(spark):
    return create_df(spark, RECORDS, "ngram string, cnt long")


@pytest.fixture(scope="module")
def counts(records):
    return NgramCounts.of(count_records(records, "a-z"))


def collect_trigrams(df):
    return [" ".join(row) for row in to_tuples(df.select(*TRIGRAM))]


def test_counts_each_prefix_before_first_non_word_token(counts):
    words_df, pairs_df, trigrams_df = split_by_order(counts.grams.df)
    assert_rows_equal(words_df, [("a", 14), ("b", 10), ("c", 7), ("d", 4)])
    assert {f"{w1} {w2}": cnt for w1, w2, cnt in to_tuples(pairs_df)} == {
        "a a": 2,
        "a b": 10,
        "b c": 9,
        "b d": 1,
        "c a": 6,
        "c b": 1,
        "d e": 4,
    }
    assert trigrams_df.count() == len(EXPECTED)
    assert counts.total == compute_corpus_total(counts.grams.df).first().c0 == 35


def test_prefix_length_is_unbounded_unless_limited(spark):
    records_df = create_df(spark, [("a b c d", 4), (None, 1)], "ngram string, cnt long")
    assert [row.gram for row in expand_prefixes(records_df).collect()] == [
        "a",
        "a b",
        "a b c",
        "a b c d",
    ]
    assert [row.gram for row in expand_prefixes(records_df, longest=2).collect()] == [
        "a",
        "a b",
    ]


@pytest.mark.parametrize("setting", ["spark", "like_a_cluster"])
def test_counts_and_probabilities(request, counts, setting):
    request.getfixturevalue(setting)
    actual_df = model.build_trigram_model(counts).select(*TRIGRAM, *SLOTS, "p")
    assert_rows_equal(
        actual_df, [(*gram.split(), *rest) for gram, *rest in EXPECTED], tolerance=1e-12
    )


def test_model_is_sorted_by_context_and_descending_probability(records):
    assert collect_trigrams(model.build_model(records, "a-z")) == [
        row[0] for row in EXPECTED
    ]


def test_collapsing_ties_keeps_smallest_word_including_undefined_rows(records):
    collapsed_df = model.build_model(records, "a-z", undefined="nan", ties="collapse")
    assert collect_trigrams(collapsed_df) == [
        row[0] for row in EXPECTED if row[0] not in ("b c y", "d e b")
    ]
    assert math.isnan(collapsed_df.collect()[-1].p)


def test_alphabet_determines_valid_words(spark, records):
    hebrew_df = create_df(
        spark,
        [(hebrew(ngram), cnt) for ngram, cnt in RECORDS],
        "ngram string, cnt long",
    )
    assert_rows_equal(
        model.build_model(hebrew_df, HEBREW),
        [(*hebrew(row[0]).split(), row[-1]) for row in EXPECTED],
    )
    assert model.build_model(records, HEBREW).isEmpty()


@pytest.mark.parametrize("undefined", model.UNDEFINED_MODES)
def test_top_next_words_skip_undefined_contexts(counts, undefined):
    top_df = ranking.top_next_words(
        model.add_trigram_probability(model.trigram_features(counts), undefined), k=2
    )
    assert sorted(collect_trigrams(top_df.where("rank = 1"))) == [
        "a a a",
        "a b c",
        "b c a",
        "b d a",
        "c a b",
        "c b b",
    ]
    assert sorted(collect_trigrams(top_df.where("rank = 2"))) == ["a b d", "b c x"]


def test_record_counts_by_stage(records):
    stage_counts = dict(to_tuples(audits.count_records_by_stage(records, "a-z")))
    assert stage_counts == {
        "count": 53,
        "join": 52,
        "calculate": 41,
        "sort": 11,
        "total": 157,
    }


def test_split_and_merge_partials_round_trip(counts):
    joined_df = model.join_slots(
        counts.trigrams.renamed(*TRIGRAM, n3="cnt"), counts, LOWER_SLOTS
    )
    partials_df = model.split_partials(joined_df)
    assert_rows_equal(
        partials_df.where("w1 = 'a' AND w2 = 'a'").drop(*TRIGRAM),
        [("a", 14, 14, None, None, 2), ("a a", None, None, 2, 2, 2)],
    )
    assert_rows_equal(
        model.merge_partials(partials_df),
        [(*gram.split(), *rest[:-1]) for gram, *rest in EXPECTED],
    )


@pytest.mark.parametrize("option", [{"undefined": "zero"}, {"ties": "drop"}])
def test_rejects_invalid_option_values(records, option):
    with pytest.raises(ValueError, match="must be one of"):
        model.build_model(records, "a-z", **option)


TOKENS = st.sampled_from(
    [*hebrew("a b c ab").split(), ",", "", None, hebrew("a b"), hebrew("a\n")]
)


@settings(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(TOKENS, TOKENS, TOKENS, st.integers(2, 2**40)),
        min_size=20,
        max_size=60,
    )
)
def test_model_is_invariant_to_weight_splitting_and_repartitioning(spark, grams):
    original_rows = [(*tokens, 2000, weight, 1) for *tokens, weight in grams]
    split_rows = [
        (*tokens, 2000, partial_weight, 1)
        for *tokens, weight in grams
        for partial_weight in (1, weight - 1)
    ]
    actual = model.build_trigram_model(
        NgramCounts.of_corpus(create_corpus_df(spark, split_rows).repartition(3))
    ).collect()

    expected = brute.ReferenceModel(original_rows).continuations()
    defined_rows = [
        (row.w1, row.w2, row.w3, row.p) for row in actual if row.p is not None
    ]
    assert_rows_equal(
        defined_rows,
        [
            (*context, w3, p)
            for context, words in expected.items()
            for w3, p in words.items()
        ],
    )
    for row in actual:
        assert row.n3 <= row.c2 and row.n2 <= row.c1 and row.n1 <= row.c0
        assert row.p is None if row.c1 == 0 else 0 < row.p <= 1 + 1e-12
