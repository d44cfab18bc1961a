"""Tests that sketch estimates stay within their error bounds, compared with exact counts."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests import brute
from tests.support import (
    create_corpus_df,
    get_data_dir,
    read_table_rows,
    to_tuples,
    yearly,
)
from wordcast.operators import sketches
from wordcast.operators.records import to_weighted_rows
from wordcast.plans import estimates


@pytest.fixture(params=["odd", "sample"])
def data(request, odd_data):
    return odd_data if request.param == "odd" else get_data_dir("sf0.01")


def test_distinct_ngram_counts_are_within_five_percent(spark, data):
    rows_by_decade = defaultdict(list)
    for row in read_table_rows(data, "yearly_ngrams"):
        if row[3] is not None:
            rows_by_decade[row[3] // 10 * 10].append(row)
    exact, cumulative_ngrams = {}, defaultdict(set)
    for decade in sorted(rows_by_decade):
        model = brute.ReferenceModel(rows_by_decade[decade])
        for n in (1, 2, 3):
            cumulative_ngrams[n] |= set(model.order(n))
            if model.order(n):
                exact[decade, n] = (len(model.order(n)), len(cumulative_ngrams[n]))

    actual = {
        row[:2]: row[2:]
        for row in to_tuples(estimates.approx_distinct_grams(spark, data))
    }
    assert actual == {
        key: pytest.approx(cardinalities, rel=0.05, abs=2)
        for key, cardinalities in exact.items()
    }


def assert_heavy_hitters(actual, exact_counts, one_in):
    total = sum(exact_counts.values())
    estimated_counts = {row[:3]: row[3] for row in actual}
    assert {row[4] for row in actual} == {total}
    assert {
        ngram for ngram, count in exact_counts.items() if count * one_in >= total
    } <= set(estimated_counts)
    for ngram, estimate in estimated_counts.items():
        assert exact_counts[ngram] * 2 * one_in >= total
        assert 0 <= (exact_counts[ngram] - estimate) * 2 * one_in <= total


def test_frequent_trigrams_are_within_error_bounds(spark, data):
    assert_heavy_hitters(
        to_tuples(estimates.approx_frequent_trigrams(spark, data)),
        brute.ReferenceModel.of(data).order(3),
        10_000,
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_frequent_trigrams_are_within_error_bounds_with_far_fewer_counters_than_ngrams(
    spark, partitions
):
    rng = random.Random(5)
    rare_trigrams = [
        ("a b " + "".join(rng.choices("abcdefgh", k=5)), rng.randint(1, 3))
        for _ in range(25_000)
    ]
    rows = yearly(
        *[("a a a", 1)] * 3000, *rare_trigrams, *[("b b b", 2)] * 1600, ("c c c", 1000)
    )
    corpus_df = to_weighted_rows(create_corpus_df(spark, rows)).coalesce(partitions)
    assert_heavy_hitters(
        to_tuples(sketches.find_frequent_trigrams(corpus_df, one_in=20)),
        brute.ReferenceModel(rows).order(3),
        20,
    )


def test_quantiles_are_within_rank_error_bounds(spark, data):
    model = brute.ReferenceModel.of(data)
    probs_by_digits = defaultdict(list)
    for context, word_probs in model.continuations().items():
        for word, p in word_probs.items():
            probs_by_digits[len(str(model.counts[(*context, word)]))].append(p)

    actual = to_tuples(estimates.approx_probability_quantiles(spark, data))
    assert {row[:2] for row in actual} == {
        (digits, pct) for digits in probs_by_digits for pct in sketches.PERCENTILES
    }
    for digits, pct, size, p in actual:
        values = sorted(probs_by_digits[digits])
        min_rank = bisect_left(values, p * (1 - 1e-12)) + 1
        max_rank = bisect_right(values, p * (1 + 1e-12))
        tolerance = 0.001 * size + 1
        assert (
            size == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= size * pct / 100 <= max_rank + tolerance
        )


def test_count_min_sketch_never_underestimates_and_rarely_exceeds_error_bound(
    spark, data, tmp_path
):
    exact_counts = Counter(brute.ReferenceModel.of(data).order(3))
    actual = to_tuples(estimates.approx_count_lookup(spark, data, str(tmp_path)))
    assert {row[:3]: row[3] for row in actual} == brute.count_trigram_windows(data)
    errors = [row[4] - exact_counts[row[:3]] for row in actual]
    error_bound = exact_counts.total() / 100_000
    assert min(errors) >= 0 and sum(
        error <= error_bound for error in errors
    ) >= 0.98 * len(errors)
    assert (
        spark.read.parquet(f"{tmp_path}/sketch").count()
        == sketches.SKETCH_DEPTH * sketches.SKETCH_WIDTH
    )
