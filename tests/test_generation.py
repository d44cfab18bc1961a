"""Tests for text generation by random sampling and beam search."""

import math
from collections import Counter

import pytest

from tests import brute
from tests.support import assert_rows_equal, create_df, read_table_rows, to_tuples
from wordcast.operators import generation
from wordcast.plans.keyboard import sample_continuation

MODEL_SCHEMA = "w1 string, w2 string, w3 string, p double"
PAIRS_SCHEMA = "w1 string, w2 string"


def test_samples_follow_model_distribution(spark, odd_data):
    model = brute.ReferenceModel.of(odd_data).continuations()
    samples = sample_continuation(spark, odd_data).collect()
    requested_contexts = {
        row[4:6] for row in read_table_rows(odd_data, "suggest_requests")
    }
    assert_rows_equal(
        [row[:3] for row in samples],
        [
            (*pair, sample_no)
            for pair in requested_contexts & set(model)
            for sample_no in range(1, 11)
        ],
    )

    transition_counts = Counter()
    context_counts = Counter()
    for row in samples:
        tokens = [row.w1, row.w2, *row.continuation.split()]
        transitions = list(zip(zip(tokens, tokens[1:]), tokens[2:]))
        assert row.added == len(transitions) and (
            row.added == 10 or tuple(tokens[-2:]) not in model
        )
        assert row.log_score == pytest.approx(
            sum(math.log(model[context][word]) for context, word in transitions)
        )
        transition_counts.update(transitions)
        context_counts.update(context for context, _ in transitions)
    for context, count in context_counts.items():
        for word, p in model[context].items():
            expected = count * p / sum(model[context].values())
            assert (
                abs(transition_counts[context, word] - expected)
                <= 4 * math.sqrt(expected) + 3
            )


def test_samples_depend_on_seed_but_not_on_row_order_or_partitioning(spark):
    rows = [("a", "b", f"w{i}", 0.3 / (i + 1)) for i in range(300)]
    contexts_df = create_df(spark, [("a", "b")], PAIRS_SCHEMA)

    def collect_samples(model_rows, num_partitions, seed):
        model_df = create_df(spark, model_rows, MODEL_SCHEMA).repartition(
            num_partitions
        )
        return sorted(
            to_tuples(
                generation.sample(contexts_df, model_df, seed, samples=20_000, words=1)
            )
        )

    baseline = collect_samples(rows, 1, seed=1)
    assert (
        baseline
        == collect_samples(rows[::-1], 5, seed=1)
        != collect_samples(rows, 1, seed=2)
    )
    word_counts = Counter(row[3] for row in baseline)
    total_mass = sum(row[3] for row in rows)
    chi_square = sum(
        (word_counts[word] - len(baseline) * p / total_mass) ** 2
        / (len(baseline) * p / total_mass)
        for *_, word, p in rows
    )
    assert chi_square < 400


def test_beam_search_breaks_ties_at_nine_decimals_alphabetically(spark):
    near_tie_rows = [
        ("a", "b", word, 0.25 * (1 + i * 1e-12)) for i, word in enumerate("cdefgh")
    ]
    beams_df = generation.beam_search(
        create_df(spark, [("a", "b")], PAIRS_SCHEMA),
        create_df(spark, near_tie_rows, MODEL_SCHEMA),
        words=1,
    )
    assert_rows_equal(
        beams_df.select("rank", "continuation"), [(1, "c"), (2, "d"), (3, "e")]
    )
