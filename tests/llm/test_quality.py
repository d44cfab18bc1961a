from __future__ import annotations

import re
from collections import Counter
from random import Random

import pytest

from tests.llm.samples import edge_case_texts, prose, with_conflicting_columns, words
from tests.support import assert_rows_equal, create_df, to_tuples
from wordcast.llm.quality import fit_beta_prior, score_quality

SCHEMA = "doc_id long, text string, source string"


def compute_expected_metrics(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = list(zip(*(tokens[offset:] for offset in range(8))))
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * n_repeat_words > 30 * len(tokens)
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_brute_force(spark):
    rng = Random(0)
    fragments = ["a ", "b ", "a ", "b\n", "\n", " \n", "#😀 "]
    texts = [
        "".join(rng.choices(fragments[: rng.randint(1, 7)], k=rng.randrange(90)))
        for _ in range(200)
    ]
    rows = [*enumerate(texts), *edge_case_texts()]
    result_df = score_quality(
        with_conflicting_columns(
            create_df(spark, [(*row, None) for row in rows], SCHEMA)
        )
    )
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    expected = [
        (
            doc_id,
            *compute_expected_metrics(text),
            not compute_expected_metrics(text)[-1],
        )
        for doc_id, text in rows
    ]
    assert_rows_equal(result_df.select("doc_id", *columns), expected)


def test_drops_low_quality_host_but_keeps_host_with_small_sample(spark, like_a_cluster):
    rng = Random(1)
    host_counts = {
        "spam": (20, 80),
        "tiny": (1, 2),
        **{f"fine{n}": (90, 5 + n) for n in range(12)},
    }
    rows = [
        (" ".join(prose(rng, length)), host)
        for host, (n_good, n_bad) in host_counts.items()
        for length in [30] * n_good + [3] * n_bad
    ]
    result_df = score_quality(
        create_df(spark, [(doc_id, *row) for doc_id, row in enumerate(rows)], SCHEMA)
    )
    kept_counts = dict(to_tuples(result_df.where("kept").groupBy("host").count()))
    assert kept_counts == {
        host: n_good for host, (n_good, _) in host_counts.items() if host != "spam"
    }


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = Random(2)
    host_params = [(rng.randint(1, 60), rng.betavariate(2, 8)) for _ in range(5000)]
    rows = [
        (n_docs, sum(rng.random() < failure_rate for _ in range(n_docs)))
        for n_docs, failure_rate in host_params
    ]
    assert fit_beta_prior(
        create_df(spark, rows, "documents long, failures long")
    ) == pytest.approx((2, 8), rel=0.1)


def test_empty_input(spark):
    assert_rows_equal(score_quality(create_df(spark, [], SCHEMA)), [])
