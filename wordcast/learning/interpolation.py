"""Interpolation weights fitted on held-out text, as an alternative to the model's fixed logarithmic weights."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import array_literal, digit_count, coalesce_zero
from wordcast.functions.smoothing import word_frequency
from wordcast.functions.text import ORDERS
from wordcast.operators.counting import NgramCounts
from wordcast.operators.evaluation import perplexity
from wordcast.operators.model import attach_counts
from wordcast.sources.scratch import store

# A 64-bit count has 0 to 19 digits.
_NUM_GROUPS = 20


def fit_weights(
    window_counts: DataFrame, counts: NgramCounts, num_iterations: int = 20
) -> DataFrame:
    """Fit unigram, bigram and trigram weights to window counts by expectation-maximisation (EM).

    Windows are bucketed by the number of digits in their context count. Each iteration runs one aggregation over
    the distinct estimates and collects at most twenty rows to the driver.
    """
    estimates = store(
        attach_counts(window_counts, counts)
        .groupBy(
            digit_count(F.col("c2")).alias("c2_digits"),
            word_frequency().alias("f1"),
            coalesce_zero(F.try_divide("n2", "c1")).alias("f2"),
            coalesce_zero(F.try_divide("n3", "c2")).alias("f3"),
        )
        .agg(F.sum("occurrences").alias("windows"))
    )
    buckets = estimates.df.groupBy("c2_digits")
    num_windows = F.col("windows")
    weights = np.full((_NUM_GROUPS, len(ORDERS)), 1 / len(ORDERS))

    def get_weight(order: int) -> Column:
        return array_literal(weights[:, order - 1])[F.col("c2_digits")]

    def build_weighted_terms() -> list[Column]:
        return [get_weight(order) * F.col(f"f{order}") for order in ORDERS]

    for _ in range(num_iterations):
        terms = build_weighted_terms()
        mixture = sum(terms)
        mean_responsibilities = (
            F.sum(num_windows * term / mixture) / F.sum(num_windows) for term in terms
        )
        for digits, *updated_weights in buckets.agg(*mean_responsibilities).collect():
            weights[digits] = updated_weights

    return buckets.agg(
        F.sum(num_windows).alias("windows"),
        *(get_weight(order).alias(f"weight{order}") for order in ORDERS),
        perplexity(sum(build_weighted_terms()), num_windows).alias("perplexity"),
    )
