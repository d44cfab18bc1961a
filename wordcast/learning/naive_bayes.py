"""Naive Bayes classifiers that predict the genre and publication year of a passage from its n-grams.

A model is a table of (gram, label, points), and a passage's score is the sum of `points` over its distinct n-grams.
Each label's n-gram frequencies are smoothed towards the pooled frequencies of all labels, so an n-gram unseen for a
label contributes the same amount whichever label it is. The model can therefore be sparse, storing only observed
pairs. Every passage includes the empty n-gram, which encodes the priors. `points` are fixed-point integers, so their
sums do not depend on row order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.numbers import argmax_label, decade_of
from wordcast.functions.text import (
    HEBREW,
    TRIGRAM,
    gram_length,
    join_words,
    sliding_windows,
    whitespace_tokens,
)
from wordcast.operators.counting import expand_prefixes
from wordcast.operators.joins import lookup
from wordcast.operators.records import records_from_columns
from wordcast.sources.scratch import store

FIRST_YEAR, LAST_YEAR = 1800, 2009

_FIXED_POINT_SCALE = 1_000_000
_GENRE_ORDER, _DECADE_ORDER = 2, 3
# Pseudo-counts: the number of observations an n-gram needs to outweigh the pooled frequencies of all labels.
_GENRE_SMOOTHING = 20
_DECADE_SMOOTHING = 50
# Words and the n-grams containing them are not independent, so each gets half weight in the decade model.
_DECADE_EVIDENCE_WEIGHT = 0.5


def _grams(
    passages: DataFrame, passthrough_col: Column | str, max_order: int
) -> DataFrame:
    """Explode each passage into its distinct n-grams of up to `max_order` tokens, plus the empty n-gram."""

    def build_ngrams(names: Sequence[str]) -> Column:
        return F.transform(
            sliding_windows("tokens", names),
            lambda window: join_words(*(window[name] for name in names)),
        )

    ngrams = F.array_distinct(
        F.concat(
            F.lit([""]),
            "tokens",
            *(build_ngrams(TRIGRAM[:n]) for n in range(2, max_order + 1)),
        )
    )
    tokenised = passages.select(
        passthrough_col,
        whitespace_tokens(F.coalesce("body", F.lit(""))).alias("tokens"),
    )
    return tokenised.withColumn("gram", F.explode(ngrams)).drop("tokens")


def _fit_naive_bayes(
    observations: DataFrame, smoothing: float, evidence_weight: float = 1.0
) -> DataFrame:
    """Fit a model to (gram, label) observations."""
    order = F.when(F.col("gram") == "", 0).otherwise(gram_length("gram"))
    counts = store(
        observations.groupBy("gram", "label")
        .agg(F.count("*").alias("cnt"))
        .withColumn("n", order)
    )
    label_totals = store(
        counts.df.groupBy("n", "label").agg(F.sum("cnt").alias("size"))
    )
    totals = lookup(
        label_totals,
        label_totals.df.groupBy("n").agg(F.sum("size").alias("all_sizes")),
        ["n"],
    )
    pseudo_count = smoothing * F.col("size") / F.col("all_sizes")
    log_score = F.when(F.col("n") == 0, F.log("cnt")).otherwise(
        evidence_weight * F.log1p(F.col("cnt") / pseudo_count)
    )
    scaled_score = (log_score * _FIXED_POINT_SCALE).cast("long")
    return lookup(counts, totals, ["n", "label"]).select(
        "gram", "label", scaled_score.alias("points")
    )


def _scores(passages: DataFrame, model: DataFrame, max_order: int) -> DataFrame:
    matches = lookup(
        _grams(passages, "passage_id", max_order), model, ["gram"], "inner"
    )
    return matches.groupBy("passage_id", "label").agg(F.sum("points").alias("points"))


def is_training(label_col: str) -> Column:
    """Return whether a passage has a non-null label and is not held out."""
    return ~F.col("held_out") & F.isnotnull(label_col)


def fit_genres(train_df: DataFrame) -> DataFrame:
    """Fit the genre model to passages labelled with a `genre`."""
    return _fit_naive_bayes(
        _grams(train_df, F.col("genre").alias("label"), _GENRE_ORDER), _GENRE_SMOOTHING
    )


def predict_genres(passages: DataFrame, model: DataFrame) -> DataFrame:
    """Return each passage's `predicted_genre`, which is null if the model is empty."""
    best_genre = argmax_label("label", F.col("points")).alias("predicted_genre")
    predictions = (
        _scores(passages, model, _GENRE_ORDER).groupBy("passage_id").agg(best_genre)
    )
    return passages.select("passage_id").join(predictions, "passage_id", "left")


def fit_decades(
    corpus_df: DataFrame, train_df: DataFrame, alphabet: str = HEBREW
) -> DataFrame:
    """Fit the decade model to corpus rows and training passages, both labelled with a `pub_year`.

    Each corpus row counts once regardless of its weight, because repeats of a phrase within a year are not
    independent. Priors come from the passages, with add-one smoothing so that no decade has zero probability.
    Passages outside the supported year range are clamped to the first or last decade.
    """
    in_range = F.col("pub_year").between(FIRST_YEAR, LAST_YEAR)
    label = decade_of(
        F.least(F.greatest("pub_year", F.lit(FIRST_YEAR)), F.lit(LAST_YEAR))
    ).alias("label")
    corpus_ngrams = expand_prefixes(
        records_from_columns(corpus_df.where(in_range), alphabet)
    ).select(label, "gram")
    decades = corpus_df.sparkSession.range(FIRST_YEAR, LAST_YEAR, 10, 1).select(
        F.col("id").cast("int"), F.lit("")
    )
    observations = corpus_ngrams.union(_grams(train_df, label, _DECADE_ORDER)).union(
        decades
    )
    return _fit_naive_bayes(observations, _DECADE_SMOOTHING, _DECADE_EVIDENCE_WEIGHT)


def predict_years(passages: DataFrame, model: DataFrame) -> DataFrame:
    """Return each passage's `predicted_year`: the posterior median, which minimises expected absolute error."""
    # Each window partition has only one row per decade.
    cumulative_window = Window.partitionBy("passage_id").orderBy("label")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    posterior = F.col("belief")
    excess_mass = F.col("excess")
    years_into_decade = F.least(
        F.floor(10 * (1 - F.try_divide(excess_mass, posterior))), F.lit(9)
    )
    return (
        _scores(passages, model, _DECADE_ORDER)
        .withColumn(
            "belief",
            F.exp(
                (F.col("points") - F.max("points").over(full_window))
                / _FIXED_POINT_SCALE
            ),
        )
        .withColumn(
            "excess",
            F.sum(posterior).over(cumulative_window)
            - F.sum(posterior).over(full_window) / 2,
        )
        .where(excess_mass >= 0)
        .groupBy("passage_id")
        .agg(
            F.min(F.col("label") + F.greatest(years_into_decade, F.lit(0)))
            .cast("int")
            .alias("predicted_year")
        )
    )
