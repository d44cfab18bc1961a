"""A normalized back-off language model for speech and text decoders.

The schema is (n, gram, prob, backoff). `prob` is the probability of the n-gram's last word given its history. If an
n-gram has no row, its probability is the history's `backoff` weight times the lower-order probability.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero
from wordcast.functions.text import (
    CONTEXT,
    TRIGRAM,
    join_words,
    split_gram,
    without_last_word,
)
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import lookup, lookup_words
from wordcast.operators.ordering import top_n_by_score
from wordcast.sources.scratch import MaterializedTable, store

# Residual probability mass below this is lost to floating-point error when subtracting a sum from 1.
_MIN_PROBABILITY_MASS = 1e-15


def build_witten_bell_model(counts: NgramCounts) -> DataFrame:
    """Build a Witten-Bell model over all words and all observed bigrams and trigrams.

    A history followed by `t` distinct words, `s` times in total, gives weight t/(s+t) to the lower-order model.
    Unigrams use add-one smoothing. The extra column `lower` holds the lower-order probability.
    """
    trigrams = counts.trigrams
    history_aggs = [F.count("*").alias("t"), F.sum("cnt").alias("s")]
    bigrams = store(
        counts.pairs.df.join(
            trigrams.df.groupBy(*CONTEXT).agg(*history_aggs), list(CONTEXT), "left"
        )
    )
    word_sources = [
        counts.words.df,
        bigrams.df.groupBy(F.col("w1").alias("word")).agg(*history_aggs),
        bigrams.df.select(F.col("w2").alias("word")),
        trigrams.df.select(F.col("w3").alias("word")),
    ]
    unigrams = store(
        _union_all(word_sources)
        .groupBy("word")
        .agg(*(F.sum(name).alias(name) for name in ("cnt", "t", "s")))
    )

    def unigram_prob(count_col: str) -> Column:
        return (coalesce_zero(count_col) + 1.0) / float(counts.total + unigrams.rows)

    def interpolate(count_col: str, history_suffix: str, lower_prob: Column) -> Column:
        t = F.col(f"t{history_suffix}")
        s = F.col(f"s{history_suffix}").cast("double")
        return F.coalesce(
            (coalesce_zero(count_col) + t * lower_prob) / (s + t), lower_prob
        )

    def to_model_rows(
        df: DataFrame, word_cols: tuple[str, ...], prob: Column, *extra_cols: Column
    ) -> DataFrame:
        return df.select(
            F.lit(len(word_cols)).alias("n"),
            join_words(*word_cols).alias("gram"),
            prob.alias("prob"),
            *extra_cols,
        )

    unigram_lookups = [
        (unigrams.renamed(w3="word", n1="cnt"), ["w3"]),
        (unigrams.renamed(w2="word", t1="t", s1="s"), ["w2"]),
    ]
    bigram_lookups = [
        (bigrams.renamed(w2="w1", w3="w2", n2="cnt"), ["w2", "w3"]),
        (bigrams.renamed("w1", "w2", t2="t", s2="s"), CONTEXT),
    ]
    p1 = unigram_prob("n1")
    p2 = interpolate("n2", "1", p1)
    p3 = interpolate("cnt", "2", p2)
    backoff = (F.col("t") / (F.col("s").cast("double") + F.col("t"))).alias("backoff")
    suffix_bigrams = bigrams.renamed("t", "s", w2="w1", w3="w2", n2="cnt")
    vocabulary = unigrams.select("word", "cnt")
    return _union_all(
        [
            to_model_rows(unigrams.df, ("word",), unigram_prob("cnt"), backoff),
            to_model_rows(
                lookup_words(suffix_bigrams, unigram_lookups, vocabulary),
                ("w2", "w3"),
                p2,
                backoff,
                p1.alias("lower"),
            ),
            to_model_rows(
                lookup_words(trigrams, unigram_lookups + bigram_lookups, vocabulary),
                TRIGRAM,
                p3,
                p2.alias("lower"),
            ),
        ]
    )


def prune_by_entropy(
    model: DataFrame, keep: float = 0.25, max_grams: int | None = None
) -> DataFrame:
    """Prune a model from `build_witten_bell_model` by relative entropy (Stolcke, 1998) and renormalize it.

    All unigrams are kept. Bigrams and trigrams are ranked by how much their removal would change the distribution,
    and the top `keep` fraction is kept, capped at `max_grams`. A bigram is kept if it is the prefix of a kept trigram.
    """
    model = store(
        model.withColumn("history", without_last_word("gram")),
        longer=F.count_if(F.col("n") > 1),
    )
    unigrams = store(model.df.where(F.col("n") == 1).select("n", "gram", "prob"))
    num_to_keep = math.ceil(keep * model.facts["longer"])
    num_to_keep = num_to_keep if max_grams is None else min(num_to_keep, max_grams)

    losses = store(_pruning_losses(model, unigrams))
    bigrams, trigrams = (losses.df.where(F.col("n") == n) for n in (2, 3))
    max_trigram_losses = trigrams.groupBy(F.col("history").alias("gram")).agg(
        F.max("loss").alias("needed")
    )
    bigrams = store(
        bigrams.join(max_trigram_losses, "gram", "left")
        .withColumn("loss", F.greatest("loss", "needed"))
        .drop("needed")
    )
    retained_ngrams = top_n_by_score(
        losses.derived(trigrams.unionByName(bigrams.df)),
        "loss",
        ["n", "gram"],
        num_to_keep,
    )
    return _renormalise(unigrams, retained_ngrams)


def _pruning_losses(model: MaterializedTable, unigrams: MaterializedTable) -> DataFrame:
    """Compute, for each bigram and trigram, the relative entropy between the model with and without it."""
    candidates = model.where(F.col("n") > 1).select(
        "n", "gram", "history", "prob", "lower"
    )
    unseen_mass = candidates.df.groupBy("history").agg(
        F.greatest(1.0 - F.sum("lower"), F.lit(0.0)).alias("unlisted")
    )
    history_ngrams = model.where(F.col("n") < 3).renamed(
        "prob", "backoff", history="gram", opener="history"
    )
    first_word_probs = unigrams.renamed(opener="gram", opener_prob="prob")
    histories = (
        lookup_words(history_ngrams, [(first_word_probs, ["opener"])], first_word_probs)
        .select(
            "history",
            "backoff",
            (F.col("prob") * F.coalesce("opener_prob", F.lit(1.0))).alias("reach"),
        )
        .join(unseen_mass, "history")
    )
    prob = F.col("prob")
    lower_prob = F.col("lower")
    backoff = F.col("backoff")
    backoff_mass = backoff * F.col("unlisted")
    new_backoff = (backoff_mass + prob) / (F.col("unlisted") + lower_prob)
    loss = F.col("reach") * (
        prob * F.log(prob / (new_backoff * lower_prob))
        + backoff_mass * F.log(backoff / new_backoff)
    )
    # Cast to float to mask rounding differences from summation order, so tied n-grams rank the same in every run.
    return lookup(candidates, histories, ["history"]).select(
        *candidates.df.columns, loss.cast("float").alias("loss")
    )


def _renormalise(unigrams: MaterializedTable, retained_ngrams: DataFrame) -> DataFrame:
    """Recompute back-off weights so that each history's probabilities sum to 1, starting with unigram histories."""

    def with_backoffs(histories: DataFrame, extensions: DataFrame) -> DataFrame:
        residual, lower_residual = (
            F.greatest(1.0 - F.sum(name), F.lit(_MIN_PROBABILITY_MASS))
            for name in ("prob", "lower")
        )
        backoffs = extensions.groupBy(F.col("history").alias("gram")).agg(
            (residual / lower_residual).alias("backoff")
        )
        return histories.select("n", "gram", "prob").join(backoffs, "gram", "left")

    bigrams = store(retained_ngrams.where(F.col("n") == 2))
    trigrams = retained_ngrams.where(F.col("n") == 3)
    unigrams = store(with_backoffs(unigrams.df, bigrams.df))
    updated_trigrams = lookup_words(
        trigrams.select("history", "prob", *split_gram("gram", TRIGRAM)),
        [
            (
                bigrams.select(
                    *split_gram("gram", ("w2", "w3")), F.col("prob").alias("p2")
                ),
                ["w2", "w3"],
            ),
            (unigrams.renamed("backoff", w2="gram"), ["w2"]),
            (unigrams.renamed(w3="gram", p1="prob"), ["w3"]),
        ],
        unigrams.select("gram", "prob"),
    ).withColumn("lower", F.coalesce("p2", F.col("backoff") * F.col("p1"), "p1"))
    return _union_all(
        [
            unigrams.df,
            with_backoffs(bigrams.df, updated_trigrams),
            trigrams.select("n", "gram", "prob"),
        ]
    )


def to_log10(model: DataFrame) -> DataFrame:
    """Convert the model to (gram, n, log10_p, log10_backoff), the values stored in an ARPA file."""
    return model.select(
        "gram",
        "n",
        F.log10("prob").alias("log10_p"),
        F.log10("backoff").alias("log10_backoff"),
    )


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
