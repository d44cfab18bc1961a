"""Vocabulary and bigram statistics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import CONTEXT
from wordcast.operators.joins import lookup, lookup_all
from wordcast.operators.ordering import add_running_totals, top_k
from wordcast.sources.scratch import store

# Maps each wildcard position to the trigram's two fixed word columns, followed by the filler word column.
_WILDCARD_POSITIONS = {
    "before": ("w2", "w3", "w1"),
    "between": ("w1", "w3", "w2"),
    "after": ("w1", "w2", "w3"),
}


def vocabulary_coverage(words_df: DataFrame) -> DataFrame:
    """Rank (word, cnt) rows by count, adding the cumulative count and corpus coverage at each rank."""
    return add_running_totals(words_df, [], [F.desc("cnt"), "word"], "cnt").select(
        "word",
        "cnt",
        "rank",
        F.col("running").alias("cum_cnt"),
        F.try_divide("running", "total").alias("coverage"),
    )


def count_of_counts(counts_df: DataFrame) -> DataFrame:
    """Return the number of n-grams for each order and count, with the Good-Turing adjusted count."""
    histogram_df = counts_df.groupBy("n", "cnt").agg(F.count("*").alias("grams"))
    histogram_df = add_running_totals(histogram_df, ["n"], [F.desc("cnt")], "grams")
    next_count_df = histogram_df.select(
        "n", (F.col("cnt") - 1).alias("cnt"), F.col("grams").alias("grams_above")
    )
    adjusted_count = (F.col("cnt") + 1.0) * F.col("grams_above") / F.col("grams")
    return histogram_df.join(next_count_df, ["n", "cnt"], "left").select(
        "n",
        "cnt",
        "grams",
        F.col("running").alias("grams_at_least"),
        adjusted_count.alias("adjusted_count"),
    )


def with_marginals(bigrams_df: DataFrame, condition: Column | None = None) -> DataFrame:
    """Add marginal totals to (w1, w2, cnt) rows: `left` per w1, `right` per w2, and `grand` over all rows.

    `condition` filters the rows after the totals are computed and before they are joined.
    """
    bigrams = store(bigrams_df, grand=F.sum("cnt"))
    marginal_tables = [
        (
            store(bigrams.df.groupBy(word_col).agg(F.sum("cnt").alias(total_col))),
            [word_col],
        )
        for word_col, total_col in (("w1", "left"), ("w2", "right"))
    ]
    filtered_bigrams = bigrams if condition is None else bigrams.where(condition)
    return lookup_all(filtered_bigrams, marginal_tables).withColumn(
        "grand", F.lit(bigrams.facts["grand"]).cast("long")
    )


def collocations(bigrams_df: DataFrame, min_count: int = 5) -> DataFrame:
    """Return the bigrams that occur at least twice as often as expected by chance, with their PMI and t-score."""
    cnt, left, right, grand = (
        F.col(name).cast("decimal(19,0)") for name in ("cnt", "left", "right", "grand")
    )
    # The product of two 64-bit integers fits in 38 digits, but doubling it could overflow.
    is_collocation = cnt * grand - left * right >= left * right
    expected = F.col("left").cast("double") * F.col("right") / F.col("grand")
    return (
        with_marginals(bigrams_df, F.col("cnt") >= min_count)
        .where(is_collocation)
        .select(
            *CONTEXT,
            "cnt",
            expected.alias("expected"),
            F.log2(F.col("cnt") / expected).alias("pmi"),
            ((F.col("cnt") - expected) / F.sqrt("cnt")).alias("t_score"),
        )
    )


def top_wildcard_fillers(
    trigrams_df: DataFrame, pairs_df: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top `k` words before, between and after each (w1, w2) pair, with their share of that position."""
    pattern_structs = (
        F.struct(
            F.lit(position).alias("gap"),
            *(
                F.col(source).alias(target)
                for source, target in zip(word_cols, (*CONTEXT, "word"))
            ),
        )
        for position, word_cols in _WILDCARD_POSITIONS.items()
    )
    patterns_df = trigrams_df.select(F.inline(F.array(*pattern_structs)), "cnt")
    fillers_df = store(
        lookup(patterns_df, pairs_df.select(*CONTEXT).distinct(), CONTEXT, "semi")
    ).df
    group_keys = [*CONTEXT, "gap"]
    totals_df = fillers_df.groupBy(group_keys).agg(F.sum("cnt").alias("total"))
    return (
        top_k(fillers_df, group_keys, [F.desc("cnt"), "word"], k)
        .join(totals_df, group_keys)
        .select(
            *group_keys,
            "rank",
            "word",
            "cnt",
            (F.col("cnt") / F.col("total")).alias("share"),
        )
    )
