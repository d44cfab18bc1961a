"""Model variants built from pruned, cleaned or combined corpora, or with alternative smoothing."""

from __future__ import annotations

import math
from collections.abc import Mapping
from fractions import Fraction
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import argmax_label, sum_where
from wordcast.functions.text import (
    CONTEXT,
    HEBREW,
    TRIGRAM,
    join_words,
    split_gram,
    strip_diacritics,
)
from wordcast.operators.counting import (
    NgramCounts,
    expand_prefixes,
    filter_alphabet,
    count_ngrams,
)
from wordcast.operators.joins import lookup_all
from wordcast.operators.lexicon import vocabulary_coverage
from wordcast.operators.model import build_trigram_model, build_defined_model
from wordcast.operators.records import parse_weights, records_from_columns, sum_rows
from wordcast.sources.scratch import MaterializedTable, store

UNKNOWN_WORD = "<unk>"


def build_min_count_model(
    rows: DataFrame, min_count: int = 2, alphabet: str = HEBREW
) -> DataFrame:
    """Build the model after dropping n-grams whose total weight is below `min_count`.

    They are dropped before counting, so they do not contribute to the unigram and bigram counts either.
    """
    frequent = records_from_columns(
        sum_rows(rows).where(F.col("cnt") >= min_count), alphabet
    )
    return build_trigram_model(NgramCounts.of(count_ngrams(expand_prefixes(frequent))))


def build_unpointed_model(rows: DataFrame) -> DataFrame:
    """Build the model after stripping vowel points and invisible marks. `recovered` is the part of `n3` this adds.

    A row changed by cleaning was not a valid trigram before, so its count is simply summed as a second weight.
    """
    clean_tokens = [strip_diacritics(token).alias(token) for token in TRIGRAM]
    recovered = F.when(
        F.struct(*clean_tokens) != F.struct(*TRIGRAM), F.col("cnt")
    ).otherwise(0)
    records = records_from_columns(
        sum_rows(rows).select(*clean_tokens, "cnt", recovered.alias("recovered"))
    )
    return build_trigram_model(
        NgramCounts.of(
            count_ngrams(expand_prefixes(records), weights=("cnt", "recovered"))
        )
    )


def select_vocabulary_by_coverage(
    counts: NgramCounts, coverage: float = 0.95
) -> DataFrame:
    """Return the smallest set of most frequent words that reaches the given corpus `coverage`, as (word, cnt, rank)."""
    target_count = math.ceil(Fraction(str(coverage)) * counts.total)
    ranked = vocabulary_coverage(counts.words.df)
    return ranked.where(F.col("cum_cnt") - F.col("cnt") < target_count).select(
        "word", "cnt", "rank"
    )


def replace_oov_words(
    counts: NgramCounts, vocabulary: MaterializedTable
) -> NgramCounts:
    """Replace every out-of-vocabulary word with `<unk>`.

    The n-grams are rewritten and re-aggregated, which is equivalent to counting a rewritten corpus but avoids a scan.
    """
    grams = counts.grams.where(F.col("n") <= 3).select(
        "n", *split_gram("gram", TRIGRAM), "cnt"
    )
    vocab_lookups = [
        (vocabulary.select(F.col("word").alias(w), F.lit(True).alias(f"has_{w}")), [w])
        for w in TRIGRAM
    ]
    words = (
        F.when(
            F.col("n") >= position,
            F.when(F.col(f"has_{w}"), F.col(w)).otherwise(UNKNOWN_WORD),
        )
        for position, w in enumerate(TRIGRAM, 1)
    )
    return NgramCounts.of(
        count_ngrams(
            lookup_all(grams, vocab_lookups).withColumn("gram", join_words(*words))
        )
    )


def build_combined_model(counts_by_corpus: Mapping[str, DataFrame]) -> DataFrame:
    """Build one model from the summed counts of several corpora, with each contribution to `n3` as `n3_<name>`."""
    labelled = (
        counts.withColumn("corpus", F.lit(name))
        for name, counts in counts_by_corpus.items()
    )
    corpus_sums = (
        sum_where(F.col("corpus") == name, "cnt").alias(f"n3_{name}")
        for name in counts_by_corpus
    )
    combined = (
        reduce(DataFrame.unionByName, labelled)
        .groupBy("n", "gram")
        .agg(*corpus_sums, F.sum("cnt").alias("cnt"))
    )
    return build_trigram_model(NgramCounts.of(combined))


def compare_weightings(
    lines: DataFrame, weight_fields: Mapping[str, int], alphabet: str = HEBREW
) -> DataFrame:
    """Return each context's top prediction (`top_by_<name>`, `p_by_<name>`) under each named weight field.

    Only lines with all the weights are used, and only contexts with a prediction from every model are reported.
    All weights are aggregated in a single pass over the corpus.
    """
    names = list(weight_fields)
    records = (
        parse_weights(lines, weight_fields, "drop")
        .groupBy("ngram")
        .agg(*(F.sum(name).alias(name) for name in names))
    )
    wide_counts = count_ngrams(
        filter_alphabet(expand_prefixes(records, 3), alphabet), weights=names
    )
    counts = NgramCounts.of(
        wide_counts.unpivot(["n", "gram"], names, "weighting", "cnt"), by=["weighting"]
    )

    agg_exprs = []
    for name in names:
        p = F.when(F.col("weighting") == name, F.col("p"))
        agg_exprs += [
            argmax_label("w3", p).alias(f"top_by_{name}"),
            F.max(p).alias(f"p_by_{name}"),
        ]
    top_words = F.array_distinct(F.array(*(f"top_by_{name}" for name in names)))
    return (
        build_defined_model(counts)
        .groupBy(*CONTEXT)
        .agg(*agg_exprs)
        .dropna()
        .withColumn("same_top", F.size(top_words) == 1)
    )


def build_kneser_ney_model(
    trigrams: MaterializedTable, discount: float = 0.75
) -> DataFrame:
    """Compute interpolated Kneser-Ney probabilities `p1`, `p2` and `p3` for (w1, w2, w3, cnt) rows.

    Lower orders use continuation counts (distinct left contexts of a word or bigram) instead of raw frequencies.
    """
    continuations = store(
        trigrams.df.groupBy("w2", "w3").agg(F.count("*").alias("variety"))
    )

    def build_totals_lookup(
        table: MaterializedTable, keys: list[str], value_col: str, suffix: str
    ) -> tuple[MaterializedTable, list[str]]:
        totals = table.df.groupBy(keys).agg(
            F.count("*").alias(f"t{suffix}"), F.sum(value_col).alias(f"s{suffix}")
        )
        return store(totals), keys

    joined = lookup_all(
        trigrams,
        [
            build_totals_lookup(continuations, ["w3"], "variety", "1"),
            build_totals_lookup(continuations, ["w2"], "variety", "2"),
            (continuations, ["w2", "w3"]),
            build_totals_lookup(trigrams, ["w1", "w2"], "cnt", "3"),
        ],
    )
    p1 = F.col("t1") / continuations.rows
    p2 = (F.col("variety") - discount + discount * F.col("t2") * p1) / F.col("s2")
    p3 = (F.col("cnt") - discount + discount * F.col("t3") * p2) / F.col("s3")
    return joined.select(*TRIGRAM, p1.alias("p1"), p2.alias("p2"), p3.alias("p3"))
