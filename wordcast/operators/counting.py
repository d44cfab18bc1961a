"""Aggregate records into n-gram counts with schema (n, gram, cnt).

A record contributes its weight only to its prefixes: its first word, its first two words, and so on. The alphabet
filter is applied per prefix, so `a b ,` still counts towards `a` and `a b`.
"""

from __future__ import annotations

from collections.abc import Sequence
from copy import copy
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero, sum_where
from wordcast.functions.text import (
    CONTEXT,
    HEBREW,
    ORDERS,
    TRIGRAM,
    fullmatch,
    gram_length,
    join_words,
    split_gram,
)
from wordcast.operators.records import (
    all_tokens_are_words,
    records_from_columns,
    rows_from_text,
    sum_rows,
    to_weighted_rows,
)
from wordcast.sources.scratch import (
    MaterializedTable,
    collect_table_stats,
    estimate_row_size,
    store,
)


def expand_prefixes(records: DataFrame, longest: int | None = None) -> DataFrame:
    """Explode `ngram` into one (n, gram) row per prefix, optionally limited to `longest` tokens."""
    max_length = (
        gram_length("ngram")
        if longest is None
        else F.least(gram_length("ngram"), F.lit(longest))
    )
    lengths = F.when(F.isnotnull("ngram"), F.sequence(F.lit(1), max_length))
    prefix = F.expr("substring_index(ngram, ' ', n)")
    return (
        records.withColumn("n", F.explode(lengths))
        .withColumn("gram", prefix)
        .drop("ngram")
    )


def filter_alphabet(prefixes: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Keep the prefixes that contain only letters of the alphabet and spaces."""
    return prefixes.where(fullmatch("gram", f"[{alphabet} ]++"))


def count_ngrams(
    prefixes: DataFrame, by: Sequence[str] = (), weights: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Sum the weights per prefix. All n-gram orders share one shuffle, after map-side partial aggregation."""
    return prefixes.groupBy(*by, "n", "gram").agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )


def compute_corpus_total(counts: DataFrame) -> DataFrame:
    """Return a single row with `c0`, the sum of the unigram counts."""
    return counts.where(F.col("n") == 1).agg(coalesce_zero(F.sum("cnt")).alias("c0"))


def count_records(
    records: DataFrame, alphabet: str = HEBREW, longest: int | None = None
) -> DataFrame:
    """Count the n-grams in records parsed from corpus lines."""
    return count_ngrams(filter_alphabet(expand_prefixes(records, longest), alphabet))


def count_rows(
    rows: DataFrame,
    alphabet: str = HEBREW,
    by: Sequence[str] = (),
    weights: Sequence[str] = ("cnt",),
) -> DataFrame:
    """Count the n-grams in weighted (w1, w2, w3) rows, treating each `by` group as a separate corpus."""
    records = records_from_columns(sum_rows(rows, by, weights), alphabet)
    return count_ngrams(expand_prefixes(records), by, weights)


def count_text(
    documents: DataFrame, alphabet: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the n-grams in the raw `text` column. The output has the same schema as `split_gram_column`.

    Rows rarely repeat within a task, so the shuffle is large. They are therefore shuffled without expanding their
    prefixes, which are aggregated from the materialized result once that shuffle's files have been released.
    """
    w1, w2, w3 = map(F.col, TRIGRAM)
    rows = rows_from_text(documents, alphabet, by).where(w1 != "")
    valid_w3 = F.when((w2 != "") & (w3 != ""), w3).alias("w3")
    row_counts = store(
        rows.groupBy(*by, w1, w2, valid_w3).agg(F.count("*").alias("cnt"))
    ).df
    lower_order_counts = (
        row_counts.withColumn(
            "n", F.explode(F.when(w2 == "", F.lit([1])).otherwise(F.lit([1, 2])))
        )
        .groupBy(*by, "n", w1, F.when(F.col("n") > 1, w2).alias("w2"))
        .agg(F.sum("cnt").alias("cnt"))
    )
    trigrams = row_counts.where(w3.isNotNull()).select(
        *by, F.lit(3).alias("n"), *TRIGRAM, "cnt"
    )
    return trigrams.unionByName(lower_order_counts, allowMissingColumns=True)


def count_order(
    rows: DataFrame, n: int, alphabet: str = HEBREW, by: Sequence[str] = ()
) -> DataFrame:
    """Count only the n-grams of order `n`, as (w1, ..., cnt). Later token columns are pruned from the scan."""
    word_cols = TRIGRAM[:n]
    return (
        rows.where(all_tokens_are_words(alphabet, word_cols))
        .groupBy(*by, *word_cols)
        .agg(F.sum("cnt").alias("cnt"))
    )


def split_gram_column(counts: DataFrame) -> DataFrame:
    """Split `gram` into w1, w2 and w3. Shorter n-grams are null-padded; longer ones keep the remainder in w3."""
    remainder = F.substr("gram", F.length(F.substring_index("gram", " ", 2)) + 2)
    words = (*split_gram("gram", CONTEXT), remainder)
    word_cols = (
        F.when(F.col("n") >= n, word).alias(name)
        for n, name, word in zip(ORDERS, TRIGRAM, words)
    )
    return counts.select(*word_cols, *counts.drop("gram").columns)


def split_by_order(counts: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the unigram, bigram and trigram counts, with words in w1, w2 and w3. Higher orders are dropped."""
    unigrams, bigrams, trigrams = (
        _with_word_columns(
            split_gram_column(counts).where(F.col("n") == n), TRIGRAM[:n]
        )
        for n in ORDERS
    )
    return unigrams, bigrams, trigrams


def _with_word_columns(ngrams: DataFrame, names: Sequence[str]) -> DataFrame:
    """Rename the word columns of single-order n-grams to `names`, dropping `n`, `part` and unused word columns."""
    other_cols = [
        column for column in ngrams.columns if column not in ("n", "part", *TRIGRAM)
    ]
    return ngrams.select(
        *(F.col(word_col).alias(name) for word_col, name in zip(TRIGRAM, names)),
        *other_cols,
    )


class NgramCounts:
    """N-gram counts with one column per word, partitioned by order and materialized because a model reads them five times.

    `total` is the sum of all unigram counts. With `by` columns, the table holds one corpus per group.
    """

    def __init__(self, parts: MaterializedTable, by: Sequence[str] = ()):
        self._parts = parts
        self.by = tuple(by)
        self.total: int = parts.facts["total"]

    @classmethod
    def of(
        cls, counts: DataFrame, by: Sequence[str] = (), path: str | None = None
    ) -> NgramCounts:
        """Write counts (with `gram` or word columns) to scratch storage, or to a new `path` that `load` can read."""
        counts = split_gram_column(counts) if "gram" in counts.columns else counts
        # Orders above three share one partition; otherwise every task would write a small file per order.
        parts = counts.withColumn("part", F.least("n", F.lit(len(ORDERS) + 1)))
        return cls(store(parts, ["part"], path, **_metrics_by_order(counts)), by)

    @classmethod
    def over(cls, stored_counts: DataFrame) -> NgramCounts:
        """Wrap counts already stored with word columns and partitioned by `n`, without rewriting them."""
        return cls(
            collect_table_stats(
                stored_counts.withColumn("part", F.col("n")),
                **_metrics_by_order(stored_counts),
            )
        )

    @classmethod
    def of_corpus(
        cls,
        ngrams: DataFrame,
        alphabet: str = HEBREW,
        by: Sequence[str] = (),
        path: str | None = None,
    ) -> NgramCounts:
        """Count a corpus with schema (w1, w2, w3, match_count)."""
        return cls.of(count_rows(to_weighted_rows(ngrams), alphabet, by), by, path)

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, by: Sequence[str] = ()
    ) -> NgramCounts:
        parts = spark.read.parquet(path)
        return cls(
            collect_table_stats(parts, **_metrics_by_order(parts.drop("part"))), by
        )

    def order(self, *names: str) -> MaterializedTable:
        """Return the n-grams of order `len(names)`, with their word columns renamed to `names`."""
        n, metrics = len(names), self._parts.facts
        return MaterializedTable(
            _with_word_columns(self._parts.df.where(F.col("part") == n), names),
            metrics[f"rows{n}"],
            metrics[f"size{n}"],
        )

    def with_trigrams(self, trigrams: MaterializedTable) -> NgramCounts:
        """Return a copy for a model of only these `trigrams`, which may already have count columns joined on."""
        restricted = copy(self)
        restricted.trigrams = trigrams
        return restricted

    @cached_property
    def grams(self) -> MaterializedTable:
        """The n-grams of all orders, as (n, gram, cnt)."""
        other_cols = self._parts.df.drop("n", "part", *TRIGRAM).columns
        return self._parts.select("n", join_words(*TRIGRAM).alias("gram"), *other_cols)

    @cached_property
    def words(self) -> MaterializedTable:
        return self.order("word")

    @cached_property
    def pairs(self) -> MaterializedTable:
        return self.order(*CONTEXT)

    @cached_property
    def trigrams(self) -> MaterializedTable:
        return self.order(*TRIGRAM)

    @cached_property
    def totals(self) -> MaterializedTable:
        """The total unigram count `c0` of each corpus."""
        return store(
            self.words.df.groupBy(*self.by).agg(coalesce_zero(F.sum("cnt")).alias("c0"))
        )


def _metrics_by_order(counts: DataFrame) -> dict[str, Column]:
    metrics = {"total": sum_where(F.col("n") == 1, "cnt")}
    for n in ORDERS:
        is_order_n = F.col("n") == n
        row_size = estimate_row_size(counts.drop("n", *TRIGRAM[n:]))
        metrics |= {
            f"rows{n}": F.count_if(is_order_n),
            f"size{n}": sum_where(is_order_n, row_size),
        }
    return metrics
