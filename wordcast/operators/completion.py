"""Autocomplete for partially typed words."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import CONTEXT, join_words
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import CachedJoinRows, fits_broadcast, lookup
from wordcast.operators.model import build_defined_model
from wordcast.operators.ordering import top_k
from wordcast.sources.scratch import MaterializedTable, store

QUERY_COLUMNS = (*CONTEXT, "typed")


def top_k_by_prefix(
    candidates: DataFrame | MaterializedTable | CachedJoinRows,
    queries: DataFrame,
    keys: Sequence[str],
    k: int,
) -> DataFrame:
    """For each distinct (keys, typed) query, return the top `k` (keys, word, score) candidates starting with `typed`.

    The prefix match is rewritten as an equi-join by truncating each candidate to the prefix lengths queried for its
    key. This avoids a cross product of queries and candidates on hot keys. Before prefixes are shuffled, a 64-bit
    Bloom filter drops those that cannot match a query, and each task keeps only the top `k` candidates per prefix.
    """
    distinct_queries = store(queries.select(*keys, "typed").distinct())
    bloom_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.pmod(F.hash("typed"), F.lit(64))
    )
    prefix_lengths = distinct_queries.derived(
        distinct_queries.df.groupBy(*keys, F.length("typed").alias("length"))
        .agg(F.bit_or(bloom_bit).alias("marks"))
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("length", "marks")).alias("lengths"))
    )
    is_cached = isinstance(candidates, CachedJoinRows)
    prefixes = (
        (
            candidates.join(prefix_lengths)
            if is_cached
            else lookup(candidates, prefix_lengths, keys, "inner")
        )
        .select(*keys, "word", "score", F.inline("lengths"))
        .withColumn("typed", F.left("word", F.col("length")))
        .where(
            (F.length("word") >= F.col("length"))
            & (bloom_bit.bitwiseAND(F.col("marks")) != 0)
        )
        .select(*keys, "typed", "word", "score")
    )
    join_keys = [*keys, "typed"]
    order_by = [F.desc("score"), "word"]
    if fits_broadcast(distinct_queries):
        return top_k(
            lookup(prefixes, distinct_queries, join_keys, "semi"),
            join_keys,
            order_by,
            k,
        )
    # Use an inner join: Spark would push a semi join below the ranking, where the keys are still skewed.
    return top_k(prefixes, join_keys, order_by, k).join(
        distinct_queries.df.hint("merge"), join_keys
    )


def _to_queries(requests: DataFrame) -> DataFrame:
    """Select the query columns, filling nulls with "". Empty tokens match no word; empty `typed` matches any."""
    return requests.select("request_id", *QUERY_COLUMNS).fillna("")


def _to_candidates(model: MaterializedTable) -> MaterializedTable:
    return model.renamed(*CONTEXT, word="w3", score="p")


def prepare_suggestion_model(model: MaterializedTable) -> CachedJoinRows:
    """Prepare a model for repeated `suggest` calls so it is shuffled at most once. Use as a context manager."""
    return CachedJoinRows(_to_candidates(model), CONTEXT).find_hot_keys()


def suggest(
    requests: DataFrame, model: MaterializedTable | CachedJoinRows, k: int = 5
) -> DataFrame:
    """Return each request's `k` most likely completions as a space-separated string, with the top word's `p`."""
    queries = _to_queries(requests)
    ranked_words = F.sort_array(F.collect_list(F.struct("rank", "word")))["word"]
    suggestions = (
        top_k_by_prefix(
            _to_candidates(model) if isinstance(model, MaterializedTable) else model,
            queries,
            CONTEXT,
            k,
        )
        .groupBy(*QUERY_COLUMNS)
        .agg(
            F.array_join(ranked_words, " ").alias("suggestions"),
            F.max("score").alias("best_p"),
        )
    )
    return (
        lookup(queries, suggestions, QUERY_COLUMNS)
        .select("request_id", "suggestions", "best_p")
        .fillna("")
    )


def complete_words(requests: DataFrame, counts: NgramCounts, k: int = 5) -> DataFrame:
    """Return the top `k` completions for each request, as (request_id, rank, word, level, score).

    Trigram matches (level 3) rank first, then bigram matches on the last token (level 2), then unigrams (level 1).
    The top `k` of each level are sufficient: a lower level is only used when the higher levels have fewer than `k`
    words in total, so any word it shares with them is present and gets deduplicated. Identical queries are
    evaluated once.
    """
    requests = store(_to_queries(requests).distinct())
    queries = store(requests.df.select(*QUERY_COLUMNS).distinct())
    contexts = queries.derived(queries.df.select(*CONTEXT).distinct())

    def build_level_key(level: int, history: Column) -> list[Column]:
        return [F.lit(level).alias("level"), history.alias("history")]

    def select_candidates(df: DataFrame, key: list[Column], score: Column) -> DataFrame:
        return df.select(*key, F.col("w3").alias("word"), score.alias("score"))

    trigram_key = build_level_key(3, join_words(*CONTEXT))
    bigram_key = build_level_key(2, F.col("w2"))
    unigram_key = build_level_key(1, F.lit(""))
    bigrams = lookup(
        counts.order("w2", "w3"), counts.words.renamed(w2="word", c1="cnt"), ["w2"]
    )
    candidates = (
        select_candidates(
            build_defined_model(counts, contexts), trigram_key, F.col("p")
        )
        .union(select_candidates(bigrams, bigram_key, F.try_divide("cnt", "c1")))
        .union(
            select_candidates(
                counts.order("w3").df,
                unigram_key,
                F.try_divide("cnt", F.lit(counts.total)),
            )
        )
    )
    level_queries = queries.df.select(
        "*",
        F.inline(
            F.array(*(F.struct(*key) for key in (trigram_key, bigram_key, unigram_key)))
        ),
    )
    keys = ["level", "history"]
    # Each query has at most 3 * k rows from here on.
    merged = (
        lookup(
            level_queries,
            top_k_by_prefix(candidates, level_queries, keys, k).drop("rank"),
            [*keys, "typed"],
            "inner",
        )
        .repartition(*QUERY_COLUMNS)
        .groupBy(*QUERY_COLUMNS, "word")
        .agg(F.max("level").alias("level"), F.max_by("score", "level").alias("score"))
    )
    completions = top_k(
        merged, QUERY_COLUMNS, [F.desc("level"), F.desc("score"), "word"], k
    )
    return lookup(requests, completions, QUERY_COLUMNS, "inner").select(
        "request_id", "rank", "word", "level", "score"
    )
