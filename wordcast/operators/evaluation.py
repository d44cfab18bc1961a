"""Score text passages and evaluate the model on them.

A window is three consecutive tokens of a passage's `body` that are all words.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.numbers import digit_count, coalesce_zero, sum_where
from wordcast.functions.smoothing import open_vocabulary_score, word_frequency
from wordcast.functions.text import (
    CONTEXT,
    HEBREW,
    TRIGRAM,
    sliding_windows,
    whitespace_tokens,
)
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import (
    preserve_join_partitioning,
    lookup,
    split_off_hot_keys,
)
from wordcast.operators.model import (
    attach_counts,
    attach_counts_to_text,
    join_context_bigram,
    build_defined_model,
    build_defined_model_parts,
)
from wordcast.operators.ordering import add_running_totals, top_k
from wordcast.operators.ranking import ranking_order
from wordcast.operators.records import all_tokens_are_words
from wordcast.sources.scratch import MaterializedTable, store

CUTOFFS = (1, 2, 3, 5, 10, 20, 40)

_INITIAL_PREFIX_LENGTHS = 4


def windows(
    passages: DataFrame, keep_cols: Sequence[str] = (), alphabet: str = HEBREW
) -> DataFrame:
    """Return every window as (w1, w2, w3), along with the passage's `keep_cols`."""
    return (
        passages.select(*keep_cols, whitespace_tokens("body").alias("tokens"))
        .select(*keep_cols, F.inline(sliding_windows("tokens", TRIGRAM)))
        .where(all_tokens_are_words(alphabet))
    )


def count_windows(
    passages: DataFrame, by: Sequence[str] = (), alphabet: str = HEBREW
) -> DataFrame:
    """Count the `occurrences` of each distinct window."""
    return (
        windows(passages, by, alphabet)
        .groupBy(*by, *TRIGRAM)
        .agg(F.count("*").alias("occurrences"))
    )


def perplexity(score: Column, weight: Column) -> Column:
    """Return an aggregate expression for the inverse of the weighted geometric mean of the scores."""
    return F.exp(-F.sum(weight * F.log(score)) / F.sum(weight))


def score_passages(
    passages: DataFrame, counts: NgramCounts, alphabet: str = HEBREW
) -> DataFrame:
    """Compute each passage's number of `windows`, total `log_score` and `perplexity` (null if it has no windows)."""
    scored = (
        attach_counts_to_text(windows(passages, ["passage_id"], alphabet), counts)
        .groupBy("passage_id")
        .agg(
            F.count("*").alias("windows"),
            F.sum(F.log(open_vocabulary_score())).alias("log_score"),
        )
        .withColumn("perplexity", F.exp(-F.col("log_score") / F.col("windows")))
    )
    return (
        passages.select("passage_id")
        .join(scored, "passage_id", "left")
        .fillna(0, ["windows", "log_score"])
    )


def perplexity_by_genre(
    passages: DataFrame, counts: NgramCounts, alphabet: str = HEBREW
) -> DataFrame:
    """Compute coverage and perplexity per genre and overall, with unigram perplexity as a baseline."""
    labelled = passages.withColumn("genre", F.coalesce("genre", F.lit("unknown")))
    occurrences = F.col("occurrences")
    metrics = {
        "windows": F.sum(occurrences),
        "seen_trigrams": sum_where(F.col("n3") > 0, occurrences),
        "seen_pairs": sum_where(F.col("n2") > 0, occurrences),
        "unknown_words": sum_where(F.col("n1") == 0, occurrences),
        "perplexity": perplexity(open_vocabulary_score(), occurrences),
        "unigram_perplexity": perplexity(word_frequency(), occurrences),
    }
    scope = F.when(F.isnull("genre"), "all").otherwise("genre")
    return (
        attach_counts(count_windows(labelled, ["genre"], alphabet), counts)
        .rollup("genre")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .where(F.col("windows") > 0)
        .select(
            scope.alias("scope"),
            F.coalesce("genre", F.lit("")).alias("genre"),
            *metrics,
        )
    )


def next_word_accuracy(
    passages: DataFrame, counts: NgramCounts, alphabet: str = HEBREW
) -> DataFrame:
    """Compute hits@1, hits@5 and mean reciprocal rank, grouped by the number of digits in the context's count."""
    window_counts = store(count_windows(passages, alphabet=alphabet))
    model = build_defined_model(
        counts, window_counts.df.select(*CONTEXT).distinct()
    ).select(*TRIGRAM, "p")
    ranks = add_running_totals(model, CONTEXT, ranking_order(), "p").select(
        *TRIGRAM, "rank"
    )
    occurrences = F.col("occurrences")
    rank = F.col("rank")
    return (
        join_context_bigram(window_counts, counts)
        .join(ranks, list(TRIGRAM), "left")
        .groupBy(digit_count(F.col("c2")).alias("c2_digits"))
        .agg(
            F.sum(occurrences).alias("windows"),
            sum_where(rank == 1, occurrences).alias("hits_at_1"),
            sum_where(rank <= 5, occurrences).alias("hits_at_5"),
            (coalesce_zero(F.sum(occurrences / rank)) / F.sum(occurrences)).alias(
                "mrr"
            ),
        )
    )


def keystroke_savings(
    passages: DataFrame,
    counts: NgramCounts,
    num_suggestions: int = 5,
    alphabet: str = HEBREW,
) -> DataFrame:
    """Compute per passage how many letters must be typed before each window's w3 is in the top `num_suggestions`."""
    targets = store(windows(passages, ["passage_id"], alphabet))
    model_parts = build_defined_model_parts(
        counts, store(targets.df.select(*CONTEXT).distinct())
    )
    with preserve_join_partitioning(targets.df.sparkSession):
        candidates = store(
            reduce(
                DataFrame.union, (part.select(*TRIGRAM, "p") for part in model_parts)
            )
        )
        costs = _compute_keystroke_costs(targets, candidates, num_suggestions)
    letters = F.sum(F.length("w3"))
    letters_typed = F.sum(F.coalesce("cost", F.length("w3")))
    return costs.groupBy("passage_id").agg(
        letters.alias("letters"),
        letters_typed.alias("letters_typed"),
        ((letters - letters_typed) / letters).alias("saving"),
    )


def _compute_keystroke_costs(
    targets: MaterializedTable, candidates: MaterializedTable, num_suggestions: int
) -> DataFrame:
    """Add `cost` to the target windows. It is null or the word's length if the word is never suggested.

    Nearly all words are suggested within a few letters, so prefix lengths are tried in growing ranges. Each range
    ranks only the candidates that share a prefix with an unresolved target, so very long words add no extra cost.
    """
    resolved_parts = []
    range_start = 0
    range_end = _INITIAL_PREFIX_LENGTHS
    while True:
        word_length = F.length("w3")
        range_lengths = F.sequence(
            F.lit(range_start), F.least(word_length, F.lit(range_end - 1))
        )
        # Also try longer words at full length, where nothing competes, to tell unresolved targets from unknown ones.
        prefix_lengths = F.when(
            word_length > range_end, F.array_append(range_lengths, word_length)
        ).otherwise(range_lengths)
        is_unresolved = coalesce_zero("cost") > range_end
        with_costs = store(
            _add_min_prefix_cost(targets, candidates, prefix_lengths, num_suggestions),
            still_open=F.count_if(is_unresolved),
        )
        resolved_parts.append(with_costs.df.where(~is_unresolved))
        if not with_costs.facts["still_open"]:
            return reduce(DataFrame.unionByName, resolved_parts)
        targets = store(with_costs.df.where(is_unresolved).drop("cost"))
        prefix = F.left("w3", F.lit(range_end)).alias("stem")
        unresolved_prefixes = targets.df.select(*CONTEXT, prefix).distinct()
        candidates = store(
            lookup(
                candidates.df.select("*", prefix),
                unresolved_prefixes,
                [*CONTEXT, "stem"],
                "semi",
            ).drop("stem")
        )
        range_start, range_end = range_end, range_end * 4


def _add_min_prefix_cost(
    targets: MaterializedTable,
    candidates: MaterializedTable,
    prefix_lengths: Column,
    num_suggestions: int,
) -> DataFrame:
    """Add `cost` to the targets: the smallest of `prefix_lengths` at which the word is suggested, or null.

    Words are ranked only within their context, so under `preserve_join_partitioning` candidates and targets are
    shuffled once, by context, and the exploded prefixes stay in their partition. For hot contexts, the prefixes are
    pruned in each task and then shuffled.
    """
    parts = []
    for key_split in split_off_hot_keys([targets, candidates], CONTEXT):
        split_candidates = key_split.placed(candidates).df
        prefixes = split_candidates.withColumn(
            "cost", F.explode(prefix_lengths)
        ).withColumn("prefix", F.left("w3", F.col("cost")))
        suggestions = top_k(
            prefixes, [*CONTEXT, "prefix"], ranking_order(), num_suggestions
        )
        costs = candidates.derived(
            suggestions.groupBy(*TRIGRAM).agg(F.min("cost").alias("cost"))
        )
        parts.append(key_split.lookup(targets, [(costs, TRIGRAM)]))
    return reduce(DataFrame.unionByName, parts)


def cutoff_tradeoff(
    trigrams: DataFrame, window_counts: DataFrame, cutoffs: Sequence[int] = CUTOFFS
) -> DataFrame:
    """For each count cutoff, report the size of the pruned model and its coverage of `window_counts`."""
    cnt = F.col("cnt")
    # Bucket trigrams by the highest cutoff they meet, so each context has at most one row per cutoff.
    highest_cutoff = F.coalesce(
        *(F.when(cnt >= cutoff, cutoff) for cutoff in sorted(cutoffs, reverse=True))
    )
    by_context = (
        trigrams.join(window_counts, list(TRIGRAM), "full")
        .groupBy(*CONTEXT, highest_cutoff.alias("passed"))
        .agg(
            F.count("*").alias("trigrams"),
            F.sum(cnt).alias("weight"),
            F.sum("occurrences").alias("windows_covered"),
        )
    )
    is_context_max = F.col("passed") == F.max("passed").over(
        Window.partitionBy(*CONTEXT)
    )
    metric_names = ("trigrams", "contexts", "weight", "windows_covered")

    def summarize_cutoff(cutoff: int) -> Column:
        metrics = {
            name: sum_where(F.col("passed") >= cutoff, name) for name in metric_names
        }
        metrics["coverage"] = metrics["windows_covered"] / F.sum("windows_covered")
        return F.struct(
            F.lit(cutoff).alias("cutoff"),
            *(metric.alias(name) for name, metric in metrics.items()),
        )

    return (
        by_context.withColumn("contexts", is_context_max.cast("long"))
        .agg(F.array(*map(summarize_cutoff, cutoffs)).alias("rows"))
        .select(F.inline("rows"))
    )
