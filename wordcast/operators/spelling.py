"""Out-of-vocabulary word detection, spelling correction and word segmentation."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.max_plus import END
from wordcast.functions.numbers import argmax_label, integer_divide
from wordcast.functions.smoothing import open_vocabulary_score
from wordcast.functions.text import (
    HEBREW,
    TRIGRAM,
    is_word,
    bounded_join_key,
    sliding_windows,
    whitespace_tokens,
)
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import lookup
from wordcast.operators.model import attach_counts_to_text
from wordcast.operators.paths import SPANS_PER_TASK, best_paths
from wordcast.sources.scratch import MaterializedTable, store

_SUBSTRING_CHUNK_LENGTH = 512


def unknown_words(
    passages: DataFrame, words: DataFrame, alphabet: str = HEBREW
) -> DataFrame:
    """Return the passages' out-of-vocabulary words with their occurrence count, passage count and first passage."""
    return (
        passages.select(
            "passage_id", F.explode(whitespace_tokens("body")).alias("word")
        )
        .where(is_word("word", alphabet))
        .groupBy("word", "passage_id")
        .agg(F.count("*").alias("occurrences"))
        .groupBy("word")
        .agg(
            F.sum("occurrences").alias("occurrences"),
            F.count("*").alias("passage_count"),
            F.min("passage_id").alias("first_passage_id"),
        )
        .join(words, "word", "anti")
    )


def _length_histogram(df: DataFrame, col_name: str) -> dict[int, int]:
    """Count a column's strings by length. Safe to collect: n distinct lengths require about n^2/2 characters."""
    return dict(df.groupBy(F.length(col_name)).count().collect())


def _masked_key(word_col: str, replace_length: Column) -> Column:
    """Build a join key for the word with a wildcard at `place` that replaces `replace_length` (0 or 1) letters.

    Words sharing a key differ only at the wildcard, so a key matches at most one word per alphabet letter, plus one.
    """
    return bounded_join_key(
        F.overlay(word_col, F.lit(" "), F.col("place"), replace_length)
    )


def find_one_edit_matches(tokens: DataFrame, words: DataFrame) -> DataFrame:
    """Return all (token, word) pairs at edit distance 1: one insertion, deletion or substitution.

    Masking is quadratic in string length, so strings with no counterpart of similar length are filtered out first.
    """

    def explode_masks(
        df: DataFrame, col_name: str, other_lengths: Iterable[int]
    ) -> DataFrame:
        replace_length = F.col("replaced")
        return (
            df.where(
                F.length(col_name).isin(
                    {length + delta for length in other_lengths for delta in (-1, 0, 1)}
                )
            )
            .select(
                col_name,
                bounded_join_key(col_name).alias(f"{col_name}_key"),
                F.explode(F.lit([0, 1])).alias("replaced"),
            )
            .withColumn(
                "place",
                F.explode(
                    F.sequence(F.lit(1), F.length(col_name) + 1 - replace_length)
                ),
            )
            .select(
                f"{col_name}_key", _masked_key(col_name, replace_length).alias("mask")
            )
        )

    return (
        explode_masks(tokens, "token", _length_histogram(words, "word"))
        .join(explode_masks(words, "word", _length_histogram(tokens, "token")), "mask")
        .select("token_key", "word_key")
        .where(F.col("token_key") != F.col("word_key"))
        .distinct()
        .join(
            tokens.select("token", bounded_join_key("token").alias("token_key")),
            "token_key",
        )
        .join(
            words.select("word", bounded_join_key("word").alias("word_key")), "word_key"
        )
        .select("token", "word")
    )


def correct_unknown_words(
    passages: DataFrame, counts: NgramCounts, alphabet: str = HEBREW
) -> DataFrame:
    """For each unknown word in a passage, pick the known word at edit distance 1 that scores highest in context."""
    window_cols = ("before2", "before1", "token", "after1", "after2")
    padding = F.lit(["", ""])
    token_windows = (
        passages.select(
            "passage_id",
            F.concat(padding, whitespace_tokens("body"), padding).alias("tokens"),
        )
        .select("passage_id", F.posexplode(sliding_windows("tokens", window_cols)))
        .select("passage_id", (F.col("pos") + 1).alias("token_no"), "col.*")
        .where(is_word("token", alphabet))
    )
    oov_tokens = store(
        lookup(token_windows, counts.words.renamed(token="word"), ["token"], "anti")
    )
    candidates = find_one_edit_matches(
        oov_tokens.df.select("token").distinct(), counts.words.df
    )

    key_cols = ["passage_id", "token_no", "token"]
    corrected_window = F.array("before2", "before1", "word", "after1", "after2")
    candidate_trigrams = (
        lookup(oov_tokens, candidates, ["token"], "inner")
        .select(
            *key_cols, "word", F.posexplode(sliding_windows(corrected_window, TRIGRAM))
        )
        .select(*key_cols, "word", "pos", "col.*")
    )
    # Add the three floating-point terms in a fixed order, so that candidates with equal terms tie exactly.
    first, second, third = (
        F.max(F.when(F.col("pos") == pos, F.col("term"))) for pos in range(3)
    )
    return (
        attach_counts_to_text(candidate_trigrams, counts)
        .withColumn("term", F.log(open_vocabulary_score()))
        .groupBy(*key_cols, "word")
        .agg((first + second + third).alias("score"))
        .groupBy(*key_cols)
        .agg(
            F.count("*").cast("int").alias("candidates"),
            argmax_label("word", F.col("score")).alias("correction"),
            F.max("score").alias("score"),
        )
    )


def split_run_on_words(
    oov_words: DataFrame, words: MaterializedTable, spans_per_task: int = SPANS_PER_TASK
) -> DataFrame:
    """Segment each unknown (word, occurrences) into its most likely sequence of known (word, cnt) rows, if any.

    Only substrings with the length of some known word are tried; segments are otherwise unrestricted.
    """
    words = words.where(F.col("cnt") > 0)
    total, lengths = words.df.agg(F.sum("cnt"), F.collect_set(F.length("word"))).first()
    substrings = _explode_substrings(oov_words, sorted(lengths) or [1])
    span_end = F.col("position") + F.col("length")
    spans = lookup(
        substrings, words.renamed("cnt", text="word"), ["text"], "inner"
    ).withColumns(
        {
            "entry": F.col("position"),
            "exit": F.when(span_end == F.col("letters"), END).otherwise(span_end),
            "score": F.log(F.col("cnt") / F.lit(total)),
            "weighted": F.lit(0.0),
            "hits": F.lit(0),
        }
    )
    return best_paths(
        spans, ["key", "occurrences"], spans_per_task=spans_per_task
    ).select(
        F.replace("text", F.lit(" ")).alias("token"),
        "occurrences",
        F.col("text").alias("pieces"),
        "score",
    )


def _explode_substrings(tokens: DataFrame, lengths: list[int]) -> DataFrame:
    """Explode each `word` into its substrings (`text`) of the given ascending lengths, with a zero-based `position`.

    Indexing into a UTF-8 string takes linear time, so long words are first split into overlapping chunks.
    """
    word_length = F.col("letters")
    chunk_start = F.col("stretch_start")
    position = F.col("position")
    return (
        tokens.select(
            "word",
            bounded_join_key("word").alias("key"),
            "occurrences",
            F.length("word").alias("letters"),
        )
        .withColumn(
            "stretch_start",
            F.explode(
                F.sequence(F.lit(0), word_length - 1, F.lit(_SUBSTRING_CHUNK_LENGTH))
            ),
        )
        .withColumn(
            "stretch",
            F.substr(
                "word", chunk_start + 1, F.lit(_SUBSTRING_CHUNK_LENGTH + lengths[-1])
            ),
        )
        .withColumn(
            "position",
            F.explode(
                F.sequence(
                    chunk_start,
                    F.least(chunk_start + _SUBSTRING_CHUNK_LENGTH, word_length) - 1,
                )
            ),
        )
        .withColumn("length", F.explode(F.lit(lengths)))
        .where(position + F.col("length") <= word_length)
        .withColumn(
            "text", F.substr("stretch", position - chunk_start + 1, F.col("length"))
        )
        .select("key", "occurrences", "letters", "position", "length", "text")
    )


def group_spelling_variants(
    words: DataFrame, min_letters: int = 3, ratio: int = 5
) -> DataFrame:
    """Link each (word, cnt) to the most frequent word one substitution away with at least `ratio` times its count.

    Returns (word, cnt, parent, root, depth), where `root` is the top of the parent chain. Only the most frequent
    word per mask can be a parent, so word pairs are never enumerated.
    """
    if ratio < 2:
        raise ValueError(
            "the ratio must be at least 2, or words could be each other's parents"
        )
    words = words.where((F.length("word") >= min_letters) & (F.col("cnt") > 0))
    words = store(words.withColumn("key", bounded_join_key("word"))).df
    most_frequent = F.min(F.struct((-F.col("cnt")).alias("loss"), "letter")).over(
        Window.partitionBy("mask")
    )
    shared_lengths = [
        length
        for length, count in _length_histogram(words, "word").items()
        if count > 1
    ]
    substitutions = (
        words.where(F.length("word").isin(shared_lengths))
        .withColumn("place", F.explode(F.sequence(F.lit(1), F.length("word"))))
        .withColumns(
            {
                "mask": _masked_key("word", F.lit(1)),
                "letter": F.substr("word", F.col("place"), F.lit(1)),
            }
        )
        .select("key", "cnt", "place", most_frequent.alias("best"))
        .where(integer_divide(-F.col("best.loss"), F.lit(ratio)) >= F.col("cnt"))
        .drop("cnt")
    )
    parent = argmax_label(
        F.overlay("word", F.col("best.letter"), F.col("place"), 1), -F.col("best.loss")
    )
    return _resolve_roots(
        words.join(substitutions, "key")
        .groupBy("word", "cnt")
        .agg(parent.alias("parent"))
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Add `root` and `depth` by pointer doubling. Counts at least double along each edge, so depth stays below 64."""
    current = store(edges.withColumns({"root": F.col("parent"), "depth": F.lit(1)}))
    while True:
        updated = lookup(
            current, current.renamed(root="word", beyond="root", more="depth"), ["root"]
        ).select(
            *edges.columns,
            F.coalesce("beyond", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.isnotnull("beyond").alias("moved"),
        )
        previous = current
        current = store(updated, moved=F.count_if("moved"))
        previous.discard()
        if not current.facts["moved"]:
            return current.df.drop("moved")
