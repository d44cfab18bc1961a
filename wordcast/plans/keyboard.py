"""Jobs that generate word completions and phrase continuations for logged keyboard requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.functions.text import CONTEXT
from wordcast.operators import completion, generation
from wordcast.plans.inputs import load_corpus_counts, load_corpus_model
from wordcast.sources.scratch import frees_scratch
from wordcast.sources.tables import read_table


def _read_requested_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "suggest_requests")
        .select(*CONTEXT)
        .dropna()
        .distinct()
    )


@frees_scratch
def complete_typed_words(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Complete each request's typed prefix, backing off to bigrams and unigrams if there are too few candidates."""
    return completion.complete_words(
        read_table(spark, data_dir, "suggest_requests"),
        load_corpus_counts(spark, data_dir),
        k,
    )


@frees_scratch
def greedy_continuation(
    spark: SparkSession, data_dir: str, words: int = 10
) -> DataFrame:
    """Continue each requested word pair by greedy search, picking the most probable next word at each step."""
    return generation.greedy_search(
        _read_requested_pairs(spark, data_dir),
        load_corpus_model(spark, data_dir),
        words,
    )


@frees_scratch
def beam_continuation(
    spark: SparkSession, data_dir: str, words: int = 4, width: int = 3
) -> DataFrame:
    """Return the top `width` continuations of each requested word pair using beam search."""
    return generation.beam_search(
        _read_requested_pairs(spark, data_dir),
        load_corpus_model(spark, data_dir),
        words,
        width,
    )


@frees_scratch
def sample_continuation(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Sample ten random continuations of each requested word pair, reproducibly for a given `seed`."""
    return generation.sample(
        _read_requested_pairs(spark, data_dir), load_corpus_model(spark, data_dir), seed
    )
