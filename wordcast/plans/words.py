"""Word and phrase statistics for the corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import graphs, lexicon, similarity, spelling, trends
from wordcast.operators.counting import count_rows
from wordcast.plans.inputs import (
    load_corpus_counts,
    load_pair_counts,
    corpus_rows,
    load_trigram_counts,
    load_word_counts,
)
from wordcast.sources.scratch import frees_scratch, store
from wordcast.sources.tables import read_table


@frees_scratch
def vocabulary_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the vocabulary by frequency and compute the cumulative corpus coverage at each rank."""
    return lexicon.vocabulary_coverage(load_word_counts(spark, data_dir))


@frees_scratch
def count_of_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of n-gram counts, with Good-Turing adjusted counts for choosing discounts."""
    return lexicon.count_of_counts(count_rows(corpus_rows(spark, data_dir)))


@frees_scratch
def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigrams that occur far more often than expected by chance."""
    return lexicon.collocations(load_pair_counts(spark, data_dir))


@frees_scratch
def wildcard_fillers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the `k` most frequent words before, between and after each pair in the `word_pairs` table."""
    return lexicon.top_wildcard_fillers(
        load_trigram_counts(spark, data_dir),
        read_table(spark, data_dir, "word_pairs"),
        k,
    )


@frees_scratch
def similar_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Find the `k` nearest neighbours of each word in `word_pairs` by cosine similarity of next-word counts."""
    query_words = read_table(spark, data_dir, "word_pairs").select(
        F.explode(F.array("w1", "w2")).alias("word")
    )
    return similarity.find_similar_words(
        store(load_pair_counts(spark, data_dir)), query_words, k
    )


@frees_scratch
def word_frequency_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each word's yearly frequency, both raw and smoothed over a centred seven-year window."""
    return trends.word_frequency_by_year(corpus_rows(spark, data_dir))


@frees_scratch
def context_drift(spark: SparkSession, data_dir: str, turn: int = 1950) -> DataFrame:
    """Measure the drift in each bigram context's next-word distribution, splitting the corpus at the year `turn`."""
    return trends.context_drift(corpus_rows(spark, data_dir), turn)


@frees_scratch
def rising_trigrams(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Return the top `k` trigrams in each decade by frequency growth over the previous decade."""
    return trends.rising_trigrams(corpus_rows(spark, data_dir), k)


@frees_scratch
def stationary_word_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank words by their stationary probability in a random walk over the bigram graph."""
    return graphs.stationary_distribution(store(load_pair_counts(spark, data_dir)))


@frees_scratch
def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map likely misspellings to their more frequent canonical spelling."""
    return spelling.group_spelling_variants(load_word_counts(spark, data_dir))


@frees_scratch
def fixed_phrase_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fixed phrases of more than three words by chaining trigrams whose last word is highly predictable."""
    return graphs.find_phrase_chains(load_corpus_counts(spark, data_dir))
