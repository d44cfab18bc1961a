"""Jobs that apply the model to text passages and OCR output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators import decoding, evaluation, spelling
from wordcast.plans.inputs import (
    load_corpus_counts,
    load_trigram_counts,
    load_word_counts,
    read_text_table,
)
from wordcast.sources.scratch import frees_scratch, store
from wordcast.sources.tables import read_table


@frees_scratch
def score_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the log score and perplexity of each passage under the model."""
    return evaluation.score_passages(
        read_text_table(spark, data_dir, "passages"),
        load_corpus_counts(spark, data_dir),
    )


@frees_scratch
def perplexity_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's perplexity with a unigram baseline, overall and by genre."""
    return evaluation.perplexity_by_genre(
        read_text_table(spark, data_dir, "passages"),
        load_corpus_counts(spark, data_dir),
    )


@frees_scratch
def next_word_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure top-1 and top-5 next-word accuracy, grouped by how well the corpus covers the context."""
    return evaluation.next_word_accuracy(
        read_text_table(spark, data_dir, "passages"),
        load_corpus_counts(spark, data_dir),
    )


@frees_scratch
def keystroke_savings(spark: SparkSession, data_dir: str, bar: int = 5) -> DataFrame:
    """Measure the keystrokes saved on each passage by a suggestion bar that shows `bar` words."""
    return evaluation.keystroke_savings(
        read_text_table(spark, data_dir, "passages"),
        load_corpus_counts(spark, data_dir),
        bar,
    )


@frees_scratch
def cutoff_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report model size and coverage of held-out text for several count cutoffs."""
    held_out_counts = evaluation.count_windows(
        read_text_table(spark, data_dir, "passages")
    )
    return evaluation.cutoff_tradeoff(
        load_trigram_counts(spark, data_dir), held_out_counts
    )


@frees_scratch
def unknown_word_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the out-of-vocabulary words in the passages."""
    return spelling.unknown_words(
        read_text_table(spark, data_dir, "passages"), load_word_counts(spark, data_dir)
    )


@frees_scratch
def correct_unknown_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each out-of-vocabulary word, ranking similar spellings by the surrounding context."""
    return spelling.correct_unknown_words(
        read_text_table(spark, data_dir, "passages"),
        load_corpus_counts(spark, data_dir),
    )


@frees_scratch
def split_run_on_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore missing spaces by segmenting out-of-vocabulary words into the most probable sequence of known words."""
    word_counts = store(load_word_counts(spark, data_dir))
    return spelling.split_run_on_words(
        spelling.unknown_words(
            read_text_table(spark, data_dir, "passages"), word_counts.df
        ),
        word_counts,
    )


@frees_scratch
def decode_scanned_lines(
    spark: SparkSession, data_dir: str, weight: float = 0.5
) -> DataFrame:
    """Select the best transcription of each scanned line by combining OCR confidences with language model scores."""
    return decoding.decode(
        read_table(spark, data_dir, "scan_candidates"),
        load_corpus_counts(spark, data_dir),
        weight,
    )


@frees_scratch
def tune_decoder_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune the language model's weight relative to OCR confidence, using the proofread scans as ground truth."""
    return decoding.tune_weight(
        read_table(spark, data_dir, "scan_candidates"),
        load_corpus_counts(spark, data_dir),
    )
