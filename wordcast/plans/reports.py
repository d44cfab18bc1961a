"""Data quality reports for the corpus, the counts and the model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators import audits
from wordcast.operators.model import build_trigram_model
from wordcast.plans.inputs import load_corpus_counts, load_corpus_model, corpus_rows
from wordcast.sources.scratch import frees_scratch
from wordcast.sources.stages import parse_stage
from wordcast.sources.tables import read_table


@frees_scratch
def audit_saved_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate and conflicting n-grams, missing prefixes and inconsistent sums in a run's saved counts."""
    return audits.audit_counts(
        parse_stage(read_table(spark, data_dir, "join_input"), "counts")
    )


@frees_scratch
def compare_model_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare an earlier run's saved model with the current model for each context."""
    saved_model = parse_stage(read_table(spark, data_dir, "sort_input"), "model")
    return audits.compare_models(saved_model, load_corpus_model(spark, data_dir))


@frees_scratch
def tie_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the continuations dropped by deduplicating the model on context and probability."""
    return audits.summarize_tie_losses(
        build_trigram_model(load_corpus_counts(spark, data_dir))
    )


@frees_scratch
def alphabet_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of the corpus the alphabet filter rejects, by token position and reason."""
    return audits.summarize_filter_losses(corpus_rows(spark, data_dir))


@frees_scratch
def missing_lookup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words that never start an n-gram, whose missing counts make probabilities undefined or too low."""
    return audits.find_missing_lookups(load_corpus_counts(spark, data_dir))


@frees_scratch
def context_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of continuations and the next-word entropy for each bigram context."""
    return audits.context_profile(
        build_trigram_model(load_corpus_counts(spark, data_dir))
    )
