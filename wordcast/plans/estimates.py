"""Approximate statistics computed from bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators import sketches
from wordcast.operators.evaluation import count_windows
from wordcast.plans.inputs import (
    load_corpus_model,
    corpus_rows,
    resolve_output_dir,
    read_text_table,
)
from wordcast.sources.scratch import frees_scratch
from wordcast.sources.tables import save_table


@frees_scratch
def approx_distinct_grams(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Estimate distinct word, bigram and trigram counts, per decade and cumulatively, to size a model in advance."""
    hll_sketches = sketches.build_hll_sketches(corpus_rows(spark, data_dir))
    return sketches.estimate_distinct_counts(
        save_table(hll_sketches, f"{resolve_output_dir(spark, out)}/summaries")
    )


@frees_scratch
def approx_frequent_trigrams(
    spark: SparkSession, data_dir: str, one_in: int = 10_000
) -> DataFrame:
    """Find the most frequent trigrams without building the full count table."""
    return sketches.find_frequent_trigrams(corpus_rows(spark, data_dir), one_in)


@frees_scratch
def approx_probability_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate probability quantiles for rare and frequent trigrams, for use as suggestion thresholds."""
    return sketches.probability_quantiles(load_corpus_model(spark, data_dir))


@frees_scratch
def approx_count_lookup(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a fixed-size count-min sketch of the trigram counts and query it for the trigrams in the passages."""
    sketch = save_table(
        sketches.build_count_min_sketch(corpus_rows(spark, data_dir)),
        f"{resolve_output_dir(spark, out)}/sketch",
    )
    return sketches.estimate_counts(
        count_windows(read_text_table(spark, data_dir, "passages")), sketch
    )
