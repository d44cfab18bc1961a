"""Jobs that incrementally merge corpus deliveries into the published tables or retract them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators.influence import leave_one_out
from wordcast.plans.inputs import resolve_output_dir, read_text_table
from wordcast.sources.scratch import frees_scratch
from wordcast.sources.tables import read_table
from wordcast.upkeep import top_words
from wordcast.upkeep.counts import (
    apply_deliveries,
    compare_versions,
    retract_deliveries,
)


def _split_latest_delivery(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    ngrams = read_table(spark, data_dir, "yearly_ngrams")
    is_latest = F.col("delivery_id") == F.lit(
        ngrams.agg(F.max("delivery_id")).first()[0]
    )
    return ngrams.where(~is_latest), ngrams.where(is_latest)


@frees_scratch
def merge_delivery_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge the latest delivery into the published counts and return each n-gram's count and change type."""
    counts_dir = f"{resolve_output_dir(spark, out)}/counts"
    before, after = (
        apply_deliveries(counts_dir, rows)
        for rows in _split_latest_delivery(spark, data_dir)
    )
    return compare_versions(before, after).select(
        "gram", "n", F.col("cnt_after").alias("cnt"), "change"
    )


@frees_scratch
def refresh_top_words(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Update the published top predictions with the latest delivery and return the ranks that changed."""
    out = resolve_output_dir(spark, out)
    for rows in _split_latest_delivery(spark, data_dir):
        published = top_words.refresh_top_words(
            f"{out}/top_words", apply_deliveries(f"{out}/counts", rows)
        )
    return published.read(top_words.CHANGES)


@frees_scratch
def retract_withdrawn_deliveries(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Retract withdrawn deliveries from the published counts and return the affected n-grams."""
    counts_dir = f"{resolve_output_dir(spark, out)}/counts"
    ngrams = read_table(spark, data_dir, "yearly_ngrams")
    withdrawn = read_table(spark, data_dir, "deliveries").where(
        F.isnotnull("withdrawn_at")
    )
    return (
        compare_versions(
            apply_deliveries(counts_dir, ngrams),
            retract_deliveries(counts_dir, ngrams, withdrawn),
        )
        .where(F.col("change") != "unchanged")
        .select(
            "gram",
            "n",
            "cnt_before",
            "cnt_after",
            (F.col("change") == "deleted").alias("deleted"),
        )
    )


@frees_scratch
def delivery_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the passages, leaving out one delivery at a time, to identify which to withdraw."""
    return leave_one_out(
        read_table(spark, data_dir, "yearly_ngrams"),
        read_text_table(spark, data_dir, "passages"),
    )
