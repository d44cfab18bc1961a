"""Word and phrase frequency trends over time. All operators take weighted corpus rows with a `pub_year`."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.numbers import argmax_label, coalesce_zero, sum_where
from wordcast.functions.text import CONTEXT, HEBREW, TRIGRAM
from wordcast.operators.counting import count_order
from wordcast.operators.joins import lookup
from wordcast.operators.ordering import top_k
from wordcast.operators.records import all_tokens_are_words, with_decade
from wordcast.sources.scratch import store


def word_frequency_by_year(
    rows: DataFrame, radius: int = 3, alphabet: str = HEBREW
) -> DataFrame:
    """Compute each first word's yearly count and share, and its share over a rolling window of +/- `radius` years."""
    year = F.col("pub_year").cast("long")
    yearly = store(
        count_order(rows.where(year.isNotNull()), 1, alphabet, by=["pub_year"])
    ).df
    totals = (
        yearly.groupBy("pub_year")
        .agg(F.sum("cnt").alias("cnt"))
        .withColumn("year", F.explode(F.sequence(year - radius, year + radius)))
        .groupBy("year")
        .agg(
            sum_where(year == F.col("year"), "cnt").alias("total"),
            F.sum("cnt").alias("nearby_total"),
        )
    )
    # Window partitions stay small: after aggregation, even the most frequent word has only one row per year.
    rolling_count = F.sum("cnt").over(
        Window.partitionBy("w1").orderBy(year).rangeBetween(-radius, radius)
    )
    return lookup(
        yearly.withColumns({"nearby": rolling_count, "year": year}), totals, ["year"]
    ).select(
        F.col("w1").alias("word"),
        "pub_year",
        "cnt",
        (F.col("cnt") / F.col("total")).alias("share"),
        (F.col("nearby") / F.col("nearby_total")).alias("smoothed_share"),
    )


def context_drift(
    rows: DataFrame, split_year: int = 1950, min_weight: int = 5, alphabet: str = HEBREW
) -> DataFrame:
    """Compare each context's next-word distribution before `split_year` with that from `split_year` onwards.

    `drift` is the total variation distance, from 0 to 1. Contexts below `min_weight` in either period are excluded.
    """
    is_old = F.col("pub_year") < split_year
    trigrams = store(
        rows.where(F.isnotnull("pub_year") & all_tokens_are_words(alphabet))
        .groupBy(*TRIGRAM)
        .agg(
            sum_where(is_old, "cnt").alias("old"),
            sum_where(~is_old, "cnt").alias("new"),
        )
    )
    context_weights = (
        trigrams.df.groupBy(*CONTEXT)
        .agg(F.sum("old").alias("old_weight"), F.sum("new").alias("new_weight"))
        .where(F.least("old_weight", "new_weight") >= max(min_weight, 1))
    )
    abs_diff = F.abs(
        F.col("old") / F.col("old_weight") - F.col("new") / F.col("new_weight")
    )
    return (
        lookup(trigrams, context_weights, CONTEXT, "inner")
        .groupBy(*CONTEXT, "old_weight", "new_weight")
        .agg(
            F.least(F.sum(abs_diff) / 2, F.lit(1.0)).alias("drift"),
            argmax_label("w3", F.col("old")).alias("old_top"),
            argmax_label("w3", F.col("new")).alias("new_top"),
        )
    )


def rising_trigrams(rows: DataFrame, k: int = 20, alphabet: str = HEBREW) -> DataFrame:
    """Return the `k` fastest-growing trigrams per decade. `growth` is the count ratio normalized by decade totals."""
    counts = store(count_order(with_decade(rows), 3, alphabet, by=["decade"])).df

    def lag_by_decade(df: DataFrame, value_col: str) -> DataFrame:
        return df.withColumn(
            "decade", F.try_add("decade", F.lit(10))
        ).withColumnRenamed(value_col, f"previous_{value_col}")

    totals = counts.groupBy("decade").agg(F.sum("cnt").alias("total"))
    with_previous = counts.join(
        lag_by_decade(counts, "cnt"), ["decade", *TRIGRAM], "left"
    )
    with_previous = with_previous.withColumn(
        "previous_cnt", coalesce_zero("previous_cnt")
    )
    count_ratio = (F.col("cnt") + 1.0) / (F.col("previous_cnt") + 1.0)
    growth = count_ratio * F.col("previous_total") / F.col("total")
    return (
        top_k(with_previous, ["decade"], [count_ratio.desc(), *TRIGRAM], k)
        .join(totals.join(lag_by_decade(totals, "total"), "decade"), "decade")
        .select(
            "decade", "rank", *TRIGRAM, "cnt", "previous_cnt", growth.alias("growth")
        )
    )
