"""Bounded-size sketches for approximate queries over a corpus without building its full count table."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.numbers import digit_count, coalesce_zero, sum_where
from wordcast.functions.text import HEBREW, TRIGRAM, join_words, split_gram
from wordcast.operators.counting import expand_prefixes
from wordcast.operators.records import (
    all_tokens_are_words,
    records_from_columns,
    with_decade,
)
from wordcast.sources.scratch import store

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# HyperLogLog with 2^15 buckets has a standard error of 0.6%.
_HLL_BITS = 15
# A count-min row of 2^19 cells overestimates by more than 1/100,000 of the total with probability below 0.2;
# all four rows do so with probability below 0.002.
SKETCH_WIDTH = 1 << 19
SKETCH_DEPTH = 4


def build_hll_sketches(rows: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Build a mergeable HyperLogLog sketch (`summary`) of the distinct n-grams per decade and order."""
    prefixes = expand_prefixes(records_from_columns(with_decade(rows), alphabet))
    return prefixes.groupBy("decade", "n").agg(
        F.hll_sketch_agg("gram", _HLL_BITS).alias("summary")
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate per-decade and cumulative distinct n-gram counts from the HyperLogLog sketches."""
    cumulative_sketch = F.hll_union_agg("summary").over(
        Window.partitionBy("n").orderBy("decade")
    )
    return sketches.select(
        "decade",
        "n",
        F.hll_sketch_estimate("summary").alias("in_decade"),
        F.hll_sketch_estimate(cumulative_sketch).alias("up_to_decade"),
    )


def find_frequent_trigrams(
    rows: DataFrame, one_in: int = 10_000, alphabet: str = HEBREW
) -> DataFrame:
    """Find heavy hitters: all trigrams with at least 1/`one_in` of the total weight, and none below half of that.

    Each task keeps a Misra-Gries summary of 2 * `one_in` counters, and only those are shuffled. `estimate` never
    overcounts, and undercounts by less than half the threshold, regardless of row order and partitioning.
    """
    num_counters = 2 * one_in

    def summarise_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, partition_weight = [], 0
        for batch in batches:
            buffer.append(batch)
            partition_weight += int(batch["cnt"].to_numpy().sum())
            if sum(map(len, buffer)) > 10 * num_counters:
                buffer = _misra_gries_summary(buffer, num_counters)
        if partition_weight:
            yield from _misra_gries_summary(buffer, num_counters)
            yield pa.record_batch([[""], [partition_weight]], schema=buffer[0].schema)

    trigrams = rows.where(all_tokens_are_words(alphabet)).select(
        join_words(*TRIGRAM).alias("gram"), "cnt"
    )
    merged = (
        trigrams.mapInArrow(summarise_partition, "gram string, cnt long")
        .groupBy("gram")
        .agg(F.sum("cnt").alias("cnt"))
    )
    is_total = F.col("gram") == ""
    merged = store(merged, total=sum_where(is_total, "cnt"))
    total = merged.facts["total"]
    return merged.df.where(
        ~is_total & (F.col("cnt") >= -(-total // num_counters))
    ).select(
        *split_gram("gram", TRIGRAM),
        F.col("cnt").alias("estimate"),
        F.lit(total).cast("long").alias("total_weight"),
    )


def _misra_gries_summary(
    batches: list[pa.RecordBatch], num_counters: int
) -> list[pa.RecordBatch]:
    """Sum counts per n-gram, then decrement all counts equally until at most `num_counters` remain positive."""
    sums = (
        pa.Table.from_batches(batches)
        .group_by("gram", use_threads=False)
        .aggregate([("cnt", "sum")])
    )
    counts = sums["cnt_sum"].to_numpy()
    if len(counts) > num_counters:
        counts = counts - np.partition(counts, -num_counters - 1)[-num_counters - 1]
    decremented = pa.record_batch(
        [sums["gram"].combine_chunks(), pa.array(counts)], schema=batches[0].schema
    )
    return [decremented.filter(counts > 0)]


def probability_quantiles(
    model: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Approximate quantiles of `p`, with relative rank error 1/10,000, grouped by the number of digits in `n3`."""
    quantiles = F.percentile_approx("p", [pct / 100 for pct in percentiles], 10_000)
    return (
        model.groupBy(digit_count(F.col("n3")).alias("n3_digits"))
        .agg(F.count("*").alias("trigrams"), quantiles.alias("p"))
        .select(
            "n3_digits",
            "trigrams",
            F.inline(F.arrays_zip(F.lit(list(percentiles)).alias("pct"), "p")),
        )
        .select("n3_digits", "pct", "trigrams", "p")
    )


def _sketch_cells() -> list[Column]:
    """Hash a trigram to one cell per sketch row, as indexes into the flattened (row-major) sketch."""
    return [
        (
            F.pmod(F.xxhash64(F.lit(row), *TRIGRAM), F.lit(SKETCH_WIDTH))
            + row * SKETCH_WIDTH
        ).cast("int")
        for row in range(SKETCH_DEPTH)
    ]


def build_count_min_sketch(rows: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Build a fixed-size count-min sketch of the trigrams as (cell, cnt) rows. Sketches merge by summing cells."""
    increments = rows.where(all_tokens_are_words(alphabet)).select(
        F.explode(F.array(*_sketch_cells())).alias("cell"), "cnt"
    )
    zero_cells = rows.sparkSession.range(SKETCH_DEPTH * SKETCH_WIDTH).select(
        F.col("id").cast("int"), F.lit(0)
    )
    return increments.union(zero_cells).groupBy("cell").agg(F.sum("cnt").alias("cnt"))


def estimate_counts(trigrams: DataFrame, sketch: DataFrame) -> DataFrame:
    """Add a count-min `estimate` of each trigram's count, which is an upper bound on the true count.

    The sketch has SKETCH_DEPTH * SKETCH_WIDTH cells regardless of corpus size, so it is always broadcast.
    """
    joined, row_estimates = trigrams, []
    for row, cell in enumerate(_sketch_cells()):
        cells = F.broadcast(
            sketch.where(F.col("cnt") > 0).select(
                "cell", F.col("cnt").alias(f"_row{row}")
            )
        )
        joined = joined.withColumn("cell", cell).join(cells, "cell", "left")
        row_estimates.append(coalesce_zero(f"_row{row}"))
    return joined.select(*trigrams.columns, F.least(*row_estimates).alias("estimate"))
