"""Shard and compress the model for serving. Unless stated otherwise, `p` must be non-null in every row."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import array_literal
from wordcast.functions.smoothing import open_vocabulary_score
from wordcast.functions.text import CONTEXT, TRIGRAM
from wordcast.operators.joins import lookup_all
from wordcast.operators.ordering import add_row_numbers
from wordcast.sources.scratch import MaterializedTable, store
from wordcast.sources.tables import create_literal_df

_CODEBOOK_SIZE = 256
# If the range of log probabilities is no wider than this, they all share one code.
_MIN_QUANTIZATION_RANGE = 1e-9


def assign_shards(model: DataFrame, num_shards: int = 16) -> DataFrame:
    """Range-partition the model by context into at most `num_shards` shards and add a zero-based `shard_no`.

    Shards start at the contexts containing the exact row quantiles, so no context is split and no shard exceeds
    an even share by more than one context. Only the boundary rows are collected to the driver. `p` may be null.
    """
    table = store(model)
    quantiles = [table.rows * shard // num_shards + 1 for shard in range(num_shards)]
    boundary_rows = add_row_numbers(table.df.select(*TRIGRAM), TRIGRAM, "place").where(
        F.col("place").isin(quantiles)
    )
    boundaries = sorted({(row.w1, row.w2) for row in boundary_rows.collect()})

    def binary_search_shard(low: int, high: int) -> Column:
        if high - low <= 1:
            return F.lit(low)
        mid = (low + high) // 2
        boundary = F.struct(
            *(F.lit(word).alias(name) for word, name in zip(boundaries[mid], CONTEXT))
        )
        left_branch = F.when(
            F.struct(*CONTEXT) < boundary, binary_search_shard(low, mid)
        )
        return left_branch.otherwise(binary_search_shard(mid, high))

    return table.df.withColumn("shard_no", binary_search_shard(0, len(boundaries)))


def build_model_vocabulary(model: DataFrame, word_counts: DataFrame) -> DataFrame:
    """Return the model's vocabulary as (id, word, cnt), with ids from 1 by descending `cnt` in `word_counts`."""
    model_words = model.select(F.explode(F.array(*TRIGRAM)).alias("word")).distinct()
    with_counts = model_words.join(word_counts, "word", "left").fillna(0, "cnt")
    return add_row_numbers(with_counts, [F.desc("cnt"), "word"], "id").select(
        "id", "word", "cnt"
    )


def encode_model(
    model: DataFrame | MaterializedTable, vocabulary: MaterializedTable
) -> DataFrame:
    """Dictionary-encode the model's words, returning (id1, id2, id3, p)."""
    id_lookups = [
        (
            vocabulary.select(
                F.col("word").alias(word), F.col("id").alias(f"id{position}")
            ),
            [word],
        )
        for position, word in enumerate(TRIGRAM, 1)
    ]
    return lookup_all(model, id_lookups).select("id1", "id2", "id3", "p")


def prune_by_gain(model: DataFrame, keep_fraction: float = 0.5) -> DataFrame:
    """Keep the top `keep_fraction` of trigrams, rounded up, by gain over the unigram and bigram estimate.

    `gain` is the trigram's count times the log ratio of its probability with and without that count.
    """
    if not 0 <= keep_fraction <= 1:
        raise ValueError(f"keep must lie between 0 and 1, not {keep_fraction}")
    gain = F.col("n3") * F.log(F.col("p") / open_vocabulary_score(n3=F.lit(0)))
    gains = store(model.select(*TRIGRAM, "p", gain.alias("gain")))
    limit = math.ceil(Fraction(str(keep_fraction)) * gains.rows)
    return (
        add_row_numbers(gains.df, [F.desc("gain"), *TRIGRAM], "place")
        .where(F.col("place") <= limit)
        .drop("place")
    )


def quantize(model: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Quantize `p` to a one-byte `code`, returning the quantized model and the (code, p_approx) codebook.

    Codes are equal-width bins over the range of ln(p), so the error in ln(p) is at most 1/512 of that range.
    """
    table = store(
        model.select(*TRIGRAM, F.log("p").alias("log_p")),
        low=F.min("log_p"),
        high=F.max("log_p"),
    )
    low = table.facts["low"] or 0.0
    high = table.facts["high"] or 0.0
    num_codes = _CODEBOOK_SIZE if high - low > _MIN_QUANTIZATION_RANGE else 1
    step = (high - low) / num_codes
    code = F.least(
        F.floor(F.try_divide(F.col("log_p") - low, F.lit(step))), F.lit(num_codes - 1)
    )
    bin_centres = array_literal(np.exp(low + (np.arange(num_codes) + 0.5) * step))
    codebook = create_literal_df(
        model.sparkSession, F.posexplode(bin_centres).alias("code", "p_approx")
    )
    return table.df.select(*TRIGRAM, code.cast("int").alias("code")), codebook


def dequantize(quantized: DataFrame, codebook: DataFrame) -> DataFrame:
    """Look up `p_approx` for each code. The codebook has at most 256 rows, so it is broadcast."""
    return quantized.join(F.broadcast(codebook), "code").select(
        *TRIGRAM, "code", "p_approx"
    )
