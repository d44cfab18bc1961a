"""Exact nearest-neighbour search over words, by cosine similarity of their follower (next-word) counts.

Nearly every word is followed by the most frequent words, so joining on those skewed keys would pair each query word
with the whole vocabulary. Dot products are therefore computed in two parts. Only the rare followers are joined. The
common ones form a small dense matrix that tasks multiply block by block, emitting only the top words of each block.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.operators.joins import lookup, lookup_all, repartition_without_coalescing
from wordcast.operators.ordering import add_row_numbers, top_k
from wordcast.sources.scratch import MaterializedTable, store

# These limits bound the matrix collected to the driver and sent to tasks, and the `parts` list collected per word.
COMMON_FOLLOWERS = 512
WORDS_AT_A_TIME = 1024

_BLOCK_ROWS = 2048
# Round cosines to nine decimals for ranking, so that floating-point summation order does not affect the result.
_RANKING_SCALE = 1e9


def find_similar_words(
    bigrams: MaterializedTable, words: DataFrame, k: int = 10, min_followers: int = 5
) -> DataFrame:
    """Return the `k` nearest neighbours of each query `word` as (word, rank, neighbour, cosine, shared_followers).

    Words with fewer than `min_followers` followers in the (w1, w2, cnt) `bigrams` are excluded.
    """
    weight = F.col("cnt").cast("double")
    norms = store(
        bigrams.df.groupBy("w1")
        .agg(
            F.sqrt(F.sum(weight * weight)).alias("norm"),
            F.count("*").alias("followers"),
        )
        .where(F.col("followers") >= min_followers)
    )
    queries = store(
        add_row_numbers(
            norms.df.select("w1").join(words.toDF("w1"), "w1", "semi"),
            ["w1"],
            "word_no",
        )
    )
    top_followers = (
        bigrams.df.groupBy("w2")
        .count()
        .orderBy(F.desc("count"), "w2")
        .limit(COMMON_FOLLOWERS)
    )
    slots = store(
        top_followers.agg(F.collect_list("w2").alias("all")).select(
            F.posexplode("all").alias("slot", "w2")
        )
    )
    entries = store(
        lookup_all(bigrams, [(norms, ["w1"]), (queries, ["w1"]), (slots, ["w2"])])
        .where(F.isnotnull("norm"))
        .select(
            F.col("w1").alias("neighbour"),
            "w2",
            (weight / F.col("norm")).alias("value"),
            "word_no",
            "slot",
        )
    )

    query_ids = range(1, max(queries.rows, 1) + 1)
    id_batches = (
        query_ids[start : start + WORDS_AT_A_TIME]
        for start in range(0, len(query_ids), WORDS_AT_A_TIME)
    )
    # Keep k + 1 candidates, since each word also matches itself.
    candidates = reduce(
        DataFrame.union,
        (_candidate_neighbours(entries, id_batch, k + 1) for id_batch in id_batches),
    )
    with_query_word = lookup(
        candidates, queries.renamed("word_no", word="w1"), ["word_no"]
    )
    neighbours = with_query_word.where(F.col("word") != F.col("neighbour"))
    nearest = top_k(
        neighbours,
        ["word"],
        [F.rint(F.col("cosine") * _RANKING_SCALE).desc(), "neighbour"],
        k,
    )
    return nearest.select("word", "rank", "neighbour", "cosine", "shared_followers")


def _candidate_neighbours(
    entries: MaterializedTable, query_ids: range, keep: int
) -> DataFrame:
    """Return the top `keep` neighbours per block for each query word in `query_ids`.

    A neighbour's vector has one slot per common follower, then one per query word for the partial dot product
    over their rare followers.
    """
    query_index = F.col("word_no") - query_ids.start
    is_common = F.isnotnull("slot")
    queries = entries.df.where(query_index.between(0, len(query_ids) - 1))
    cells = (
        queries.where(is_common)
        .select("slot", query_index.alias("place"), "value")
        .toArrow()
    )
    matrix = np.zeros((COMMON_FOLLOWERS, len(query_ids)))
    matrix[cells["slot"].to_numpy(), cells["place"].to_numpy()] = cells[
        "value"
    ].to_numpy()

    rare_entries = queries.where(~is_common).select(
        "w2",
        (query_index + COMMON_FOLLOWERS).alias("slot"),
        F.col("value").alias("own"),
    )
    partial_products = (
        lookup(
            entries.where(~is_common).select("neighbour", "w2", "value"),
            rare_entries,
            ["w2"],
            "inner",
        )
        .groupBy("neighbour", "slot")
        .agg(
            F.sum(F.col("value") * F.col("own")).alias("value"),
            F.count("*").alias("shared"),
        )
    )
    components = partial_products.union(
        entries.df.where(is_common).select("neighbour", "slot", "value", F.lit(1))
    )

    def top_k_per_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                yield _top_k_in_block(
                    batch.slice(start, _BLOCK_ROWS).sort_by("neighbour"),
                    matrix,
                    query_ids.start,
                    keep,
                )

    return (
        repartition_without_coalescing(components, ["neighbour"])
        .groupBy("neighbour")
        .agg(F.collect_list(F.struct("slot", "value", "shared")).alias("parts"))
        .mapInArrow(
            top_k_per_block,
            "word_no long, neighbour string, cosine double, shared_followers long",
        )
    )


def _top_k_in_block(
    block: pa.RecordBatch, matrix: np.ndarray, first: int, keep: int
) -> pa.RecordBatch:
    """Return the block's top `keep` rows per matrix column (query), numbered from `first`. Earlier rows win ties."""
    components = block["parts"].flatten()
    row_indices = block["parts"].value_parent_indices().to_numpy()
    width = len(matrix)

    def dot_products(field: str, weights: np.ndarray) -> np.ndarray:
        vectors = np.zeros((len(block), sum(matrix.shape)))
        vectors[row_indices, components.field("slot").to_numpy()] = components.field(
            field
        ).to_numpy()
        return vectors[:, :width] @ weights + vectors[:, width:]

    cosines = dot_products("value", matrix)
    shared_counts = dot_products("shared", np.sign(matrix))
    sort_keys = np.where(shared_counts > 0, np.rint(cosines * _RANKING_SCALE), -1)
    top_rows = np.argsort(-sort_keys, axis=0, kind="stable")[:keep]
    ranks, query_indices = np.nonzero(
        np.take_along_axis(shared_counts, top_rows, axis=0)
    )
    rows = top_rows[ranks, query_indices]
    return pa.record_batch(
        {
            "word_no": query_indices + first,
            "neighbour": block["neighbour"].take(rows),
            "cosine": cosines[rows, query_indices],
            "shared_followers": shared_counts[rows, query_indices].astype(np.int64),
        }
    )
