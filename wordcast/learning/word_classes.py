"""Cluster words into classes by the similarity of their neighbouring words."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import array_literal
from wordcast.operators.joins import CachedJoinRows
from wordcast.operators.ordering import add_row_numbers
from wordcast.sources.scratch import MaterializedTable, store

NUM_CLASSES = 32

# A neighbour's position relative to the word. A self-loop on each word adds the word's own class to its profile.
_FOLLOWS, _PRECEDES, _ITSELF = 0, 1, 2
# Each iteration skips a random quarter of the words, to stop neighbours from swapping classes indefinitely.
_SKIP_ONE_IN = 4


def learn_classes(
    bigrams: MaterializedTable, classes: int = NUM_CLASSES, passes: int = 8
) -> DataFrame:
    """Cluster the words in (w1, w2, cnt) bigrams and return (word, weight, class_id).

    This is a parallel variant of the exchange algorithm, which increases the mutual information between the classes
    of adjacent words. Each iteration aggregates every word's neighbour counts by class and reassigns the word to the
    class that best predicts them. Only the class co-occurrence counts are collected to the driver. All sums whose
    order depends on row order use integers, so the result is deterministic.
    """
    directions = (("w1", "w2", _FOLLOWS), ("w2", "w1", _PRECEDES))
    edge_structs = (
        F.struct(
            F.col(word_col).alias("word"),
            F.col(neighbour_col).alias("other"),
            F.lit(side).alias("side"),
        )
        for word_col, neighbour_col, side in directions
    )
    neighbours = bigrams.df.select(F.inline(F.array(*edge_structs)), "cnt")
    ranked = add_row_numbers(
        neighbours.groupBy("word").agg(F.sum("cnt").alias("weight")),
        [F.desc("weight"), "word"],
        "no",
    )
    vocab = store(
        ranked.select(
            "word",
            "weight",
            ((F.col("no") - 1) % classes).cast("int").alias("class_id"),
        )
    )
    edges = store(
        neighbours.union(vocab.df.select("word", "word", F.lit(_ITSELF), "weight"))
    )

    profiles = vocab
    with CachedJoinRows(edges, ["other"]) as cached_edges:
        for iteration in range(passes):
            previous, profiles = profiles, store(
                _build_word_profiles(
                    cached_edges.join(vocab.renamed("class_id", other="word"))
                )
            )
            previous.discard()
            should_update = (
                F.pmod(F.xxhash64("word", F.lit(iteration)), F.lit(_SKIP_ONE_IN)) > 0
            )
            class_id = F.when(
                should_update, _best_class(_compute_class_pmi(profiles.df, classes))
            ).otherwise(F.col("class_id"))
            vocab = vocab.derived(
                profiles.df.select("word", "weight", class_id.alias("class_id"))
            )
    return vocab.df


def _build_word_profiles(edges: DataFrame) -> DataFrame:
    """Return each word's weight, class, and neighbour counts by side and class (at most two entries per class)."""
    entries = F.col("entries")
    self_entry = F.element_at(entries, -1)
    return (
        edges.groupBy("word", "side", "class_id")
        .agg(F.sum("cnt").alias("cnt"))
        .groupBy("word")
        .agg(
            F.sort_array(F.collect_list(F.struct("side", "class_id", "cnt"))).alias(
                "entries"
            )
        )
        .select(
            "word",
            self_entry["cnt"].alias("weight"),
            self_entry["class_id"].alias("class_id"),
            F.slice(entries, 1, F.size(entries) - 1).alias("neighbours"),
        )
    )


def _compute_class_pmi(profiles: DataFrame, classes: int) -> np.ndarray:
    """Compute the smoothed pointwise mutual information (PMI) matrix, indexed by [class, following class]."""
    class_pair_counts = (
        profiles.select(F.col("class_id").alias("first"), F.inline("neighbours"))
        .where(F.col("side") == _FOLLOWS)
        .groupBy("first", "class_id")
        .agg(F.sum("cnt"))
    )
    joint = np.full((classes, classes), 0.5)
    for first_class, second_class, count in class_pair_counts.collect():
        joint[first_class, second_class] += count
    return np.log(joint * joint.sum() / np.outer(joint.sum(axis=1), joint.sum(axis=0)))


def _best_class(pmi: np.ndarray) -> Column:
    pmi_by_side = array_literal(np.stack([pmi.T, pmi]))

    def add_neighbour(scores: Column, neighbour: Column) -> Column:
        neighbour_pmi = pmi_by_side[neighbour["side"]][neighbour["class_id"]]
        return F.zip_with(
            scores, neighbour_pmi, lambda score, gain: score + gain * neighbour["cnt"]
        )

    def argmax(scores: Column) -> Column:
        return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")

    return F.aggregate(
        "neighbours", array_literal(np.zeros(len(pmi))), add_neighbour, argmax
    )
