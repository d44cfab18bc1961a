"""Graph algorithms over bigrams and trigrams."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero
from wordcast.functions.text import CONTEXT, join_words, split_gram, last_word
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import CachedJoinRows, lookup
from wordcast.operators.model import join_context_bigram
from wordcast.sources.scratch import MaterializedTable, store

# Sentinel node for the mass distributed uniformly to all words. It cannot collide, since words are never empty.
_TELEPORT_NODE = ""
_CHECKPOINT_INTERVAL = 5


def stationary_distribution(
    bigrams: MaterializedTable, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute each word's PageRank `mass` after `iterations` steps of a random walk over (w1, w2, cnt) bigrams.

    Teleport mass and the mass of dangling nodes (words that start no bigram) are distributed uniformly. That uniform
    share is tracked in one extra node, so each iteration is a single join and aggregation, and only every few
    iterations need a checkpoint.
    """
    words = store(
        bigrams.df.select(F.explode(F.array(*CONTEXT)).alias("w1")).distinct()
    )
    uniform_prob = 1 / max(words.rows, 1)
    edges = store(_edges_with_teleport_node(bigrams, words.df, uniform_prob))

    is_teleport_node = F.col("w1") == _TELEPORT_NODE
    teleport_mass = F.when(is_teleport_node, (1 - damping) * uniform_prob).otherwise(
        0.0
    )
    nodes = edges.df.select(F.col("w2").alias("w1")).distinct()
    ranks = checkpoint = store(
        nodes.withColumn("mass", F.when(is_teleport_node, uniform_prob).otherwise(0.0))
    )
    with CachedJoinRows(edges, ["w1"]) as cached_edges:
        for iteration in range(1, iterations + 1):
            next_ranks = (
                cached_edges.join(ranks)
                .select(
                    F.col("w2").alias("w1"),
                    (F.col("mass") * F.col("share")).alias("mass"),
                )
                .groupBy("w1")
                .agg((damping * F.sum("mass") + teleport_mass).alias("mass"))
            )
            ranks = checkpoint.derived(next_ranks)
            if iteration % _CHECKPOINT_INTERVAL == 0 or iteration == iterations:
                ranks = store(next_ranks)
                checkpoint.discard()
                checkpoint = ranks
    uniform_mass = ranks.df.where(is_teleport_node).agg(F.sum("mass")).scalar()
    return ranks.df.where(~is_teleport_node).select(
        F.col("w1").alias("word"), (F.col("mass") + uniform_mass).alias("mass")
    )


def _edges_with_teleport_node(
    bigrams: MaterializedTable, words: DataFrame, uniform_prob: float
) -> DataFrame:
    """Build (w1, w2, share) edges. Each is copied from the teleport node, as every word also holds that node's mass."""
    out_weights = store(bigrams.df.groupBy("w1").agg(F.sum("cnt").alias("outgoing")))
    bigram_edges = lookup(bigrams, out_weights, ["w1"]).select(
        *CONTEXT, (F.col("cnt") / F.col("outgoing")).alias("share")
    )
    dangling_edges = words.join(out_weights.df, "w1", "anti").select(
        "w1", F.lit(_TELEPORT_NODE), F.lit(uniform_prob)
    )
    # Every node needs an incoming edge, or it would drop out of the aggregation.
    zero_weight_edges = words.select(
        F.lit(_TELEPORT_NODE),
        F.explode(F.array("w1", F.lit(_TELEPORT_NODE))),
        F.lit(0.0),
    )
    return (
        bigram_edges.union(dangling_edges)
        .withColumn("w1", F.explode(F.array("w1", F.lit(_TELEPORT_NODE))))
        .union(zero_weight_edges)
        .groupBy(*CONTEXT)
        .agg(F.sum("share").alias("share"))
    )


def find_phrase_chains(counts: NgramCounts, min_count: int = 3) -> DataFrame:
    """Find fixed phrases of four or more words, as (w1, w2, phrase, words, min_count).

    A trigram is dominant if its count is at least `min_count` and at least 90% of its context's count. A phrase
    starts at a dominant trigram with no dominant predecessor and follows dominant trigrams until they end or cycle.
    """
    frequent_trigrams = counts.trigrams.where(F.col("cnt") >= min_count)
    is_dominant = (
        F.col("cnt").cast("decimal(19,0)") * 10 >= F.col("c2").cast("decimal(19,0)") * 9
    )
    dominant_trigrams = store(
        join_context_bigram(frequent_trigrams, counts)
        .where(is_dominant)
        .select(
            join_words("w1", "w2").alias("node"),
            join_words("w2", "w3").alias("next"),
            "cnt",
        )
    )
    successors = dominant_trigrams.df.select(F.col("next").alias("node")).distinct()
    edges = store(
        lookup(
            dominant_trigrams, dominant_trigrams.renamed(next="node"), ["next"], "semi"
        ).select("node", "next")
    )
    visits = _traverse_paths(
        edges.df.select("node").join(successors, "node", "anti"), edges
    )

    ordered_words = F.sort_array(
        F.collect_list(F.struct("step", last_word("next").alias("word")))
    )["word"]
    return (
        lookup(visits, dominant_trigrams, ["node"])
        .groupBy("start")
        .agg(ordered_words.alias("rest"), F.min("cnt").alias("min_count"))
        .select(
            *split_gram("start", CONTEXT),
            join_words("start", "rest").alias("phrase"),
            (F.size("rest") + 2).alias("words"),
            "min_count",
        )
    )


def _traverse_paths(starts: DataFrame, edges: MaterializedTable) -> MaterializedTable:
    """Follow (node, next) edges from `starts`, returning (start, node, step) for the first visit to each node.

    Uses pointer jumping: edge and path lengths double each iteration, so n steps take about log2(n) iterations.
    """
    visits = store(
        starts.select(
            F.col("node").alias("start"), "node", F.lit(0).cast("long").alias("step")
        )
    )
    stride = 1
    while True:
        next_visits = lookup(visits, edges, ["node"], "inner").select(
            "start", "next", F.col("step") + stride
        )
        first_visits = (
            visits.df.union(next_visits)
            .groupBy("start", "node")
            .agg(F.min("step").alias("step"))
        )
        previous_visits = visits
        visits = store(first_visits, last_step=coalesce_zero(F.max("step")))
        previous_visits.discard()
        stride *= 2
        if visits.facts["last_step"] < stride - 1:
            return visits
        two_hop_edges = lookup(
            edges, edges.renamed(next="node", beyond="next"), ["next"], "inner"
        )
        edges = store(two_hop_edges.select("node", F.col("beyond").alias("next")))
