"""A class-based trigram model (Brown et al., 1992), which can score unseen word sequences.

It predicts a word's class from the classes of the two preceding words, then the word from its class. `vocab` is a
materialised table of (word, weight, class_id); out-of-vocabulary words share one extra class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero
from wordcast.functions.smoothing import open_vocabulary_score
from wordcast.functions.text import HEBREW, TRIGRAM
from wordcast.learning.word_classes import NUM_CLASSES
from wordcast.operators.counting import NgramCounts
from wordcast.operators.evaluation import perplexity, windows
from wordcast.operators.joins import lookup, lookup_words
from wordcast.operators.model import attach_counts
from wordcast.sources.scratch import MaterializedTable, store

_CLASS_COLUMNS = ["class1", "class2", "class3"]
# Pseudo-count given to the lower-order distribution when smoothing the class trigrams.
_SMOOTHING = 30.0
_BLEND_WEIGHTS = [step / 20 for step in range(20)]


def fit_transitions(
    trigrams: MaterializedTable, vocab: MaterializedTable, classes: int = NUM_CLASSES
) -> DataFrame:
    """Estimate the smoothed `transition` probability of each class given the two preceding classes.

    The result has (classes + 1) ** 3 rows regardless of corpus size, so it is safe to collect and broadcast.
    """
    class_counts = np.zeros((classes + 1,) * len(_CLASS_COLUMNS))
    for *class_ids, count in (
        _with_classes(trigrams, vocab, classes)
        .groupBy(_CLASS_COLUMNS)
        .sum("cnt")
        .collect()
    ):
        class_counts[tuple(class_ids)] = count
    probs = np.full(classes + 1, 1 / (classes + 1))
    for order_counts in (
        class_counts.sum(axis=(0, 1)),
        class_counts.sum(axis=0),
        class_counts,
    ):
        probs = (order_counts + _SMOOTHING * probs) / (
            order_counts.sum(axis=-1, keepdims=True) + _SMOOTHING
        )
    indices = np.indices(class_counts.shape, dtype=np.int32).reshape(
        len(_CLASS_COLUMNS), -1
    )
    return trigrams.df.sparkSession.createDataFrame(
        pa.table([*indices, probs.ravel()], [*_CLASS_COLUMNS, "transition"])
    )


def blend_and_score(
    passages: DataFrame,
    counts: NgramCounts,
    vocab: MaterializedTable,
    transitions: DataFrame,
    classes: int = NUM_CLASSES,
    alphabet: str = HEBREW,
) -> DataFrame:
    """Compute each passage's perplexity under the trigram model, both alone and interpolated with the class model.

    The interpolation weight `class_weight` is fitted on training passages only, to avoid leakage from the held-out
    set. Each distinct window is scored once. Passages with no windows are omitted.
    """
    passage_windows = store(windows(passages, ["passage_id", "held_out"], alphabet))
    distinct_windows = passage_windows.df.groupBy(*TRIGRAM).agg(
        F.count_if(~F.col("held_out")).alias("in_training")
    )
    scores = store(
        _with_class_score(
            attach_counts(distinct_windows, counts), vocab, transitions, classes
        ).select(
            *TRIGRAM,
            "in_training",
            (F.col("n3") == 0).alias("unseen"),
            open_vocabulary_score().alias("by_words"),
            "by_classes",
        )
    )
    log_likelihoods = scores.df.agg(
        *(
            coalesce_zero(F.sum(F.col("in_training") * F.log(_blended_probability(w))))
            for w in _BLEND_WEIGHTS
        )
    ).first()
    best_weight = _BLEND_WEIGHTS[log_likelihoods.index(max(log_likelihoods))]
    return (
        lookup(passage_windows, scores, TRIGRAM)
        .groupBy("passage_id", "held_out")
        .agg(
            F.count("*").alias("windows"),
            F.count_if("unseen").alias("unseen_windows"),
            F.lit(best_weight).alias("class_weight"),
            perplexity(F.col("by_words"), F.lit(1)).alias("trigram_perplexity"),
            perplexity(_blended_probability(best_weight), F.lit(1)).alias(
                "blended_perplexity"
            ),
        )
    )


def _blended_probability(class_weight: float) -> Column:
    return (1 - class_weight) * F.col("by_words") + class_weight * F.col("by_classes")


def _with_classes(
    trigrams: DataFrame | MaterializedTable, vocab: MaterializedTable, classes: int
) -> DataFrame:
    """Add the class of each word in the trigram, and the `weight` of w3."""
    w1_lookup = vocab.renamed(w1="word", class1="class_id")
    w2_lookup = vocab.renamed(w2="word", class2="class_id")
    w3_lookup = vocab.renamed("weight", w3="word", class3="class_id")
    lookups = [(w1_lookup, ["w1"]), (w2_lookup, ["w2"]), (w3_lookup, ["w3"])]
    return lookup_words(trigrams, lookups, vocab.select("word", "weight")).fillna(
        classes, _CLASS_COLUMNS
    )


def _with_class_score(
    trigrams: DataFrame, vocab: MaterializedTable, transitions: DataFrame, classes: int
) -> DataFrame:
    """Add the class-model probability `by_classes`.

    The out-of-vocabulary class is modelled as a uniform distribution over as many words as the vocabulary has.
    """
    class_totals = vocab.df.groupBy(F.col("class_id").alias("class3")).agg(
        F.sum("weight").alias("class_total")
    )
    emission_prob = F.coalesce(
        F.col("weight") / F.col("class_total"), F.lit(1 / max(vocab.rows, 1))
    )
    return (
        _with_classes(trigrams, vocab, classes)
        .join(
            F.broadcast(transitions.join(class_totals, "class3", "left")),
            _CLASS_COLUMNS,
        )
        .withColumn("by_classes", F.col("transition") * emission_prob)
    )
