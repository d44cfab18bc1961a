"""Lattice decoding of the OCR candidates for each word slot of a scanned line."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.max_plus import END
from wordcast.functions.numbers import coalesce_zero, sum_where
from wordcast.functions.smoothing import open_vocabulary_score
from wordcast.functions.text import CONTEXT
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import lookup
from wordcast.operators.model import attach_counts_to_text
from wordcast.operators.ordering import add_running_totals
from wordcast.operators.paths import SPANS_PER_TASK, best_paths
from wordcast.sources.scratch import MaterializedTable, store

WEIGHT_PCTS = (0, 5, 10, 25, 50, 100, 200)

_SCAN_KEYS = ["scan_id", "slots"]
_SLOT_KEYS = ["scan_id", "position"]


def decode(
    candidates: DataFrame,
    counts: NgramCounts,
    lm_weight: float = 0.5,
    spans_per_task: int = SPANS_PER_TASK,
) -> DataFrame:
    """Find the best reading of each scan by exact search, as (scan_id, slots, reading, score).

    The score sums, over all words, the log confidence plus `lm_weight` times the log language model score.
    """
    decoded = best_paths(
        _build_lattice(candidates, counts), _SCAN_KEYS, [lm_weight], spans_per_task
    )
    return decoded.select("scan_id", "slots", F.col("text").alias("reading"), "score")


def tune_weight(
    candidates: DataFrame, counts: NgramCounts, weight_pcts: Sequence[int] = WEIGHT_PCTS
) -> DataFrame:
    """Decode the proofread scans with each language model weight (in percent) and report slot accuracy.

    All weights are evaluated in a single search over one lattice. Ties for the best go to the smallest weight.
    """
    proofread_ids = (
        candidates.where(F.isnotnull("confirmed")).select("scan_id").distinct()
    )
    lattice = _build_lattice(
        lookup(candidates.distinct(), proofread_ids, ["scan_id"], "semi"), counts
    )
    decoded = best_paths(lattice, _SCAN_KEYS, [pct / 100 for pct in weight_pcts])

    def summarize_trial(pct: int) -> Column:
        slots, correct = (
            sum_where(F.col("trial") == weight_pcts.index(pct), name)
            for name in ("slots", "hits")
        )
        return F.struct(
            F.lit(pct).alias("weight_pct"),
            slots.alias("slots"),
            correct.alias("right_slots"),
        )

    correct_counts = F.col("trials.right_slots")
    best_weight = F.element_at(
        "trials.weight_pct",
        F.array_position(correct_counts, F.array_max(correct_counts)).cast("int"),
    )
    return (
        decoded.agg(F.array(*map(summarize_trial, sorted(weight_pcts))).alias("trials"))
        .select(F.inline("trials"), best_weight.alias("winner"))
        .withColumn("accuracy", F.try_divide("right_slots", "slots"))
        .withColumn("is_best", F.col("weight_pct") == F.col("winner"))
        .drop("winner")
    )


def _prepare_readings(candidates: DataFrame) -> MaterializedTable:
    """Deduplicate the valid readings and add a per-scan `id`, a zero-based slot `position` and the count of `slots`.

    A reading is confirmed if any of its rows is, even a row with an invalid confidence.
    """
    confidence = F.col("confidence")
    slot_keys = ["scan_id", "slot_no"]
    valid_confidence = F.when((confidence > 0) & (confidence <= 1), confidence)
    # Each slot gets a header row with a null word, so one running sum numbers both the slots and the readings.
    with_headers = (
        candidates.where(F.isnotnull("word"))
        .withColumn("usable", valid_confidence)
        .groupingSets([[*slot_keys, "word"], slot_keys], *slot_keys, "word")
        .agg(
            F.log(F.max("usable")).alias("log_confidence"),
            (F.count_if("confirmed") > 0).cast("int").alias("hits"),
        )
        .where(F.isnotnull("log_confidence"))
    )
    numbered = add_running_totals(
        with_headers, ["scan_id"], ["slot_no", "word"], F.isnull("word").cast("int")
    )
    index_cols = {
        "id": F.col("rank"),
        "position": F.col("running") - 1,
        "slots": F.col("total").cast("int"),
    }
    readings = numbered.where(F.isnotnull("word")).withColumns(index_cols)
    return store(
        readings.select("scan_id", "word", "log_confidence", "hits", *index_cols)
    )


def _state_id(previous_id: Column, last_id: Column) -> Column:
    """Pack two reading ids into a lattice node id. Ids start at 1, so two nulls encode START."""
    return F.shiftleft(coalesce_zero(previous_id), 32) + coalesce_zero(last_id)


def _build_lattice(candidates: DataFrame, counts: NgramCounts) -> DataFrame:
    """Build a lattice with one span per transition from a state to a reading of the next slot.

    A state is the last reading, plus the previous one only if the two form an observed bigram. Otherwise no trigram
    starts with them, so the previous reading cannot affect the score. This avoids cubic growth in candidates per slot.
    """
    readings = _prepare_readings(candidates)

    def lag_readings(offset: int, word_col: str, id_col: str) -> MaterializedTable:
        position = (F.col("position") + offset).alias("position")
        return readings.select(
            "scan_id",
            position,
            F.col("word").alias(word_col),
            F.col("id").alias(id_col),
        )

    unigram_states = lag_readings(1, "w2", "id2")
    observed_bigrams = counts.pairs.where(F.col("cnt") > 0)
    bigram_states = lookup(
        lookup(unigram_states, lag_readings(2, "w1", "id1"), _SLOT_KEYS, "inner"),
        observed_bigrams,
        CONTEXT,
        "semi",
    )
    start_states = (
        readings.df.where(F.col("position") == 0).select(_SLOT_KEYS).distinct()
    )
    states = bigram_states.unionByName(
        unigram_states.df, allowMissingColumns=True
    ).unionByName(start_states, allowMissingColumns=True)
    next_readings = readings.renamed(
        *_SLOT_KEYS, "slots", "log_confidence", "hits", w3="word", id3="id"
    )
    transitions = attach_counts_to_text(
        lookup(states.fillna(""), next_readings, _SLOT_KEYS, "inner"), counts
    )

    next_state = _state_id(F.when(F.col("n2") > 0, F.col("id2")), F.col("id3"))
    return transitions.select(
        *_SLOT_KEYS,
        "slots",
        F.lit(1).alias("length"),
        _state_id(F.col("id1"), F.col("id2")).alias("entry"),
        F.when(F.col("position") == F.col("slots") - 1, END)
        .otherwise(next_state)
        .alias("exit"),
        F.col("w3").alias("text"),
        "hits",
        F.col("log_confidence").alias("score"),
        F.log(open_vocabulary_score()).alias("weighted"),
    )
