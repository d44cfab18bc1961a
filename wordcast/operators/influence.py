"""Leave-one-out analysis of how each corpus delivery affects the model.

Counts are additive, so the counts without a delivery are the corpus counts minus its own. The corpus is therefore
counted once and the model is never rebuilt. Each distinct window is joined to the per-delivery contributions to its
five n-grams, one bounded block of deliveries at a time, and is scored with each delivery excluded in turn.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero, sum_where
from wordcast.functions.smoothing import (
    LOWER_SLOTS,
    SLOT_WORDS,
    SLOTS,
    open_vocabulary_score,
)
from wordcast.functions.text import HEBREW, TRIGRAM, is_word
from wordcast.operators.counting import NgramCounts, count_order, count_rows
from wordcast.operators.evaluation import count_windows, perplexity
from wordcast.operators.joins import (
    JoinKeys,
    fits_broadcast,
    preserve_join_partitioning,
    lookup,
    lookup_words,
    split_off_hot_keys,
)
from wordcast.operators.model import attach_counts, attach_total
from wordcast.operators.ordering import add_row_numbers
from wordcast.operators.records import sum_rows, to_weighted_rows
from wordcast.sources.scratch import MaterializedTable, store

# A word's contributions take up to 700 bytes per block, so broadcast fewer words than for plain counts.
_MAX_COMMON_WORDS = 1 << 14


def leave_one_out(
    ngrams: DataFrame, passages: DataFrame, alphabet: str = HEBREW, block_size: int = 64
) -> DataFrame:
    """Return (delivery_id, weight, windows_lost, perplexity_all, perplexity_without) for each corpus delivery.

    `weight` is the delivery's contribution to the corpus total, and `windows_lost` counts the passage windows whose
    trigram occurs only in that delivery. A delivery harms the model if perplexity is lower without it. Both
    perplexities are null if the passages have no windows.
    """
    delivery_rows = store(
        sum_rows(
            to_weighted_rows(ngrams).where(is_word("w1", alphabet)), ["delivery_id"]
        )
    )
    numbered = add_row_numbers(
        delivery_rows.df.groupBy("delivery_id").agg(F.sum("cnt").alias("weight")),
        ["delivery_id"],
        "place",
    )
    delivery_index = F.col("place") - 1
    block_cols = {
        "block": F.floor(delivery_index / block_size),
        "seat": (delivery_index % block_size).cast("short"),
    }
    deliveries = store(
        numbered.withColumns(block_cols), total=coalesce_zero(F.sum("weight"))
    )
    num_blocks = max(math.ceil(deliveries.rows / block_size), 1)
    windows = _attach_contributions(
        count_windows(passages, alphabet=alphabet),
        delivery_rows,
        deliveries,
        num_blocks,
        alphabet,
    )

    occurrences = F.col("occurrences")
    remaining_counts = {
        slot: F.col(slot) - coalesce_zero(F.try_element_at(f"{slot}_of", "seat"))
        for slot in SLOTS
    }
    scored = (
        windows.withColumn("score_all", open_vocabulary_score())
        .select("*", F.inline_outer("members"))
        .withColumns(
            {
                **remaining_counts,
                "c0": F.col("c0") - F.col("weight"),
                "was_counted": F.col("n3") > 0,
            }
        )
        .groupBy("delivery_id")
        .agg(
            sum_where(F.col("was_counted") & (F.col("n3") == 0), occurrences).alias(
                "windows_lost"
            ),
            perplexity(open_vocabulary_score(), occurrences).alias("perplexity"),
            perplexity(F.col("score_all"), occurrences).alias("whole"),
        )
    )
    with preserve_join_partitioning(scored.sparkSession):
        effects = store(scored, whole=F.max("whole"))
    baseline_perplexity = F.lit(effects.facts["whole"]).cast("double")
    return (
        ngrams.select("delivery_id")
        .distinct()
        .join(deliveries.df, "delivery_id", "left")
        .join(effects.df, "delivery_id", "left")
        .select(
            "delivery_id",
            coalesce_zero("weight").alias("weight"),
            coalesce_zero("windows_lost").alias("windows_lost"),
            baseline_perplexity.alias("perplexity_all"),
            F.coalesce("perplexity", baseline_perplexity).alias("perplexity_without"),
        )
    )


def _attach_contributions(
    windows: DataFrame,
    delivery_rows: MaterializedTable,
    deliveries: MaterializedTable,
    num_blocks: int,
    alphabet: str,
) -> DataFrame:
    """Return one row per window and block, with its six counts, the block's `members` and their contributions.

    Each `<slot>_of` column maps `seat`, a delivery's index within its block, to its contribution. With a single
    block, the contributions sum to the corpus counts, so those need no separate lookups.
    """
    block_keys = ["block"] if num_blocks > 1 else []
    if block_keys:
        windows = attach_counts(
            windows, NgramCounts.of(count_rows(delivery_rows.df, alphabet))
        )
    windows = windows.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1).cast("long")))
    )
    block_rows = lookup(
        delivery_rows,
        deliveries.select("delivery_id", "block", "seat"),
        ["delivery_id"],
    )

    def alias_slot_columns(slot: str) -> list[Column]:
        return [
            F.col("given").alias(f"{slot}_of"),
            *([] if block_keys else [F.col("cnt").alias(slot)]),
        ]

    # This join has no skew: a block has each window once, and at most one row per trigram and delivery.
    trigram_contributions = block_rows.select(
        *block_keys, *TRIGRAM, "seat", "cnt"
    ).hint("merge")
    windows = (
        _aggregate_contributions(
            windows.join(trigram_contributions, [*block_keys, *TRIGRAM], "left"),
            windows.columns,
        ).select(*windows.columns, *alias_slot_columns("n3"))
        # An unseen trigram's score does not depend on its context's count, so null w1 to skip those contributions.
        .withColumn("w1", F.when(F.col("n3") > 0, F.col("w1")))
    )
    contributions = {n: _count_contributions(block_rows, n, alphabet) for n in (1, 2)}
    lookup_tables = {}
    for slot in LOWER_SLOTS:
        word_cols = SLOT_WORDS[slot]
        key_cols = (F.col(old).alias(new) for old, new in zip(TRIGRAM, word_cols))
        lookup_tables[slot] = (
            contributions[len(word_cols)].select(
                "block", *key_cols, *alias_slot_columns(slot)
            ),
            ["block", *word_cols],
        )
    members = F.collect_list(F.struct("delivery_id", "seat", "weight")).alias("members")
    lookup_tables["members"] = (
        store(deliveries.df.groupBy("block").agg(members)),
        ["block"],
    )
    joined = _lookup_by_middle_word(
        windows, lookup_tables, contributions[1].select("block", "w1", "cnt")
    )
    return attach_total(joined, deliveries.facts["total"]).fillna(0, list(SLOTS))


def _lookup_by_middle_word(
    windows: DataFrame,
    lookup_tables: dict[str, tuple[MaterializedTable, JoinKeys]],
    vocabulary: MaterializedTable,
) -> DataFrame:
    """Join the windows to the slot and `members` tables. Evaluate the result under `preserve_join_partitioning`.

    Contribution maps are wide, so avoid carrying them through repeated shuffles. One shuffle on the middle word
    co-locates a window with the contributions for that word and both its bigrams. Hot middle words are salted instead.
    """
    if fits_broadcast(lookup_tables["c2"][0]):
        return lookup_words(
            windows, list(lookup_tables.values()), vocabulary, _MAX_COMMON_WORDS
        )
    stored_windows, parts = store(windows), []
    middle_word_tables = {slot: lookup_tables[slot] for slot in ("c1", "c2", "n2")}
    for key_split in split_off_hot_keys(
        [stored_windows, *(table for table, _ in middle_word_tables.values())],
        ["block", "w2"],
    ):
        middle_lookup, *bigram_lookups = (
            (key_split.placed(table), keys)
            for table, keys in middle_word_tables.values()
        )
        split_windows = key_split.of(stored_windows)
        other_lookups = [lookup_tables["n1"], *bigram_lookups, lookup_tables["members"]]
        if key_split.partitioned_by:
            parts.append(
                key_split.lookup(
                    lookup_words(
                        split_windows, other_lookups, vocabulary, _MAX_COMMON_WORDS
                    ),
                    [middle_lookup],
                )
            )
        else:
            parts.append(
                lookup_words(
                    split_windows,
                    [middle_lookup, *other_lookups],
                    vocabulary,
                    _MAX_COMMON_WORDS,
                )
            )
    return reduce(DataFrame.unionByName, parts)


def _count_contributions(
    block_rows: DataFrame, n: int, alphabet: str
) -> MaterializedTable:
    """Count the n-grams of order `n` per block (`cnt`) and per delivery (`given`), as (block, w1, ..., cnt, given)."""
    keys = ["block", *TRIGRAM[:n]]
    return store(
        _aggregate_contributions(
            count_order(block_rows, n, alphabet, ["block", "seat"]).repartition(*keys),
            keys,
        )
    )


def _aggregate_contributions(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Aggregate by `keys` into a total `cnt` and a `seat`-to-count map `given`. Expects at most one row per key and `seat`."""
    entries = F.sort_array(
        F.collect_list(F.when(F.isnotnull("seat"), F.struct("seat", "cnt")))
    )
    return counts.groupBy(keys).agg(
        F.sum("cnt").alias("cnt"), F.map_from_entries(entries).alias("given")
    )
