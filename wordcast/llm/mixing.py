"""Mix data sources according to target weights.

Each source's word budget covers a number of full epochs plus one partial epoch. For the partial epoch, documents are
ordered by a hash key, and the cutoff is the key at which the running total of their sizes reaches the remaining budget.

Only keys and sizes are sorted, and they are partitioned by key range, so a skewed source is spread over many tasks.
The result is one cutoff per source, which is applied to the documents with a lookup. Only built-in Spark functions are
used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero
from wordcast.llm.frames import passthrough_struct, save, get_num_partitions
from wordcast.llm.words import WHITESPACE_PATTERN, WORD_PATTERN, word_count
from wordcast.operators.joins import lookup
from wordcast.operators.ordering import add_row_numbers
from wordcast.sources.scratch import MaterializedTable, frees_scratch

ADDED_COLUMNS = ("size", "source_size", "target", "taken")

_ROWS_PER_TASK = 4_000_000
_RANGES_PER_TASK = 8


@frees_scratch
def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Add `size`, `source_size`, `target` and `taken` (the words sampled) to each (doc_id, text, source) row.

    A budget of `share` times the total word count is allocated using the (source, weight) rows. Each target is capped
    at `max_epochs` times the source size, and the excess is redistributed by weight. The words taken from a source,
    including repeats, sum to its target rounded to an integer. The result is deterministic for a given input and seed,
    regardless of partitioning.

    Returns one row per input row. A null text has size 0, and a null source is treated as a regular source. Sources
    without a positive weight contribute nothing, and multiple weights for a source are summed. Duplicate rows get the
    same result: if they fall on the cutoff, they split the remainder evenly, rounded down. Other columns pass through
    unless their names collide with an added column. Texts of any length are counted in full, and empty input produces
    empty output.
    """
    if share < 0 or not 0 < max_epochs < math.inf:
        raise ValueError(
            "share must not be negative, and max_epochs must be positive and finite"
        )
    keyed_df = docs.select(
        passthrough_struct(docs, ADDED_COLUMNS),
        _source_key(),
        word_count("text").alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"),
    )
    doc_sizes = save(keyed_df.drop("row"), words=coalesce_zero(F.sum("size")))
    budgets = _allocate_budgets(
        doc_sizes.df, weights, share * doc_sizes.facts["words"], max_epochs
    )
    cutoffs = save(budgets.df.join(_find_cutoffs(doc_sizes, budgets), "source", "left"))

    partial_epoch_words = (
        F.when(F.col("key") < F.col("cut_key"), F.col("size"))
        .when(
            F.col("key") == F.col("cut_key"),
            F.expr("CAST(size AS DECIMAL(19)) * cut_taken DIV cut_size"),
        )
        .otherwise(0)
    )
    taken = F.col("epochs") * F.col("size") + partial_epoch_words
    return lookup(keyed_df, cutoffs, ["source"]).select(
        "row.*", "size", "source_size", "target", taken.alias("taken")
    )


def apply_mix(plan_df: DataFrame) -> DataFrame:
    """Explode each row of `plan_mix` into one row per zero-based `epoch` in which it contributes words.

    The text at a source's cutoff is truncated after its last sampled word.
    """
    num_epochs = F.expr("CAST((taken + size - 1) DIV size AS INT)")
    remaining_words = F.col("taken") - F.col("epoch") * F.col("size")
    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"\G{WHITESPACE_PATTERN}*+{WORD_PATTERN}"), 0
    )
    truncated_text = F.concat_ws(
        "", F.slice(words_with_whitespace, 1, remaining_words.cast("int"))
    )
    return (
        plan_df.withColumn(
            "epoch",
            F.explode(F.when(F.col("taken") > 0, F.sequence(F.lit(0), num_epochs - 1))),
        )
        .withColumn(
            "text",
            F.when(remaining_words < F.col("size"), truncated_text).otherwise(
                F.col("text")
            ),
        )
        .drop(*ADDED_COLUMNS)
    )


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning weights round-robin to the sources in code point order, nulls last."""
    sources_df = add_row_numbers(
        docs.select("source").distinct(), [F.col("source").asc_nulls_last()], "place"
    )
    weight_index = ((F.col("place") - 1) % len(weight_cycle)).cast("int")
    return sources_df.select(
        "source",
        F.lit([float(weight) for weight in weight_cycle])[weight_index].alias("weight"),
    )


def _source_key() -> Column:
    """Return a non-null join key for `source`, so that rows with a null source also match."""
    return F.coalesce(
        F.concat(F.lit("="), F.col("source").cast("string")), F.lit("")
    ).alias("source")


def _allocate_budgets(
    doc_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: float
) -> MaterializedTable:
    """Compute each source's `target` and split it into full `epochs` and a remainder of `rest` words."""
    positive_weights = (
        weights.where(F.col("weight") > 0)
        .groupBy(_source_key())
        .agg(F.sum("weight").alias("weight"))
    )
    sources = save(
        doc_sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
        .join(positive_weights, "source", "left")
    )
    weight = F.coalesce(F.col("weight").cast("double"), F.lit(0.0))
    cap = F.col("source_size") * float(max_epochs)
    target = F.least(cap, weight * _words_per_weight(sources.df, weight, cap, budget))
    return sources.derived(
        sources.df.withColumns(
            {
                "target": target,
                "words": F.least(F.round(target).cast("long"), F.floor(cap)),
            }
        )
        .withColumn("epochs", F.expr("words DIV greatest(source_size, 1)"))
        .withColumn("rest", F.col("words") - F.col("epochs") * F.col("source_size"))
    )


def _words_per_weight(
    sources_df: DataFrame, weight: Column, cap: Column, budget: float
) -> float:
    """Find the words per unit of weight by water-filling: redistribute the excess until no more sources are capped."""
    level = 0.0
    while True:
        is_capped = cap <= weight * level
        capped_words, uncapped_weight = sources_df.agg(
            coalesce_zero(F.sum(F.when(is_capped, cap))),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if (
            not uncapped_weight
            or (next_level := (budget - capped_words) / uncapped_weight) <= level
        ):
            return level
        level = next_level


def _find_cutoffs(
    doc_sizes: MaterializedTable, budgets: MaterializedTable
) -> DataFrame:
    """Find the `cut_key` that ends each source's partial epoch, the word count at that key, and the words taken of it.

    Hash keys are uniformly distributed, so equal-width ranges are balanced without sampling. The prefix sum at a key
    is the total of all earlier ranges plus the total of the earlier keys in its own range.
    """
    num_ranges = _RANGES_PER_TASK * get_num_partitions(
        doc_sizes.df.sparkSession, doc_sizes.rows, _ROWS_PER_TASK
    )
    ranges_per_source = F.ceil(F.col("documents") * num_ranges / max(doc_sizes.rows, 1))
    partial_epoch_sources = budgets.where(F.col("rest") > 0).select(
        "source", "documents", "rest"
    )
    bucketed_df = lookup(
        doc_sizes, partial_epoch_sources, ["source"], "inner"
    ).withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * ranges_per_source))

    def exclusive_prefix_sum(order_col: str, *partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return coalesce_zero(F.sum("size").over(window))

    def sum_sizes_by(*keys: str) -> DataFrame:
        return bucketed_df.groupBy("source", "range", *keys).agg(
            F.sum("size").alias("size")
        )

    remaining_budget_df = sum_sizes_by("rest").select(
        "source",
        "range",
        (F.col("rest") - exclusive_prefix_sum("range", "source")).alias("left"),
    )
    return (
        sum_sizes_by("key")
        .withColumn("before", exclusive_prefix_sum("key", "source", "range"))
        .join(remaining_budget_df.hint("merge"), ["source", "range"])
        .select(
            "source",
            F.col("key").alias("cut_key"),
            F.col("size").alias("cut_size"),
            (F.col("left") - F.col("before")).alias("cut_taken"),
        )
        .where(F.col("cut_taken").between(1, F.col("cut_size")))
    )
