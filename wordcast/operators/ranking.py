"""Sort and rank a model's next-word candidates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import argmax_label
from wordcast.functions.text import CONTEXT, TRIGRAM
from wordcast.operators.ordering import add_running_totals, top_k

TIE_MODES = ("keep", "collapse")


def ranking_order() -> list[Column]:
    """Return the sort order for ranking a context's continuations. Words are compared by code point."""
    return [F.desc("p"), F.asc("w3")]


def model_order() -> list[Column]:
    return [F.asc("w1"), F.asc("w2"), F.desc_nulls_first("p"), F.asc("w3")]


def order_model(model: DataFrame) -> DataFrame:
    """Sort by context, then by `p` descending with undefined values first. A hot context may span partitions."""
    return model.orderBy(*model_order())


def collapse_ties(model: DataFrame) -> DataFrame:
    """Deduplicate rows by context and probability, keeping the smallest w3."""
    return (
        model.groupBy(*CONTEXT, "p").agg(F.min("w3").alias("w3")).select(*TRIGRAM, "p")
    )


def validate_tie_mode(ties: str) -> None:
    if ties not in TIE_MODES:
        raise ValueError(f"ties must be one of {TIE_MODES}, not {ties!r}")


def resolve_ties(model: DataFrame, ties: str) -> DataFrame:
    validate_tie_mode(ties)
    return collapse_ties(model) if ties == "collapse" else model


def top_next_words(
    model: DataFrame,
    k: int = 5,
    group_cols: Sequence[str] = (),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the `k` most probable next words per context as (w1, w2, rank, w3, p), excluding undefined `p`."""
    candidates_df = model.select(
        *group_cols, *TRIGRAM, F.nanvl("p", F.lit(None)).alias("p"), *keep
    )
    top_words_df = top_k(
        candidates_df, [*group_cols, *CONTEXT], ranking_order(), k
    ).where(F.isnotnull("p"))
    return top_words_df.select(*group_cols, *CONTEXT, "rank", "w3", "p", *keep)


def best_next_word(model: DataFrame) -> DataFrame:
    """Return the most probable next word per context, its `p`, and the context's number of `continuations`."""
    return model.groupBy(*CONTEXT).agg(
        argmax_label("w3", F.col("p")).alias("w3"),
        F.max("p").alias("p"),
        F.count("*").alias("continuations"),
    )


def lookup_top_words(contexts_df: DataFrame, top_words_df: DataFrame) -> DataFrame:
    """Left join distinct contexts to their ranked words. An unmatched context gets one null row with rank 0."""
    return contexts_df.join(top_words_df, list(CONTEXT), "left").fillna(0, "rank")


def normalize(model: DataFrame) -> DataFrame:
    """Normalize each context's scores into a distribution, with `rank`, `share` and cumulative `cum_share`."""
    return add_running_totals(
        model.select(*TRIGRAM, "p"), CONTEXT, ranking_order(), "p"
    ).select(
        *TRIGRAM,
        "rank",
        (F.col("p") / F.col("total")).alias("share"),
        (F.col("running") / F.col("total")).alias("cum_share"),
    )
