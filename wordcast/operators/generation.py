"""Generate phrases from starting bigrams. All phrases are extended together, with one model lookup per word.

`starts` must be distinct (w1, w2) rows, and `model` must have a defined `p` in every row. During generation,
`start1` and `start2` hold a phrase's starting bigram, and w1 and w2 hold its last two words.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero
from wordcast.functions.text import CONTEXT, TRIGRAM, join_words
from wordcast.operators.joins import (
    CachedLookupTable,
    lookup,
    repartition_without_coalescing,
)
from wordcast.operators.ordering import add_running_totals, top_k
from wordcast.operators.ranking import top_next_words
from wordcast.sources.scratch import MaterializedTable, store

_START = ("start1", "start2")
# Beam scores are rounded to nine decimals for comparison, so scores further apart than this cannot tie.
_SURE_LEAD = 2e-9
# Scales scores to integer weights (tickets). A context's scores sum to less than 3, so the total fits in 64 bits.
_TICKETS_PER_UNIT = 2.0**60
_MOST_LISTED_WORDS = 64


def _init_phrases(starts: DataFrame) -> DataFrame:
    initial_cols = [
        F.lit("").alias("continuation"),
        F.lit(0).alias("added"),
        F.lit(0.0).alias("log_score"),
    ]
    return starts.select(
        "*", F.col("w1").alias("start1"), F.col("w2").alias("start2"), *initial_cols
    )


def _extend_phrases(phrases: DataFrame, *keep: str) -> DataFrame:
    """Append `w3` to each phrase. A null `w3` ends the phrase, since its context no longer matches any join key."""
    return phrases.select(
        *_START,
        *keep,
        F.col("w2").alias("w1"),
        F.col("w3").alias("w2"),
        join_words("continuation", "w3").alias("continuation"),
        (F.col("added") + F.isnotnull("w3").cast("int")).alias("added"),
        (F.col("log_score") + coalesce_zero(F.log("p"))).alias("log_score"),
    )


def _finalize_phrases(phrases: DataFrame, *columns: str) -> DataFrame:
    trimmed = phrases.withColumn("continuation", F.ltrim("continuation"))
    return trimmed.select(
        F.col("start1").alias("w1"), F.col("start2").alias("w2"), *columns
    )


def greedy_search(starts: DataFrame, model: DataFrame, words: int = 10) -> DataFrame:
    """Append the most likely next word up to `words` times, returning `continuation`, `added` and `log_score`."""
    phrases = _init_phrases(starts)
    with CachedLookupTable(
        store(top_next_words(model, 1).drop("rank")), CONTEXT
    ) as best_next_word:
        for _ in range(words):
            phrases = _extend_phrases(best_next_word.join(phrases))
    return _finalize_phrases(phrases, "continuation", "added", "log_score")


def beam_search(
    starts: DataFrame, model: DataFrame, words: int = 4, beam_width: int = 3
) -> DataFrame:
    """Run beam search from each starting bigram, returning the top `beam_width` continuations of exactly `words` words."""
    beam_order = [F.round("log_score", 9).desc(), "continuation"]
    phrases = _init_phrases(starts)
    with CachedLookupTable(
        _prune_beam_candidates(store(model.select(*TRIGRAM, "p")), beam_width), CONTEXT
    ) as candidates:
        for _ in range(words):
            phrases = top_k(
                _extend_phrases(candidates.join(phrases, "inner")),
                _START,
                beam_order,
                beam_width,
            )
    return _finalize_phrases(phrases, "rank", "continuation", "log_score")


def _prune_beam_candidates(
    model: MaterializedTable, beam_width: int
) -> MaterializedTable:
    """Drop model rows that can never stay in a beam because `beam_width` rows with the same context outrank them.

    A row is outranked by one whose `p` is higher beyond the rounding tolerance, or by one with the same `p` and a
    word that sorts first.
    """
    thresholds = (
        top_next_words(model.df, beam_width)
        .groupBy(*CONTEXT)
        .agg(F.log(F.min("p")).alias("floor"))
    )
    candidates = lookup(model, thresholds, CONTEXT).where(
        F.log("p") >= F.col("floor") - _SURE_LEAD
    )
    return store(
        top_k(candidates, [*CONTEXT, "p"], ["w3"], beam_width).select(*TRIGRAM, "p")
    )


def sample(
    starts: DataFrame, model: DataFrame, seed: int, samples: int = 10, words: int = 10
) -> DataFrame:
    """Generate `samples` random continuations of each starting bigram in the model, weighting words by `p`.

    Each draw is a hash of the seed, starting bigram, sample number and step, so results do not depend on row order
    or partitioning. Finished phrases are excluded from later steps.
    """
    contexts, cells = _build_sampling_tables(model)
    ticket, band = F.col("ticket"), F.col("band")
    total_weight = F.coalesce(
        *(F.element_at(ranges_col, -1)["end"] for ranges_col in ("holders", "bands"))
    )

    def find_matching_range(ranges_col: str) -> Column:
        return F.filter(ranges_col, lambda candidate: candidate["end"] > ticket)[0]

    sampled_word = F.inline(F.array(find_matching_range("holders")))
    with CachedLookupTable(contexts, CONTEXT) as context_lookup, CachedLookupTable(
        cells, [*CONTEXT, "band", "cell"]
    ) as cell_lookup:
        sample_no = F.explode(F.sequence(F.lit(1), F.lit(samples)))
        numbered_starts = context_lookup.join(starts, "semi").withColumn(
            "sample_no", sample_no
        )
        phrases = store(
            _init_phrases(
                repartition_without_coalescing(numbered_starts, numbered_starts.columns)
            )
        )
        columns, finished_parts = phrases.df.columns, []
        for step in range(words):
            if not phrases.rows:
                break
            uniform_draw = (
                F.shiftrightunsigned(
                    F.xxhash64(F.lit(seed), *_START, "sample_no", F.lit(step)), 11
                )
                / 2.0**53
            )
            draws = store(
                context_lookup.join(phrases)
                .withColumn(
                    "ticket",
                    F.least(F.floor(uniform_draw * total_weight), total_weight - 1),
                )
                .select(
                    *columns,
                    ticket,
                    find_matching_range("bands")["band"].alias("band"),
                    sampled_word,
                )
                .select(
                    *columns,
                    "w3",
                    "p",
                    band,
                    F.when(band.isNotNull(), ticket).alias("ticket"),
                ),
                listed=F.count("w3"),
                banded=F.count(band),
            )
            finished_parts.append(
                draws.df.where(F.isnull("w3") & band.isNull()).select(columns)
            )
            sampled, size = (
                draws.df.where(F.isnotnull("w3")).select(*columns, "w3", "p"),
                draws.size,
            )
            if draws.facts["banded"]:
                banded_draws = draws.df.where(band.isNotNull()).select(
                    *columns, ticket, band, _sampling_bucket(ticket).alias("cell")
                )
                with_cells = cell_lookup.join(
                    MaterializedTable(banded_draws, draws.facts["banded"], draws.size)
                )
                cell_samples = store(
                    with_cells.select(*columns, sampled_word).drop("end")
                )
                sampled, size = sampled.union(cell_samples.df), size + cell_samples.size
            phrases = MaterializedTable(
                _extend_phrases(sampled, "sample_no"),
                draws.facts["listed"] + draws.facts["banded"],
                size,
            )
    return _finalize_phrases(
        reduce(DataFrame.unionByName, finished_parts, phrases.df),
        "sample_no",
        "continuation",
        "added",
        "log_score",
    )


def _build_sampling_tables(
    model: DataFrame,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Build two lookup tables that reduce weighted sampling to one or two equi-joins, whatever the context size.

    Each word covers a range of its context's cumulative integer weight. Small contexts store these ranges inline in
    `holders`. In larger contexts, words with weights within a factor of two form a band, giving at most 62 `bands`
    per context. Each band is bucketed into cells as wide as its largest possible weight, so a word spans at most two
    cells and a cell contains at most three words.
    """
    model_table = store(model.select(*TRIGRAM, "p"))
    sort_cols = ["p", "w3"]
    end = F.col("end")
    weight = F.ceil(F.col("p") * _TICKETS_PER_UNIT)
    word_ranges = F.sort_array(F.collect_list(F.struct("end", "w3", "p"))).alias(
        "holders"
    )
    cumulative_window = (
        Window.partitionBy(*CONTEXT)
        .orderBy(*sort_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # Take one word over the inline limit to detect contexts that need bands. Bands are built from all their words.
    first_words = top_k(
        model_table.df, CONTEXT, sort_cols, _MOST_LISTED_WORDS + 1
    ).withColumn("end", F.sum(weight).over(cumulative_window))
    word_lists = store(first_words.groupBy(*CONTEXT).agg(word_ranges))
    fits_inline = F.size("holders") <= _MOST_LISTED_WORDS

    large_context_rows = lookup(
        model_table, word_lists.df.where(~fits_inline).select(*CONTEXT), CONTEXT, "semi"
    )
    ranges = add_running_totals(
        large_context_rows.withColumn("tickets", weight), CONTEXT, sort_cols, "tickets"
    )
    ranges = ranges.withColumns(
        {"band": F.length(F.bin("tickets")), "end": F.col("running")}
    )
    model_table.discard()
    bands = store(
        ranges.groupBy(*CONTEXT, "band")
        .agg(F.max("end").alias("end"))
        .groupBy(*CONTEXT)
        .agg(F.sort_array(F.collect_list(F.struct("end", "band"))).alias("bands"))
    )
    cells = (
        ranges.withColumn(
            "cell",
            F.explode(
                F.sequence(
                    _sampling_bucket(end - F.col("tickets")), _sampling_bucket(end - 1)
                )
            ),
        )
        .groupBy(*CONTEXT, "band", "cell")
        .agg(word_ranges)
    )
    contexts = word_lists.df.where(fits_inline).unionByName(
        bands.df, allowMissingColumns=True
    )
    return MaterializedTable(
        contexts, word_lists.rows, word_lists.size + bands.size
    ), store(cells)


def _sampling_bucket(ticket: Column) -> Column:
    return F.call_function("shiftright", ticket, F.col("band"))
