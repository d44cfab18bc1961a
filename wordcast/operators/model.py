"""Build the trigram model, with rows of (w1, w2, w3, p), from n-gram counts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero
from wordcast.functions.smoothing import (
    LOWER_SLOTS,
    SLOT_WORDS,
    SLOTS,
    probability,
    interpolation_weight,
)
from wordcast.functions.text import CONTEXT, HEBREW, TRIGRAM, join_words
from wordcast.operators.counting import NgramCounts, count_records
from wordcast.operators.joins import (
    JoinKeys,
    fits_broadcast,
    lookup,
    lookup_all,
    lookup_words,
    materialize_before_sort,
    split_off_hot_keys,
)
from wordcast.operators.ranking import order_model, resolve_ties
from wordcast.sources.scratch import MaterializedTable, store

UNDEFINED_MODES = ("null", "nan")

_TRIGRAM_BYTES_PER_PASS = 256 << 20
# At this many passes, the shuffle files of one pass use less disk space than the materialized counts and model.
_MAX_PASSES = 8


def _slot_table(counts: NgramCounts, slot: str) -> tuple[MaterializedTable, JoinKeys]:
    keys = (*counts.by, *SLOT_WORDS[slot])
    return counts.order(*SLOT_WORDS[slot]).select(*keys, F.col("cnt").alias(slot)), keys


def join_slots(
    rows: DataFrame | MaterializedTable, counts: NgramCounts, slots: Sequence[str]
) -> DataFrame:
    """Left join the count columns named in `slots` to (w1, w2, w3) rows. Unseen n-grams get a null count."""
    return lookup_all(rows, [_slot_table(counts, slot) for slot in slots])


def join_middle_word(
    trigrams: DataFrame | MaterializedTable, counts: NgramCounts
) -> DataFrame:
    """Add `c1`, the count of w2, defaulting to 0."""
    return join_slots(trigrams, counts, ["c1"]).fillna(0, "c1")


def join_last_word(
    trigrams: DataFrame | MaterializedTable, counts: NgramCounts
) -> DataFrame:
    """Add `n1`, the count of w3, defaulting to 0."""
    return join_slots(trigrams, counts, ["n1"]).fillna(0, "n1")


def join_context_bigram(
    trigrams: DataFrame | MaterializedTable, counts: NgramCounts
) -> DataFrame:
    """Add `c2`, the count of `w1 w2`, defaulting to 0."""
    return join_slots(trigrams, counts, ["c2"]).fillna(0, "c2")


def join_suffix_bigram(
    trigrams: DataFrame | MaterializedTable, counts: NgramCounts
) -> DataFrame:
    """Add `n2`, the count of `w2 w3`, defaulting to 0."""
    return join_slots(trigrams, counts, ["n2"]).fillna(0, "n2")


def attach_total(df: DataFrame, total: int) -> DataFrame:
    """Add the corpus total `c0` as a literal column, so no join is needed."""
    return df.withColumn("c0", F.lit(total).cast("long"))


def attach_counts(
    rows: DataFrame | MaterializedTable,
    counts: NgramCounts,
    slots: Sequence[str] = SLOTS,
    middles: Column | None = None,
) -> DataFrame:
    """Add `c0` and the count columns named in `slots`, defaulting to 0, to (w1, w2, w3) rows of arbitrary tokens.

    `middles` is an optional predicate on w2 that all rows must satisfy. It is pushed down to the count tables to
    avoid shuffling counts that cannot match.
    """
    tables = [_slot_table(counts, slot) for slot in slots]
    if middles is not None:
        tables = [
            (table.where(middles) if "w2" in keys else table, keys)
            for table, keys in tables
        ]
    vocabulary = counts.words.select(*counts.by, "word", "cnt")
    if counts.by:
        joined_df = lookup_words(
            rows, [*tables, (counts.totals, counts.by)], vocabulary
        )
    else:
        joined_df = attach_total(lookup_words(rows, tables, vocabulary), counts.total)
    return joined_df.fillna(0, list(slots))


def attach_counts_to_text(df: DataFrame, counts: NgramCounts) -> DataFrame:
    """Apply `attach_counts` to rows of running text, whose tokens are non-null and repeat frequently.

    If the lookups need shuffles, trigrams are deduplicated first, so the rows are shuffled once instead of five times.
    """
    if fits_broadcast(counts.words) and fits_broadcast(counts.pairs):
        return attach_counts(df, counts)
    materialized = store(df)
    return lookup(
        materialized,
        attach_counts(materialized.df.select(*TRIGRAM).distinct(), counts),
        TRIGRAM,
    )


def trigram_features(
    counts: NgramCounts,
    contexts: DataFrame | MaterializedTable | None = None,
    middles: Column | None = None,
) -> DataFrame:
    """Return observed trigrams with their six counts, filtered by (w1, w2) `contexts` and w2 predicate `middles`."""
    trigrams = counts.trigrams if middles is None else counts.trigrams.where(middles)
    columns = [
        F.col(name).alias("n3") if name == "cnt" else name
        for name in trigrams.df.columns
    ]
    trigrams = trigrams.select(*columns)
    if contexts is not None:
        trigrams = lookup(trigrams, contexts, ("w1", "w2"), "semi")
    missing_slots = [
        slot for slot in LOWER_SLOTS if slot not in counts.trigrams.df.columns
    ]
    return attach_counts(trigrams, counts, missing_slots, middles)


def add_interpolation_weights(features_df: DataFrame) -> DataFrame:
    """Add `k2` and `k3`, the interpolation weights of the bigram and trigram estimates."""
    return features_df.withColumns(
        {
            "k2": interpolation_weight(F.col("n2")),
            "k3": interpolation_weight(F.col("n3")),
        }
    )


def add_trigram_probability(
    features_df: DataFrame, undefined: str = "null"
) -> DataFrame:
    """Add the probability `p`. If a denominator is 0, `p` is null or NaN, depending on `undefined`."""
    if undefined not in UNDEFINED_MODES:
        raise ValueError(
            f"undefined must be one of {UNDEFINED_MODES}, not {undefined!r}"
        )
    p = probability()
    return features_df.withColumn(
        "p", p if undefined == "null" else F.coalesce(p, F.lit(float("nan")))
    )


def build_trigram_model(
    counts: NgramCounts,
    contexts: DataFrame | MaterializedTable | None = None,
    middles: Column | None = None,
) -> DataFrame:
    """Build the model from n-gram counts, keeping the count columns alongside `p`."""
    return add_trigram_probability(trigram_features(counts, contexts, middles))


def build_model_in_passes(counts: NgramCounts, columns: Sequence[str]) -> DataFrame:
    """Build the given columns of the full model in passes, applying `materialize_before_sort` to each.

    Only one pass's shuffle files are on disk at a time. Each pass handles one hash bucket of middle words. Both
    bigrams of a trigram contain that word, so no bigram is shuffled more often than it would be in a single pass.
    """
    num_passes = min(counts.trigrams.size // _TRIGRAM_BYTES_PER_PASS + 1, _MAX_PASSES)
    bucket_filters = (
        F.pmod(F.xxhash64("w2"), F.lit(num_passes)) == bucket
        for bucket in range(num_passes)
    )
    part_dfs = (
        materialize_before_sort(
            build_trigram_model(counts, middles=bucket_filter).select(*columns),
            counts.pairs,
        )
        for bucket_filter in bucket_filters
    )
    return reduce(DataFrame.union, part_dfs)


def build_defined_model(
    counts: NgramCounts, contexts: DataFrame | MaterializedTable | None = None
) -> DataFrame:
    """Build the model without rows where `p` is undefined. The filter checks denominators to avoid computing `p`."""
    return build_trigram_model(counts, contexts).where(F.least("c0", "c1", "c2") > 0)


def build_defined_model_parts(
    counts: NgramCounts, contexts: MaterializedTable | None = None
) -> list[DataFrame]:
    """Return the result of `build_defined_model` in up to two parts, with all rows of a context in the same part.

    Execute the parts under `preserve_join_partitioning`. Both bigrams of a trigram contain its middle word, so one
    shuffle on that word co-locates a trigram with both bigrams and with the other rows of its context. Hot middle
    words would overload a task, so they form a second part that uses salted joins.
    """
    if fits_broadcast(counts.pairs) or (contexts and fits_broadcast(contexts)):
        return [build_defined_model(counts, contexts)]
    trigrams = store(attach_counts(counts.trigrams, counts, ["n1"]).drop("c0"))
    slots = ["c1", "n2", "c2"]
    tables = [_slot_table(counts, slot) for slot in slots]
    shuffled_tables = [
        trigrams,
        *(table for table, _ in tables),
        *([contexts] if contexts else []),
    ]
    part_dfs = []
    for subset in split_off_hot_keys(shuffled_tables, ["w2"]):
        selected_trigrams = (
            subset.lookup(trigrams, [(subset.placed(contexts), CONTEXT)], "semi")
            if contexts
            else trigrams
        )
        joined_df = subset.lookup(
            selected_trigrams, [(subset.placed(table), keys) for table, keys in tables]
        )
        part_dfs.append(
            build_defined_model(
                counts.with_trigrams(trigrams.derived(joined_df.fillna(0, slots)))
            )
        )
    return part_dfs


def build_model(
    records_df: DataFrame,
    alphabet: str = HEBREW,
    undefined: str = "null",
    ties: str = "keep",
) -> DataFrame:
    """Run the full pipeline from (ngram, cnt) records to the sorted model."""
    counts = NgramCounts.of(count_records(records_df, alphabet, longest=3))
    model_df = add_trigram_probability(trigram_features(counts), undefined).select(
        *TRIGRAM, "p"
    )
    return order_model(
        materialize_before_sort(resolve_ties(model_df, ties), counts.pairs)
    )


def split_partials(joined_df: DataFrame) -> DataFrame:
    """Explode each trigram into one sparse row per distinct n-gram it looks up, with only that n-gram's slots set."""
    ngram_by_slot = {slot: join_words(*SLOT_WORDS[slot]) for slot in LOWER_SLOTS}
    sparse_cols = (
        F.when(F.col("lookup") == ngram, F.col(slot)).alias(slot)
        for slot, ngram in ngram_by_slot.items()
    )
    lookup_key = F.explode(F.array_distinct(F.array(*ngram_by_slot.values())))
    return joined_df.withColumn("lookup", lookup_key).select(
        *TRIGRAM, "lookup", *sparse_cols, "n3"
    )


def merge_partials(partials_df: DataFrame) -> DataFrame:
    """Merge each trigram's sparse rows into one, taking the maximum of each slot, or 0 if all values are null."""
    return partials_df.groupBy(*TRIGRAM).agg(
        *(coalesce_zero(F.max(slot)).alias(slot) for slot in SLOTS)
    )
