"""Exact best-path search over many graphs: the dynamic programming behind decoding and word segmentation.

A graph is represented by its edges, called spans. A span connects the integer node `entry`, at `position`, to the node
`exit`, `length` positions later. It contributes its `text`, its `hits`, and `score + weight * weighted` to any path
through it. Spans with the same entry have distinct text. A complete path runs from START to END. Among paths within
TOLERANCE of the best score, the one with the lexicographically smallest text is chosen.

Each small graph is solved within a single task. A large graph is split into sections that are solved in passes from
last to first, with each pass forwarding only its best path suffixes to the next. A position with too many spans forms
its own section and is sharded across tasks by entry node.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.arrays import item_row_indices, iter_group_aligned_batches
from wordcast.functions.max_plus import END, ALL_TRIALS, START, find_best_paths
from wordcast.operators.joins import lookup, repartition_without_coalescing
from wordcast.operators.ordering import add_running_totals
from wordcast.sources.scratch import MaterializedTable, store

SPANS_PER_TASK = 30_000

_FOUND = {"trial": "int", "score": "double", "text": "string", "hits": "long"}


def best_paths(
    spans: DataFrame,
    keys: Sequence[str],
    weights: Sequence[float] = (0.0,),
    spans_per_task: int = SPANS_PER_TASK,
) -> DataFrame:
    """Return the best path as (keys, trial, score, text, hits) for each trial and each graph with a complete path.

    `trial` is an index into `weights`. All trials share a single copy of the spans.
    """
    long_cols = (
        F.col(name).cast("long").alias(name)
        for name in ("position", "entry", "exit", "hits")
    )
    spans = spans.select(*keys, *long_cols, "length", "score", "weighted", "text")
    materialized_spans = store(spans.withColumn("trial", F.lit(ALL_TRIALS)))
    graph_sizes_df = materialized_spans.df.groupBy(*keys).agg(
        F.count("*").alias("spans"), F.max("length").alias("reach")
    )
    large_graphs = store(
        graph_sizes_df.where(F.col("spans") > spans_per_task).drop("spans")
    )
    small_graph_spans_df = (
        lookup(materialized_spans, large_graphs, keys, "anti")
        if large_graphs.rows
        else materialized_spans.df
    )
    paths_df = _fold(
        small_graph_spans_df.withColumns(
            {"share": F.lit(0), "wanted": F.col("entry") == START}
        ),
        keys,
        weights,
    )
    if large_graphs.rows:
        paths_df = reduce(
            DataFrame.union,
            _reduce_in_passes(
                materialized_spans, large_graphs, keys, weights, spans_per_task
            ),
            paths_df,
        )
    return paths_df.where(F.col("entry") == START).select(*keys, *_FOUND)


def _fold(spans: DataFrame, keys: Sequence[str], weights: Sequence[float]) -> DataFrame:
    """Find the best paths from the entry nodes flagged `wanted` to END, within each shard (`share`) of a graph."""
    shard_keys = [*keys, "share"]
    entry_cols = [*keys, "position", "entry"]

    def solve_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in iter_group_aligned_batches(batches, shard_keys):
            first_span_indices, path_columns = find_best_paths(
                batch, item_row_indices(np.diff(offsets)), weights
            )
            yield pa.record_batch(
                {name: batch[name].take(first_span_indices) for name in entry_cols}
                | path_columns
            )

    schema = spans.select(
        *entry_cols,
        *(
            F.lit(None).cast(data_type).alias(name)
            for name, data_type in _FOUND.items()
        ),
    ).schema
    return (
        repartition_without_coalescing(spans.drop("length"), shard_keys)
        .sortWithinPartitions(*shard_keys)
        .mapInArrow(solve_shards, schema)
    )


def _reduce_in_passes(
    spans: MaterializedTable,
    large_graphs: MaterializedTable,
    keys: Sequence[str],
    weights: Sequence[float],
    spans_per_task: int,
) -> Iterator[DataFrame]:
    positions, sections = _split_into_sections(
        spans, large_graphs, keys, spans_per_task
    )
    position_passes_df = lookup(positions, sections, [*keys, "section"]).select(
        *keys, "position", "pass_no"
    )
    spans_by_pass = store(
        lookup(spans, position_passes_df, [*keys, "position"], "inner"), ["pass_no"]
    )
    # Only nodes near the start of a section are reachable from the preceding sections.
    is_boundary_node = F.col("position") < F.col("beginning") + F.col("reach")
    best_suffixes = None
    for pass_no in range(1, sections.facts["passes"] + 1):
        current_sections = sections.where(F.col("pass_no") == pass_no).select(
            *keys, "shares", "beginning", "reach"
        )
        pass_spans_df = lookup(
            spans_by_pass.where(F.col("pass_no") == pass_no),
            current_sections,
            keys,
            "inner",
        )
        pass_spans_df = pass_spans_df.withColumn(
            "share", F.pmod(F.xxhash64("entry"), F.col("shares"))
        )
        if best_suffixes:
            all_shards = F.explode(F.sequence(F.lit(0), F.col("shares") - 1))
            suffix_span_cols = {
                "exit": F.lit(END),
                "weighted": F.lit(0.0),
                "share": all_shards,
            }
            pass_spans_df = pass_spans_df.unionByName(
                lookup(best_suffixes, current_sections, keys, "inner").withColumns(
                    suffix_span_cols
                ),
                allowMissingColumns=True,
            )
        best_suffixes = store(
            _fold(
                pass_spans_df.select(
                    *spans.df.columns, "share", is_boundary_node.alias("wanted")
                ),
                keys,
                weights,
            )
        )
        yield best_suffixes.df


def _split_into_sections(
    spans: MaterializedTable,
    large_graphs: MaterializedTable,
    keys: Sequence[str],
    spans_per_task: int,
) -> tuple[MaterializedTable, MaterializedTable]:
    """Return each large-graph position's `section`, and each section's `beginning`, `shares` (shard count) and `pass_no`."""
    span_counts_df = (
        lookup(spans, large_graphs, keys, "inner")
        .groupBy(*keys, "reach", "position")
        .agg(F.count("*").alias("spans"))
    )
    task_index = F.floor((F.col("running") - F.col("spans")) / spans_per_task)
    section_id = 2 * task_index + (F.col("spans") > spans_per_task).cast("int")
    positions = store(
        add_running_totals(
            span_counts_df, keys, [F.desc("position")], "spans"
        ).withColumn("section", section_id)
    )
    sections_df = (
        positions.df.groupBy(*keys, "reach", "section")
        .agg(
            F.min("position").alias("beginning"),
            F.ceil(F.max("spans") / spans_per_task).alias("shares"),
        )
        .withColumn(
            "pass_no", F.row_number().over(Window.partitionBy(*keys).orderBy("section"))
        )
    )
    return positions.select(*keys, "position", "section"), store(
        sections_df, passes=F.coalesce(F.max("pass_no"), F.lit(0))
    )
