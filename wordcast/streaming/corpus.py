"""Streaming jobs that update the n-gram counts and the serving model as corpus data arrives."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wordcast.functions.text import HEBREW, TRIGRAM, join_words
from wordcast.operators.counting import (
    NgramCounts,
    count_records,
    count_rows,
    split_gram_column,
    count_ngrams,
)
from wordcast.operators.joins import preserve_join_partitioning
from wordcast.operators.model import build_defined_model_parts
from wordcast.operators.ranking import best_next_word
from wordcast.operators.records import split_records_and_rejects, to_weighted_rows
from wordcast.sources.snapshots import Snapshot, TableSpec
from wordcast.streaming.sink import start_snapshot_sink
from wordcast.upkeep.counts import COUNTS, add_counts

QUARANTINE = TableSpec(
    "quarantine", "file_name string, verdict string, line string, copies bigint"
)
GRAMS = TableSpec(
    "grams", "w1 string, w2 string, w3 string, cnt bigint, n int", divided_by=("n",)
)
BEST_WORDS = TableSpec(
    "best_words", "w1 string, w2 string, w3 string, p double, continuations bigint"
)


def maintain_counts(
    lines_df: DataFrame,
    snapshot_dir: str,
    count_field: int = 1,
    alphabet: str = HEBREW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Update COUNTS and the total from a stream of (file_name, line) rows. Malformed lines go to QUARANTINE."""

    def update_snapshot(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        records_df, rejected_df = split_records_and_rejects(batch_df, count_field)
        return add_counts(
            snapshot, count_records(records_df, alphabet, longest=3)
        ).upsert(QUARANTINE, rejected_df)

    return start_snapshot_sink(
        lines_df, snapshot_dir, update_snapshot, trigger_interval
    )


def maintain_best_words(
    ngrams_df: DataFrame,
    snapshot_dir: str,
    alphabet: str = HEBREW,
    trigger_interval: str | None = None,
    keep_versions: int = 3,
) -> StreamingQuery:
    """Merge a stream of corpus rows into GRAMS and publish each context's most likely next word to BEST_WORDS.

    Every batch changes the total and therefore every `p`, so the serving table is fully recomputed from the published
    counts. Earlier corpus rows are never reprocessed. Only the latest `keep_versions` versions are retained.
    """

    def update_snapshot(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        snapshot = snapshot.rewrite(
            GRAMS,
            split_gram_column(
                _merge_published_counts(
                    count_rows(to_weighted_rows(batch_df), alphabet), snapshot
                )
            ),
        )
        model_parts = build_defined_model_parts(NgramCounts.over(snapshot.read(GRAMS)))
        with preserve_join_partitioning(snapshot.spark):
            return snapshot.rewrite(
                BEST_WORDS,
                reduce(DataFrame.unionByName, map(best_next_word, model_parts)),
            )

    return start_snapshot_sink(
        ngrams_df, snapshot_dir, update_snapshot, trigger_interval, keep_versions
    )


def _merge_published_counts(counts_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Add the published counts to (n, gram, cnt) rows. One string per n-gram shuffles less data than word columns."""
    if GRAMS.name in snapshot.segments:
        published_df = snapshot.read(GRAMS).select(
            "n", join_words(*TRIGRAM).alias("gram"), "cnt"
        )
    elif COUNTS.name in snapshot.segments:
        # Resume from COUNTS if the snapshot directory was initialized with that table.
        published_df = snapshot.read(COUNTS)
    else:
        return counts_df
    return count_ngrams(published_df.unionByName(counts_df))
