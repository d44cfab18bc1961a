"""Maintain a published table of the most likely next words and a change feed for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.operators.counting import NgramCounts
from wordcast.operators.model import build_defined_model
from wordcast.operators.ranking import top_next_words
from wordcast.sources.snapshots import Snapshot, TableSpec
from wordcast.upkeep.counts import DELIVERED_COUNTS

_RANK_KEY = ["w1", "w2", "rank"]

TOP_WORDS = TableSpec(
    "top_words",
    "w1 string, w2 string, rank int, w3 string",
    _RANK_KEY,
    {"w3": "latest"},
    alive="w3 IS NOT NULL",
)
CHANGES = TableSpec(
    "changes",
    "w1 string, w2 string, rank int, old_w3 string, new_w3 string, new_p double",
)


def refresh_top_words(snapshot_dir: str, counts_snapshot: Snapshot) -> Snapshot:
    """Recompute and publish TOP_WORDS from a version of the published counts.

    Each new version gets its own CHANGES table, even if it is empty. Rerunning with the same version is a no-op.
    """
    snapshot = Snapshot.latest(counts_snapshot.spark, snapshot_dir)
    if snapshot.notes.get("counts_version") == counts_snapshot.version:
        return snapshot
    top_words_df = top_next_words(
        build_defined_model(NgramCounts.of(counts_snapshot.read(DELIVERED_COUNTS)))
    )
    return (
        update_top_words(snapshot, top_words_df)
        .note(counts_version=counts_snapshot.version)
        .publish()
    )


def update_top_words(snapshot: Snapshot, top_words_df: DataFrame) -> Snapshot:
    """Return the snapshot updated with a new (w1, w2, rank, w3, p) ranking.

    Only ranks whose word changed are written to CHANGES and upserted into TOP_WORDS; `new_w3` is null for a deleted
    rank. The initial load produces no changes.
    """
    if TOP_WORDS.name not in snapshot.segments:
        return snapshot.rewrite(TOP_WORDS, top_words_df)
    updated_snapshot = snapshot.rewrite(
        CHANGES,
        snapshot.read(TOP_WORDS)
        .withColumnRenamed("w3", "old_w3")
        .join(
            top_words_df.withColumnsRenamed({"w3": "new_w3", "p": "new_p"}),
            _RANK_KEY,
            "full",
        )
        .where(~F.col("old_w3").eqNullSafe(F.col("new_w3"))),
    )
    return updated_snapshot.upsert(
        TOP_WORDS, updated_snapshot.read(CHANGES).withColumnRenamed("new_w3", "w3")
    )
