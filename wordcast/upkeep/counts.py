"""Incrementally apply and retract deliveries in a published count table without recounting the corpus.

The counts, their total and the delivery ledger are updated in one atomic commit, so each delivery is counted exactly
once even if a job is interrupted or rerun.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wordcast.functions.numbers import sum_where
from wordcast.functions.text import HEBREW, TRIGRAM
from wordcast.operators.counting import count_rows
from wordcast.operators.joins import lookup
from wordcast.operators.records import to_weighted_rows
from wordcast.sources.scratch import MaterializedTable, store
from wordcast.sources.snapshots import Snapshot, TableSpec

COUNTS = TableSpec(
    "counts", "gram string, n int, cnt bigint", keys=("gram", "n"), merge={"cnt": "sum"}
)
# Delivery weights are always positive, so a count of 0 means all of the n-gram's deliveries were retracted.
DELIVERED_COUNTS = replace(COUNTS, alive="cnt > 0")
LEDGER = TableSpec(
    "deliveries",
    "delivery_id bigint, retracted boolean",
    ("delivery_id",),
    {"retracted": "max"},
)


def get_total_count(snapshot: Snapshot) -> int:
    """Return the sum of the unigram counts."""
    return snapshot.notes.get("total", 0)


def add_counts(snapshot: Snapshot, counts_df: DataFrame) -> Snapshot:
    """Add (n, gram, cnt) rows to the counts and the total. Cost scales with the input size, not the table size."""
    observation = Observation()
    snapshot = snapshot.upsert(
        COUNTS,
        counts_df.observe(
            observation, sum_where(F.col("n") == 1, "cnt").alias("total")
        ),
    )
    return snapshot.note(total=get_total_count(snapshot) + observation.get["total"])


def apply_deliveries(
    snapshot_dir: str, ngrams_df: DataFrame, alphabet: str = HEBREW
) -> Snapshot:
    """Count the n-grams of deliveries not yet in the ledger and publish the updated counts."""
    snapshot = Snapshot.latest(ngrams_df.sparkSession, snapshot_dir)
    new_deliveries = store(
        ngrams_df.select("delivery_id")
        .distinct()
        .join(snapshot.read(LEDGER), "delivery_id", "anti")
    )
    if not new_deliveries.rows:
        return snapshot
    updated_snapshot = add_counts(
        snapshot, _count_delivery_ngrams(ngrams_df, new_deliveries, alphabet)
    )
    return updated_snapshot.upsert(
        LEDGER, new_deliveries.df.withColumn("retracted", F.lit(False))
    ).publish()


def retract_deliveries(
    snapshot_dir: str,
    ngrams_df: DataFrame,
    withdrawn_df: DataFrame,
    alphabet: str = HEBREW,
) -> Snapshot:
    """Subtract the currently applied deliveries listed in `withdrawn_df` and publish the updated counts.

    `ngrams_df` must contain their rows exactly as they were applied. The table is compacted to physically remove the
    retracted data.
    """
    snapshot = Snapshot.latest(ngrams_df.sparkSession, snapshot_dir)
    to_retract = store(
        snapshot.read(LEDGER)
        .where(~F.col("retracted"))
        .join(withdrawn_df, "delivery_id", "semi")
    )
    if not to_retract.rows:
        return snapshot
    updated_snapshot = add_counts(
        snapshot,
        _count_delivery_ngrams(ngrams_df, to_retract, alphabet).withColumn(
            "cnt", -F.col("cnt")
        ),
    )
    return (
        updated_snapshot.compact(DELIVERED_COUNTS)
        .upsert(LEDGER, to_retract.df.withColumn("retracted", F.lit(True)))
        .publish()
    )


def compare_versions(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return every n-gram in either version with `cnt_before`, `cnt_after` (0 if absent) and its `change` type."""
    old_count = F.col("cnt_before")
    new_count = F.col("cnt_after")
    change_type = (
        F.when(old_count == 0, "inserted")
        .when(new_count == 0, "deleted")
        .when(old_count != new_count, "updated")
        .otherwise("unchanged")
    )
    return (
        before.read(DELIVERED_COUNTS)
        .withColumnRenamed("cnt", "cnt_before")
        .join(
            after.read(DELIVERED_COUNTS).withColumnRenamed("cnt", "cnt_after"),
            ["gram", "n"],
            "full",
        )
        .fillna(0)
        .withColumn("change", change_type)
    )


def _count_delivery_ngrams(
    ngrams_df: DataFrame, deliveries: MaterializedTable, alphabet: str
) -> DataFrame:
    weighted_df = to_weighted_rows(ngrams_df).select("delivery_id", *TRIGRAM, "cnt")
    return count_rows(
        lookup(weighted_df, deliveries, ["delivery_id"], "semi"), alphabet
    )
