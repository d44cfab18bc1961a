"""Streaming jobs that serve, monitor and personalize suggestions for keyboard requests.

`model` is a materialized (w1, w2, w3, p) table with no undefined probabilities. Switching to a new model requires a
new snapshot directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast.functions.text import CONTEXT, HEBREW, TRIGRAM
from wordcast.operators.completion import QUERY_COLUMNS, suggest
from wordcast.operators.joins import CachedJoinRows, lookup
from wordcast.operators.ranking import top_next_words
from wordcast.operators.records import all_tokens_are_words
from wordcast.sources.scratch import MaterializedTable, store
from wordcast.sources.snapshots import Snapshot, TableSpec
from wordcast.streaming.sink import deduplicate_requests, start_stateful_snapshot_sink

_MICROS_PER_MINUTE = 60_000_000
_USER_CONTEXT = ("user_id", *CONTEXT)
# Sentinel counted alongside each chosen word to get the total uses of its context. Real words are never empty.
_ANY_WORD = ""

ANSWERS = TableSpec("answers", "request_id bigint, suggestions string, best_p double")
HOURLY_HITS = TableSpec(
    "hours",
    "hour_start timestamp, requests bigint, late bigint, answered bigint, hits bigint",
    keys=("hour_start",),
    merge=dict.fromkeys(("requests", "late", "answered", "hits"), "sum"),
)
UNSEEN_BY_USER = TableSpec(
    "unseen_by_user",
    "w1 string, w2 string, w3 string, user_id bigint, uses bigint, first_seen timestamp, last_seen timestamp",
    keys=(*TRIGRAM, "user_id"),
    merge={"uses": "sum", "first_seen": "min", "last_seen": "max"},
)
# `best` is a (negated support, word) struct, so merging with `min` keeps the word with the highest support.
PERSONAL_BEST_WORDS = TableSpec(
    "personal",
    "user_id bigint, w1 string, w2 string, uses bigint, best struct<lack double, w3 string>",
    keys=_USER_CONTEXT,
    merge={"uses": "max", "best": "min"},
)


def answer_requests(
    requests_df: DataFrame,
    model: MaterializedTable | CachedJoinRows,
    snapshot_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append one row per request to ANSWERS with the five most likely words that match the typed prefix.

    Pass a model from `prepare_suggestion_model` to avoid reshuffling it for large batches.
    """

    def update_snapshot(snapshot: Snapshot, batch: MaterializedTable) -> Snapshot:
        return snapshot.upsert(ANSWERS, suggest(batch.df, model))

    return start_stateful_snapshot_sink(
        deduplicate_requests(requests_df.select("request_id", *QUERY_COLUMNS)),
        snapshot_dir,
        update_snapshot,
        trigger_interval,
    )


def build_suggestions(model_df: DataFrame, k: int = 5) -> MaterializedTable:
    """Materialize the top `k` next words for each context in the array column `offered`."""
    return store(
        top_next_words(model_df, k)
        .groupBy(*CONTEXT)
        .agg(F.collect_list("w3").alias("offered"))
    )


def monitor_hits(
    requests_df: DataFrame,
    suggestions: MaterializedTable,
    snapshot_dir: str,
    late_minutes: int = 10,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Count in HOURLY_HITS how often the chosen word was suggested, per UTC hour of event time (the device clock).

    `suggestions` comes from `build_suggestions`. There is no watermark: a request updates the row for its
    event-time hour no matter how late it arrives.
    """
    requested_micros = F.unix_micros("requested_at")
    hour_start = F.timestamp_micros(
        requested_micros - F.pmod(requested_micros, F.lit(60 * _MICROS_PER_MINUTE))
    )
    is_late = (
        F.unix_micros("received_at") - requested_micros
        > late_minutes * _MICROS_PER_MINUTE
    )

    def update_snapshot(snapshot: Snapshot, batch: MaterializedTable) -> Snapshot:
        hourly_df = (
            lookup(batch, suggestions, CONTEXT)
            .groupBy(hour_start.alias("hour_start"))
            .agg(
                F.count("*").alias("requests"),
                F.count_if(is_late).alias("late"),
                F.count("offered").alias("answered"),
                F.count_if(F.array_contains("offered", F.col("chosen"))).alias("hits"),
            )
        )
        return snapshot.upsert(HOURLY_HITS, hourly_df)

    return start_stateful_snapshot_sink(
        deduplicate_requests(requests_df.where(requested_micros.isNotNull())),
        snapshot_dir,
        update_snapshot,
        trigger_interval,
    )


def compute_hit_rates(snapshot: Snapshot) -> DataFrame:
    return snapshot.read(HOURLY_HITS).withColumn(
        "hit_rate", F.try_divide("hits", "answered")
    )


def _extract_entered_trigrams(requests_df: DataFrame, alphabet: str) -> DataFrame:
    trigrams_df = requests_df.select(
        "request_id", "user_id", "received_at", *CONTEXT, F.col("chosen").alias("w3")
    )
    return trigrams_df.where(all_tokens_are_words(alphabet))


def track_unseen_trigrams(
    requests_df: DataFrame,
    known_trigrams: MaterializedTable,
    snapshot_dir: str,
    alphabet: str = HEBREW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert the entered trigrams that are not in `known_trigrams` into UNSEEN_BY_USER.

    Rows are keyed by trigram and user, which gives exact distinct user counts without collecting all users of a
    popular trigram into one set.
    """

    def update_snapshot(snapshot: Snapshot, batch: MaterializedTable) -> Snapshot:
        usage_df = batch.df.groupBy(*UNSEEN_BY_USER.keys).agg(
            F.count("*").alias("uses"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
        return snapshot.upsert(
            UNSEEN_BY_USER,
            lookup(usage_df, known_trigrams.select(*TRIGRAM), TRIGRAM, "anti"),
        )

    return start_stateful_snapshot_sink(
        deduplicate_requests(_extract_entered_trigrams(requests_df, alphabet)),
        snapshot_dir,
        update_snapshot,
        trigger_interval,
    )


def summarize_unseen_trigrams(snapshot: Snapshot) -> DataFrame:
    return (
        snapshot.read(UNSEEN_BY_USER)
        .groupBy(*TRIGRAM)
        .agg(
            F.sum("uses").alias("uses"),
            F.count("user_id").alias("user_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )


def personalise_suggestions(
    requests_df: DataFrame,
    model: MaterializedTable,
    best_words: MaterializedTable,
    snapshot_dir: str,
    model_weight: int = 5,
    alphabet: str = HEBREW,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain in PERSONAL_BEST_WORDS each user's most likely next word for every context they have typed.

    A word's support is the number of times the user chose it plus `model_weight` times its `p`. Choice counts are
    kept in streaming state. Support never decreases, so a batch's candidates are only compared with the current best
    and no history is read. `best_words` holds the model's top (w1, w2, w3, p) row per context, which is the only
    word that can rank first without ever being chosen.
    """
    is_context_total = F.col("w3") == _ANY_WORD
    negated_support = -(F.col("picks") + model_weight * F.col("p"))

    def update_snapshot(
        snapshot: Snapshot, updated_counts: MaterializedTable
    ) -> Snapshot:
        chosen_df = lookup(
            updated_counts.where(~is_context_total),
            model.select(*TRIGRAM, "p"),
            TRIGRAM,
        )
        context_totals = updated_counts.where(is_context_total).renamed(
            *_USER_CONTEXT, uses="picks"
        )
        candidates_df = (
            chosen_df.unionByName(
                lookup(context_totals, best_words.select(*TRIGRAM, "p"), CONTEXT),
                allowMissingColumns=True,
            )
            .fillna(0, ["picks", "p"])
            .groupBy(*_USER_CONTEXT)
            .agg(
                F.max("uses").alias("uses"),
                F.min(F.struct(negated_support.alias("lack"), "w3")).alias("best"),
            )
        )
        return snapshot.upsert(PERSONAL_BEST_WORDS, candidates_df).note(
            model_weight=model_weight
        )

    choice_counts_df = (
        deduplicate_requests(
            _extract_entered_trigrams(requests_df, alphabet).where(
                F.isnotnull("user_id")
            )
        )
        .withColumn("w3", F.explode(F.array("w3", F.lit(_ANY_WORD))))
        .groupBy(*_USER_CONTEXT, "w3")
        .agg(F.count("*").alias("picks"))
    )
    return start_stateful_snapshot_sink(
        choice_counts_df, snapshot_dir, update_snapshot, trigger_interval
    )


def personal_words(snapshot: Snapshot) -> DataFrame:
    """Return one row per user and context with its `uses`, best word `w3` and normalized support `score`."""
    score = -F.col("best.lack") / (
        F.col("uses") + snapshot.notes.get("model_weight", 0)
    )
    return snapshot.read(PERSONAL_BEST_WORDS).select(
        *_USER_CONTEXT, "uses", "best.w3", score.alias("score")
    )
