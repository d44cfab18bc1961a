"""Streaming jobs that replay the archived tables. Each job is stopped and restarted between replay batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.functions.text import TRIGRAM
from wordcast.operators.completion import prepare_suggestion_model
from wordcast.operators.ranking import top_next_words
from wordcast.plans.inputs import (
    load_corpus_model,
    load_trigram_counts,
    resolve_output_dir,
)
from wordcast.sources.scratch import frees_scratch, store
from wordcast.sources.snapshots import Snapshot
from wordcast.sources.tables import read_table
from wordcast.streaming import corpus, keyboard
from wordcast.streaming.replay import StreamingJob, replay_table, replay_text
from wordcast.upkeep.counts import COUNTS


def _replay_requests(spark: SparkSession, data_dir: str, job: StreamingJob) -> None:
    replay_table(read_table(spark, data_dir, "suggest_requests"), job)


@frees_scratch
def stream_corpus_counts(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Incrementally update unigram, bigram and trigram counts as corpus files arrive in a directory."""
    out = resolve_output_dir(spark, out)
    replay_text(
        read_table(spark, data_dir, "corpus_lines"),
        lambda lines: corpus.maintain_counts(lines, out),
    )
    return Snapshot.latest(spark, out).read(COUNTS)


@frees_scratch
def stream_model_upkeep(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Maintain a serving table of the top next word for each bigram context from a stream of corpus rows."""
    out = resolve_output_dir(spark, out)
    replay_table(
        read_table(spark, data_dir, "yearly_ngrams"),
        lambda rows: corpus.maintain_best_words(rows, out),
    )
    return Snapshot.latest(spark, out).read(corpus.BEST_WORDS)


@frees_scratch
def stream_suggestions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Generate model suggestions for a stream of keyboard requests, with one response per request."""
    out = resolve_output_dir(spark, out)
    with prepare_suggestion_model(
        store(load_corpus_model(spark, data_dir).select(*TRIGRAM, "p"))
    ) as model:
        _replay_requests(
            spark,
            data_dir,
            lambda requests: keyboard.answer_requests(requests, model, out),
        )
    return Snapshot.latest(spark, out).read(keyboard.ANSWERS)


@frees_scratch
def stream_hourly_hit_rate(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Track the hourly rate at which the model's top five suggestions include the word the user entered."""
    out = resolve_output_dir(spark, out)
    suggestions = keyboard.build_suggestions(load_corpus_model(spark, data_dir))
    _replay_requests(
        spark,
        data_dir,
        lambda requests: keyboard.monitor_hits(requests, suggestions, out),
    )
    return keyboard.compute_hit_rates(Snapshot.latest(spark, out))


@frees_scratch
def stream_unseen_trigrams(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Collect user-entered trigrams that are missing from the corpus, as candidates for the next model."""
    out = resolve_output_dir(spark, out)
    known_trigrams = store(load_trigram_counts(spark, data_dir).select(*TRIGRAM))
    _replay_requests(
        spark,
        data_dir,
        lambda requests: keyboard.track_unseen_trigrams(requests, known_trigrams, out),
    )
    return keyboard.summarize_unseen_trigrams(Snapshot.latest(spark, out))


@frees_scratch
def stream_personal_next_word(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Personalise next-word predictions by blending each user's choices with the corpus probabilities."""
    out = resolve_output_dir(spark, out)
    model = store(load_corpus_model(spark, data_dir).select(*TRIGRAM, "p"))
    top_words = store(top_next_words(model.df, 1))
    _replay_requests(
        spark,
        data_dir,
        lambda requests: keyboard.personalise_suggestions(
            requests, model, top_words, out
        ),
    )
    return keyboard.personal_words(Snapshot.latest(spark, out))
