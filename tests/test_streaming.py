"""Tests for restarts, duplicates and late data in the streaming jobs. Requests and malformed lines are synthetic."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    create_corpus_df,
    create_df,
    hebrew,
    to_tuples,
    yearly,
)
from wordcast.operators.counting import NgramCounts
from wordcast.operators.model import build_defined_model
from wordcast.operators.ranking import best_next_word
from wordcast.session import configured
from wordcast.sources.scratch import store
from wordcast.sources.snapshots import Snapshot
from wordcast.streaming import corpus, keyboard
from wordcast.streaming.inbox import read_parquet_stream, watch_text
from wordcast.upkeep.counts import COUNTS, get_total_count

REQUEST_SCHEMA = "request_id long, requested_at timestamp, received_at timestamp, w1 string, w2 string, chosen string"
NOON = datetime(2025, 3, 1, 12, tzinfo=timezone.utc)


def run_and_crash(monkeypatch, start_query, after_publishing):
    """Run a query and fail its next micro-batch, just before or just after the snapshot is published."""
    original_publish = Snapshot.publish

    def failing_publish(snapshot):
        if after_publishing:
            original_publish(snapshot)
        raise ConnectionError("the cluster went away")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="went away"
    ):
        patch.setattr(Snapshot, "publish", failing_publish)
        start_query().awaitTermination()


@pytest.mark.parametrize("after_publishing", [False, True])
def test_corpus_lines_are_counted_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, after_publishing
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "tables")
    input_dir.mkdir()

    def start_query():
        return corpus.maintain_counts(watch_text(spark, str(input_dir)), output_dir)

    (input_dir / "first.txt").write_text(hebrew("a b c d\t2\n") + "broken\n", "utf-8")
    run_and_crash(monkeypatch, start_query, after_publishing)
    (input_dir / "second.txt").write_text(hebrew("a b\t3\ne\t0\n"), "utf-8")
    start_query().awaitTermination()

    snapshot = Snapshot.latest(spark, output_dir)
    expected = [("a", 1, 5), ("a b", 2, 5), ("a b c", 3, 2), ("e", 1, 0)]
    assert_rows_equal(
        snapshot.read(COUNTS), [(hebrew(gram), n, cnt) for gram, n, cnt in expected]
    )
    assert_rows_equal(
        snapshot.read(corpus.QUARANTINE), [("first.txt", "no_tab", "broken", 1)]
    )
    assert get_total_count(snapshot) == 5


def test_restart_fails_when_checkpoint_is_missing(spark, tmp_path):
    Snapshot(spark, f"{tmp_path}/tables").note(batch=3).publish()
    with pytest.raises(FileNotFoundError, match="checkpoint is gone"):
        corpus.maintain_counts(watch_text(spark, str(tmp_path)), f"{tmp_path}/tables")


def test_late_and_duplicate_requests_update_hourly_stats_once_after_crash(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "tables")
    input_dir.mkdir()
    suggestions = store(
        create_df(
            spark, [("a", "b", ["c"])], "w1 string, w2 string, offered array<string>"
        )
    )

    def start_query():
        return keyboard.monitor_hits(
            read_parquet_stream(spark, str(input_dir), REQUEST_SCHEMA),
            suggestions,
            output_dir,
        )

    on_time = (
        1,
        NOON + timedelta(minutes=5),
        NOON + timedelta(minutes=5),
        "a",
        "b",
        "c",
    )
    next_week = (2, NOON + timedelta(7), NOON + timedelta(7), None, "b", "c")
    late = (3, NOON + timedelta(minutes=59), NOON + timedelta(8), "a", "b", "d")
    with configured(spark, {"spark.sql.session.timeZone": "Asia/Kolkata"}):
        pq.write_table(
            create_arrow_table([on_time, on_time, next_week], REQUEST_SCHEMA),
            input_dir / "first.parquet",
        )
        run_and_crash(monkeypatch, start_query, after_publishing=True)
        pq.write_table(
            create_arrow_table([late, on_time], REQUEST_SCHEMA),
            input_dir / "second.parquet",
        )
        start_query().awaitTermination()

    expected = [
        (datetime(2025, 3, 1, 12), 2, 1, 2, 1, 0.5),
        (datetime(2025, 3, 8, 12), 1, 0, 0, 0, None),
    ]
    assert_rows_equal(
        keyboard.compute_hit_rates(Snapshot.latest(spark, output_dir)), expected
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_served_model_recovers_from_crashes_and_expires_old_versions(
    spark, tmp_path, monkeypatch
):
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "tables"
    batches = [
        yearly(("a b c", 2), ("b c", 1), (f"a b {word}", weight))
        for weight, word in enumerate("defg", 5)
    ]

    def start_query():
        stream_df = read_parquet_stream(
            spark, str(input_dir), create_corpus_df(spark, []).schema
        )
        return corpus.maintain_best_words(stream_df, str(output_dir), keep_versions=2)

    for batch_index, rows in enumerate(batches):
        create_corpus_df(spark, rows).coalesce(1).write.parquet(
            str(input_dir), mode="append"
        )
        if batch_index < 2:
            run_and_crash(monkeypatch, start_query, after_publishing=bool(batch_index))
        start_query().awaitTermination()

    assert [
        len(list((output_dir / table.name).iterdir()))
        for table in (corpus.GRAMS, corpus.BEST_WORDS)
    ] == [2, 2]
    for version in (3, 4):
        counts = NgramCounts.of_corpus(
            create_corpus_df(spark, sum(batches[:version], []))
        )
        served_df = Snapshot.published(spark, str(output_dir), version).read(
            corpus.BEST_WORDS
        )
        assert_rows_equal(
            served_df, to_tuples(best_next_word(build_defined_model(counts)))
        )


@pytest.mark.parametrize("job", ["suggestions", "unseen trigrams", "personal words"])
def test_requests_are_processed_exactly_once_with_crashes_before_and_after_publish(
    spark, tmp_path, monkeypatch, job
):
    input_dir = tmp_path / "inbox"
    output_dir = str(tmp_path / "tables")
    schema = f"{REQUEST_SCHEMA}, user_id long, typed string"
    input_dir.mkdir()
    model = store(
        create_df(
            spark, [(*hebrew("abc"), 0.1)], "w1 string, w2 string, w3 string, p double"
        )
    )
    a, b, c, d = hebrew("abcd")
    start_job, read_result, expected = {
        "suggestions": (
            lambda requests_df: keyboard.answer_requests(
                requests_df, model, output_dir
            ),
            lambda snapshot: snapshot.read(keyboard.ANSWERS),
            [(1, c, 0.1), (2, c, 0.1)],
        ),
        "unseen trigrams": (
            lambda requests_df: keyboard.track_unseen_trigrams(
                requests_df, model, output_dir
            ),
            lambda snapshot: keyboard.summarize_unseen_trigrams(snapshot).drop(
                "first_seen", "last_seen"
            ),
            [(a, b, d, 2, 1)],
        ),
        "personal words": (
            lambda requests_df: keyboard.personalise_suggestions(
                requests_df, model, model, output_dir
            ),
            keyboard.personal_words,
            [(7, a, b, 2, d, 2 / 7)],
        ),
    }[job]

    def start_query():
        return start_job(read_parquet_stream(spark, str(input_dir), schema))

    first_request, second_request = (
        (request_id, NOON, NOON, a, b, d, 7, "") for request_id in (1, 2)
    )
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        pq.write_table(
            create_arrow_table([first_request], schema), input_dir / "first.parquet"
        )
        run_and_crash(monkeypatch, start_query, after_publishing=False)
        run_and_crash(monkeypatch, start_query, after_publishing=True)
        pq.write_table(
            create_arrow_table([first_request, second_request], schema),
            input_dir / "second.parquet",
        )
        start_query().awaitTermination()
    assert_rows_equal(read_result(Snapshot.latest(spark, output_dir)), expected)
