"""Tests for the shuffle volume, sorting and disk usage of jobs. All words, texts and counts are synthetic."""

import json
import random
import time
from contextlib import contextmanager
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest

from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_corpus_df,
    create_df,
    hebrew,
    run_sql,
    to_tuples,
    write_tables,
    yearly,
)
from wordcast.learning.class_model import fit_transitions
from wordcast.operators import backoff, completion, generation, model, ordering
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import lookup_words, split_off_hot_keys
from wordcast.plans import (
    deliveries,
    deliveries_sql,
    passages_sql,
    streams,
    streams_sql,
)
from wordcast.plans.passages import keystroke_savings
from wordcast.session import configured
from wordcast.sources.scratch import scratch_scope, store
from wordcast.sources.snapshots import Snapshot
from wordcast.streaming.corpus import BEST_WORDS, GRAMS, maintain_best_words
from wordcast.streaming.replay import replay_table
from wordcast.upkeep.counts import apply_deliveries

WORDS = ["".join(letters) for letters in product("abcdefgh", "abcde")]


@pytest.fixture
def large_tables(spark):
    """Keep broadcast joins enabled, but with a threshold too low for any full table to qualify."""
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": 1}):
        yield


@contextmanager
def recorded(spark, folder):
    """Capture the block's physical `plans` and its `shuffled` and `written` row counts from an event log in `folder`."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark.sparkContext._jvm
    metrics = SimpleNamespace()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf,
        sc.hadoopConfiguration(),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events = [
        json.loads(line) for line in (folder / "events").read_bytes().splitlines()
    ]
    task_metrics = [
        event["Task Metrics"] for event in events if "Task Metrics" in event
    ]
    metrics.plans = [
        event["physicalPlanDescription"]
        for event in events
        if "physicalPlanDescription" in event
    ]
    metrics.shuffled = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"]
        for task in task_metrics
    )
    metrics.written = sum(
        task["Output Metrics"]["Records Written"] for task in task_metrics
    )


def test_store_cleans_up_shuffle_files(spark):
    local_dirs = list(
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            path for folder in local_dirs for path in Path(folder).rglob("shuffle_*")
        }

    existing_files = list_shuffle_files()
    stored = store(spark.range(1000).repartition(4))
    deadline = time.monotonic() + 10
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.05)
    assert not list_shuffle_files() - existing_files
    assert_rows_equal(stored.df, [(i,) for i in range(1000)])


def test_lookup_words_matches_left_joins_for_common_rare_unknown_and_duplicate_words(
    spark, large_tables
):
    df = spark.range(2000).selectExpr("id", "nullif(id % 53, 5) AS w1", "id % 17 AS w2")
    words = store(
        spark.range(44).selectExpr("id % 40 AS word", "1000 div (id + 1) AS cnt")
    )
    bigrams = store(
        spark.range(300).selectExpr("id % 53 AS w1", "id % 17 AS w2", "id AS both")
    )
    lookups = [(words.renamed(w1="word", first="cnt"), ["w1"]), (bigrams, ["w1", "w2"])]
    lookups.append((words.renamed(w2="word", second="cnt"), ["w2"]))
    joined_df = lookup_words(df, lookups, words, most=10)
    expected_df = df
    for table, join_keys in lookups:
        expected_df = expected_df.join(table.df, join_keys, "left")
    assert joined_df.columns == expected_df.columns
    assert_rows_equal(joined_df, to_tuples(expected_df))


def random_corpus(num_rows, delivery=1):
    rng = random.Random(delivery)
    weighted_ngrams = (
        (" ".join(rng.choices(WORDS, k=3)), rng.randint(1, 500))
        for _ in range(num_rows)
    )
    return yearly(*weighted_ngrams, delivery=delivery)


def test_delivery_influence_bounds_shuffle_records_per_window(
    spark, large_tables, tmp_path
):
    tokens = random.Random(0).choices([*WORDS, "zz"], k=20_000)
    corpus = random_corpus(200) + random_corpus(200, delivery=2)
    passages = [(1, hebrew(" ".join(tokens)), None, None, True)]
    data_dir = write_tables(tmp_path / "data", yearly_ngrams=corpus, passages=passages)
    with recorded(spark, tmp_path) as metrics:
        assert_matches_sql(
            deliveries.delivery_influence(spark, data_dir),
            data_dir,
            deliveries_sql.DELIVERY_INFLUENCE,
        )
    assert 0 < metrics.shuffled < 6 * len(tokens)


def sample_from_model(spark, rows, **options):
    prompts_df = create_df(spark, [("a", "b")], "w1 string, w2 string")
    model_df = create_df(spark, rows, "w1 string, w2 string, w3 string, p double")
    return sorted(to_tuples(generation.sample(prompts_df, model_df, seed=3, **options)))


def test_finished_phrases_are_not_rewritten(spark, large_tables, tmp_path):
    with recorded(spark, tmp_path) as metrics:
        phrases = sample_from_model(spark, [("a", "b", "c", 1.0)], samples=2000)
    assert phrases == [
        ("a", "b", sample_no, "c", 1, 0.0) for sample_no in range(1, 2001)
    ]
    assert 0 < metrics.written < 4 * len(phrases)


def test_list_based_and_banded_sampling_give_same_results(spark, monkeypatch):
    rows = [
        (*trigram, 1 / (i + 3))
        for i, trigram in enumerate(product("abcd", repeat=3))
        if i % 5
    ]
    expected = sample_from_model(spark, rows, samples=350, words=2)
    monkeypatch.setattr(generation, "_MOST_LISTED_WORDS", 3)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert sample_from_model(spark, rows, samples=350, words=2) == expected


def test_partitioning_by_replay_batch_or_ngram_order_does_not_sort(spark, tmp_path):
    ngrams_df = create_df(
        spark, [("a", "b", "c", cnt, cnt % 3 + 1) for cnt in range(300)], GRAMS.schema
    )
    received_rows = []

    def start_query(stream_df):
        writer = stream_df.writeStream.foreachBatch(
            lambda batch_df, _: received_rows.extend(to_tuples(batch_df))
        )
        return (
            writer.option("checkpointLocation", f"{tmp_path}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )

    with recorded(spark, tmp_path) as metrics:
        replay_table(ngrams_df, start_query)
        snapshot = Snapshot(spark, f"{tmp_path}/tables").rewrite(GRAMS, ngrams_df)
    assert metrics.plans and not any("Sort (" in plan for plan in metrics.plans)
    assert_rows_equal(ngrams_df, received_rows)
    assert_rows_equal(snapshot.read(GRAMS).select(ngrams_df.columns), received_rows)


def test_subsequent_request_batches_do_not_shuffle_model(spark, large_tables, tmp_path):
    rows = [("a", "bc"[i % 2], str(i), 1 / (i + 1)) for i in range(10_000)]
    request_rows = [
        (1, "a", "b", None),
        (2, "a", "b", "12"),
        (3, "a", "c", "9999"),
        (4, "a", "c", "x"),
        (5, None, "b", ""),
    ]
    requests_df = create_df(
        spark, request_rows, "request_id long, w1 string, w2 string, typed string"
    )
    expected = [
        (1, "0 2 4 6 8", 1.0),
        (2, "12 120 122 124 126", 1 / 13),
        (3, "9999", 1e-4),
    ]
    expected += [(4, "", None), (5, "", None)]
    with completion.prepare_suggestion_model(
        store(create_df(spark, rows, "w1 string, w2 string, w3 string, p double"))
    ) as prepared_model:
        with scratch_scope():
            assert_rows_equal(completion.suggest(requests_df, prepared_model), expected)
        with scratch_scope(), recorded(spark, tmp_path) as metrics:
            assert_rows_equal(completion.suggest(requests_df, prepared_model), expected)
    assert 0 < metrics.shuffled < len(rows) / 10


@pytest.mark.parametrize("n", [0, 333, 950, 2000])
def test_top_n_by_score_is_exact_with_ties_and_nulls(spark, n):
    rows = [(float(i * 7 % 31) if i % 10 else None, i) for i in range(1000)]
    expected = sorted(rows, key=lambda row: (row[0] is None, -(row[0] or 0), row[1]))[
        :n
    ]
    assert_rows_equal(
        ordering.top_n_by_score(
            store(create_df(spark, rows, "score float, id int")), "score", ["id"], n
        ),
        expected,
    )


def test_pruning_ranks_only_ngrams_near_cutoff(spark, monkeypatch):
    ranked_row_counts = []
    original_number_blocks = ordering.number_blocks

    def number_blocks_spy(df, *args):
        ranked_row_counts.append(df.count())
        return original_number_blocks(df, *args)

    monkeypatch.setattr(ordering, "number_blocks", number_blocks_spy)
    full_model = backoff.build_witten_bell_model(
        NgramCounts.of_corpus(create_corpus_df(spark, random_corpus(2000)))
    )
    assert (
        backoff.prune_by_entropy(full_model, max_grams=500).where("n > 1").count()
        == 500
    )
    assert 0 < sum(ranked_row_counts) < 100


def test_class_lookup_does_not_shuffle_trigrams_of_common_words(
    spark, large_tables, tmp_path
):
    rows = [(*trigram, 1 + i % 7) for i, trigram in enumerate(product(WORDS, repeat=3))]
    trigrams = store(
        create_df(spark, rows, "w1 string, w2 string, w3 string, cnt long")
    )
    class_rows = [(word, i + 1, i % 2) for i, word in enumerate(WORDS[1:])]
    word_classes = store(
        create_df(spark, class_rows, "word string, weight long, class_id int")
    )
    with recorded(spark, tmp_path) as metrics:
        transitions = to_tuples(fit_transitions(trigrams, word_classes, classes=2))
    assert 0 < metrics.shuffled < len(rows) / 2
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}):
        assert_rows_equal(
            fit_transitions(trigrams, word_classes, classes=2), transitions
        )


def skewed_corpus(delivery=1):
    """Build a corpus with uniform middle words plus one hot key, duplicates, short n-grams, nulls and non-word tokens."""
    rows = random_corpus(2000, delivery)
    rows += yearly(
        *((f"{w1} hot {w3}", 3) for w1, w3 in product(WORDS[:6], WORDS)),
        delivery=delivery,
    )
    edge_cases = [
        ("hot", 9),
        ("hot aa", 2),
        ("aa ab ,", 4),
        ("( aa ab", 4),
        ("aa lone ab", 1),
        ("aa ab lone", 1),
    ]
    rows += yearly(
        *edge_cases,
        ("aa ab ac", 0),
        ("aa ab ad", -2),
        ("aa ab ae", None),
        delivery=delivery,
    )
    word = hebrew("aa")
    return (
        rows
        + rows[:50]
        + [
            (*tokens, None, 5, delivery)
            for tokens in product([word, None, ""], repeat=3)
        ]
    )


def test_key_that_is_hot_in_any_table_is_not_sent_to_single_partition(spark):
    left = store(
        spark.range(3000).selectExpr(
            "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key"
        )
    )
    right = store(spark.range(3000).selectExpr("if(id % 5 = 0, 10, id) AS key"))
    regular_keys, hot_keys = split_off_hot_keys([left, right], ["key"])
    assert_rows_equal(
        regular_keys.placed(left).df,
        [(key,) for key in range(1, 3000, 3) if key not in (7, 10)],
    )
    assert_rows_equal(hot_keys.placed(left).df, [(7,), (None,)] * 1000 + [(7,), (10,)])
    assert not hot_keys.partitioned_by


def test_maintaining_best_words_bounds_shuffle_records_per_trigram(spark, tmp_path):
    corpus = skewed_corpus()
    data_dir = write_tables(tmp_path / "data", yearly_ngrams=corpus)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), recorded(
        spark, tmp_path
    ) as metrics:
        assert_matches_sql(
            streams.stream_model_upkeep(spark, data_dir),
            data_dir,
            streams_sql.STREAM_MODEL_UPKEEP,
        )
    assert 0 < metrics.shuffled < 14 * len(corpus)


def test_best_words_stream_resumes_from_batch_loaded_counts(
    spark, large_tables, tmp_path
):
    batch_rows = skewed_corpus()
    stream_rows = skewed_corpus(delivery=2)
    folder = f"{tmp_path}/tables"
    apply_deliveries(folder, create_corpus_df(spark, batch_rows))
    replay_table(
        create_corpus_df(spark, stream_rows),
        lambda stream_df: maintain_best_words(stream_df, folder),
        waves=1,
    )
    data_dir = write_tables(tmp_path / "data", yearly_ngrams=batch_rows + stream_rows)
    assert_matches_sql(
        Snapshot.latest(spark, folder).read(BEST_WORDS),
        data_dir,
        streams_sql.STREAM_MODEL_UPKEEP,
    )


def skewed_passages(*extra_bodies):
    """Build passages with a hot context and unknown words, including null, empty and short passages."""
    text = " ".join(
        random.Random(0).choices([*WORDS, "hot", "lone", "zz", ","], k=20_000)
    )
    bodies = [
        text,
        " ".join(f"aa hot {word}" for word in WORDS * 30),
        "aa lone ab lone",
        *extra_bodies,
        "aa ab",
        "",
        None,
    ]
    return [
        (passage_id, hebrew(body), None, None, True)
        for passage_id, body in enumerate(bodies)
    ]


def test_delivery_influence_joins_windows_to_both_bigrams_in_one_shuffle(
    spark, tmp_path
):
    corpus = skewed_corpus() + skewed_corpus(delivery=2)
    passages = skewed_passages()
    base_dir, doubled_dir = (
        write_tables(tmp_path / str(n), yearly_ngrams=corpus, passages=passages * n)
        for n in (1, 2)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}), recorded(
        spark, tmp_path
    ) as metrics:
        actual = to_tuples(deliveries.delivery_influence(spark, doubled_dir))
    expected = to_tuples(run_sql(base_dir, deliveries_sql.DELIVERY_INFLUENCE))
    assert_rows_equal(
        actual,
        [
            (delivery, weight, 2 * lost_count, *rest)
            for delivery, weight, lost_count, *rest in expected
        ],
    )
    assert 0 < metrics.shuffled < 80_000


def test_keystroke_savings_ranks_prefixes_without_shuffling_them(spark, tmp_path):
    shared_prefix_words = [
        prefix + word
        for prefix in ("", "aa", "aaa", "a" * 14, "a" * 20)
        for word in WORDS[:12]
    ]
    phrases = [
        f"{context} {word}"
        for context in ("aa hot", "ab ac")
        for word in shared_prefix_words
    ]
    corpus = skewed_corpus() + yearly(
        *((phrase, 1 + i % 3) for i, phrase in enumerate(phrases))
    )
    corpus, passages = corpus + random_corpus(20_000), skewed_passages(
        *phrases, "ab ac aaaaaaaaabsent"
    )
    base_dir, doubled_dir = (
        write_tables(tmp_path / str(n), yearly_ngrams=corpus, passages=passages * n)
        for n in (1, 2)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}), recorded(
        spark, tmp_path
    ) as metrics:
        actual = to_tuples(keystroke_savings(spark, doubled_dir))
    expected = to_tuples(run_sql(base_dir, passages_sql.KEYSTROKE_SAVINGS))
    assert_rows_equal(
        actual,
        [
            (key, 2 * letters, 2 * keystrokes, saving)
            for key, letters, keystrokes, saving in expected
        ],
    )
    assert 0 < metrics.shuffled < 8 * len(corpus)
