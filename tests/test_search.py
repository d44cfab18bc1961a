"""Test decoding, spelling, similarity and graph traversal against brute-force results. All scans are synthetic."""

import math
import random
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import brute
from tests.odd_tables import WORDS
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    create_corpus_df,
    create_df,
    hebrew,
    read_table_rows,
    write_tables,
    yearly,
)
from wordcast.operators import decoding, paths, similarity, spelling
from wordcast.operators.counting import NgramCounts
from wordcast.operators.joins import repartition_without_coalescing
from wordcast.plans import inputs, passages, words, words_sql
from wordcast.session import configured
from wordcast.sources.scratch import store
from wordcast.sources.tables import read_table

SCANS_SCHEMA = (
    "scan_id long, slot_no int, word string, confidence double, confirmed boolean"
)


def group_slots_by_scan(candidates):
    scans = defaultdict(lambda: defaultdict(dict))
    for scan_id, slot_no, word, confidence, _ in candidates:
        if word is not None and confidence is not None and 0 < confidence <= 1:
            scans[scan_id][slot_no][word] = max(
                confidence, scans[scan_id][slot_no].get(word, 0)
            )
    return {scan_id: dict(sorted(slots.items())) for scan_id, slots in scans.items()}


def find_best_path(model, slots, weight):
    def score_path(path):
        padded = (None, None, *path)
        terms = zip(slots.values(), padded, padded[1:], path)
        return sum(
            math.log(slot[w3]) + weight * math.log(model.score(w1, w2, w3))
            for slot, w1, w2, w3 in terms
        )

    return brute.select_best_path(
        (score_path(path), path) for path in product(*slots.values())
    )


def expected_best_paths(data_dir, weight):
    model = brute.ReferenceModel.of(data_dir)
    for scan_id, slots in group_slots_by_scan(
        read_table_rows(data_dir, "scan_candidates")
    ).items():
        score, path = find_best_path(model, slots, weight)
        yield scan_id, len(slots), " ".join(path), score


def test_decoding_matches_brute_force(spark, odd_data):
    assert_rows_equal(
        passages.decode_scanned_lines(spark, odd_data),
        expected_best_paths(odd_data, 0.5),
    )


@pytest.mark.parametrize("weight", [0.5, 0.0], ids=["with the model", "full of ties"])
def test_decoding_with_few_spans_per_task_matches_brute_force(spark, odd_data, weight):
    candidates = read_table(spark, odd_data, "scan_candidates")
    counts = inputs.load_corpus_counts(spark, odd_data)
    assert_rows_equal(
        decoding.decode(candidates, counts, weight, spans_per_task=6),
        expected_best_paths(odd_data, weight),
    )


def test_decoding_handles_many_candidates_per_slot(spark, odd_data, tmp_path):
    rng = random.Random(2)
    candidates = [
        (1, slot_no, word, rng.random(), None) for slot_no in range(3) for word in WORDS
    ]
    data_dir = write_tables(
        tmp_path,
        yearly_ngrams=read_table_rows(odd_data, "yearly_ngrams"),
        scan_candidates=candidates,
    )
    assert_rows_equal(
        passages.decode_scanned_lines(spark, data_dir),
        expected_best_paths(data_dir, 0.5),
    )


def test_wide_scan_is_distributed_across_partitions(spark, monkeypatch):
    rng = random.Random(4)
    original_fold = paths._fold
    partition_sizes = []
    candidates = [
        (1, slot_no, f"w{i}", rng.random(), None)
        for slot_no in range(6)
        for i in range(400)
    ]

    def fold_spy(spans, keys, weights):
        sizes_df = (
            repartition_without_coalescing(spans, [*keys, "share"])
            .groupBy(F.spark_partition_id())
            .count()
        )
        partition_sizes.extend(size for _, size in sizes_df.collect())
        return original_fold(spans, keys, weights)

    monkeypatch.setattr(paths, "_fold", fold_spy)
    counts = NgramCounts.of_corpus(create_corpus_df(spark, yearly(("a b c", 1))))
    best_words = [
        max(candidates[start : start + 400], key=lambda row: row[3])[2]
        for start in range(0, len(candidates), 400)
    ]
    assert decoding.decode(
        create_df(spark, candidates, SCANS_SCHEMA), counts
    ).first().reading == " ".join(best_words)
    assert sum(partition_sizes) >= 800_400 and max(partition_sizes) < 100_000


def test_decoding_breaks_ties_by_full_text_when_candidates_contain_spaces(spark):
    slots = [["a", "a b", "", "a\t"], ["c", " c", "a"], ["z", "b z"]]
    scans = {1: slots, 2: [slots[0][:2], ["c"]], 3: [slots[0][:2], ["a"]]}
    rows = [
        (scan_id, i, word, 0.5, None)
        for scan_id, scan in scans.items()
        for i, slot in enumerate(scan)
        for word in slot
    ]
    counts = NgramCounts.of_corpus(create_corpus_df(spark, yearly(("a b c", 1))))
    decoded_df = decoding.decode(create_df(spark, rows, SCANS_SCHEMA), counts).select(
        "scan_id", "reading"
    )
    assert_rows_equal(
        decoded_df,
        [
            (scan_id, min(map(" ".join, product(*scan))))
            for scan_id, scan in scans.items()
        ],
    )


def test_long_scan_is_fully_decoded(spark, like_a_cluster):
    corpus = yearly(("a b c", 50), ("b c a", 50), ("c a b", 50))
    expected_words = hebrew("a b c " * 400).split()
    candidates = [(slot_no, word, 0.4) for slot_no, word in enumerate(expected_words)]
    candidates += [
        (slot_no, hebrew("x"), 0.6) for slot_no in range(len(expected_words))
    ]
    candidates_df = create_df(
        spark, [(1, *candidate, None) for candidate in candidates], SCANS_SCHEMA
    )
    padded = [None, None, *expected_words]
    model = brute.ReferenceModel(corpus)
    score = sum(
        math.log(0.4) + 0.5 * math.log(model.score(*trigram))
        for trigram in zip(padded, padded[1:], expected_words)
    )
    decoded_df = decoding.decode(
        candidates_df, NgramCounts.of_corpus(create_corpus_df(spark, corpus))
    )
    assert_rows_equal(
        decoded_df, [(1, len(expected_words), " ".join(expected_words), score)]
    )


def test_tuning_counts_correct_slots_per_weight(spark, odd_data):
    candidates = read_table_rows(odd_data, "scan_candidates")
    model = brute.ReferenceModel.of(odd_data)
    proofread_scan_ids = {row[0] for row in candidates if row[4] is not None}
    confirmed = {row[:3] for row in candidates if row[4]}
    scans = group_slots_by_scan(
        row for row in candidates if row[0] in proofread_scan_ids
    )
    total_slots = sum(map(len, scans.values()))
    hits_by_pct = {
        pct: sum(
            (scan_id, slot_no, word) in confirmed
            for scan_id, slots in scans.items()
            for slot_no, word in zip(slots, find_best_path(model, slots, pct / 100)[1])
        )
        for pct in decoding.WEIGHT_PCTS
    }
    expected = [
        (
            pct,
            total_slots,
            hits,
            hits / total_slots,
            pct == max(hits_by_pct, key=hits_by_pct.get),
        )
        for pct, hits in hits_by_pct.items()
    ]
    assert_rows_equal(passages.tune_decoder_weight(spark, odd_data), expected)


def test_run_on_word_segmentation_matches_brute_force(spark, odd_data):
    model = brute.ReferenceModel.of(odd_data)

    def iter_splits(token):
        if not token:
            yield ()
        for end in range(1, len(token) + 1):
            if model.counts[(token[:end],)]:
                yield from ((token[:end], *rest) for rest in iter_splits(token[end:]))

    token_counts = Counter(
        token
        for row in read_table_rows(odd_data, "passages")
        for token in brute.tokenize(row[1])
    )
    expected = []
    for token, occurrences in token_counts.items():
        scored = [
            (
                sum(math.log(model.counts[(piece,)] / model.total) for piece in split),
                split,
            )
            for split in iter_splits(token)
        ]
        if scored and not model.counts[(token,)]:
            score, split = brute.select_best_path(scored)
            expected.append((token, occurrences, " ".join(split), score))
    assert len(expected) > 10
    assert_rows_equal(passages.split_run_on_words(spark, odd_data), expected)
    unknown_df = create_df(
        spark, [row[:2] for row in expected], "word string, occurrences long"
    )
    vocabulary = store(inputs.load_word_counts(spark, odd_data))
    assert_rows_equal(
        spelling.split_run_on_words(unknown_df, vocabulary, spans_per_task=6), expected
    )


def test_segmentation_has_no_limit_on_piece_length_or_count(spark):
    long_word = "b" * 1500
    vocabulary = store(
        create_df(spark, [("a", 3), (long_word, 1)], "word string, cnt long")
    )
    unknown_df = create_df(
        spark, [("a" * 2000 + long_word, 1)], "word string, occurrences long"
    )
    (result,) = spelling.split_run_on_words(
        unknown_df, vocabulary, spans_per_task=800
    ).collect()
    assert result.pieces == "a " * 2000 + long_word
    assert result.score == pytest.approx(2000 * math.log(0.75) + math.log(0.25))


def test_one_edit_matching_handles_long_words_and_huge_tokens(spark):
    word = "ab" * 700
    variants = [word[1:], word + "c", word[:900] + "c" + word[901:]]
    tokens_df = create_df(
        spark, zip([*variants, word[2:], "ba" * 700, "abc" * 100_000]), "token string"
    )
    matches_df = spelling.find_one_edit_matches(
        tokens_df, create_df(spark, [(word,), ("a",)], "word string")
    )
    assert_rows_equal(matches_df, [(token, word) for token in variants])


def test_similar_words_are_independent_of_batching_and_partitioning(
    spark, odd_data, tmp_path, monkeypatch
):
    rng = random.Random(6)
    query_rows = [(word, None) for word in WORDS[:10]]
    bigrams = [
        (word, follower, None, 2000, rng.randint(1, 3), 1)
        for word in WORDS
        for follower in rng.sample(WORDS, 6)
    ]
    data_dir = write_tables(
        tmp_path,
        yearly_ngrams=read_table_rows(odd_data, "yearly_ngrams") + bigrams,
        word_pairs=query_rows,
    )
    monkeypatch.setattr(similarity, "COMMON_FOLLOWERS", 3)
    monkeypatch.setattr(similarity, "WORDS_AT_A_TIME", 4)
    with configured(spark, {"spark.sql.shuffle.partitions": 2}):
        neighbours_df = words.similar_words(spark, data_dir, k=2)
        assert_matches_sql(
            neighbours_df, data_dir, f"FROM ({words_sql.SIMILAR_WORDS}) WHERE rank <= 2"
        )
    assert (
        neighbours_df.select("word").distinct().count() > 2 * similarity.WORDS_AT_A_TIME
    )


def test_similar_words_break_ties_alphabetically(spark):
    bigrams = [
        (f"w{i:04}", follower, 1 + i % 7) for i in range(5000) for follower in "abcde"
    ]
    bigrams_df = create_df(spark, bigrams, "w1 string, w2 string, cnt long")
    query_df = create_df(spark, [("w0001",)], "word string")
    expected = [
        ("w0001", rank, neighbour, 1.0, 5)
        for rank, neighbour in enumerate(["w0000", "w0002", "w0003"], 1)
    ]
    assert_rows_equal(
        similarity.find_similar_words(store(bigrams_df), query_df, k=3), expected
    )


def test_spelling_variants_resolve_long_parent_chain(spark):
    chain = ["b" * num_edits + "a" * (11 - num_edits) for num_edits in range(12)]
    counts_df = create_df(
        spark, [(word, 5**i) for i, word in enumerate(chain)], "word string, cnt long"
    )
    expected = [
        (word, 5**i, chain[i + 1], chain[-1], 11 - i)
        for i, word in enumerate(chain[:-1])
    ]
    assert_rows_equal(spelling.group_spelling_variants(counts_df), expected)


def test_long_phrase_chain_stops_at_cycle(spark, tmp_path):
    vocabulary = ["".join(letters) for letters in product("abcdefg", repeat=2)]
    random.Random(3).shuffle(vocabulary)
    phrase = vocabulary + vocabulary[20:22]
    trigrams = [
        (" ".join(phrase[start : start + 3]), 3 + start)
        for start in range(len(phrase) - 2)
    ]
    data_dir = write_tables(tmp_path, yearly_ngrams=yearly(*trigrams, ("x y z", 9)))
    text = hebrew(" ".join(phrase))
    assert_rows_equal(
        words.fixed_phrase_chains(spark, data_dir),
        [(*text.split()[:2], text, len(phrase), 3)],
    )


@pytest.mark.parametrize(
    "setting", ["spark", pytest.param("like_a_cluster", marks=pytest.mark.exhaustive)]
)
def test_stationary_distribution_matches_power_iteration(
    request, spark, odd_data, setting
):
    request.getfixturevalue(setting)
    bigram_counts = brute.ReferenceModel.of(odd_data).order(2)
    out_weights = Counter()
    for (w1, _), count in bigram_counts.items():
        out_weights[w1] += count
    vocabulary = {word for bigram in bigram_counts for word in bigram}
    mass = dict.fromkeys(vocabulary, 1 / len(vocabulary))
    for _ in range(20):
        dangling_mass = sum(mass[word] for word in vocabulary - set(out_weights))
        next_mass = dict.fromkeys(
            vocabulary, (0.15 + 0.85 * dangling_mass) / len(vocabulary)
        )
        for (w1, w2), count in bigram_counts.items():
            next_mass[w2] += 0.85 * mass[w1] * count / out_weights[w1]
        mass = next_mass
    assert_rows_equal(words.stationary_word_distribution(spark, odd_data), mass.items())
