"""Test the fitted models against NumPy reference implementations and on held-out passages."""

import json
import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.regression import IsotonicRegressionModel

from tests import brute
from tests.support import (
    assert_rows_equal,
    get_data_dir,
    create_df,
    hebrew,
    read_table_rows,
    to_tuples,
    write_tables,
    yearly,
)
from wordcast.learning import class_model, word_classes, word_vectors
from wordcast.plans import inputs, learned
from wordcast.sources.scratch import store
from wordcast.sources.tables import read_table


def test_interpolation_weights_match_reference_em(spark, odd_data):
    model = brute.ReferenceModel.of(odd_data)
    estimates_by_bucket = defaultdict(list)
    counts = model.counts
    for w1, w2, w3 in brute.count_trigram_windows(odd_data).elements():
        c1, c2 = counts[(w2,)], counts[w1, w2]
        estimates = (
            max(counts[(w3,)], 1) / model.total,
            c1 and counts[w2, w3] / c1,
            c2 and counts[w1, w2, w3] / c2,
        )
        estimates_by_bucket[len(str(c2)) if c2 else 0].append(estimates)

    expected = []
    for num_digits, rows in estimates_by_bucket.items():
        estimates = np.array(rows)
        weights = np.full(3, 1 / 3)
        for _ in range(20):
            weights = (estimates * weights / (estimates @ weights)[:, None]).mean(
                axis=0
            )
        expected.append(
            (
                num_digits,
                len(rows),
                *weights.tolist(),
                math.exp(-np.log(estimates @ weights).mean()),
            )
        )
    assert_rows_equal(learned.fit_interpolation_weights(spark, odd_data), expected)


def test_acceptance_weights_minimize_regularized_loss(spark, odd_data, tmp_path):
    actual = to_tuples(
        learned.predict_suggestion_acceptance(spark, odd_data, str(tmp_path))
    )
    weights = np.array(
        list(json.loads((tmp_path / "weights.json").read_text()).values())
    )
    model = brute.ReferenceModel.of(odd_data)
    suggestions = defaultdict(list)
    for context, words in model.continuations().items():
        for rank, (word, p) in enumerate(list(words.items())[:5], 1):
            n3 = model.counts[(*context, word)]
            c2 = model.counts[context]
            features = np.array([1, math.log(p), 1 / rank, math.log(n3), math.log(c2)])
            suggestions[context].append(
                (rank, word, 1 / (1 + math.exp(-features @ weights)), features)
            )
    assert_rows_equal(
        actual,
        [(*context, *row[:3]) for context, rows in suggestions.items() for row in rows],
    )

    gradient = weights * [0, 1, 1, 1, 1]
    for *_, w1, w2, _, chosen in set(read_table_rows(odd_data, "suggest_requests")):
        for _, word, probability, features in (
            suggestions[w1, w2] if chosen is not None else []
        ):
            gradient += (probability - (word == chosen)) * features
    assert np.abs(gradient).max() < 1e-8


def test_acceptance_probability_is_null_with_single_class_labels(
    spark, odd_data, tmp_path
):
    unaccepted_requests = [
        (*row[:-1], "other") for row in read_table_rows(odd_data, "suggest_requests")
    ]
    data_dir = write_tables(
        tmp_path,
        yearly_ngrams=read_table_rows(odd_data, "yearly_ngrams"),
        suggest_requests=unaccepted_requests,
    )
    assert {
        row.chance
        for row in learned.predict_suggestion_acceptance(spark, data_dir).collect()
    } == {None}


@pytest.mark.parametrize("setting", ["spark", "like_a_cluster"])
def test_calibration_matches_isotonic_regression(
    request, spark, odd_data, tmp_path, setting
):
    request.getfixturevalue(setting)
    model = brute.ReferenceModel.of(odd_data).continuations()
    window_counts = brute.count_trigram_windows(odd_data)
    rows = []
    for context in {window[:2] for window in window_counts} & set(model):
        word, p = next(iter(model[context].items()))
        context_count = sum(
            count for window, count in window_counts.items() if window[:2] == context
        )
        rows.append((*context, p, context_count, window_counts[(*context, word)]))
    scores = sorted({round(row[2], 9) for row in rows})
    cum_windows, cum_hits = (
        np.cumsum(
            [0, *(sum(r[i] for r in rows if round(r[2], 9) == s) for s in scores)]
        )
        for i in (3, 4)
    )

    def compute_isotonic_fit(index):
        """Return the max over start positions of the min weighted mean of the intervals containing `index`."""
        means = (
            (cum_hits[index + 1 :] - cum_hits[start])
            / (cum_windows[index + 1 :] - cum_windows[start])
            for start in range(index + 1)
        )
        return max(map(min, means))

    expected = [
        (*row, float(compute_isotonic_fit(scores.index(round(row[2], 9)))))
        for row in rows
    ]
    assert_rows_equal(
        learned.calibrate_top_suggestion(spark, odd_data, str(tmp_path)), expected
    )
    saved_model = IsotonicRegressionModel.load(f"{tmp_path}/curve")
    assert saved_model.predict(scores[-1]) == pytest.approx(
        compute_isotonic_fit(len(scores) - 1)
    )


def mutual_information(pair_counts, class_by_word):
    joint = np.zeros((word_classes.NUM_CLASSES,) * 2)
    for (w1, w2), count in pair_counts.items():
        joint[class_by_word[w1], class_by_word[w2]] += count
    joint /= joint.sum()
    nonzero = joint > 0
    return (
        joint[nonzero]
        * np.log(
            joint[nonzero] / np.outer(joint.sum(axis=1), joint.sum(axis=0))[nonzero]
        )
    ).sum()


def test_learned_classes_are_informative_and_reduce_held_out_perplexity(
    spark, tmp_path
):
    data_dir = get_data_dir("sf0.01")
    held_out_rows = (
        learned.class_smoothed_model(spark, data_dir, str(tmp_path))
        .where("held_out")
        .collect()
    )
    trigram_loss, blended_loss = (
        sum(row.windows * math.log(row[column]) for row in held_out_rows)
        for column in ("trigram_perplexity", "blended_perplexity")
    )
    assert blended_loss < trigram_loss and held_out_rows[0].class_weight > 0

    pair_counts = brute.ReferenceModel.of(data_dir).order(2)
    words = sorted(
        spark.read.parquet(f"{tmp_path}/classes").collect(),
        key=lambda row: (-row.weight, row.word),
    )
    round_robin_classes = {
        row.word: i % word_classes.NUM_CLASSES for i, row in enumerate(words)
    }
    assert mutual_information(
        pair_counts, {row.word: row.class_id for row in words}
    ) > 4 * mutual_information(pair_counts, round_robin_classes)


def test_classes_recover_synthetic_grammar_mixed_with_edge_case_rows(
    spark, odd_data, tmp_path
):
    rng = random.Random(4)
    true_classes = [
        [prefix + "".join(rng.choices("abcdefgh", k=4)) for _ in range(60)]
        for prefix in "rstu"
    ]
    synthetic_pairs = [
        (
            f"{rng.choice(true_classes[k % 4])} {rng.choice(true_classes[(k + 1) % 4])}",
            50,
        )
        for k in range(6000)
    ]
    edge_case_rows = [
        row for row in read_table_rows(odd_data, "yearly_ngrams") if (row[4] or 0) < 100
    ]
    data_dir = write_tables(
        tmp_path, yearly_ngrams=yearly(*synthetic_pairs) + edge_case_rows
    )
    class_by_word = {
        row.word: row.class_id
        for row in learned.learn_word_classes(spark, data_dir).collect()
    }
    assert class_by_word.keys() == {
        word for pair in brute.ReferenceModel.of(data_dir).order(2) for word in pair
    }
    assert mutual_information(
        brute.ReferenceModel(yearly(*synthetic_pairs)).order(2), class_by_word
    ) > 0.9 * math.log(len(true_classes))


def test_word_and_class_interpolation_matches_reference(spark, odd_data):
    model = brute.ReferenceModel.of(odd_data)
    vocab = {word: (count, len(word) % 3) for (word,), count in model.order(1).items()}
    rows = [(word, *rest) for word, rest in vocab.items()]
    words = store(create_df(spark, rows, "word string, weight long, class_id int"))
    counts = inputs.load_corpus_counts(spark, odd_data)
    transitions = class_model.fit_transitions(counts.trigrams, words, classes=3)
    transition_probs = {row[:3]: row[3] for row in to_tuples(transitions)}
    assert all(
        sum(
            transition_probs[(*class_trigram[:2], next_class)]
            for next_class in range(4)
        )
        == pytest.approx(1)
        for class_trigram in transition_probs
    )

    def compute_log_scores(body, weight):
        tokens, scores = brute.tokenize(body), []
        for window in (
            w for w in zip(tokens, tokens[1:], tokens[2:]) if all(map(brute.is_word, w))
        ):
            classes = tuple(vocab[word][1] if word in vocab else 3 for word in window)
            class_total = sum(
                count for count, class_id in vocab.values() if class_id == classes[2]
            )
            emission_prob = (
                vocab[window[2]][0] / class_total if class_total else 1 / len(vocab)
            )
            scores.append(
                math.log(
                    (1 - weight) * model.score(*window)
                    + weight * transition_probs[classes] * emission_prob
                )
            )
        return scores

    passages = [
        row
        for row in read_table_rows(odd_data, "passages")
        if compute_log_scores(row[1], 0)
    ]
    best_weight = max(
        np.arange(20) / 20,
        key=lambda w: sum(
            sum(compute_log_scores(row[1], w)) for row in passages if not row[4]
        ),
    )
    actual_df = class_model.blend_and_score(
        read_table(spark, odd_data, "passages"), counts, words, transitions, classes=3
    )
    expected = [
        (
            row[0],
            float(best_weight),
            math.exp(-statistics.mean(compute_log_scores(row[1], best_weight))),
        )
        for row in passages
    ]
    assert_rows_equal(
        actual_df.select("passage_id", "class_weight", "blended_perplexity"), expected
    )


def test_class_assignments_are_independent_of_partitioning(request, spark, odd_data):
    pairs_df = inputs.load_pair_counts(spark, odd_data)
    baseline = to_tuples(
        word_classes.learn_classes(store(pairs_df), classes=4, passes=2)
    )
    weights = Counter()
    for pair, count in brute.ReferenceModel.of(odd_data).order(2).items():
        for word in pair:
            weights[word] += count
    assert_rows_equal([row[:2] for row in baseline], weights.items())
    assert {row[2] for row in baseline} <= set(range(4))

    request.getfixturevalue("like_a_cluster")
    assert_rows_equal(
        word_classes.learn_classes(store(pairs_df.repartition(5)), classes=4, passes=2),
        baseline,
    )


@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_word_vectors_span_near_optimal_subspace(spark, odd_data, tables):
    data_dir = odd_data if tables == "odd" else get_data_dir("sf0.001")
    vector_rows = learned.learn_word_vectors(spark, data_dir).collect()
    pair_counts = brute.ReferenceModel.of(data_dir).order(2)
    assert {row.word: row.followers for row in vector_rows} == Counter(
        w1 for w1, _ in pair_counts
    )

    row_index = {row.word: i for i, row in enumerate(vector_rows)}
    column_index = {word: i for i, word in enumerate({w2 for _, w2 in pair_counts})}
    counts = np.zeros((len(row_index), len(column_index)))
    for (w1, w2), count in pair_counts.items():
        counts[row_index[w1], column_index[w2]] = count
    ppmi = np.log(
        np.maximum(
            counts * counts.sum() / np.outer(counts.sum(axis=1), counts.sum(axis=0)), 1
        )
    )
    vectors = np.array([row.vector for row in vector_rows])
    assert vectors.shape[1] == 32 and np.isfinite(vectors).all()
    captured_energy = np.square(vectors @ np.linalg.lstsq(vectors, ppmi)[0]).sum()
    assert captured_energy >= 0.93 * np.linalg.eigvalsh(ppmi @ ppmi.T)[-32:].sum()


def test_all_zero_ppmi_matrix_yields_zero_vectors(spark):
    pairs_df = create_df(spark, [("a", "b", 5)], "w1 string, w2 string, cnt long")
    assert_rows_equal(
        word_vectors.learn_vectors(pairs_df, size=2), [("a", 1, [0.0, 0.0])]
    )


def test_genre_classifier_beats_majority_baseline_on_held_out_passages(spark):
    data_dir = get_data_dir("sf0.01")
    predicted = dict(to_tuples(learned.classify_passage_genre(spark, data_dir)))
    passages = read_table_rows(data_dir, "passages")
    majority_genre = statistics.mode(
        genre for _, _, genre, _, held_out in passages if genre and not held_out
    )
    true_genres = {
        passage_id: genre
        for passage_id, _, genre, _, held_out in passages
        if genre and held_out
    }
    num_correct = sum(
        predicted[passage_id] == genre for passage_id, genre in true_genres.items()
    )
    assert num_correct >= list(true_genres.values()).count(majority_genre) + 0.25 * len(
        true_genres
    )


def test_year_prediction_beats_median_baseline_on_held_out_passages(spark):
    data_dir = get_data_dir("sf0.01")
    predicted = dict(to_tuples(learned.date_passages(spark, data_dir)))
    true_years = {
        passage_id: year
        for passage_id, _, _, year, held_out in read_table_rows(data_dir, "passages")
        if year and held_out
    }
    median = statistics.median(true_years.values())
    total_abs_error = sum(
        abs(predicted[passage_id] - year) for passage_id, year in true_years.items()
    )
    assert total_abs_error <= 0.8 * sum(
        abs(median - year) for year in true_years.values()
    )


@pytest.mark.parametrize(
    ("job", "label"), [(learned.classify_passage_genre, 2), (learned.date_passages, 3)]
)
def test_predictions_depend_on_body_without_held_out_label_leakage(
    spark, odd_data, tmp_path, job, label
):
    passages = read_table_rows(odd_data, "passages")
    predicted = dict(to_tuples(job(spark, odd_data)))
    bodies_to_predict = {
        row[0]: row[1] for row in passages if row[4] or row[label] is None
    }
    valid_labels = (
        {row[2] for row in passages if row[0] not in bodies_to_predict}
        if label == 2
        else set(range(1800, 2010))
    )
    assert (
        predicted.keys() == bodies_to_predict.keys()
        and set(predicted.values()) <= valid_labels
    )
    body_predictions = {
        (body, predicted[passage_id]) for passage_id, body in bodies_to_predict.items()
    }
    assert len(body_predictions) == len(set(bodies_to_predict.values()))

    relabelled = [
        (*row[:2], "poetry", 1801, True) if row[4] else row
        for row in reversed(passages)
    ]
    data_dir = write_tables(
        tmp_path,
        passages=relabelled,
        yearly_ngrams=read_table_rows(odd_data, "yearly_ngrams"),
    )
    assert dict(to_tuples(job(spark, data_dir))) == predicted


def test_no_training_passages_yields_null_genre_and_fallback_year(spark, tmp_path):
    data_dir = write_tables(tmp_path, passages=[(1, None, "law", 1900, True)])
    assert_rows_equal(learned.classify_passage_genre(spark, data_dir), [(1, None)])
    assert_rows_equal(learned.date_passages(spark, data_dir), [(1, 1905)])


def test_year_prediction_trains_on_trigrams_and_passages_of_any_year(spark, tmp_path):
    corpus = (yearly(("a b c", 1), year=1850) + yearly(("a b d", 1), year=1990)) * 500
    out_of_range_body = hebrew("p q r s t u v w")
    passages = [
        (passage_id, out_of_range_body, None, 1500, False)
        for passage_id in range(10, 60)
    ]
    passages += [
        (passage_id, hebrew(body), None, None, True)
        for passage_id, body in enumerate(["a b c", "a b d", out_of_range_body])
    ]
    years = dict(
        to_tuples(
            learned.date_passages(
                spark, write_tables(tmp_path, yearly_ngrams=corpus, passages=passages)
            )
        )
    )
    assert [years[passage_id] // 10 for passage_id in range(3)] == [185, 199, 180]


def test_word_vectors_iterate_until_convergence(spark, monkeypatch):
    rng = random.Random(0)
    original_best_directions = word_vectors._best_directions
    calls = []

    def delay_convergence(*gram_matrices):
        rotation, energies = original_best_directions(*gram_matrices)
        calls.append(len(calls))
        return rotation, energies * 2.0 ** min(len(calls), 13)

    monkeypatch.setattr(word_vectors, "_best_directions", delay_convergence)
    pairs_df = create_df(
        spark,
        [(w1, w2, rng.randint(1, 9)) for w1 in "abc" for w2 in "xyz"],
        "w1 string, w2 string, cnt long",
    )
    assert (
        word_vectors.learn_vectors(pairs_df, size=1).count() == 3 and len(calls) == 14
    )
