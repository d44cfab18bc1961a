"""Jobs that train models on the n-gram counts, the passages or the keyboard log."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from wordcast.functions.text import CONTEXT
from wordcast.learning import (
    acceptance,
    calibration,
    class_model,
    interpolation,
    naive_bayes,
    word_classes,
    word_vectors,
)
from wordcast.operators.evaluation import count_windows
from wordcast.operators.ranking import top_next_words
from wordcast.plans.inputs import (
    load_corpus_counts,
    load_corpus_model,
    load_pair_counts,
    corpus_rows,
    resolve_output_dir,
    read_text_table,
)
from wordcast.sources.files import HadoopFileSystem
from wordcast.sources.scratch import frees_scratch, store
from wordcast.sources.tables import read_table, save_table


@frees_scratch
def fit_interpolation_weights(
    spark: SparkSession, data_dir: str, passes: int = 20
) -> DataFrame:
    """Fit the trigram, bigram and unigram interpolation weights on held-out text."""
    held_out_counts = count_windows(read_text_table(spark, data_dir, "passages"))
    return interpolation.fit_weights(
        held_out_counts, load_corpus_counts(spark, data_dir), passes
    )


@frees_scratch
def learn_word_classes(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Cluster the vocabulary into 32 classes of words with similar neighbours and write the assignments."""
    classes = word_classes.learn_classes(store(load_pair_counts(spark, data_dir)))
    return save_table(classes, f"{resolve_output_dir(spark, out)}/classes")


@frees_scratch
def class_smoothed_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a class-based model, and report how interpolating with it affects each passage's perplexity."""
    out = resolve_output_dir(spark, out)
    counts = load_corpus_counts(spark, data_dir)
    classes = store(word_classes.learn_classes(counts.pairs), at=f"{out}/classes")
    transitions = save_table(
        class_model.fit_transitions(counts.trigrams, classes), f"{out}/transitions"
    )
    return class_model.blend_and_score(
        read_text_table(spark, data_dir, "passages"), counts, classes, transitions
    )


@frees_scratch
def learn_word_vectors(
    spark: SparkSession, data_dir: str, out: str | None = None, size: int = 32
) -> DataFrame:
    """Train and save a dense embedding for every word, for use in similarity search and as features."""
    vectors = word_vectors.learn_vectors(load_pair_counts(spark, data_dir), size)
    return save_table(vectors, f"{resolve_output_dir(spark, out)}/vectors")


@frees_scratch
def classify_passage_genre(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a naive Bayes n-gram classifier, and predict the genre of passages outside the training set."""
    passages = read_text_table(spark, data_dir, "passages")
    is_training = naive_bayes.is_training("genre")
    model = save_table(
        naive_bayes.fit_genres(passages.where(is_training)),
        f"{resolve_output_dir(spark, out)}/genres",
    )
    return naive_bayes.predict_genres(passages.where(~is_training), model)


@frees_scratch
def date_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the publication year of passages with a model trained on the yearly counts and on dated passages."""
    passages = read_text_table(spark, data_dir, "passages")
    is_training = naive_bayes.is_training("pub_year")
    model = naive_bayes.fit_decades(
        corpus_rows(spark, data_dir), passages.where(is_training)
    )
    return naive_bayes.predict_years(passages.where(~is_training), model)


@frees_scratch
def predict_suggestion_acceptance(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Train and save a model of the probability that a user enters a suggested word, and score every suggestion."""
    out = resolve_output_dir(spark, out)
    top_words = store(
        top_next_words(load_corpus_model(spark, data_dir), keep=["n3", "c2"])
    )
    suggestions = acceptance.with_features(top_words.df)
    weights = acceptance.fit(
        acceptance.count_outcomes(
            suggestions, read_table(spark, data_dir, "suggest_requests")
        )
    )
    HadoopFileSystem(spark, out).create_note(
        f"{out}/weights.json", json.dumps(weights, indent=2)
    )
    return suggestions.select(
        *CONTEXT, "rank", "w3", acceptance.chance(weights).alias("chance")
    )


@frees_scratch
def calibrate_top_suggestion(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Fit and save a monotonically increasing calibration curve from the top word's score to its observed accuracy."""
    held_out_counts = count_windows(read_text_table(spark, data_dir, "passages"))
    outcomes = store(
        calibration.top_word_outcomes(
            held_out_counts, top_next_words(load_corpus_model(spark, data_dir), 1)
        )
    ).df
    curve = calibration.fit_calibration_curve(outcomes)
    curve.save(f"{resolve_output_dir(spark, out)}/curve")
    return calibration.calibrate(outcomes, curve)
