"""Calibrate the model's unnormalised top score to the empirical probability that the top prediction is correct."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import CONTEXT, TRIGRAM
from wordcast.sources.scratch import store

_SCORE_DECIMALS = 9


def top_word_outcomes(
    window_counts: DataFrame, top_predictions: DataFrame
) -> DataFrame:
    """Count the total `windows` and correct `hits` for each observed context that has a top prediction (w3, p)."""
    window_counts = store(window_counts).df
    context_totals = window_counts.groupBy(*CONTEXT).agg(
        F.sum("occurrences").alias("windows")
    )
    return (
        top_predictions.join(context_totals, list(CONTEXT))
        .join(
            window_counts.withColumnRenamed("occurrences", "hits"),
            list(TRIGRAM),
            "left",
        )
        .select(*CONTEXT, "p", "windows", "hits")
        .fillna(0, "hits")
    )


def fit_calibration_curve(outcomes: DataFrame) -> IsotonicRegressionModel:
    """Fit an isotonic regression of hit rate on score, weighted by window count.

    Rows with equal scores are pre-aggregated. Spark then pools each range of scores in a separate task and merges
    only the remaining steps.
    """
    hit_rates = outcomes.groupBy(F.round("p", _SCORE_DECIMALS).alias("score")).agg(
        (F.sum("hits") / F.sum("windows")).alias("rate"),
        F.sum("windows").alias("windows"),
    )
    regression = IsotonicRegression(
        featuresCol="score", labelCol="rate", weightCol="windows"
    )
    return regression.setPredictionCol("calibrated").fit(hit_rates)


def calibrate(df: DataFrame, model: IsotonicRegressionModel) -> DataFrame:
    """Add a `calibrated` probability column computed from the score `p`."""
    return model.transform(df.withColumn("score", F.round("p", _SCORE_DECIMALS))).drop(
        "score"
    )
