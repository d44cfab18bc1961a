"""Logistic regression on the keyboard log, predicting the probability that a user accepts a suggested word."""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import CONTEXT, TRIGRAM
from wordcast.sources.scratch import store

FEATURES = ("intercept", "log_p", "inverse_rank", "log_n3", "log_c2")

# The intercept is not regularised.
_L2_PENALTY = np.diag([0.0] + [1.0] * (len(FEATURES) - 1))
_MAX_PASSES = 100
# Newton's method converges quadratically, so the error remaining after a step this small is negligible.
_STEP_TOLERANCE = 1e-6


def with_features(suggestions: DataFrame) -> DataFrame:
    """Add the FEATURES columns to suggestions with schema (w1, w2, rank, w3, p, n3, c2)."""
    feature_exprs = (
        F.lit(1.0),
        F.log("p"),
        1.0 / F.col("rank"),
        F.log("n3"),
        F.log("c2"),
    )
    return suggestions.withColumns(dict(zip(FEATURES, feature_exprs)))


def count_outcomes(suggestions: DataFrame, requests: DataFrame) -> DataFrame:
    """Count how often each suggestion was `shown` and `accepted` in requests that have a chosen word.

    Suggestions that were never shown are dropped. Requests are pre-aggregated by context, so a frequent context
    yields five weighted examples rather than five per request.
    """
    accepted_counts = store(
        requests.select("request_id", *CONTEXT, F.col("chosen").alias("w3"))
        .dropna()
        .distinct()
        .groupBy(*TRIGRAM)
        .agg(F.count("*").alias("accepted"))
    ).df
    shown_counts = accepted_counts.groupBy(*CONTEXT).agg(
        F.sum("accepted").alias("shown")
    )
    return (
        suggestions.join(shown_counts, list(CONTEXT))
        .join(accepted_counts, list(TRIGRAM), "left")
        .fillna(0, "accepted")
    )


def fit(outcomes: DataFrame) -> dict[str, float] | None:
    """Fit weights that minimise total log loss plus half their squared L2 norm, excluding the intercept.

    Returns None unless the data contains both accepted and rejected suggestions.

    With five weights, Newton's method needs a tenth as many iterations as the quasi-Newton solver in `pyspark.ml`.
    Each iteration computes the loss, gradient and Hessian in a single aggregation.
    """
    examples = store(
        outcomes.select(*FEATURES, "shown", "accepted"),
        shown=F.sum("shown"),
        accepted=F.sum("accepted"),
    )
    total_shown = examples.facts["shown"]
    total_accepted = examples.facts["accepted"]
    if not total_accepted or total_accepted == total_shown:
        return None

    weights = np.zeros(len(FEATURES))
    weights[0] = np.log(total_accepted / (total_shown - total_accepted))
    step, best_loss = np.zeros_like(weights), np.inf
    for _ in range(_MAX_PASSES):
        loss, gradient, hessian = _loss_gradient_hessian(examples.df, weights + step)
        if loss > best_loss * (1 + 1e-12):
            step /= 2
            continue
        weights, best_loss = weights + step, loss
        step = -np.linalg.solve(hessian, gradient)
        if np.abs(step).max() < _STEP_TOLERANCE:
            return dict(zip(FEATURES, (weights + step).tolist()))
    raise ArithmeticError(
        f"the acceptance weights did not settle in {_MAX_PASSES} passes"
    )


def chance(weights: dict[str, float] | None) -> Column:
    """Return the acceptance probability predicted from the FEATURES columns, or null if `weights` is None."""
    if weights is None:
        return F.lit(None).cast("double")
    return 1.0 / (1.0 + F.exp(-_log_odds([weights[name] for name in FEATURES])))


def _log_odds(weights: list[float]) -> Column:
    return sum(F.col(name) * weight for name, weight in zip(FEATURES, weights))


def _loss_gradient_hessian(
    examples: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    dim = len(FEATURES)
    sums = (
        examples.withColumn("z", _log_odds(weights.tolist()))
        .selectExpr("*", "1 / (1 + exp(-z)) AS q")
        .selectExpr(
            "sum(shown * (greatest(z, 0) + log1p(exp(-abs(z)))) - accepted * z)",
            *(f"sum((shown * q - accepted) * {name})" for name in FEATURES),
            *(
                f"sum(shown * q * (1 - q) * {a} * {b})"
                for a, b in combinations_with_replacement(FEATURES, 2)
            ),
        )
        .first()
    )
    hessian = np.zeros((dim, dim))
    hessian[np.triu_indices(dim)] = sums[dim + 1 :]
    hessian += np.triu(hessian, 1).T
    return (
        sums[0] + weights @ _L2_PENALTY @ weights / 2,
        sums[1 : dim + 1] + _L2_PENALTY @ weights,
        hessian + _L2_PENALTY,
    )
