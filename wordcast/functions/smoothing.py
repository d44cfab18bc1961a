"""Interpolation smoothing for the trigram model (Thede and Harper, ACL 1999).

The expressions read the corpus total `c0` and the five counts in SLOTS from columns with those names.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero

# Maps each count column to the trigram words it counts.
SLOT_WORDS = {
    "c1": ("w2",),
    "n1": ("w3",),
    "c2": ("w1", "w2"),
    "n2": ("w2", "w3"),
    "n3": ("w1", "w2", "w3"),
}
SLOTS = tuple(SLOT_WORDS)
LOWER_SLOTS = ("c1", "n1", "c2", "n2")


def interpolation_weight(count: Column) -> Column:
    """Return the weight of an estimate based on `count` observations: 0.5 at zero, increasing towards 1."""
    log_count = F.log(count + 1.0)
    return (log_count + 1.0) / (log_count + 2.0)


def _interpolation_terms(
    n1: Column, n3: Column, c0: Column
) -> tuple[Column, Column, Column]:
    """Return the trigram, bigram and unigram terms. Each is null when its denominator is 0.

    Ties between continuations are detected by exact floating-point comparison, so the order of operations matters.
    """
    n2 = F.col("n2")
    k2 = interpolation_weight(n2)
    k3 = interpolation_weight(n3)
    return (
        F.try_divide(k3 * n3, "c2"),
        F.try_divide((1.0 - k3) * k2 * n2, "c1"),
        F.try_divide((1.0 - k3) * (1.0 - k2) * n1, c0),
    )


def _at_least_one(count_col: str) -> Column:
    return F.greatest(count_col, F.lit(1))


def probability() -> Column:
    """Return the unnormalised P(w3 | w1 w2) of an observed trigram, or null if any denominator is 0."""
    trigram, bigram, unigram = _interpolation_terms(
        F.col("n1"), F.col("n3"), F.col("c0")
    )
    return trigram + bigram + unigram


def open_vocabulary_score(n3: Column | None = None) -> Column:
    """Extend `probability` to a strictly positive score for any trigram, including unseen ones.

    Out-of-vocabulary words get a count of 1, and undefined terms are treated as 0. If given, `n3` overrides the
    trigram count.
    """
    trigram, bigram, unigram = _interpolation_terms(
        _at_least_one("n1"), F.col("n3") if n3 is None else n3, _at_least_one("c0")
    )
    return coalesce_zero(trigram) + coalesce_zero(bigram) + unigram


def word_frequency() -> Column:
    """Return the relative frequency of w3. Out-of-vocabulary words get a count of 1."""
    return _at_least_one("n1") / _at_least_one("c0")
