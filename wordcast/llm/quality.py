"""Rule-based quality filtering at the document and host level.

If most of a host's documents violate the rules, its other documents are rejected too. Each host's failure rate is first
shrunk towards the global rate using a beta prior fitted to all hosts (empirical Bayes), so a small host is not rejected
over a few bad documents. Only built-in Spark functions are used, and the texts are scanned once and never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.frames import quoted_col, evaluate_once, save
from wordcast.llm.words import WORD_PATTERN, extract_words
from wordcast.operators.joins import lookup

_SYMBOL = r"[#*$%&|<>]"
# Clamping keeps the prior proper when host rates vary no more than sampling noise, or are all exactly 0 or 1.
_CORRELATION_RANGE = (1e-3, 0.5)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for quality filtering.

    A document fails if it is too short or too repetitive. The symbol and duplicate-line limits only affect its host's
    failure rate.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    max_symbols_per_100_words: int = 10
    max_dup_line_percent: int = 30
    max_host_failure_rate: float = 0.5


def score_quality(
    docs: DataFrame, host: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and a keep flag for each (doc_id, text) row. `host` names the domain column.

    - n_words, word_chars: number of words, and their total length in code points
    - n_symbols: number of characters in `#*$%&|<>`
    - n_lines, n_dup_lines: number of lines containing a word, and how many of those duplicate an earlier line
    - n_repeat_words: number of words covered by an n-gram that occurs more than once in the text
    - base_failed: whether the document is too short or too repetitive
    - host, host_failure_rate: the host, and the smoothed fraction of its documents that violate any rule
    - kept: whether both the document and its host pass

    Returns one row per input row, and duplicates count towards their host's rate. A null text is treated as empty and
    fails. A row with a null host has a null rate and is evaluated on the document-level rules only. Other columns are
    ignored. Texts are never truncated, and empty input produces empty output.
    """
    doc_metrics = save(
        docs.select(
            "doc_id",
            quoted_col(host).alias("host"),
            F.inline(F.array(_quality_metrics(F.col("text"), rules))),
        )
    )
    too_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < rules.min_words) | too_repetitive
    violates_any_rule = (
        base_failed
        | (
            100 * F.col("n_symbols")
            > rules.max_symbols_per_100_words * F.col("n_words")
        )
        | (100 * F.col("n_dup_lines") > rules.max_dup_line_percent * F.col("n_lines"))
    )
    host_stats = save(
        doc_metrics.df.where(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"),
            F.count_if(violates_any_rule).alias("failures"),
        )
    )
    alpha, beta = fit_beta_prior(host_stats.df)
    smoothed_rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    host_failed = F.coalesce(
        F.col("host_failure_rate") > rules.max_host_failure_rate, F.lit(False)
    )
    return lookup(
        doc_metrics,
        host_stats.select("host", smoothed_rate.alias("host_failure_rate")),
        ["host"],
    ).select(
        *doc_metrics.df.drop("host").columns,
        base_failed.alias("base_failed"),
        (~base_failed & ~host_failed).alias("kept"),
        "host",
        "host_failure_rate",
    )


def fit_beta_prior(host_stats: DataFrame) -> tuple[float, float]:
    """Estimate the prior's (alpha, beta) from per-host (documents, failures) counts by the method of moments."""
    size = F.col("documents").cast("double")
    failures = F.col("failures").cast("double")
    num_hosts, total_docs, total_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        host_stats.agg(
            F.count("*"),
            F.sum(size),
            F.sum(failures),
            F.sum(size * size),
            F.sum(failures * failures / size),
        ).first()
    )
    if not num_hosts:
        return 1.0, 1.0
    mean = total_failures / total_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_sq_rates - total_failures * mean - variance * (num_hosts - 1)
    )
    max_overdispersion = variance * (
        total_docs - sum_sq_sizes / total_docs - (num_hosts - 1)
    )
    lower, upper = _CORRELATION_RANGE
    correlation = min(
        max(
            overdispersion / max_overdispersion if max_overdispersion > 0 else 0.0,
            lower,
        ),
        upper,
    )
    concentration = 1 / correlation - 1
    return mean * concentration, (1 - mean) * concentration


def _quality_metrics(text: Column, rules: QualityRules) -> Column:
    text = F.coalesce(text, F.lit(""))

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(_SYMBOL)),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, rules.window_words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return evaluate_once(
        extract_words(text),
        lambda words: evaluate_once(
            lines_with_words, lambda lines: build_metrics(words, lines)
        ),
    )


def _count_repeated_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Most texts have no duplicate n-grams, so the sort is skipped when all n-gram hashes are distinct.
    """
    num_ngrams = F.size(words) - ngram_size + 1
    starts = F.sequence(F.lit(1), num_ngrams)
    hashes = F.transform(
        starts, lambda start: F.xxhash64(F.slice(words, start, ngram_size))
    )
    ngrams = F.transform(
        starts,
        lambda start: F.struct(
            F.concat_ws(" ", F.slice(words, start, ngram_size)).alias("text"),
            start.alias("at"),
        ),
    )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, i - 1)["text"], F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["at"])

    def count_covered_words(positions: Column) -> Column:
        increments = F.transform(
            positions,
            lambda start, i: F.least(
                F.get(positions, i + 1) - start, F.lit(ngram_size)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    return (
        F.when(num_ngrams < 2, 0)
        .when(F.size(F.array_distinct(hashes)) == num_ngrams, 0)
        .otherwise(
            evaluate_once(
                evaluate_once(F.sort_array(ngrams), find_duplicate_starts),
                count_covered_words,
            )
        )
    )
