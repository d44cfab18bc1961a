"""Parse raw corpora into records with an `ngram` (tokens joined by single spaces) and a weight `cnt`."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.fields import (
    OK,
    has_empty_token,
    is_blank,
    parse_non_negative_long,
    ngram_field,
    tab_count,
    tab_field,
    weight_field,
)
from wordcast.functions.numbers import decade_of
from wordcast.functions.text import (
    HEBREW,
    TRIGRAM,
    gram_length,
    join_words,
    is_word,
    letter_tokens,
    sliding_windows,
)
from wordcast.sources.scratch import store

ON_MALFORMED_MODES = ("fail", "drop")


class MalformedCorpusError(ValueError):
    """Raised in strict mode when the corpus contains lines that cannot be parsed."""


def validate_lines(
    lines: DataFrame, weight_fields: Mapping[str, int] | None = None
) -> DataFrame:
    """Add `ngram`, weight and `verdict` columns to corpus lines of the form `n-gram TAB weight [TAB ...]`.

    `weight_fields` maps column names to tab-separated field indexes, by default `cnt` to field 1. `verdict` is
    the first matching status among 'empty', 'no_tab', 'bad_weight', 'empty_token' and 'ok'.
    """
    weight_fields = weight_fields or {"cnt": 1}
    line = F.col("line")
    status = (
        F.when(is_blank(line), "empty")
        .when(~line.contains("\t"), "no_tab")
        .when(reduce(or_, map(F.isnull, weight_fields)), "bad_weight")
        .when(has_empty_token(F.col("ngram")), "empty_token")
        .otherwise(OK)
    )
    weight_cols = {
        name: weight_field(line, index) for name, index in weight_fields.items()
    }
    return lines.withColumns({"ngram": ngram_field(line), **weight_cols}).withColumn(
        "verdict", status
    )


def parse_records(
    lines: DataFrame, count_field: int = 1, on_malformed: str = "fail"
) -> DataFrame:
    """Parse each valid line into a record. Malformed lines fail the job or are dropped, per `on_malformed`."""
    return parse_weights(lines, {"cnt": count_field}, on_malformed)


def parse_weights(
    lines: DataFrame, weight_fields: Mapping[str, int], on_malformed: str = "fail"
) -> DataFrame:
    """Parse lines like `parse_records`, requiring a weight in each of the given tab-separated fields."""
    if on_malformed not in ON_MALFORMED_MODES:
        raise ValueError(
            f"on_malformed must be one of {ON_MALFORMED_MODES}, not {on_malformed!r}"
        )
    record = F.when(F.col("verdict") == OK, F.array(F.struct("ngram", *weight_fields)))
    if on_malformed == "fail":
        record = record.otherwise(
            F.raise_error(
                F.concat_ws(": ", F.lit("malformed corpus line"), "verdict", "line")
            )
        )
    # Use a generator instead of a filter: predicate pushdown would repeat the parsing for each condition.
    return validate_lines(lines, weight_fields).select(F.inline(record))


def split_records_and_rejects(
    lines: DataFrame, count_field: int = 1, strict: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Split (file_name, line) rows into aggregated records and rejected lines in a single scan of the corpus.

    Both outputs share one aggregation, so rejected lines are returned as (file_name, verdict, line, copies).
    """
    is_valid = F.col("verdict") == OK
    aggregated = store(
        validate_lines(lines, {"cnt": count_field})
        .groupBy(
            F.when(is_valid, "").otherwise(F.col("file_name")).alias("file_name"),
            "verdict",
            F.when(is_valid, F.col("ngram")).otherwise(F.col("line")).alias("text"),
        )
        .agg(F.sum(F.when(is_valid, F.col("cnt")).otherwise(1)).alias("cnt")),
        rejected=F.sum(F.when(~is_valid, F.col("cnt"))),
    )
    records = aggregated.df.where(is_valid).select(F.col("text").alias("ngram"), "cnt")
    rejected = aggregated.df.where(~is_valid).toDF(
        "file_name", "verdict", "line", "copies"
    )
    if strict and aggregated.facts["rejected"]:
        raise MalformedCorpusError(
            f"{aggregated.facts['rejected']} malformed lines, such as {rejected.first()}"
        )
    return records, rejected


def validate_yearly_lines(lines: DataFrame) -> DataFrame:
    """Parse `n-gram TAB year TAB matches TAB pages TAB volumes` lines into typed columns and add a `verdict`."""
    line = F.col("line")
    year = parse_non_negative_long(tab_field(line, 1), "[0-9]{1,4}").cast("int")
    status = (
        F.when(F.col("verdict").isin("empty", "no_tab"), F.col("verdict"))
        .when(tab_count(line) != 4, "field_count")
        .when(F.isnull("pub_year"), "bad_year")
        .otherwise(F.col("verdict"))
    )
    return (
        validate_lines(lines, {"match_count": 2, "page_count": 3, "volume_count": 4})
        .withColumn("pub_year", year)
        .withColumns(
            {
                "n": gram_length("ngram"),
                "decade": decade_of(F.col("pub_year")),
                "verdict": status,
            }
        )
    )


def to_weighted_rows(ngrams: DataFrame) -> DataFrame:
    """Keep the rows of a columnar corpus with a positive `match_count` and rename it to the weight `cnt`."""
    return ngrams.where(F.col("match_count") > 0).withColumnRenamed(
        "match_count", "cnt"
    )


def with_decade(rows: DataFrame) -> DataFrame:
    """Drop rows with a null `pub_year` and add a `decade` column."""
    return rows.where(F.isnotnull("pub_year")).withColumn(
        "decade", decade_of(F.col("pub_year"))
    )


def sum_rows(
    rows: DataFrame, by: Sequence[str] = (), weights: Sequence[str] = ("cnt",)
) -> DataFrame:
    """Sum the weights of rows with the same tokens.

    A yearly corpus repeats an n-gram for every year it occurs in. Pre-aggregating means that the alphabet filter
    and prefix expansion process it only once.
    """
    return rows.groupBy(*by, *TRIGRAM).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )


def all_tokens_are_words(
    alphabet: str = HEBREW, tokens: Sequence[str] = TRIGRAM
) -> Column:
    return reduce(and_, (is_word(token, alphabet) for token in tokens))


def records_from_columns(rows: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Replace the token columns w1, w2, w3 with an `ngram` of their leading valid words, or null if there are none.

    Token columns may be empty or contain spaces, so each is validated before concatenation.
    """
    suffix = F.when(
        is_word("w2", alphabet),
        join_words("w2", F.when(is_word("w3", alphabet), F.col("w3"))),
    )
    return rows.withColumn(
        "ngram", F.when(is_word("w1", alphabet), join_words("w1", suffix))
    ).drop(*TRIGRAM)


def rows_from_text(
    documents: DataFrame, alphabet: str, by: Sequence[str] = ()
) -> DataFrame:
    """Extract (w1, w2, w3) sliding windows from each line of the lowercased `text`. Non-word tokens are empty."""
    return (
        documents.select(*by, F.explode(F.split(F.lower("text"), "\n")).alias("line"))
        .select(*by, letter_tokens("line", alphabet).alias("tokens"))
        .select(*by, F.inline(sliding_windows("tokens", TRIGRAM)))
    )
