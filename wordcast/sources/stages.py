"""Text formats of the intermediate files passed between the steps of a run.

counts     gram TAB count
total      one number
partials   w1 w2 w3 TAB c1 n1 c2 n2 n3, with -1 for a null slot
model      w1 w2 w3 TAB p, with NaN for an undefined probability
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.fields import parse_non_negative_long, tab_field
from wordcast.functions.smoothing import SLOTS
from wordcast.functions.text import (
    HEBREW,
    TRIGRAM,
    fullmatch,
    gram_length,
    join_words,
    split_gram,
)
from wordcast.sources.corpus import read_text

_NULL_SENTINEL = "-1"
_PROBABILITY_PATTERN = r"(?:NaN|[0-9]++\.[0-9]++(?:E-?[0-9]++)?)"
# The file format has no literal for infinity, but this value overflows to infinity when parsed as a double.
_DOUBLE_OVERFLOW_LITERAL = "1.0E999"


@dataclass(frozen=True)
class LineFormat:
    """Expressions to serialize a row as a `line`, validate a line against an alphabet, and parse its typed columns."""

    printed: Callable[[], Column]
    usable: Callable[[str], Column]
    columns: Callable[[], list[Column]]


def _key() -> Column:
    return tab_field("line", 0)


def _value() -> Column:
    return F.substring_index("line", "\t", -1)


def _matches_trigram_line(value_pattern: str, alphabet: str) -> Column:
    return fullmatch(
        "line", rf"[{alphabet}]++ [{alphabet}]++ [{alphabet}]++\t{value_pattern}"
    )


def _is_valid_count_line(alphabet: str) -> Column:
    matches_pattern = fullmatch(
        "line", rf"[{alphabet}]++(?: [{alphabet}]++)*+\t[0-9]++"
    )
    return matches_pattern & _value().try_cast("long").isNotNull()


def _parse_slot_values() -> list[Column]:
    return [slot.try_cast("long") for slot in split_gram(_value(), SLOTS)]


def _is_valid_partial_line(alphabet: str) -> Column:
    matches_pattern = _matches_trigram_line(
        " ".join([f"(?:{_NULL_SENTINEL}|[0-9]++)"] * len(SLOTS)), alphabet
    )
    return reduce(and_, map(F.isnotnull, _parse_slot_values()), matches_pattern)


def _format_partial_line() -> Column:
    slots = (
        F.coalesce(F.col(slot).cast("string"), F.lit(_NULL_SENTINEL)) for slot in SLOTS
    )
    return F.concat_ws("\t", join_words(*TRIGRAM), F.concat_ws(" ", *slots))


def _parse_partial_columns() -> list[Column]:
    slots = (
        F.when(value >= 0, value).alias(slot)
        for slot, value in zip(SLOTS, _parse_slot_values())
    )
    return [*split_gram(_key(), TRIGRAM), *slots]


def _format_model_line() -> Column:
    p = F.col("p")
    formatted_p = (
        F.when(p.isNull(), "NaN")
        .when(p == float("inf"), _DOUBLE_OVERFLOW_LITERAL)
        .otherwise(p.cast("string"))
    )
    return F.concat_ws("\t", join_words(*TRIGRAM), formatted_p)


def _parse_model_columns() -> list[Column]:
    return [
        *split_gram(_key(), TRIGRAM),
        F.when(_value() != "NaN", _value().try_cast("double")).alias("p"),
    ]


STAGE_FORMATS = {
    "counts": LineFormat(
        printed=lambda: F.concat_ws("\t", "gram", "cnt"),
        usable=_is_valid_count_line,
        columns=lambda: [
            gram_length(_key()).alias("n"),
            _key().alias("gram"),
            _value().try_cast("long").alias("cnt"),
        ],
    ),
    "total": LineFormat(
        printed=lambda: F.col("c0").cast("string"),
        usable=lambda alphabet: parse_non_negative_long(F.col("line")).isNotNull(),
        columns=lambda: [F.col("line").try_cast("long").alias("c0")],
    ),
    "partials": LineFormat(
        _format_partial_line, _is_valid_partial_line, _parse_partial_columns
    ),
    "model": LineFormat(
        _format_model_line,
        lambda alphabet: _matches_trigram_line(_PROBABILITY_PATTERN, alphabet),
        _parse_model_columns,
    ),
}


def parse_stage(lines: DataFrame, stage: str, alphabet: str = HEBREW) -> DataFrame:
    """Parse valid lines into typed rows, skipping invalid ones."""
    return lines.where(STAGE_FORMATS[stage].usable(alphabet)).select(
        *STAGE_FORMATS[stage].columns()
    )


def get_invalid_lines(
    lines: DataFrame, stage: str, alphabet: str = HEBREW
) -> DataFrame:
    """Return the rows that `parse_stage` skips."""
    return lines.where(~F.coalesce(STAGE_FORMATS[stage].usable(alphabet), F.lit(False)))


def format_stage(df: DataFrame, stage: str) -> DataFrame:
    return df.select(STAGE_FORMATS[stage].printed().alias("line"))


def read_stage(
    spark: SparkSession, stage: str, path: str, alphabet: str = HEBREW
) -> DataFrame:
    return parse_stage(read_text(spark, path), stage, alphabet)


def write_stage(df: DataFrame, stage: str, path: str) -> None:
    """Write rows to a new directory of text files. Fails if the directory already exists."""
    format_stage(df, stage).write.text(path)
