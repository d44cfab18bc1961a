"""Synthetic text generators and edge-case rows for operator tests."""

from __future__ import annotations

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or intermediate columns, plus names that need quoting.
CONFLICTING_COLUMNS = (
    "row key slice host path rule verdict size target taken epoch spans n_removed version start found score doc new "
    "entities attempts node root count kept component_id n_words offset pool draw _row _hash _salt _metadata a.b c`d"
).split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, num_words: int, vocabulary: int = 5000) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def apply_random_edits(rng: Random, tokens: list[str], num_edits: int) -> list[str]:
    edited = list(tokens)
    for index in rng.sample(range(len(edited)), num_edits):
        edited[index] = f"x{rng.randrange(10**6)}"
    return edited


def create_texts_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and append the conflicting columns."""
    return with_conflicting_columns(create_df(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.repartition(3).select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def edge_case_texts() -> list[tuple]:
    """Return (doc_id, text) edge cases.

    Covers nulls, blank text, unusual whitespace, a very long text, a very long word, and duplicate rows and IDs.
    """
    line = " ".join(prose(Random(99), 30))
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\x0b\x0c "),
        (1004, "one"),
        (1005, "no\u00a0break\u2003em\x1fseparator\x85next 😀 İẞ \0"),
        (1006, " ".join(prose(Random(98), 60_000))),
        (1007, "y" * 100_000),
        (1008, line),
        (1008, line),
        (1008, f"another {line} version"),
        (1009, f"\n  {line}\t\tand   more \n"),
        (None, line),
        (None, None),
        (-(2**63), "one"),
    ]
