"""Column expressions for parsing tab-separated lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wordcast.functions.text import fullmatch

OK = "ok"


def tab_field(line: Column | str, index: int) -> Column:
    """Return the field at zero-based `index`, or an empty string if the line has too few fields."""
    padded = F.concat(line, F.lit("\t" * index)) if index else line
    return F.substring_index(F.substring_index(padded, "\t", index + 1), "\t", -1)


def tab_count(line: Column | str) -> Column:
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit("\t")))


def parse_non_negative_long(text: Column, pattern: str = "[0-9]++") -> Column:
    """Cast `text` to long if it matches `pattern` and is below 2^63, else return null. Whitespace is not trimmed."""
    return F.when(fullmatch(text, pattern), text.try_cast("long"))


def ngram_field(line: Column | str) -> Column:
    """Extract the n-gram from a corpus line, trimming trailing spaces."""
    return F.rtrim(tab_field(line, 0))


def weight_field(line: Column | str, index: int) -> Column:
    """Parse the weight at `index` of a corpus line. Return null unless it is digits with an optional plus sign."""
    return parse_non_negative_long(tab_field(line, index), r"\+?[0-9]++")


def has_empty_token(ngram: Column) -> Column:
    return (ngram == "") | ngram.startswith(" ") | ngram.contains("  ")


def is_blank(line: Column) -> Column:
    return line.isNull() | (line == "")
