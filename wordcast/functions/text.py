"""Column expressions for tokens, words and n-grams.

An alphabet is the body of a Java regex character class. A word is a non-empty token containing only those
characters, and an n-gram is one or more words joined by single spaces.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

HEBREW = r"\x{05D0}-\x{05EA}"
LETTERS = r"\p{L}"

ORDERS = (1, 2, 3)
CONTEXT = ("w1", "w2")
TRIGRAM = ("w1", "w2", "w3")

# Cantillation marks, vowel points, and the left-to-right and right-to-left marks.
_POINTS_AND_MARKS = r"[\x{0591}-\x{05BD}\x{05BF}\x{05C1}\x{05C2}\x{05C4}\x{05C5}\x{05C7}\x{200E}\x{200F}]"


def fullmatch(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches the pattern. Unlike `^...$`, this rejects a trailing newline."""
    return F.rlike(text, F.lit(rf"\A(?:{pattern})\z"))


def is_word(token: Column | str, alphabet: str = HEBREW) -> Column:
    return fullmatch(token, f"[{alphabet}]++")


def strip_diacritics(token: Column | str) -> Column:
    """Remove Hebrew diacritics, directional marks and surrounding spaces from a token."""
    return F.trim(F.regexp_replace(token, _POINTS_AND_MARKS, ""))


def join_words(*words: Column | str) -> Column:
    """Join words with single spaces, skipping nulls."""
    return F.concat_ws(" ", *words)


def gram_length(ngram: Column | str) -> Column:
    return F.octet_length(ngram) - F.octet_length(F.replace(ngram, F.lit(" "))) + 1


def last_word(ngram: Column | str) -> Column:
    return F.substring_index(ngram, " ", -1)


def without_last_word(ngram: Column | str) -> Column:
    """Return the n-gram without its last word, or an empty string for a unigram."""
    return F.substr(ngram, F.lit(1), F.length(ngram) - F.length(last_word(ngram)) - 1)


def split_gram(ngram: Column | str, names: Sequence[str]) -> list[Column]:
    """Split the leading words of an n-gram into one column per name."""
    return [
        last_word(F.substring_index(ngram, " ", n)).alias(name)
        for n, name in enumerate(names, 1)
    ]


def bounded_join_key(text: Column | str) -> Column:
    """Return a bounded-size join key: the text's bytes if shorter than a SHA-256 digest, otherwise its digest."""
    text_bytes = (F.col(text) if isinstance(text, str) else text).cast("binary")
    return F.when(F.octet_length(text_bytes) < 32, text_bytes).otherwise(
        F.unhex(F.sha2(text_bytes, 256))
    )


def whitespace_tokens(text: Column | str) -> Column:
    """Split text on spaces, tabs and line breaks, dropping empty tokens."""
    return F.array_remove(F.split(text, r"[ \t\r\n]"), "")


def letter_tokens(text: Column | str, alphabet: str) -> Column:
    """Tokenise text into runs of letters, emitting an empty token for each run of other non-whitespace characters."""
    return F.regexp_extract_all(text, F.lit(rf"([{alphabet}]+)|[^{alphabet}\s]+"), 1)


def sliding_windows(items: Column | str, names: Sequence[str]) -> Column:
    """Return all sliding windows of size `len(names)` over an array, as an array of structs with those fields."""
    num_windows = F.greatest(F.size(items) - (len(names) - 1), F.lit(0))
    return F.arrays_zip(
        *(
            F.slice(items, start, num_windows).alias(name)
            for start, name in enumerate(names, 1)
        )
    )
