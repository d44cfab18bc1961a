"""Words, as columns and inside tasks. A word is a run of anything but ASCII white space; a null text has none."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from wordcast.functions.arrays import sizes_to_offsets, concat_ranges

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"

# 2^64 divided by the golden ratio, the usual multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def extract_words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column | str) -> Column:
    return F.size(extract_words(text)).cast("long")


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts, and the offset of each text among them."""
    pieces = pc.ascii_split_whitespace(texts.fill_null(""))
    flat = pieces.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    return (
        flat.filter(is_word),
        sizes_to_offsets(is_word)[sizes_to_offsets(pieces.value_lengths().to_numpy())],
    )


def join_words(words: pa.Array, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Stretches of words as texts, with one space between words."""
    stretches = pa.ListArray.from_arrays(
        sizes_to_offsets(sizes), words.take(concat_ranges(starts, sizes))
    )
    return pc.binary_join(stretches, pa.scalar(" ", words.type))


def hash_words(words: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each word. Only the distinct words are hashed."""
    coded = words.dictionary_encode()
    distinct = coded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        (xxhash.xxh3_64_intdigest(word, seed) for word in distinct),
        np.uint64,
        len(distinct),
    )
    return hashes[coded.indices.to_numpy()]


def hash_ngrams(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of the `size` words from each place that so many words follow."""
    hashes = np.zeros(max(len(word_hashes) - size + 1, 0), np.uint64)
    for place in range(size):
        hashes += word_hashes[place : place + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> np.uint64(32)
    return hashes
