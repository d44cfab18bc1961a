"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from wordcast.functions.arrays import sizes_to_offsets, item_row_indices, concat_ranges
from wordcast.llm.batches import rebatch_by_text_size, to_binary
from wordcast.llm.words import split_words

_TOKEN_ID_DTYPE = np.dtype("<u4")
_TEXT_BATCH_BYTES = 4 << 20
_WORDS_PER_CALL = 1000
_MAX_CACHE_BYTES = 32 << 20
_SEPARATOR = "\x01"
_WHITESPACE_PROBE = " It's  1984,\tisn't it?\r\n\nYes "


def tokenize(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    max_tokens: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize (doc_id, text) rows into chunks, returned as (doc_id, piece, start, length, ids).

    Each text is encoded in full, without adding special tokens, and `eos_id` is appended. Only documents longer than
    `max_tokens` are split, into chunks of that length plus a remainder. `piece` is the zero-based chunk index, `start`
    is the chunk's token offset in the document, and `ids` holds little-endian unsigned 32-bit integers.

    A tokenizer that discards whitespace produces the same ids when applied word by word. In that case `by_word` can
    be set to cache each distinct word's encoding per worker, which is many times faster.

    Each row is tokenized independently, including duplicates and rows with a null id. Null text is treated as empty
    and yields only `eos_id`. Other columns are ignored. The tokenizer file is read on the driver, so executors do not
    need a copy. Texts are never truncated, and empty input produces empty output.
    """
    if max_tokens < 1:
        raise ValueError("max_tokens must be positive")
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    text_encoder = _TextEncoder(tokenizer)
    probe = pa.array([_WHITESPACE_PROBE])
    if by_word and not np.array_equal(
        text_encoder.encode(split_words(probe)[0])[0], text_encoder.encode(probe)[0]
    ):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied by word"
        )
    tokenizers = [tokenizer, _with_separator(tokenizer)] if by_word else [tokenizer]
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizers": tokenizers}
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers cache broadcast values, so a successful task can store its encoder there for the next task to reuse.
        state = broadcast_state.value
        encoder = state.pop("encoder", None) or (
            _CachedWordEncoder if by_word else _TextEncoder
        )(*state["tokenizers"])
        for batch in rebatch_by_text_size(batches, _TEXT_BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            doc_lengths = np.diff(offsets) + 1
            chunk_counts = -(-doc_lengths // max_tokens)
            doc_idx = item_row_indices(chunk_counts)
            chunk_idx = concat_ranges(0, chunk_counts)
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] - chunk_idx * max_tokens, max_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_tokens,
                    "length": chunk_lengths,
                    "ids": to_binary(
                        np.insert(ids, offsets[1:], eos_id),
                        sizes_to_offsets(chunk_lengths),
                    ),
                }
            )
        state["encoder"] = encoder

    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def _with_separator(tokenizer: Tokenizer) -> Tokenizer:
    separator_tokenizer = Tokenizer.from_str(tokenizer.to_str())
    separator_tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=True)])
    return separator_tokenizer


class _TextEncoder:
    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        ids = [
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in texts.to_pylist()
        ]
        return np.fromiter(chain.from_iterable(ids), _TOKEN_ID_DTYPE), sizes_to_offsets(
            np.fromiter(map(len, ids), np.int64)
        )


class _CachedWordEncoder:
    """Encoder that caches token ids per word and clears the cache when it exceeds the size limit."""

    def __init__(self, tokenizer: Tokenizer, separator_tokenizer: Tokenizer):
        self._plain = _TextEncoder(tokenizer)
        self._dividing = separator_tokenizer
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and each text's offset into them."""
        if self._words.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        words, offsets = split_words(texts)
        dict_encoded = words.dictionary_encode()
        dict_indices = (
            pc.index_in(self._words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[dict_indices[dict_indices >= 0]] = np.flatnonzero(
            dict_indices >= 0
        )
        is_cache_miss = cache_indices < 0
        cache_indices[is_cache_miss] = len(self._words) + np.arange(is_cache_miss.sum())
        self._learn(dict_encoded.dictionary.filter(is_cache_miss))
        cache_indices = cache_indices[dict_encoded.indices.to_numpy()]
        sizes = self._sizes[cache_indices]
        return (
            self._ids[
                concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], sizes)
            ],
            sizes_to_offsets(sizes)[offsets],
        )

    def _forget(self) -> None:
        self._words, self._ids, self._sizes = (
            pa.array([], pa.string()),
            np.zeros(0, _TOKEN_ID_DTYPE),
            np.zeros(0, np.int64),
        )

    def _learn(self, words: pa.Array) -> None:
        starts = range(0, len(words), _WORDS_PER_CALL)
        encoded = [
            self._encode_each(words.slice(start, _WORDS_PER_CALL)) for start in starts
        ]
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate([self._ids, *(ids for ids, _ in encoded)])
        self._sizes = np.concatenate(
            [self._sizes, *(np.diff(offsets) for _, offsets in encoded)]
        )

    def _encode_each(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode all words in one call for speed, falling back to one call per word if any contains the separator."""
        text = _SEPARATOR.join(words.to_numpy(zero_copy_only=False))
        ids = np.array(
            self._dividing.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            _TOKEN_ID_DTYPE,
        )
        is_separator = ids == self._dividing.token_to_id(_SEPARATOR)
        if is_separator.sum() != len(words) - 1:
            return self._plain.encode(words)
        return ids[~is_separator], sizes_to_offsets(
            np.bincount(np.cumsum(is_separator)[~is_separator], minlength=len(words))
        )
