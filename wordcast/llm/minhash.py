"""Word shingling, MinHash signatures and signature-based candidate pruning, for use on executors."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordcast.functions.arrays import (
    sizes_to_offsets,
    item_row_indices,
    concat_ranges,
    run_offsets,
)
from wordcast.llm.words import GOLDEN_RATIO_64, hash_words, split_words

_HASHES_PER_BATCH = 32


class LshPlan(NamedTuple):
    """LSH parameters: `bands` x `band_size` hashes, with `checkpoints` of (hashes compared, minimum agreements)."""

    bands: int
    band_size: int
    checkpoints: list[tuple[int, int]]

    @property
    def hashes(self) -> int:
        return self.bands * self.band_size


def plan_lsh(threshold: float, miss_probability: float, band_size: int) -> LshPlan:
    """Choose LSH parameters, splitting the false negative rate at the threshold evenly between banding and pruning."""
    band_match_prob = threshold**band_size
    bands = (
        math.ceil(math.log(miss_probability / 2) / math.log1p(-band_match_prob))
        if band_match_prob < 1
        else 1
    )
    prefix_lengths = [
        *range(_HASHES_PER_BATCH, bands * band_size, _HASHES_PER_BATCH),
        bands * band_size,
    ]
    # This posterior cutoff also bounds the probability of pruning a pair that is exactly at the threshold.
    min_posterior = miss_probability / 2 / len(prefix_lengths) * (1 - threshold)
    return LshPlan(
        bands,
        band_size,
        [(n, _min_agreements(n, threshold, min_posterior)) for n in prefix_lengths],
    )


def _min_agreements(num_hashes: int, threshold: float, min_posterior: float) -> int:
    """Return the fewest agreeing hashes for which P(similarity >= threshold) is at least `min_posterior`.

    With a uniform prior, m of n agreements give the posterior Beta(m + 1, n - m + 1). Its mass above the threshold is
    the binomial probability of at most m successes in n + 1 trials.
    """
    if threshold >= 1:
        return num_hashes
    trials = num_hashes + 1
    binomial_pmf = (
        math.exp(
            math.log(math.comb(trials, m))
            + m * math.log(threshold)
            + (trials - m) * math.log1p(-threshold)
        )
        for m in range(trials)
    )
    return sum(posterior < min_posterior for posterior in accumulate(binomial_pmf))


def filter_candidate_pairs(
    signatures: np.ndarray, a: np.ndarray, b: np.ndarray, plan: LshPlan
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row pairs that pass every checkpoint. Most dissimilar pairs are pruned at the first one."""
    agreements, start = np.zeros(len(a), np.int64), 0
    for end, min_agreements in plan.checkpoints:
        hashes = signatures[:, start:end]
        agreements += np.count_nonzero(hashes[a] == hashes[b], axis=1)
        passed = agreements >= min_agreements
        a = a[passed]
        b = b[passed]
        agreements = agreements[passed]
        start = end
    return a, b


def compute_signatures(
    texts: pa.Array, shingle_words: int, num_hashes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's word count, distinct shingle count and MinHash signature (one byte per hash)."""
    words, offsets = split_words(pc.ascii_lower(texts))
    counts = _shingle_counts(offsets, shingle_words)
    shingles = np.zeros(counts.sum(), np.uint64)
    for word_hashes in _iter_shingle_positions(
        hash_words(words), offsets, shingle_words
    ):
        shingles = (shingles + word_hashes) * GOLDEN_RATIO_64
        shingles ^= shingles >> np.uint64(32)
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    row_indices = item_row_indices(counts)
    distinct_indices = run_offsets(row_indices, shingles)[:-1]
    sizes = np.bincount(row_indices[distinct_indices], minlength=len(texts))

    values = (shingles[distinct_indices] >> np.uint64(32)).astype(np.uint32)
    starts = sizes_to_offsets(sizes)[:-1][sizes > 0]
    min_hashes = np.zeros((num_hashes, len(starts)), np.uint64)
    permuted = np.empty_like(values)
    for row, multiplier in zip(
        min_hashes,
        np.random.default_rng(0).integers(1 << 32, size=num_hashes, dtype=np.uint32)
        | 1,
    ):
        row[:] = np.minimum.reduceat(
            np.multiply(values, multiplier, out=permuted), starts
        )
    signatures = np.zeros((len(texts), num_hashes), np.uint8)
    signatures[sizes > 0] = (min_hashes * GOLDEN_RATIO_64 >> np.uint64(56)).T
    return np.diff(offsets), sizes, signatures


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as dictionary-encoded ids (no hash collisions), with per-text offsets."""
    words, offsets = split_words(pc.ascii_lower(texts))
    row_indices = item_row_indices(_shingle_counts(offsets, shingle_words))
    shingle_ids = np.zeros(len(row_indices), np.int64)
    for word_ids in _iter_shingle_positions(
        words.dictionary_encode().indices.to_numpy() + 1, offsets, shingle_words
    ):
        shingle_ids = (
            pa.array(shingle_ids << 32 | word_ids)
            .dictionary_encode()
            .indices.to_numpy()
            .astype(np.int64)
        )
    packed_keys = np.sort(row_indices << 32 | shingle_ids)
    packed_keys = packed_keys[run_offsets(packed_keys)[:-1]]
    return packed_keys & 0xFFFFFFFF, sizes_to_offsets(
        np.bincount(packed_keys >> 32, minlength=len(texts))
    )


def _shingle_counts(offsets: np.ndarray, shingle_words: int) -> np.ndarray:
    """Count the shingles in each text. A non-empty text with fewer than `shingle_words` words has one shingle."""
    word_counts = np.diff(offsets)
    return np.maximum(word_counts - shingle_words + 1, word_counts > 0)


def _iter_shingle_positions(
    values: np.ndarray, offsets: np.ndarray, shingle_words: int
) -> Iterator[np.ndarray]:
    """Yield the values of all shingles at each word position in turn, padded with 0 past the end of a text."""
    counts = _shingle_counts(offsets, shingle_words)
    starts = concat_ranges(offsets[:-1], counts)
    ends = np.repeat(offsets[1:], counts)
    for position in range(shingle_words):
        yield values.take(starts + position, mode="clip") * (starts + position < ends)
