"""A compressed FM-index over integer symbol sequences, with batched pattern search.

Only the Burrows-Wheeler transform of the text is stored, in a wavelet tree whose bits per symbol are close to the
text's entropy. Every step is vectorized, with one array entry per active pattern.
"""

from __future__ import annotations

import numpy as np

from wordcast.functions.arrays import (
    sizes_to_offsets,
    item_row_indices,
    concat_ranges,
    run_offsets,
)

UNKNOWN = -1

_LANE_SYMBOLS = 128
_LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class FmIndex:
    """Substring index over rows of symbols numbered from 0. Matches never cross row boundaries."""

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray):
        separator = symbols.max(initial=-1) + 1
        text = np.insert(symbols.astype(np.int64), offsets, separator)
        self._tree = WaveletTree(text[suffix_array(text) - 1])
        self._smaller = sizes_to_offsets(np.bincount(text))
        self._size = len(text)

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, max_length: int
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position, capped at `max_length`.

        Each query symbol must be indexed or UNKNOWN. Rows are split into overlapping lanes that run backward search
        in lockstep. Each lane extends its match to the left. On a mismatch, it drops symbols from the right end and
        searches back to the same position.
        """
        lane_counts = -(-np.diff(offsets) // _LANE_SYMBOLS)
        row_idx = item_row_indices(lane_counts)
        start = offsets[row_idx] + concat_ranges(0, lane_counts) * _LANE_SYMBOLS
        end = np.minimum(start + _LANE_SYMBOLS + max_length - 1, offsets[row_idx + 1])
        full_range = np.array([[0], [self._size]])
        pos = end
        suffix_ranges = full_range.repeat(len(end), axis=1)
        match_lengths = np.zeros(len(symbols), np.int64)
        while len(pos):
            pos = pos - 1
            is_known = symbols[pos] != UNKNOWN
            symbol = np.where(is_known, symbols[pos], 0)
            suffix_ranges = self._smaller[symbol] + self._tree.rank(
                symbol, suffix_ranges
            )
            is_match = is_known & (suffix_ranges[0] < suffix_ranges[1])
            np.maximum.at(match_lengths, pos, (end - pos) * is_match)

            end = np.where(
                is_match,
                end,
                np.where(is_known, np.minimum(end - 1, pos + max_length), pos),
            )
            pos = np.where(is_match, pos, end)
            suffix_ranges = np.where(is_match, suffix_ranges, full_range)
            active = pos > start
            start = start[active]
            end = end[active]
            pos = pos[active]
            suffix_ranges = suffix_ranges.compress(active, axis=1)
        return np.minimum(match_lengths, max_length)


class WaveletTree:
    """Answers rank queries over a sequence. Each symbol's leaf depth is the length of its Shannon code.

    The nodes of a level share one bit vector, laid out as a wavelet matrix with the leaves last, so each level omits
    the symbols whose codes ended at the levels above (Claude, Navarro and Ordóñez, 2015).
    """

    def __init__(self, sequence: np.ndarray):
        counts = np.bincount(sequence)
        self._depths = (
            np.ceil(np.log2(len(sequence) / counts.clip(1))).clip(1) * (counts > 0)
        ).astype(np.int8)
        self._codes = _leaf_codes(self._depths)
        self._levels = []
        for level in range(self._depths.max()):
            bits = (self._codes >> level & 1).astype(bool)[sequence]
            self._levels.append(_RankBitVector(bits))
            sequence = np.concatenate([sequence[~bits], sequence[bits]])[
                : counts[self._depths > level + 1].sum()
            ]
        self._leaf_starts = self._descend(
            np.arange(len(counts)), np.zeros((1, len(counts)), np.int64)
        )[0]

    @property
    def bits(self) -> int:
        return sum(level.size for level in self._levels)

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of each symbol before each position in the corresponding column of `positions`."""
        return (self._descend(symbols, positions) - self._leaf_starts[symbols]) * (
            self._depths[symbols] > 0
        )

    def _descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        depths = self._depths[symbols]
        deepest_first = np.argsort(-depths, kind="stable")
        codes = self._codes[symbols[deepest_first]]
        sorted_positions = positions.take(deepest_first, axis=1)
        for level, num_active in enumerate(
            len(symbols) - np.cumsum(np.bincount(depths))[:-1]
        ):
            bits = self._levels[level]
            active_positions = sorted_positions[:, :num_active]
            ones = bits.ones_before(active_positions)
            active_positions[:] = np.where(
                codes[:num_active] >> level & 1,
                bits.zeros + ones,
                active_positions - ones,
            )
        leaf_positions = np.empty_like(sorted_positions)
        leaf_positions[:, deepest_first] = sorted_positions
        return leaf_positions


class _RankBitVector:
    """A packed bit vector that stores the cumulative popcount before each 64-bit block for rank queries."""

    def __init__(self, bits: np.ndarray):
        self._blocks = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones = sizes_to_offsets(np.bitwise_count(self._blocks)).astype(np.uint32)
        self.size, self.zeros = len(bits), len(bits) - int(self._ones[-1])

    def ones_before(self, positions: np.ndarray) -> np.ndarray:
        block = positions >> 6
        return self._ones.take(block) + np.bitwise_count(
            self._blocks.take(block) & _LOW_BIT_MASKS.take(positions & 63)
        )


def _leaf_codes(depths: np.ndarray) -> np.ndarray:
    """Return each leaf's path code, least significant bit first. Leaves take the largest free codes at each depth."""
    codes = np.zeros(len(depths), np.int64)
    paths = np.zeros(1, np.int64)
    for level in range(depths.max()):
        paths = np.concatenate([paths, paths | 1 << level])[
            : np.count_nonzero(depths > level)
        ]
        leaves = np.flatnonzero(depths == level + 1)
        paths, codes[leaves] = np.split(paths, [len(paths) - len(leaves)])
    return codes


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling. Each pass sorts only the suffixes that are still tied."""
    size = len(text)
    order = np.arange(size)
    tied = np.arange(size)
    keys = text
    ranks = np.zeros(size + 1, np.int64)
    prefix_length = 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        group_offsets = run_offsets(keys[key_order])
        group_sizes = np.diff(group_offsets)
        ranks[order[tied]] = np.repeat(tied[group_offsets[:-1]] + 1, group_sizes)
        tied = tied[np.repeat(group_sizes > 1, group_sizes)]
        keys = (
            ranks[order[tied]] * (size + 1)
            + ranks[np.minimum(order[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return order
