"""Executor-side helpers for ragged arrays, stored as a flat array of items plus row start offsets."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges [start, start + size) into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def item_row_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the row index of each item in the flat array."""
    return np.repeat(np.arange(len(sizes)), sizes)


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in every column."""
    if not len(columns[0]):
        return np.zeros(1, np.int64)
    is_boundary = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(np.concatenate([[True], is_boundary, [True]]))


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, one per distinct value. Null gets its own code."""
    return (
        pa.array(values)
        .dictionary_encode(null_encoding="encode")
        .indices.to_numpy()
        .astype(np.int64)
    )


def iter_group_aligned_batches(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield (batch, group offsets) pairs with no group split across batches. Input must be sorted by `keys`."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        offsets = run_offsets(*(factorize(rows[key]) for key in keys))[:-1]
        pending = [rows.slice(offsets[-1])]
        if offsets[-1]:
            yield rows.slice(0, offsets[-1]), offsets
    for rows in pending:
        yield rows, np.array([0, len(rows)])
