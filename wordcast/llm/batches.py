"""Executor-side Arrow helpers for splitting batches to a bounded size and serialising arrays as binary values."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordcast.functions.arrays import sizes_to_offsets, run_offsets


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Yield slices of consecutive rows whose total size, excluding the last row, is less than `target_size`."""
    return (
        slice(*bounds)
        for bounds in pairwise(
            run_offsets(sizes_to_offsets(sizes)[:-1] // target_size).tolist()
        )
    )


def rebatch_by_text_size(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of roughly `target_bytes` of `text`, to keep intermediate arrays small."""
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy(), target_bytes
        ):
            yield batch[row_slice]
    # The Python worker is reused across tasks and would otherwise retain the memory that Arrow has freed.
    pa.default_memory_pool().release_unused()


def to_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Serialise each row's values, delimited by `offsets`, as a single binary value."""
    buffers = [
        None,
        pa.py_buffer(offsets * values.itemsize),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def from_binary(values: pa.Array, dtype: type) -> np.ndarray:
    """Deserialise equal-length binary values into the rows of a matrix."""
    return np.frombuffer(
        b"".join(values.to_numpy(zero_copy_only=False)), dtype
    ).reshape(len(values), -1)
