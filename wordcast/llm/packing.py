"""Sequence packing: bin-pack document chunks into training sequences with best-two-fit (Friesen and Langston, 1991).

Each sequence is filled greedily, longest chunk first. If capacity remains, its shortest chunk is swapped for the pair
of pending chunks that best fills the resulting space, provided the swap reduces the unused capacity.

Chunks are hash-partitioned into pools of bounded size, and each pool is packed independently by one task. Every pool
has the same length distribution as the corpus, so the overhead is roughly one partially filled sequence per pool.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.arrays import sizes_to_offsets, item_row_indices
from wordcast.llm.frames import passthrough_struct, save

_ADDED_COLUMNS = ("sequence_id", "offset")
_POOL_BYTES = 32 << 20


def pack(chunks: DataFrame, capacity: int, pool_pieces: int = 50_000) -> DataFrame:
    """Assign each row a `sequence_id` and an `offset` within that sequence, based on its `length`.

    Chunks in a sequence are contiguous from offset 0, and their total length is at most `capacity`. Every row is
    assigned exactly once, including duplicates. A null length is treated as 0; a negative length or one above the
    capacity raises ValueError. Chunks of equal length are interchangeable. Other columns are passed through unless
    their names clash with an added column. Empty input produces empty output.
    """
    rows = chunks.select(
        passthrough_struct(chunks, _ADDED_COLUMNS),
        F.coalesce(F.col("length").cast("long"), F.lit(0)).alias("length"),
    )
    materialized = save(rows, misfits=F.count_if(~F.col("length").between(0, capacity)))
    if materialized.facts["misfits"]:
        raise ValueError(
            f"{materialized.facts['misfits']} pieces do not have a length from 0 to {capacity}"
        )
    num_pools = max(
        math.ceil(materialized.rows / pool_pieces),
        math.ceil(materialized.size / _POOL_BYTES),
        1,
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered_batches = list(batches)
        if not buffered_batches:
            return
        pool = pa.Table.from_batches(buffered_batches)
        sequence_ids, offsets = _compute_layout(pool["length"].to_numpy(), capacity)
        columns = {
            "row": pool["row"],
            "sequence_id": sequence_ids * num_pools + pool["pool"].to_numpy(),
            "offset": offsets,
        }
        yield from pa.table(columns).to_batches()

    # Hash the file number and row index: they distinguish duplicate rows and are stable across task retries.
    file_number = F.regexp_extract("_metadata.file_name", r"part-(\d+)", 1)
    partitioned = (
        materialized.df.withColumn(
            "draw", F.xxhash64(file_number, "_metadata.row_index")
        )
        .withColumn("pool", F.pmod("draw", F.lit(num_pools)).cast("int"))
        .repartitionById(num_pools, F.col("pool"))
        .sortWithinPartitions("draw")
    )
    output_schema = partitioned.select(
        "row", *(F.col("draw").alias(name) for name in _ADDED_COLUMNS)
    ).schema
    return partitioned.mapInArrow(pack_partition, output_schema).select(
        "row.*", *_ADDED_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed chunks into one (sequence_id, length, doc_ids, offsets, ids) row per sequence."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def best_two_fit(lengths: Sequence[int], capacity: int) -> list[list[int]]:
    """Pack chunks with best-two-fit and return each sequence as a list of indices into `lengths`."""
    pending, sequences = _PendingPieces(lengths), []
    while pending:
        chunks, remaining = [], capacity
        while True:
            while (length := pending.longest_within(remaining)) is not None:
                chunks.append(pending.take(length))
                remaining -= length
            # Never swap out the first chunk: it is the longest remaining and would be no easier to place later.
            shortest = min(chunks[1:], key=lengths.__getitem__, default=None)
            if not remaining or shortest is None:
                break
            pair = pending.best_pair_within(remaining + lengths[shortest])
            if sum(pair) <= lengths[shortest]:
                break
            chunks.remove(shortest)
            chunks += map(pending.take, pair)
            pending.put(shortest, lengths[shortest])
            remaining += lengths[shortest] - sum(pair)
        sequences.append(chunks)
    return sequences


def _compute_layout(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence ID and offset of each chunk, in input order."""
    packed = best_two_fit(lengths.tolist(), capacity)
    order = np.concatenate(packed)
    counts = np.fromiter(map(len, packed), np.int64)
    sequence_ids = item_row_indices(counts)
    global_offsets = sizes_to_offsets(lengths[order])[:-1]
    inverse_order = np.argsort(order)
    return (
        sequence_ids[inverse_order],
        (global_offsets - global_offsets[sizes_to_offsets(counts)[sequence_ids]])[
            inverse_order
        ],
    )


class _PendingPieces:
    """Chunks not yet assigned to a sequence, indexed by length."""

    def __init__(self, lengths: Sequence[int]):
        self._pieces: dict[int, list[int]] = defaultdict(list)
        for chunk_index, length in enumerate(lengths):
            self._pieces[length].append(chunk_index)
        self._lengths = sorted(self._pieces)

    def __bool__(self) -> bool:
        return bool(self._lengths)

    def put(self, chunk_index: int, length: int) -> None:
        if not self._pieces[length]:
            insort(self._lengths, length)
        self._pieces[length].append(chunk_index)

    def take(self, length: int) -> int:
        if len(self._pieces[length]) == 1:
            del self._lengths[bisect_left(self._lengths, length)]
        return self._pieces[length].pop()

    def longest_within(self, capacity: int) -> int | None:
        index = bisect_right(self._lengths, capacity)
        return self._lengths[index - 1] if index else None

    def best_pair_within(self, capacity: int) -> tuple[int, ...]:
        """Return the lengths of the two chunks that best fill `capacity`, or an empty tuple if no pair fits.

        Ties go to the most balanced pair, which saves short chunks for later.
        """
        best: tuple[int, ...] = ()
        for shorter in reversed(
            self._lengths[: bisect_right(self._lengths, capacity // 2)]
        ):
            longer = self.longest_within(capacity - shorter)
            if shorter + longer > sum(best) and (
                longer > shorter or len(self._pieces[shorter]) > 1
            ):
                best = (longer, shorter)
                if shorter + longer == capacity:
                    break
        return best
