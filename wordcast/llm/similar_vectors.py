"""Cluster near-duplicate embeddings using random-hyperplane LSH, exact cosine similarity and connected components.

A vector's bucket key in a hash table consists of the signs of its projections onto that table's hyperplane normals
(SimHash; Charikar, 2002). Key length grows with the number of vectors so that unrelated vectors rarely collide, and
tables are added to hold the false negative rate constant.

Identical vectors are deduplicated up front and carry a count. Only vectors that share a bucket are shuffled. Candidate
pairs exist only as a matrix product within a tile of bounded size, which emits a link count and one edge per member.
Each pair is counted exactly once, for the first table in which it collides.

A large cluster of near-duplicates would still produce a quadratic number of pairs. However, vectors within half the
threshold angle of a leader (the leader's *core*) are all linked to each other by the triangle inequality, so those
pairs are counted without being enumerated.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.arrays import sizes_to_offsets, iter_group_aligned_batches
from wordcast.functions.numbers import coalesce_zero
from wordcast.llm.batches import slice_by_size
from wordcast.llm.candidates import (
    TILE_KEYS,
    partition_by_tile,
    build_neighbourhoods,
    outsiders_against_all,
    tile_within_blocks,
)
from wordcast.llm.components import connected_components, find_component_roots
from wordcast.llm.frames import attach, evaluate_once, save
from wordcast.operators.joins import lookup
from wordcast.sources.scratch import MaterializedTable, frees_scratch

_DIGEST = ("digest_1", "digest_2")
# Each hash table has about 2**_SPARE_BITS buckets per vector.
_SPARE_BITS = 7
_PROJECTIONS_AT_ONCE = 2_000_000
_ROUNDING = 1e-9


@frees_scratch
def similar_vector_groups(
    vectors: DataFrame,
    threshold: float = 0.95,
    miss_probability: float = 1e-4,
    block_vectors: int = 500,
) -> DataFrame:
    """Cluster (vec_id, embedding) rows by cosine similarity and return (vec_id, n_links, component_id, kept).

    Two rows are linked if their double-precision cosine similarity is at least `threshold`. There are no false
    positives. A pair at the threshold is missed with `miss_probability`, and more similar pairs far less often.
    `n_links` is the number of rows directly linked to a row. `component_id` is the smallest vec_id in its connected
    component, and `kept` is true for that vec_id.

    Returns one row per input row. Vectors that are null, empty or all zeros, or contain a null or non-finite value,
    have no links, and vectors of different dimensions are never linked. Duplicate rows are linked to each other. Rows
    with the same vec_id belong to the same component. A row with a null vec_id has no links or component and is kept.
    Other columns are ignored. Vectors are never truncated, and empty input produces empty output.
    """
    if not 0 < threshold < 1 or not 0 < miss_probability < 1:
        raise ValueError("threshold and miss_probability must lie between 0 and 1")
    is_valid = (
        F.col("vec_id").isNotNull()
        & F.forall(
            "embedding", lambda value: value.isNotNull() & (F.abs(value) < math.inf)
        )
        & F.exists("embedding", lambda value: value != 0)
    )
    digest_cols = (
        F.when(is_valid, F.xxhash64(F.lit(name), "embedding")).alias(name)
        for name in _DIGEST
    )
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), "embedding", *digest_cols
    )
    distinct_vectors = save(
        rows.dropna(subset=_DIGEST[:1])
        .groupBy(*_DIGEST, "embedding")
        .agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    edges = _find_similarity_edges(
        distinct_vectors,
        _SimHasher(distinct_vectors.rows, threshold, miss_probability),
        threshold,
        block_vectors,
    )

    link_counts = edges.derived(
        edges.df.groupBy("node").agg(F.sum("links").alias("links"))
    )
    n_links = (coalesce_zero("links") + F.col("copies") - 1).alias("n_links")
    linked = (
        attach(distinct_vectors.df, link_counts, ["node"])
        .select(*_DIGEST, "first_id", n_links)
        .where(F.col("n_links") > 0)
    )
    rows_with_counts = save(
        lookup(rows.drop("embedding"), save(linked), _DIGEST).drop(*_DIGEST)
    )
    components = connected_components(
        rows_with_counts.df.select("vec_id", "first_id").union(
            edges.df.select("first_id", "linked_id")
        )
    )
    return attach(
        rows_with_counts.df, components.renamed("root", vec_id="node"), ["vec_id"]
    ).select(
        "vec_id",
        coalesce_zero("n_links").alias("n_links"),
        F.coalesce("root", "vec_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


class _SimHasher:
    def __init__(self, vectors: int, threshold: float, miss_probability: float):
        self.bits = vectors.bit_length() + _SPARE_BITS
        collision_probability = (1 - math.acos(threshold) / math.pi) ** self.bits
        self.tables = math.ceil(
            math.log(miss_probability) / math.log1p(-collision_probability)
        )
        self._normals: dict[int, np.ndarray] = {}

    def keys(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket keys as an array of shape (vectors, tables).

        Operands are quantized to integers so that the products are exact and keys are deterministic across tasks.
        """
        dim = vectors.shape[1]
        if dim not in self._normals:
            normals = np.random.default_rng(dim).standard_normal(
                (dim, self.tables * self.bits)
            )
            self._normals[dim] = np.rint(normals * 2**12)
        sign_bits = np.rint(_rescale_vectors(vectors) * 2**20) @ self._normals[dim] > 0
        signatures = sign_bits.reshape(len(vectors), self.tables, self.bits) @ (
            1 << np.arange(self.bits)
        )
        return (dim * self.tables + np.arange(self.tables)) << self.bits | signatures


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Cast to float64 and scale each vector by a power of two so that squaring does not overflow or underflow."""
    return np.ldexp(
        vectors.astype(np.float64),
        -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1],
    )


def _find_similarity_edges(
    distinct_vectors: MaterializedTable,
    hasher: _SimHasher,
    threshold: float,
    block_vectors: int,
) -> MaterializedTable:
    """Return one (node, first_id, links, linked_id) row for each tile or core in which a vector has links."""
    vectors = distinct_vectors.select("node", "first_id", "copies", "embedding")
    hashed = save(
        vectors.df.mapInArrow(partial(_hash, hasher), "node long, keys array<long>")
    )
    members = save(build_neighbourhoods(hashed, F.col("keys"), hasher.tables))
    hot_leaders = save(
        members.df.groupBy("leader")
        .count()
        .where(F.col("count") > block_vectors)
        .drop("count")
    )
    # A vector outside every core gets a singleton group, with a negative ID that cannot collide with a leader's.
    singleton_group_id = -1 - F.col("node")

    def verify_tiles(tiled: DataFrame) -> DataFrame:
        return partition_by_tile(
            attach(tiled, vectors, ["node"], "inner"), "block", "node"
        ).mapInArrow(
            partial(_verify_candidates, hasher, threshold),
            "node long, first_id long, links long, linked_id long",
        )

    if not hot_leaders.rows:
        return save(
            verify_tiles(
                tile_within_blocks(
                    members.df.withColumn("group", singleton_group_id), F.lit(0)
                )
            )
        )

    cores = _assign_core_groups(
        lookup(members, hot_leaders, ["leader"], "semi"),
        hot_leaders,
        vectors,
        threshold,
    )
    grouped = attach(members.df, cores.select("node", "group"), ["node"])
    grouped = save(
        grouped.withColumns(
            {
                "group": F.coalesce("group", singleton_group_id),
                "load": F.lit(1 / block_vectors),
            }
        )
    )
    regular_tiles = tile_within_blocks(
        lookup(grouped, hot_leaders, ["leader"], "anti").drop("load"), F.lit(0)
    )
    hot_tiles = outsiders_against_all(
        save(lookup(grouped, hot_leaders, ["leader"], "semi"))
    )

    core_sizes = save(
        cores.df.groupBy("group").agg(
            F.sum("copies").alias("size"), F.min("first_id").alias("linked_id")
        )
    )
    link_count = F.col("size") - F.col("copies")
    core_edges = lookup(cores, core_sizes, ["group"]).select(
        "node", "first_id", link_count, "linked_id"
    )
    return save(verify_tiles(regular_tiles.unionByName(hot_tiles)).union(core_edges))


def _assign_core_groups(
    members: DataFrame,
    leaders: MaterializedTable,
    vectors: MaterializedTable,
    threshold: float,
) -> MaterializedTable:
    """Return (node, first_id, copies, group) for members of a core, grouped by the smallest qualifying leader ID."""

    def dot(a: str, b: str) -> Column:
        products = F.zip_with(a, b, lambda x, y: x.cast("double") * y)
        return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)

    def norm(vector_col: str) -> Column:
        """Return the L2 norm, or null if overflow or underflow could make it imprecise."""
        return evaluate_once(
            F.sqrt(dot(vector_col, vector_col)),
            lambda l2_norm: F.when(l2_norm.between(1e-100, 1e100), l2_norm),
        )

    leader_vectors = attach(
        vectors.renamed(leader="node", centre="embedding").df,
        leaders,
        ["leader"],
        "semi",
    )
    leader_vectors = save(leader_vectors.withColumn("centre_norm", norm("centre")))
    cosine = dot("embedding", "centre") / (norm("embedding") * F.col("centre_norm"))
    return save(
        lookup(
            attach(members.drop("tables"), vectors, ["node"], "inner"),
            leader_vectors,
            ["leader"],
        )
        .where(cosine > math.cos(math.acos(threshold) / 2) + _ROUNDING)
        .groupBy("node", "first_id", "copies")
        .agg(F.min("leader").alias("group"))
    )


def _hash(
    hasher: _SimHasher, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dims = batch["embedding"].value_lengths().to_numpy()
        for dim in np.unique(dims):
            rows = batch.filter(dims == dim)
            vectors = rows["embedding"].flatten().to_numpy().reshape(-1, dim)
            for row_slice in slice_by_size(
                np.full(len(rows), hasher.tables * hasher.bits), _PROJECTIONS_AT_ONCE
            ):
                keys = hasher.keys(vectors[row_slice])
                key_lists = pa.ListArray.from_arrays(
                    np.arange(len(keys) + 1) * hasher.tables, keys.ravel()
                )
                yield pa.record_batch(
                    {"node": rows["node"][row_slice], "keys": key_lists}
                )


def _verify_candidates(
    hasher: _SimHasher, threshold: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows, tile_offsets in iter_group_aligned_batches(batches, TILE_KEYS):
        values = rows["embedding"].flatten().to_numpy()
        value_offsets = sizes_to_offsets(rows["embedding"].value_lengths())
        block, low, high = (rows[name].to_numpy() for name in ("block", "low", "high"))
        copies = rows["copies"].to_numpy()
        group = rows["group"].to_numpy()
        in_low, in_high = block == low, block == high
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for start, end in pairwise(tile_offsets.tolist()):
            vectors = _rescale_vectors(
                values[value_offsets[start] : value_offsets[end]].reshape(
                    end - start, -1
                )
            )
            a, b = _find_similar_pairs(
                vectors, in_low[start:end], in_high[start:end], threshold
            )
            is_cross_group = group[start + a] != group[start + b]
            if not is_cross_group.any():
                continue
            a, b = _filter_first_collisions(
                a[is_cross_group],
                b[is_cross_group],
                hasher.keys(vectors),
                rows["tables"][start:end],
            )
            np.add.at(link_counts, start + a, copies[start + b])
            np.add.at(link_counts, start + b, copies[start + a])
            roots[start:end] = start + find_component_roots(end - start, a, b)
        yield (
            rows.select(["node", "first_id"])
            .append_column("links", pa.array(link_counts))
            .append_column("linked_id", rows["first_id"].take(roots))
            .filter(link_counts > 0)
        )


def _find_similar_pairs(
    vectors: np.ndarray, in_low: np.ndarray, in_high: np.ndarray, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index pairs that meet the cosine threshold across a tile's two blocks, which may be the same block."""
    norms = np.linalg.norm(vectors, axis=1)
    a, b = np.nonzero(
        vectors[in_low] @ vectors[in_high].T / np.outer(norms[in_low], norms[in_high])
        >= threshold
    )
    a = np.flatnonzero(in_low)[a]
    b = np.flatnonzero(in_high)[b]
    return a[a < b], b[a < b]


def _filter_first_collisions(
    a: np.ndarray, b: np.ndarray, keys: np.ndarray, tables: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Keep the pairs whose first collision is in one of the `tables` that assigned them to this neighbourhood."""
    in_neighbourhood = np.zeros(keys.shape, bool)
    in_neighbourhood[
        np.repeat(np.arange(len(keys)), tables.value_lengths()),
        tables.flatten().to_numpy(),
    ] = True
    keep_mask = np.zeros(len(a), bool)
    pending = np.arange(len(a))
    for table, table_keys in enumerate(keys.T):
        collides = table_keys[a[pending]] == table_keys[b[pending]]
        keep_mask[pending[collides]] = in_neighbourhood[a[pending[collides]], table]
        pending = pending[~collides]
        if not len(pending):
            break
    return a[keep_mask], b[keep_mask]
