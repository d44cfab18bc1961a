"""Distributed connected components for graphs of any size.

In each iteration, every task first replaces its partition of edges with star graphs that connect the same nodes. Each
node then picks its smallest neighbour as its parent, and edge endpoints are replaced by their parents (Liu and Tarjan,
2019). This merges trees and halves their height without adding edges, and converges when only stars remain.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.frames import discard, save
from wordcast.operators.joins import lookup_all
from wordcast.sources.scratch import MaterializedTable


def connected_components(
    edges_df: DataFrame, links_per_task: int = 1_000_000
) -> MaterializedTable:
    """Return (node, root) for each non-root node of a two-column edge list. A root is its component's smallest node."""
    non_loop_df = edges_df.toDF("a", "b").where(F.col("a") != F.col("b"))
    edges = save(
        non_loop_df.select(
            *(F.col(col_name).cast("long").alias(col_name) for col_name in "ab")
        )
    )

    def build_local_stars(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= 2 * links_per_task:
                yield _to_star_edges(pa.concat_batches(buffer))
                buffer.clear()
        if buffer:
            yield _to_star_edges(pa.concat_batches(buffer))

    while True:
        coalesced_df = edges.df.coalesce(max(math.ceil(edges.rows / links_per_task), 1))
        star_edges = save(
            coalesced_df.mapInArrow(build_local_stars, "node long, neighbour long")
        )
        parents = _find_parents(star_edges.df)
        if not parents.facts["unsettled"]:
            discard(edges, star_edges)
            return parents.where(F.col("parent").isNotNull()).renamed(
                "node", root="parent"
            )

        parent_lookup = parents.where(F.col("parent").isNotNull())
        endpoint_lookups = [
            (parent_lookup.renamed("node", "parent"), ["node"]),
            (parent_lookup.renamed(neighbour="node", beyond="parent"), ["neighbour"]),
        ]
        relabeled_df = lookup_all(star_edges, endpoint_lookups).select(
            F.when(F.col("neighbour") == F.col("parent"), F.col("node"))
            .otherwise(F.col("parent"))
            .alias("a"),
            F.coalesce("beyond", "neighbour").alias("b"),
        )
        previous_edges = edges
        edges = save(relabeled_df.where(F.col("a") != F.col("b")))
        discard(previous_edges, star_edges, parents)


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the component root of each node, numbered from 0, for an edge list that fits in one task's memory."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots


def _to_star_edges(edges: pa.RecordBatch) -> pa.RecordBatch:
    nodes, endpoints = np.unique(
        np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()]),
        return_inverse=True,
    )
    roots = nodes[find_component_roots(len(nodes), *np.split(endpoints, 2))]
    return pa.record_batch({"node": nodes, "neighbour": roots}).filter(roots != nodes)


def _find_parents(star_edges_df: DataFrame) -> MaterializedTable:
    """Return each node's parent: the smallest of its neighbours with a lower id.

    A node counts as `unsettled` (not converged) if it has several such neighbours, or has both a parent and a child.
    """
    child_df = star_edges_df.select(
        "node", "neighbour", F.lit(False).alias("has_child")
    )
    parent_df = star_edges_df.select("neighbour", F.lit(None), F.lit(True))
    unconverged = (F.min("neighbour") < F.max("neighbour")) | (
        F.max("has_child") & F.min("neighbour").isNotNull()
    )
    nodes_df = (
        child_df.union(parent_df)
        .groupBy("node")
        .agg(F.min("neighbour").alias("parent"), unconverged.alias("open"))
    )
    return save(nodes_df, unsettled=F.count_if("open"))
