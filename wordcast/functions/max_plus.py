"""Per-task dynamic programming for `operators.paths`: one step per position, vectorised across all graphs."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wordcast.functions.arrays import (
    factorize,
    sizes_to_offsets,
    item_row_indices,
    concat_ranges,
    run_offsets,
)

START, END = 0, -1
ALL_TRIALS = -1
TOLERANCE = 1e-9

# Paths are linked lists: the first span plus the index of the remaining path. Index 0 is the empty path.
_PATH_DTYPE = np.dtype([("score", float), ("span", np.int64), ("rest", np.int64)])


def find_best_paths(
    spans: pa.RecordBatch, graph_ids: np.ndarray, weights: Sequence[float]
) -> tuple[np.ndarray, dict]:
    """Find the near-optimal paths from every `wanted` entry node to END, in every trial.

    Returns the row index of each path's first span, and the result columns.

    Each node keeps a Pareto frontier of paths, ascending by both text and score, because near ties can only be
    resolved once the prefix is known. START has no prefix, so it yields a single path: the lexicographically
    smallest text, reported with the best score.
    """
    columns = {
        name: spans[name].to_numpy()
        for name in ("position", "entry", "exit", "score", "weighted", "trial")
    }
    trial_counts = np.where(columns["trial"] == ALL_TRIALS, len(weights), 1)
    rows = item_row_indices(trial_counts)
    trials = concat_ranges(columns["trial"].clip(0), trial_counts)
    scores = (
        columns["score"][rows] + np.array(weights)[trials] * columns["weighted"][rows]
    )
    node_codes = factorize(np.concatenate([columns["entry"], columns["exit"]])).reshape(
        2, -1
    )
    entries, exits = (
        factorize((graph_ids << 32 | node_codes).ravel()).reshape(2, -1)[:, rows]
        * len(weights)
        + trials
    )

    is_final = columns["exit"] == END
    search = _BackwardSearch(
        spans["text"].take(rows), scores, entries, exits, is_final[rows]
    )
    text_ranks = pc.rank(
        pc.binary_join_element_wise(spans["text"], pc.if_else(is_final, "", " "), "")
    ).to_numpy()
    order = np.lexsort((text_ranks[rows], entries, -columns["position"][rows]))
    for layer in np.split(order, run_offsets(columns["position"][rows[order]])[1:-1]):
        search.step(layer)

    wanted = np.flatnonzero(
        spans["wanted"].to_numpy(zero_copy_only=False)[rows]
        & (search.sizes[entries] > 0)
    )
    nodes, first_indices = np.unique(entries[wanted], return_index=True)
    is_start = columns["entry"][rows[wanted[first_indices]]] == START
    sizes = np.where(is_start, 1, search.sizes[nodes])
    paths = search.paths[concat_ranges(search.firsts[nodes], sizes)]
    span_ids, offsets = search.members(paths)
    return rows[paths["span"]], {
        "trial": trials[paths["span"]].astype(np.int32),
        "score": np.where(
            is_start.repeat(sizes), search.best[nodes].repeat(sizes), paths["score"]
        ),
        "text": search.texts(span_ids, offsets),
        "hits": np.diff(
            sizes_to_offsets(spans["hits"].to_numpy()[rows[span_ids]])[offsets]
        ),
    }


class _BackwardSearch:
    """Backward search state: the Pareto frontier of each node reached so far.

    A node's frontier is the slice of `paths` with offset `firsts[node]` and length `sizes[node]`.
    """

    def __init__(
        self,
        span_texts: pa.Array,
        scores: np.ndarray,
        entries: np.ndarray,
        exits: np.ndarray,
        is_final: np.ndarray,
    ):
        self._pieces = span_texts
        self._scores = scores
        self._entries = entries
        self._exits = exits
        self._has_space = pc.match_substring(span_texts, " ").to_numpy(
            zero_copy_only=False
        )
        n_nodes = max(entries.max(), exits.max()) + 1
        self.best = np.full(n_nodes, -np.inf)
        self.firsts = np.zeros(n_nodes, int)
        self.sizes = np.zeros(n_nodes, int)
        self.sizes[exits[is_final]] = 1
        self.paths = np.zeros(n_nodes + 1, _PATH_DTYPE)
        self._used = 1

    def step(self, layer: np.ndarray) -> None:
        """Build the frontiers of the entry nodes at one position. `layer` must be sorted by entry node and text."""
        counts = self.sizes[self._exits[layer]]
        candidates = np.empty(counts.sum(), _PATH_DTYPE)
        candidates["span"], candidates["rest"] = layer.repeat(counts), concat_ranges(
            self.firsts[self._exits[layer]], counts
        )
        candidates["score"] = (
            self._scores[candidates["span"]] + self.paths["score"][candidates["rest"]]
        )
        nodes = self._entries[candidates["span"]]
        np.maximum.at(self.best, nodes, candidates["score"])
        candidates = self._without_dominated(
            candidates[candidates["score"] >= self.best[nodes] - TOLERANCE]
        )

        nodes = self._entries[candidates["span"]]
        offsets = run_offsets(nodes)
        self.firsts[nodes[offsets[:-1]]], self.sizes[nodes[offsets[:-1]]] = (
            self._used + offsets[:-1],
            np.diff(offsets),
        )
        if self._used + len(candidates) > len(self.paths):
            self.paths = np.resize(self.paths, 2 * (self._used + len(candidates)))
        self.paths[self._used : self._used + len(candidates)] = candidates
        self._used += len(candidates)

    def members(self, paths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened span indices of the paths, in order, and each path's offset into them."""
        span_chunks = [paths["span"]]
        path_id_chunks = [np.arange(len(paths))]
        while (has_next := paths["rest"] > 0).any():
            paths = self.paths[paths["rest"][has_next]]
            span_chunks.append(paths["span"])
            path_id_chunks.append(path_id_chunks[-1][has_next])
        path_ids = np.concatenate(path_id_chunks)
        return np.concatenate(span_chunks)[
            np.argsort(path_ids, kind="stable")
        ], sizes_to_offsets(np.bincount(path_ids))

    def texts(self, span_ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self._pieces.take(span_ids)), " "
        )

    def _without_dominated(self, candidates: np.ndarray) -> np.ndarray:
        """Keep the candidates that outscore every candidate for the same node whose text sorts earlier."""
        nodes = self._entries[candidates["span"]]
        if (nodes[1:] != nodes[:-1]).all():
            return candidates
        # The first spans determine the sort order of the full texts, unless one of them contains a space.
        if self._has_space[candidates["span"]].any():
            candidates = candidates[
                np.lexsort(
                    (pc.rank(self.texts(*self.members(candidates))).to_numpy(), nodes)
                )
            ]
        ranks = (
            nodes * len(candidates)
            + np.unique(candidates["score"], return_inverse=True)[1]
        )
        return candidates[
            np.concatenate([[True], ranks[1:] > np.maximum.accumulate(ranks)[:-1]])
        ]
