"""Brute-force reference implementations shared by several tests."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from itertools import combinations

from tests.llm.samples import words


def find_component_roots(edges: Iterable[tuple[int, int]]) -> dict[int, int]:
    adjacency, roots = defaultdict(set), {}
    for a, b in edges:
        adjacency[a].add(b)
        adjacency[b].add(a)
    for root in sorted(adjacency):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += adjacency[node]
    return roots


def near_duplicate_groups(rows: list[tuple], shingle_size: int) -> list[tuple]:
    """Compare all pairs of (doc_id, text) rows and return (doc_id, n_shingles, component_id, kept) for each row."""

    def get_shingles(text: str | None) -> set[tuple]:
        tokens = [word.encode().lower() for word in words(text)]
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    def is_similar(a: set, b: set) -> bool:
        return 100 * (overlap := len(a & b)) >= 80 * (len(a) + len(b) - overlap)

    docs = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in docs
        if doc_id is not None and shingles
    ]
    roots = find_component_roots(
        (x, y) for (x, a), (y, b) in combinations(candidates, 2) if is_similar(a, b)
    )
    return [
        (
            doc_id,
            len(shingles),
            roots.get(doc_id, doc_id),
            roots.get(doc_id, doc_id) == doc_id,
        )
        for doc_id, shingles in docs
    ]
