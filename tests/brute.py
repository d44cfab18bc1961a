"""Naive pure-Python reference implementation of the model, for verifying results that SQL cannot express."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence

from tests.support import read_table_rows


def is_word(token: str | None) -> bool:
    return bool(token) and all("\u05d0" <= char <= "\u05ea" for char in token)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^ \t\r\n]+", text or "")


def count_trigram_windows(data_dir: str) -> Counter:
    passages = (tokenize(body) for _, body, *_ in read_table_rows(data_dir, "passages"))
    return Counter(
        w
        for tokens in passages
        for w in zip(tokens, tokens[1:], tokens[2:])
        if all(map(is_word, w))
    )


class ReferenceModel:
    def __init__(self, corpus_rows: Iterable[Sequence]):
        self.counts: Counter = Counter()
        for *tokens, _, weight, _ in corpus_rows:
            for n in (1, 2, 3):
                if (weight or 0) > 0 and all(map(is_word, tokens[:n])):
                    self.counts[tuple(tokens[:n])] += weight
        self.total = sum(self.order(1).values())

    @classmethod
    def of(cls, data_dir: str) -> ReferenceModel:
        return cls(read_table_rows(data_dir, "yearly_ngrams"))

    def order(self, n: int) -> dict[tuple, int]:
        return {ngram: count for ngram, count in self.counts.items() if len(ngram) == n}

    def score(
        self, w1: str | None, w2: str | None, w3: str, least_n1: int = 1
    ) -> float:
        n3, n2, n1, c2, c1 = (
            self.counts[ngram]
            for ngram in [(w1, w2, w3), (w2, w3), (w3,), (w1, w2), (w2,)]
        )
        k3, k2 = ((math.log(n + 1) + 1) / (math.log(n + 1) + 2) for n in (n3, n2))
        unigram_prob = max(n1, least_n1) / max(self.total, 1)
        return (
            (c2 and k3 * n3 / c2)
            + (c1 and (1 - k3) * k2 * n2 / c1)
            + (1 - k3) * (1 - k2) * unigram_prob
        )

    def continuations(self) -> dict[tuple, dict[str, float]]:
        """Return the next-word probabilities for each context, where defined, in descending order."""
        probs = defaultdict(dict)
        for w1, w2, w3 in self.order(3):
            if self.counts[(w2,)]:
                probs[w1, w2][w3] = self.score(w1, w2, w3, least_n1=0)
        return {
            key: dict(sorted(p.items(), key=lambda item: (-item[1], item[0])))
            for key, p in probs.items()
        }


def select_best_path(
    scored_paths: Iterable[tuple[float, Sequence[str]]],
) -> tuple[float, Sequence[str]]:
    """Return the best score and its path, breaking ties within 1e-9 by the lexicographically smallest text."""
    scored_paths = list(scored_paths)
    best_score = max(score for score, _ in scored_paths)
    return best_score, min(
        (path for score, path in scored_paths if score >= best_score - 1e-9),
        key=" ".join,
    )
