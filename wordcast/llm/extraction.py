"""Extract the main text of web pages by diffing each page against its neighbours in URL order.

Pages on the same host that are adjacent in path order usually share a template. Each page's lines are aligned with
those of its two neighbours on either side by longest common subsequence (LCS), and shared lines are removed. Markup
heuristics complement the diff: they remove boilerplate that varies between pages, such as ads and comments, and raise
the threshold for removing a paragraph of a marked article. Without article markers, the element containing the
headline and the longest run of paragraphs is treated as the article, provided some of them survive the diff.

Pages are evenly range-partitioned in that order, splitting a skewed host across partitions if necessary. Each
partition also receives a few overlapping pages beyond its bounds, so the result is independent of the partitioning.
Only extracted text is shuffled, once, and each task holds one batch of pages in memory at a time.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import compress
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.llm.batches import rebatch_by_text_size
from wordcast.llm.html_lines import LineRole, parse_page
from wordcast.llm.urls import (
    extract_host,
    extract_path,
    sample_range_bounds,
    range_partition_id,
)
from wordcast.operators.ordering import top_k

_NEIGHBOURS_PER_SIDE = 2
_WINDOW_PAGES_PER_SIDE = 8
_VOTES_TO_DROP_LINE = 2
_VOTES_TO_DROP_PROSE = 3
_TEMPLATE_SHARE = 0.75
_DUPLICATE_SHARE = 0.8
_LINES_TYPE = pa.struct(
    {"text": pa.string(), "roles": pa.binary(), "heading": pa.int64()}
)
_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "n_shared_lines": pa.int64(),
    }
)


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Return (page_id, url, text, n_shared_lines) for each (page_id, url, html) row.

    `text` holds the article's blocks in document order, one per line, and `n_shared_lines` counts the lines removed
    by the diff. A line is removed if it appears in two neighbours, or in the only neighbour. Prose in a marked article
    is removed only if it appears in all neighbours (at least three) and in 75% of the next six pages on either side,
    since a widely quoted passage can appear in a few neighbours by chance. Neighbours with the same article are
    excluded from the vote, so duplicate pages keep their text.

    Each input row produces one output row. Null html produces empty text. A page is cleaned by markup alone if its URL
    is null or has no host, or if it is the only page on its host. Pages with the same URL are ordered by page_id, and
    rows with the same URL and page_id are not compared with each other. Other columns are ignored. Pages are never
    truncated, and empty input produces empty output.
    """
    # The space separator sorts before any host or path character. Pages without a host are distributed by hash alone.
    sort_cols = [
        extract_host("url"),
        extract_path("url"),
        F.hex(F.xxhash64("url")),
        F.lpad(F.hex("page_id"), 16, "0"),
    ]
    keyed_df = pages_df.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.make_valid_utf8("url").alias("url"),
        extract_host("url").alias("host"),
        F.concat_ws(" ", *sort_cols).alias("key"),
        F.make_valid_utf8("html").alias("html"),
    )
    range_bounds = sample_range_bounds(keyed_df, F.col("key"))
    overlap_starts, overlap_ends = _find_overlap_bounds(keyed_df, range_bounds)

    @F.arrow_udf("text string, roles binary, heading long")
    def parse_html(htmls: pa.Array) -> pa.Array:
        parsed = (parse_page(html.as_py() or "") for html in htmls)
        return pa.array(
            [
                ("\n".join(lines), bytes(roles), crc32(heading.encode()))
                for lines, roles, heading in parsed
            ],
            _LINES_TYPE,
        )

    parsed_df = keyed_df.withColumns(
        {
            "page": parse_html.asNondeterministic()("html"),
            "own": range_partition_id("key", range_bounds),
            "slices": F.sequence(
                range_partition_id("key", overlap_ends),
                range_partition_id("key", overlap_starts),
            ),
        }
    )
    return (
        parsed_df.select(
            "page_id",
            "url",
            "host",
            "key",
            "page.*",
            "own",
            F.explode("slices").alias("slice"),
        )
        .repartitionById(len(range_bounds) + 1, F.col("slice"))
        .sortWithinPartitions("key", "heading", "text", "roles")
        .mapInArrow(
            _remove_template_lines,
            "page_id long, url string, text string, n_shared_lines long",
        )
    )


def longest_common_subsequence(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return masks over `a` and `b` that select a longest common subsequence, in linear space (Hirschberg, 1975)."""
    mask_a = np.zeros(len(a), bool)
    mask_b = np.zeros(len(b), bool)
    subproblems = [(0, len(a), 0, len(b))]
    while subproblems:
        a_start, a_end, b_start, b_end = subproblems.pop()
        while a_start < a_end and b_start < b_end and a[a_start] == b[b_start]:
            mask_a[a_start] = mask_b[b_start] = True
            a_start, b_start = a_start + 1, b_start + 1
        while a_start < a_end and b_start < b_end and a[a_end - 1] == b[b_end - 1]:
            a_end, b_end = a_end - 1, b_end - 1
            mask_a[a_end] = mask_b[b_end] = True
        if a_end - a_start == 1:
            match_indices = b_start + np.flatnonzero(b[b_start:b_end] == a[a_start])[:1]
            mask_a[a_start], mask_b[match_indices] = len(match_indices), True
        elif a_start < a_end and b_start < b_end:
            a_mid = (a_start + a_end) // 2
            b_slice = b[b_start:b_end]
            split_scores = (
                _lcs_prefix_lengths(a[a_start:a_mid], b_slice)
                + _lcs_prefix_lengths(a[a_mid:a_end][::-1], b_slice[::-1])[::-1]
            )
            b_split = b_start + int(split_scores.argmax())
            subproblems += [
                (a_start, a_mid, b_start, b_split),
                (a_mid, a_end, b_split, b_end),
            ]
    return mask_a, mask_b


def _lcs_prefix_lengths(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the LCS length of `a` and each prefix of `b`."""
    scores = np.zeros(len(b) + 1, np.int32)
    for item in a:
        scores[1:] = np.maximum.accumulate(
            np.maximum(scores[1:], scores[:-1] + (b == item))
        )
    return scores


def _find_overlap_bounds(
    keyed_df: DataFrame, range_bounds: list[str]
) -> tuple[list[str], list[str]]:
    """Return the start (inclusive) and end (exclusive) keys of the overlap between partitions at each range bound."""
    keys_df = (
        keyed_df.select("key")
        .distinct()
        .withColumn("slice", range_partition_id("key", range_bounds))
    )
    head_df, tail_df = (
        top_k(keys_df, ["slice"], [order("key")], _WINDOW_PAGES_PER_SIDE)
        for order in (F.asc, F.desc)
    )
    boundary_keys = (
        sorted(set(head_df.union(tail_df).toArrow()["key"].to_pylist()))
        if range_bounds
        else []
    )
    positions = [bisect_left(boundary_keys, bound) for bound in range_bounds]
    starts = [boundary_keys[max(pos - _WINDOW_PAGES_PER_SIDE, 0)] for pos in positions]
    return starts, [
        boundary_keys[min(pos + _WINDOW_PAGES_PER_SIDE, len(boundary_keys)) - 1] + "\0"
        for pos in positions
    ]


class _WindowPage:
    """A page in the sliding window, with per-line removal votes and the line sets of more distant pages (`farther`)."""

    def __init__(self, row: dict):
        self.row = row
        self.lines = row["text"].split("\n") if row["text"] else []
        roles = np.frombuffer(row["roles"], np.uint8)
        self.prose = roles == LineRole.PROSE
        self.outlying = roles == LineRole.OUTLYING
        self.votes = np.zeros(len(self.lines), np.int64)
        self.voters = 0
        self.line_set, self.farther = set(self.lines), []

    def meet(self, other: _WindowPage, distance: int) -> None:
        if (
            not self.row["host"]
            or self.row["host"] != other.row["host"]
            or self.row["key"] == other.row["key"]
        ):
            return
        if distance <= _NEIGHBOURS_PER_SIDE:
            self._align(other)
        elif self.lines and other.lines:
            self.farther.append(other.line_set)
            other.farther.append(self.line_set)

    def _align(self, other: _WindowPage) -> None:
        line_ids = {
            line: line_id for line_id, line in enumerate(self.line_set & other.line_set)
        }
        encoded_pages = [
            np.array([line_ids.get(line, -1) for line in page.lines], np.int64)
            for page in (self, other)
        ]
        shared_masks = [ids >= 0 for ids in encoded_pages]
        for mask, aligned in zip(
            shared_masks,
            longest_common_subsequence(*(ids[ids >= 0] for ids in encoded_pages)),
        ):
            mask[np.flatnonzero(mask)] = aligned
        for page, neighbour, mask in zip((self, other), (other, self), shared_masks):
            if neighbour.lines and not page._is_copied(mask, neighbour):
                page.votes += mask
                page.voters += 1

    def _is_copied(self, is_shared: np.ndarray, neighbour: _WindowPage) -> bool:
        """Return whether the neighbour duplicates this page's article rather than just sharing its template."""
        if not is_shared.any():
            return False
        lengths = np.fromiter(map(len, self.lines), np.int64)
        if self.prose.any():
            return 2 * lengths[self.prose & is_shared].sum() > lengths[self.prose].sum()
        same_heading = self.row["heading"] == neighbour.row["heading"]
        return is_shared.all() or (
            same_heading
            and lengths[is_shared].sum() >= _DUPLICATE_SHARE * lengths.sum()
        )

    def result(self) -> dict:
        num_voters = max(self.voters, 1)
        min_votes = np.where(
            self.prose,
            max(num_voters, _VOTES_TO_DROP_PROSE),
            min(num_voters, _VOTES_TO_DROP_LINE),
        )
        is_shared = self.votes >= min_votes
        for i in np.flatnonzero(is_shared & self.prose):
            is_shared[i] = sum(
                self.lines[i] in lines for lines in self.farther
            ) >= _TEMPLATE_SHARE * len(self.farther)
        is_article = ~is_shared & ~self.outlying
        # If at most a headline remains, the inferred article container was template, so keep all unshared lines.
        content_lines = compress(
            self.lines, is_article if is_article.sum() > 1 else ~is_shared
        )
        return self.row | {
            "text": "\n".join(content_lines),
            "n_shared_lines": int(is_shared.sum()),
        }


def _remove_template_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_result_batch(pages: Iterable[_WindowPage]) -> pa.RecordBatch:
        owned_rows = [
            page.result() for page in pages if page.row["own"] == page.row["slice"]
        ]
        return pa.RecordBatch.from_pylist(owned_rows, _RESULT_SCHEMA)

    window: deque[_WindowPage] = deque()
    for batch in rebatch_by_text_size(batches):
        completed_pages = []
        for page in map(_WindowPage, batch.to_pylist()):
            for distance, previous_page in enumerate(reversed(window), 1):
                previous_page.meet(page, distance)
            window.append(page)
            if len(window) > _WINDOW_PAGES_PER_SIDE:
                completed_pages.append(window.popleft())
        yield build_result_batch(completed_pages)
    yield build_result_batch(window)
