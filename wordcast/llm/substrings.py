"""Exact substring deduplication: remove passages that occur in an earlier document, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so text is routed only to the shard that
can match it:

1. A window's *anchor* is its minimizer: the minimum hash over its half-length n-grams. Identical windows have the same
   anchor, and adjacent windows usually do too. An anchor's *home* is the first document that contains it.
2. Windows whose anchor occurs in only one document are unique. The rest are extracted as passages of consecutive
   windows with the same home, and routed to that home's shard.
3. Each shard indexes the passages from its home documents and queries the index with the others, emitting an interval
   wherever the matching statistics reach the window length. To handle skew, the index of a heavily duplicated home is
   replicated across several shards.

A window missing from its home may still occur in two later documents. These few windows are rerouted with the whole
window as the anchor until none remain. Hashes are used only for routing; the index matches on the actual words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.functions.arrays import item_row_indices, concat_ranges, run_offsets
from wordcast.functions.numbers import coalesce_zero
from wordcast.llm.batches import rebatch_by_text_size
from wordcast.llm.fm_index import UNKNOWN, FmIndex
from wordcast.llm.frames import (
    attach,
    passthrough_struct,
    discard,
    evaluate_once,
    save,
    get_num_partitions,
)
from wordcast.llm.words import (
    WHITESPACE_PATTERN,
    WORD_PATTERN,
    hash_ngrams,
    hash_words,
    join_words,
    split_words,
)
from wordcast.operators.joins import lookup
from wordcast.sources.scratch import MaterializedTable, frees_scratch

_OUTPUT_COLUMNS = ("spans", "n_removed")
# `version` distinguishes texts with the same doc_id. `start` and `end` are word offsets within the document.
_PASSAGE_SCHEMA = "doc_id long, version long, start long, end long, text string"
_STREAM_BATCH_BYTES = 4 << 20
_HOT_BUCKETS_PER_SHARD = 4


class _AnchorConfig(NamedTuple):
    window: int
    anchor_words: int
    seed: int


@frees_scratch
def remove_repeats(
    docs: DataFrame, window: int = 50, shard_words: int = 1_000_000
) -> DataFrame:
    """Remove from each (doc_id, text) row every run of `window` words that also occurs in a row with a smaller doc_id.

    Windows are matched against the original input, so the first occurrence is always kept. Whitespace in the remaining
    `text` is preserved. `spans` lists the removed intervals as zero-based (start, end) word offsets, and `n_removed` is
    the number of words removed.

    Returns one row per input row. Null texts, short texts and repeats within a single document are unchanged. Rows with
    the same doc_id are not deduplicated against each other, and rows with a null doc_id are excluded from matching.
    Other columns are passed through unless their names clash with an added column. Texts are never truncated, and
    empty input produces empty output.
    """
    if window < 1:
        raise ValueError("window must be positive")
    key_cols = [
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("version"),
    ]
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        *key_cols, F.lit(0).cast("long").alias("start"), "text"
    )
    duplicate_spans = _find_duplicate_spans(texts, window, shard_words)

    spans = F.coalesce("spans", F.array())
    deduped_text = F.when(F.col("spans").isNull(), F.col("row.text")).otherwise(
        _remove_spans(F.col("row.text"), F.col("spans"))
    )
    n_removed = F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        attach(
            docs.select(passthrough_struct(docs, _OUTPUT_COLUMNS), *key_cols),
            duplicate_spans,
            ["doc_id", "version"],
        )
        .withColumn("row", F.col("row").withField("text", deduped_text))
        .select("row.*", spans.alias("spans"), n_removed.alias("n_removed"))
    )


def _find_duplicate_spans(
    passages: DataFrame, window: int, shard_words: int
) -> MaterializedTable:
    """Return (doc_id, version, spans) for each text that contains duplicate passages."""
    attempt_results = []
    is_unmatched = F.col("text").isNotNull()
    for attempt in count():
        anchoring = _AnchorConfig(
            window, window if attempt else (window + 1) // 2, attempt
        )
        routed = _route_passages(passages, anchoring)
        search_results = _partition_by_shard(routed, shard_words).mapInArrow(
            partial(_search_shard, window), _PASSAGE_SCHEMA
        )
        attempt_results.append(save(search_results, unmatched=F.count_if(is_unmatched)))
        routed.discard()
        if not attempt_results[-1].facts["unmatched"]:
            break
        passages = attempt_results[-1].df.where(is_unmatched)

    intervals = reduce(
        DataFrame.union, (result.df for result in attempt_results)
    ).where(~is_unmatched)
    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
    return save(
        intervals.groupBy("doc_id", "version").agg(
            evaluate_once(sorted_spans, _merged).alias("spans")
        )
    )


def _route_passages(passages: DataFrame, anchoring: _AnchorConfig) -> MaterializedTable:
    """Extract the parts of each passage whose anchors occur in multiple documents, and tag each with its `home`."""
    texts = passages.select("doc_id", "version", "start", "text")
    anchors = save(
        texts.mapInArrow(
            partial(_extract_anchors, anchoring), "doc_id long, start long, anchor long"
        )
    )
    anchor_homes = save(
        anchors.df.groupBy("anchor")
        .agg(F.min("doc_id").alias("home"), F.max("doc_id").alias("last"))
        .where(F.col("home") < F.col("last"))
        .drop("last")
    )
    shared_anchors = save(
        lookup(anchors, anchor_homes, ["anchor"], "inner")
        .groupBy("doc_id", "start")
        .agg(F.collect_set(F.struct("anchor", "home")).alias("homes"))
    )
    discard(anchors, anchor_homes)
    candidate_passages = attach(
        texts, shared_anchors, ["doc_id", "start"], "inner"
    ).mapInArrow(partial(_split_by_bucket, anchoring), f"{_PASSAGE_SCHEMA}, home long")
    routed = save(
        candidate_passages, words=coalesce_zero(F.sum(F.col("end") - F.col("start")))
    )
    shared_anchors.discard()
    return routed


def _partition_by_shard(routed: MaterializedTable, shard_words: int) -> DataFrame:
    """Repartition into one partition per shard, salting hot homes and sorting `indexed` passages first."""
    num_shards = get_num_partitions(
        routed.df.sparkSession, routed.facts["words"], shard_words
    )
    target_bucket_words = (
        routed.facts["words"] // (num_shards * _HOT_BUCKETS_PER_SHARD) + 1
    )
    is_indexed = F.col("doc_id") == F.col("home")
    word_count = F.col("end") - F.col("start")
    # Another index replica is only worthwhile if it is queried with more text than it contains.
    required_replicas = F.ceil(
        F.sum(F.when(~is_indexed, word_count))
        / F.greatest(F.lit(target_bucket_words), F.sum(F.when(is_indexed, word_count)))
    )
    hot_homes = save(
        routed.df.groupBy("home")
        .agg(required_replicas.alias("ways"))
        .where(F.col("ways") > 1)
    )

    num_replicas = F.coalesce("ways", F.lit(1))
    salts = F.when(is_indexed, F.sequence(F.lit(0), num_replicas - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("doc_id", "start"), num_replicas))
    )
    return (
        lookup(routed, hot_homes, ["home"])
        .select("*", is_indexed.alias("indexed"), F.explode(salts).alias("way"))
        .repartition(num_shards, "home", "way")
        .sortWithinPartitions(F.col("indexed").desc())
    )


def _window_positions(
    offsets: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and starting word index of every window."""
    counts = (np.diff(offsets) - window + 1).clip(0)
    return item_row_indices(counts), concat_ranges(offsets[:-1], counts)


def _anchor_hashes(
    words: pa.Array, window_starts: np.ndarray, anchoring: _AnchorConfig
) -> np.ndarray:
    hashes = hash_ngrams(
        hash_words(words, anchoring.seed), anchoring.anchor_words
    ).view(np.int64)
    for _ in range(anchoring.window - anchoring.anchor_words):
        hashes = np.minimum(hashes[:-1], hashes[1:])
    return hashes[window_starts]


def _extract_anchors(
    anchoring: _AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, offsets = split_words(batch["text"])
        rows, window_starts = _window_positions(offsets, anchoring.window)
        anchors = _anchor_hashes(words, window_starts, anchoring)
        run_starts = run_offsets(rows, anchors)[:-1]
        yield batch.select(["doc_id", "start"]).take(rows[run_starts]).append_column(
            "anchor", pa.array(anchors[run_starts])
        )


def _split_by_bucket(
    anchoring: _AnchorConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches):
        words, offsets = split_words(batch["text"])
        rows, window_starts = _window_positions(offsets, anchoring.window)
        anchor_homes = batch["homes"].flatten()
        anchor_indices = (
            pc.index_in(
                _anchor_hashes(words, window_starts, anchoring),
                anchor_homes.field("anchor"),
            )
            .fill_null(-1)
            .to_numpy()
        )
        homes, is_shared = (
            anchor_homes.field("home").to_numpy()[anchor_indices],
            anchor_indices >= 0,
        )
        runs = run_offsets(rows, homes, is_shared)
        run_starts, run_lengths = (
            values[is_shared[runs[:-1]]] for values in (runs[:-1], np.diff(runs))
        )
        sizes = run_lengths + anchoring.window - 1
        yield (
            _to_document_intervals(
                batch,
                rows[run_starts],
                window_starts[run_starts] - offsets[rows[run_starts]],
                sizes,
            )
            .append_column("text", join_words(words, window_starts[run_starts], sizes))
            .append_column("home", pa.array(homes[run_starts]))
        )


def _search_shard(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Index the shard's home passages and split the other passages into runs of matched and unmatched windows.

    Matched runs have a null text; unmatched runs keep their text so they can be rerouted.
    """
    home_texts = [pa.array([], pa.string())]
    index = None
    for batch in rebatch_by_text_size(batches, _STREAM_BATCH_BYTES):
        home_texts.append(batch["text"].filter(batch["indexed"]))
        queries = batch.filter(pc.invert(batch["indexed"]))
        if not len(queries):
            continue
        if index is None:
            words, offsets = split_words(pa.concat_arrays(home_texts))
            encoded = words.dictionary_encode()
            vocabulary = encoded.dictionary
            index = FmIndex(encoded.indices.to_numpy(), offsets)
            home_texts.clear()

        words, offsets = split_words(queries["text"])
        symbols = pc.index_in(words, vocabulary).fill_null(UNKNOWN).to_numpy()
        rows, window_starts = _window_positions(offsets, window)
        matched = (
            index.matching_statistics(symbols, offsets, window)[window_starts] >= window
        )
        runs = run_offsets(rows, matched)
        run_starts = runs[:-1]
        sizes = np.diff(runs) + window - 1
        texts = pc.if_else(
            matched[run_starts],
            None,
            join_words(words, window_starts[run_starts], sizes * ~matched[run_starts]),
        )
        starts = window_starts[run_starts] - offsets[rows[run_starts]]
        yield _to_document_intervals(
            queries, rows[run_starts], starts, sizes
        ).append_column("text", texts)


def _to_document_intervals(
    passages: pa.RecordBatch, rows: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> pa.RecordBatch:
    """Convert passage-relative word ranges to document-relative (doc_id, version, start, end) intervals."""
    starts = starts + passages["start"].to_numpy()[rows]
    doc_keys = passages.select(["doc_id", "version"]).take(rows)
    return doc_keys.append_column("start", pa.array(starts)).append_column(
        "end", pa.array(starts + sizes)
    )


def _merged(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. The input must be sorted, with no span nested inside another."""
    starts = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i - 1)["end"] < span["start"], F.lit(True)
        ),
    )
    ends = F.filter(
        spans,
        lambda span, i: F.coalesce(
            F.get(spans, i + 1)["start"] > span["end"], F.lit(True)
        ),
    )
    return F.zip_with(
        starts, ends, lambda first, last: first.withField("end", last["end"])
    )


def _remove_spans(text: Column, spans: Column) -> Column:
    def keep_words_outside_spans(words: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), spans["end"].cast("array<int>"))
        ends = F.concat(spans["start"].cast("array<int>"), F.array(F.size(words)))
        return F.flatten(
            F.zip_with(
                starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
            )
        )

    return F.concat_ws(
        "",
        evaluate_once(
            F.regexp_extract_all(
                text, F.lit(f"{WORD_PATTERN}{WHITESPACE_PATTERN}*"), 0
            ),
            keep_words_outside_spans,
        ),
    )
