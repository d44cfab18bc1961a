"""Near-duplicate detection using MinHash LSH with sequential Bayesian verification.

Documents that share a band are candidate pairs. Their signatures are compared in batches, and a pair is pruned as soon
as the posterior shows that its similarity is almost certainly below the threshold (Satuluri and Parthasarathy, 2012).
The remaining pairs are joined to their texts and verified by exact Jaccard similarity on the full shingle sets.

Identical texts are deduplicated first. Pairs are generated only within tiles of bounded size, and each tile emits just
enough edges to connect its members. A large neighbourhood is searched in two passes: first within its blocks, which
connects most of it at linear cost, and then exhaustively for the members still outside its largest component.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.arrays import (
    sizes_to_offsets,
    item_row_indices,
    concat_ranges,
    iter_group_aligned_batches,
)
from wordcast.llm.batches import (
    rebatch_by_text_size,
    from_binary,
    slice_by_size,
    to_binary,
)
from wordcast.llm.candidates import (
    TILE_KEYS,
    assign_block,
    partition_by_tile,
    build_neighbourhoods,
    outsiders_against_all,
    tile_within_blocks,
)
from wordcast.llm.components import connected_components
from wordcast.llm.frames import attach, passthrough_struct, save
from wordcast.llm.minhash import (
    LshPlan,
    plan_lsh,
    shingle_sets,
    compute_signatures,
    filter_candidate_pairs,
)
from wordcast.operators.joins import lookup
from wordcast.sources.scratch import MaterializedTable, frees_scratch

# Blocks are sized by word count. Shorter documents count as this many words, which also bounds the pairs per block.
_MIN_WORDS = 500
_PAIRS_PER_BATCH = 200_000
_TEXT_BYTES_PER_BATCH = 1 << 20


@frees_scratch
def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    miss_probability: float = 1e-5,
    band_size: int = 6,
    block_words: int = 250_000,
) -> DataFrame:
    """Group near-duplicate (doc_id, text) rows and return (doc_id, n_shingles, component_id, kept).

    Each document is represented by its set of ASCII-lowercased word shingles; a text shorter than `shingle_words` forms
    one shingle. Two documents are linked if their Jaccard similarity is at least `threshold`. There are no false
    positives, and a true link is missed with probability at most `miss_probability`. `component_id` is the smallest
    doc_id in the connected component, and that document is marked `kept`.

    Returns one row per input row. Null texts and texts without words have no shingles and are never linked. Rows that
    share a doc_id form one node, with the links of all their texts. Rows with a null doc_id are never linked, have no
    component and are kept. Other columns are ignored. Texts are never truncated, and empty input produces empty output.
    """
    if shingle_words < 1 or not 0 < threshold <= 1 or not 0 < miss_probability < 1:
        raise ValueError(
            "shingle_words must be positive, threshold in (0, 1], and miss_probability in (0, 1)"
        )
    plan = plan_lsh(threshold, miss_probability, band_size)
    digest = F.unhex(F.substring(F.sha2("text", 256), 1, 32))
    hashed_df = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"), "text"
    )
    sketches = save(
        hashed_df.mapInArrow(
            partial(_compute_signature_batches, shingle_words, plan),
            "doc_id long, digest binary, n_words long, n_shingles long, signature binary",
        )
    )
    valid_sketches = sketches.where(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    distinct_sketches = save(
        valid_sketches.df.groupBy("digest", "n_words", "signature")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    canonical_docs = save(
        distinct_sketches.df.where(F.col("copies") > 1).select(
            "digest", F.col("doc_id").alias("original")
        )
    )
    exact_duplicate_edges = lookup(
        valid_sketches.select("digest", "doc_id"), canonical_docs, ["digest"], "inner"
    ).drop("digest")

    bands = (
        F.substring("signature", band * band_size + 1, band_size)
        for band in range(plan.bands)
    )
    buckets = F.array(
        *(F.xxhash64(F.lit(band_index), band) for band_index, band in enumerate(bands))
    )
    members = save(
        attach(
            build_neighbourhoods(distinct_sketches, buckets, plan.bands),
            distinct_sketches,
            ["node"],
            "inner",
        ).drop("copies")
    )
    member_keys_df = members.df.select("doc_id", "digest").distinct().hint("merge")
    texts = save(
        hashed_df.join(member_keys_df, ["doc_id", "digest"], "semi").dropDuplicates(
            ["doc_id", "digest"]
        )
    )

    def find_edges(tiled_df: DataFrame) -> DataFrame:
        candidates_df = partition_by_tile(tiled_df, "block", "node").mapInArrow(
            partial(_screen_candidates, plan),
            "leader long, low long, high long, digest binary, place int, partners array<int>",
        )
        verify = partial(
            _verify_candidates, shingle_words, Fraction(threshold).limit_denominator()
        )
        with_texts_df = lookup(save(candidates_df), texts, ["digest"], "inner").drop(
            "digest"
        )
        return partition_by_tile(with_texts_df, "place").mapInArrow(
            verify, "a long, b long"
        )

    components = _find_components(
        members, exact_duplicate_edges, find_edges, block_words
    )
    return attach(
        sketches.df, components.renamed("root", doc_id="node"), ["doc_id"]
    ).select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


@frees_scratch
def drop_near_duplicates(docs: DataFrame, **settings: float) -> DataFrame:
    """Keep the document with the smallest doc_id in each group of `near_duplicate_groups`, with all its columns.

    Rows with the same doc_id and text are deduplicated. All rows with a null doc_id are kept.
    """
    id_counts_df = (
        near_duplicate_groups(docs, **settings)
        .dropna(subset=["doc_id"])
        .groupBy("doc_id", "kept")
        .count()
    )
    duplicate_ids = save(
        id_counts_df.where(~F.col("kept") | (F.col("count") > 1)),
        repeated=F.count_if("kept"),
    )
    keyed_df = docs.select(
        passthrough_struct(docs, ()), F.col("doc_id").cast("long").alias("doc_id")
    )
    deduplicated_df = attach(keyed_df, duplicate_ids, ["doc_id"], "anti").select("row")
    if duplicate_ids.facts["repeated"]:
        repeated_id_groups = attach(
            keyed_df, duplicate_ids.where(F.col("kept")), ["doc_id"], "semi"
        ).groupBy("doc_id", "row.text")
        deduplicated_df = deduplicated_df.union(
            repeated_id_groups.agg(
                F.min_by("row", F.to_json("row")).alias("row")
            ).select("row")
        )
    return deduplicated_df.select("row.*")


def _find_components(
    members: MaterializedTable,
    exact_duplicate_edges: DataFrame,
    find_edges: Callable[[DataFrame], DataFrame],
    block_words: int,
) -> MaterializedTable:
    load = F.greatest("n_words", F.lit(_MIN_WORDS)) / block_words
    large_neighbourhoods = save(
        members.df.groupBy("leader")
        .agg(F.ceil(F.sum(load)).alias("blocks"))
        .where(F.col("blocks") > 1)
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    # Replicate the leader to every block so that it can connect them.
    block_ids = F.when(
        F.col("node") == F.col("leader"), F.sequence(F.lit(0), num_blocks - 1)
    ).otherwise(F.array(assign_block(num_blocks)))
    tiled_df = tile_within_blocks(
        lookup(members, large_neighbourhoods, ["leader"]), F.explode(block_ids)
    )
    components = connected_components(find_edges(tiled_df).union(exact_duplicate_edges))
    if not large_neighbourhoods.rows:
        return components

    roots = components.renamed("root", doc_id="node")
    large_neighbourhood_members = attach(
        lookup(members, large_neighbourhoods, ["leader"], "semi"), roots, ["doc_id"]
    )
    grouped_members = save(
        large_neighbourhood_members.withColumns(
            {"group": F.coalesce("root", "doc_id"), "load": load}
        )
    )
    extra_edges = save(find_edges(outsiders_against_all(grouped_members)))
    return (
        connected_components(components.df.union(extra_edges.df))
        if extra_edges.rows
        else components
    )


def _compute_signature_batches(
    shingle_words: int, plan: LshPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
        n_words, n_shingles, signatures = compute_signatures(
            batch["text"], shingle_words, plan.hashes
        )
        packed_signatures = to_binary(
            signatures.ravel(), np.arange(len(batch) + 1) * plan.hashes
        )
        columns = [
            batch["doc_id"],
            batch["digest"],
            n_words,
            n_shingles,
            packed_signatures,
        ]
        yield pa.record_batch(
            columns, ["doc_id", "digest", "n_words", "n_shingles", "signature"]
        )


def _screen_candidates(
    plan: LshPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the members of unpruned pairs, with their tile index (`place`) and those of their later `partners`."""
    for batch, offsets in iter_group_aligned_batches(batches, TILE_KEYS):
        tile_ids = item_row_indices(np.diff(offsets))
        row_indices = np.arange(len(batch))
        block, low, high = (batch[name].to_numpy() for name in ("block", "low", "high"))
        high_starts = offsets[:-1] + np.add.reduceat(
            block != high, offsets[:-1], dtype=np.int64
        )
        first_partner = np.maximum(row_indices + 1, high_starts[tile_ids])
        pair_counts = (offsets[tile_ids + 1] - first_partner) * (block == low)

        band_bits = np.uint64(1) << (batch["tables"].flatten().to_numpy() % 64).astype(
            np.uint64
        )
        band_masks = np.bitwise_or.reduceat(
            band_bits, sizes_to_offsets(batch["tables"].value_lengths().to_numpy())[:-1]
        )
        signatures = from_binary(batch["signature"], np.uint8)
        candidate_pairs = []
        for chunk in slice_by_size(pair_counts, _PAIRS_PER_BATCH):
            a = np.repeat(row_indices[chunk], pair_counts[chunk])
            b = concat_ranges(first_partner[chunk], pair_counts[chunk])
            may_share_band = band_masks[a] & band_masks[b] != 0
            candidate_pairs.append(
                np.array(
                    filter_candidate_pairs(
                        signatures, a[may_share_band], b[may_share_band], plan
                    ),
                    np.int32,
                )
            )

        a, b = np.concatenate(candidate_pairs, axis=1)
        positions = (row_indices - offsets[tile_ids]).astype(np.int32)
        partner_counts = np.bincount(a, minlength=len(batch))
        yield (
            batch.select([*TILE_KEYS, "digest"])
            .append_column("place", pa.array(positions))
            .append_column(
                "partners",
                pa.ListArray.from_arrays(
                    sizes_to_offsets(partner_counts), positions[b]
                ),
            )
            .filter(partner_counts + np.bincount(b, minlength=len(batch)) > 0)
        )


def _verify_candidates(
    shingle_words: int, threshold: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch, offsets in iter_group_aligned_batches(batches, TILE_KEYS):
        tile_bytes = np.add.reduceat(
            pc.binary_length(batch["text"]).to_numpy(), offsets[:-1], dtype=np.int64
        )
        for tile_slice in slice_by_size(tile_bytes, _TEXT_BYTES_PER_BATCH):
            chunk = batch[offsets[tile_slice.start] : offsets[tile_slice.stop]]
            roots = _find_verified_roots(
                chunk,
                item_row_indices(np.diff(offsets)[tile_slice]),
                shingle_words,
                threshold,
            )
            edges = pa.record_batch(
                {"a": chunk["doc_id"], "b": chunk["doc_id"].take(roots)}
            )
            yield edges.filter(roots != np.arange(len(chunk)))


def _find_verified_roots(
    batch: pa.RecordBatch, tile_ids: np.ndarray, shingle_words: int, threshold: Fraction
) -> np.ndarray:
    """Return each row's component root under exact Jaccard similarity, skipping pairs that are already connected."""
    partner_counts = batch["partners"].value_lengths().to_numpy()
    row_keys = tile_ids << 32 | batch["place"].to_numpy()
    partner_indices = np.searchsorted(
        row_keys,
        np.repeat(tile_ids, partner_counts) << 32
        | batch["partners"].flatten().to_numpy(),
    )
    shingles, offsets = shingle_sets(batch["text"], shingle_words)
    sizes = np.diff(offsets)
    shingle_mask = np.zeros(shingles.max() + 1, bool)
    roots = np.arange(len(batch))
    for row, candidates in enumerate(
        np.split(partner_indices, np.cumsum(partner_counts)[:-1])
    ):
        candidates = candidates[roots[candidates] != roots[row]]
        if not len(candidates):
            continue
        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        shingle_mask[row_shingles] = True
        is_shared = shingle_mask[
            shingles[concat_ranges(offsets[candidates], sizes[candidates])]
        ]
        shingle_mask[row_shingles] = False
        intersection = np.add.reduceat(
            is_shared, sizes_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        is_match = (
            intersection * threshold.denominator
            >= (sizes[row] + sizes[candidates] - intersection) * threshold.numerator
        )
        roots[np.isin(roots, roots[candidates[is_match]])] = roots[row]
    return roots
