from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa

from tests.llm import brute
from tests.llm.samples import (
    apply_random_edits,
    edge_case_texts,
    prose,
    create_texts_df,
)
from tests.support import assert_rows_equal
from wordcast.llm.minhash import plan_lsh, compute_signatures, filter_candidate_pairs
from wordcast.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups


def corpus(most_edits: int) -> list[tuple]:
    """Generate a large loose cluster, exact duplicates, a chain with dissimilar endpoints, and unrelated documents."""
    rng = Random(3)
    original = prose(rng, 150)
    chain = [prose(rng, 200)]
    for _ in range(15):
        chain.append(apply_random_edits(rng, chain[-1], 3))
    texts = [
        apply_random_edits(rng, original, rng.randrange(most_edits)) for _ in range(120)
    ] + chain
    texts += [prose(rng, 40)] * 60 + [
        prose(rng, rng.randrange(1, 50)) for _ in range(40)
    ]
    rng.shuffle(texts)
    return [
        *enumerate(map(" ".join, texts)),
        (2000, "ONE"),
        (2001, "É b"),
        (2002, "é B"),
        *edge_case_texts(),
    ]


def generate_pair_signatures(
    num_shared: int, num_unique: int, num_hashes: int
) -> np.ndarray:
    """Return MinHash signatures for 300 text pairs with `num_shared` common words and `num_unique` more per side."""
    texts = [
        " ".join(
            [
                *(f"{pair}-{n}" for n in range(num_shared)),
                *(f"{pair}{side}{n}" for n in range(num_unique)),
            ]
        )
        for pair in range(300)
        for side in "ab"
    ]
    return compute_signatures(pa.array(texts), 1, num_hashes)[2]


def test_two_word_shingles_across_blocks_match_brute_force(spark, like_a_cluster):
    rows = corpus(most_edits=12)
    result_df = near_duplicate_groups(
        create_texts_df(spark, rows), shingle_words=2, block_words=4000
    )
    assert_rows_equal(result_df, brute.near_duplicate_groups(rows, 2))


def test_five_word_shingles_match_brute_force(spark):
    rows = corpus(most_edits=6)
    assert_rows_equal(
        near_duplicate_groups(create_texts_df(spark, rows)),
        brute.near_duplicate_groups(rows, 5),
    )


def test_threshold_is_inclusive_and_one_row_per_group_is_kept(spark):
    rows = [
        (1, "a b c d e"),
        (2, "a b c d e f"),
        (3, "p q r s"),
        (4, "p q r s t"),
        (4, "p q r s t"),
    ]
    rows += [(5, None), (6, None), (None, "a b c d e")]
    deduped_df = drop_near_duplicates(
        create_texts_df(spark, rows), shingle_words=2
    ).select("doc_id", "text", "kept")
    assert_rows_equal(deduped_df, [(*row, "extra") for row in set(rows) if row[0] != 2])


def test_signature_filter_prunes_dissimilar_pairs_and_keeps_pairs_at_threshold():
    plan = plan_lsh(0.8, 1e-5, 6)
    left = np.arange(0, 600, 2)
    at_threshold = generate_pair_signatures(80, 10, plan.hashes)
    dissimilar = generate_pair_signatures(50, 25, plan.hashes)
    similarity = (at_threshold[left] == at_threshold[left + 1]).mean(axis=1)
    assert (
        abs(similarity.mean() - 0.8) < 0.01
        and similarity.std() < 1.2 * (0.8 * 0.2 / plan.hashes) ** 0.5
    )
    assert len(filter_candidate_pairs(at_threshold, left, left + 1, plan)[0]) == 300
    assert len(filter_candidate_pairs(dissimilar, left, left + 1, plan)[0]) == 0


def test_lower_miss_probability_uses_more_bands_and_prunes_less():
    low_recall = plan_lsh(0.8, 1e-2, 6)
    high_recall = plan_lsh(0.8, 1e-8, 6)
    assert (
        low_recall.bands < high_recall.bands
        and low_recall.checkpoints[0][1] > high_recall.checkpoints[0][1]
    )


def test_empty_input(spark):
    assert_rows_equal(drop_near_duplicates(create_texts_df(spark, [])), [])
