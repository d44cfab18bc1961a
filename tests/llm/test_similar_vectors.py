from __future__ import annotations

import math
from collections import Counter
from itertools import combinations

import numpy as np

from tests.llm.brute import find_component_roots
from tests.llm.samples import with_conflicting_columns
from tests.support import assert_rows_equal, create_df
from wordcast.llm import similar_vectors
from wordcast.llm.candidates import outsiders_against_all
from wordcast.llm.similar_vectors import similar_vector_groups

SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows: list[tuple]) -> list[tuple]:
    unit_vectors = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (vec_id, vector) in enumerate(rows)
        if vec_id is not None
        and vector
        and None not in vector
        and all(map(math.isfinite, vector))
        and any(vector)
    }
    edges = [
        (a, b)
        for (a, u), (b, v) in combinations(unit_vectors.items(), 2)
        if len(u) == len(v) and u @ v >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    roots = find_component_roots((rows[a][0], rows[b][0]) for a, b in edges)
    return [
        (i, degrees[index], roots.get(i, i), roots.get(i, i) == i)
        for index, (i, _) in enumerate(rows)
    ]


def test_clusters_chains_duplicates_and_edge_cases_match_brute_force(
    spark, like_a_cluster
):
    rng = np.random.default_rng(0)
    centroid, duplicate = rng.standard_normal((2, 24))
    cluster = centroid + rng.standard_normal((150, 24)) * rng.uniform(
        0.05, 0.35, (150, 1)
    )
    arc = [[math.cos(step / 4), math.sin(step / 4)] for step in range(12)]
    vectors = [
        *cluster.tolist(),
        *[duplicate.tolist()] * 90,
        (3 * duplicate).tolist(),
        *rng.normal(size=(60, 24)).tolist(),
    ]
    vectors += [
        *arc,
        None,
        [],
        [0.0, 0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    vectors += [[1e200, 0.0], [1e-200, -0.0], [1.0] * 3000]
    rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (None, arc[0]),
        *[(900, [5.0, 1.0, 2.0])] * 2,
    ]
    result_df = similar_vector_groups(
        with_conflicting_columns(create_df(spark, rows, SCHEMA)),
        miss_probability=1e-7,
        block_vectors=40,
    )
    assert_rows_equal(result_df, brute_force(rows))


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    rng = np.random.default_rng(1)
    tiled_row_counts = []
    cluster = rng.standard_normal(16) + 0.001 * rng.standard_normal((3000, 16))

    def spy(members_df):
        tiled_row_counts.append(outsiders_against_all(members_df).count())
        return outsiders_against_all(members_df)

    monkeypatch.setattr(similar_vectors, "outsiders_against_all", spy)
    result_df = similar_vector_groups(
        create_df(spark, enumerate(cluster.tolist()), SCHEMA), block_vectors=50
    )
    assert_rows_equal(
        result_df, [(vec_id, 2999, 0, vec_id == 0) for vec_id in range(3000)]
    )
    assert tiled_row_counts == [0]


def test_empty_input(spark):
    assert_rows_equal(similar_vector_groups(create_df(spark, [], SCHEMA)), [])
