from __future__ import annotations

from random import Random

from tests.llm.brute import find_component_roots
from tests.support import assert_rows_equal, create_df
from wordcast.llm.components import connected_components


def test_paths_stars_and_cycles_across_partitions_match_brute_force(spark):
    rng = Random(0)
    nodes = rng.sample(range(-1000, 1000), 900)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], leaf) for leaf in nodes[201:500]),
    ]
    edges += [(rng.choice(nodes[500:]), rng.choice(nodes[500:])) for _ in range(250)]
    rng.shuffle(edges)
    edges_df = create_df(
        spark, [*edges, *edges[:9], (7777, 7777), (None, 1)], "x long, y long"
    ).repartition(6)
    expected = [
        (node, root)
        for node, root in find_component_roots(edges).items()
        if node != root
    ]
    assert_rows_equal(connected_components(edges_df, links_per_task=100).df, expected)


def test_empty_input(spark):
    assert_rows_equal(
        connected_components(create_df(spark, [], "x long, y long")).df, []
    )
