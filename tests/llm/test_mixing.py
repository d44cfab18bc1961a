from __future__ import annotations

from collections import Counter
from random import Random

from pyspark.sql import functions as F

from tests.llm.samples import edge_case_texts, prose, with_conflicting_columns, words
from tests.support import assert_rows_equal, get_executed_plan, create_df, to_tuples
from wordcast.llm.mixing import assign_cyclic_weights, plan_mix, apply_mix

SCHEMA = "doc_id long, text string, source string"
WEIGHTS = "source string, weight double"


def test_truncates_each_source_where_prefix_sum_reaches_budget(spark, like_a_cluster):
    rng = Random(0)
    sources = rng.choices(["hot", "", "b", "small", None], [50, 20, 20, 1, 9], k=600)
    rows = [
        (doc_id, " ".join(prose(rng, rng.randrange(40))), source)
        for doc_id, source in enumerate(sources)
    ]
    docs = create_df(spark, rows, SCHEMA)
    plan_df = plan_mix(
        docs.repartition(5), assign_cyclic_weights(docs, (3, 1, 2)), share=1.5
    )
    result = to_tuples(
        plan_df.select(
            F.xxhash64(F.lit(0), "doc_id", "text"), "source", "size", "target", "taken"
        )
    )

    assert len(result) == len(rows)
    for source in set(sources):
        source_rows = sorted(row for row in result if row[1] == source)
        epochs, remaining = divmod(
            int(source_rows[0][3] + 0.5), sum(row[2] for row in source_rows)
        )
        for _, _, size, _, taken in source_rows:
            assert taken == epochs * size + min(size, remaining)
            remaining -= min(size, remaining)


def test_redistributes_excess_budget_from_capped_sources(spark):
    sizes = {"a": 10, "b": 40, "c": 150, "d": 200, "unweighted": 100, "empty": 0}
    docs = create_df(
        spark, [(1, "w\n " * size, source) for source, size in sizes.items()], SCHEMA
    )
    weights_df = create_df(
        spark,
        [("a", 1.0), ("b", 1.0), ("c", 1.0), ("d", 1.0), ("d", 2.0), ("empty", 1.0)],
        WEIGHTS,
    )
    plan_df = plan_mix(docs, weights_df)
    expected_targets = {
        "a": 20.0,
        "b": 80.0,
        "c": 100.0,
        "d": 300.0,
        "unweighted": 0.0,
        "empty": 0.0,
    }
    assert_rows_equal(plan_df.select("source", "target"), expected_targets.items())
    assert "Python" not in get_executed_plan(
        plan_df
    ) and "Exchange hash" not in get_executed_plan(plan_df)

    truncated_text = "\n ".join("w" * 100)
    full_epoch_rows = [
        (source, epoch, "w\n " * sizes[source]) for source in "ab" for epoch in (0, 1)
    ]
    expected = [
        *full_epoch_rows,
        ("c", 0, truncated_text),
        ("d", 0, "w\n " * 200),
        ("d", 1, truncated_text),
    ]
    assert_rows_equal(apply_mix(plan_df).select("source", "epoch", "text"), expected)


def test_mix_of_edge_case_rows_is_independent_of_input_order(spark):
    rows = [(*row, "odd") for row in edge_case_texts()] + [
        (5, "the same three", None)
    ] * 40
    weights_df = create_df(spark, [("odd", 1000.0), (None, 1.0)], WEIGHTS)
    forward, backward = (
        to_tuples(
            plan_mix(
                with_conflicting_columns(create_df(spark, input_rows, SCHEMA)),
                weights_df,
                1.5,
            ).select("text", "size", "taken", "key")
        )
        for input_rows in (rows, rows[::-1])
    )
    assert Counter(forward) == Counter(backward) and len(forward) == len(rows)
    assert all(
        size == len(words(text)) and taken <= 2 * size and key == "extra"
        for text, size, taken, key in forward
    )
    assert {taken for text, _, taken, _ in forward if text == "the same three"} == {2}


def test_weights_cycle_in_code_point_order(spark):
    docs = create_df(
        spark,
        [(1, "", source) for source in ["b", None, "😀", "B", "\uffee", "b"]],
        SCHEMA,
    )
    assert_rows_equal(
        assign_cyclic_weights(docs, (3, 1, 2)),
        [("B", 3.0), ("b", 1.0), ("\uffee", 2.0), ("😀", 3.0), (None, 1.0)],
    )


def test_empty_input(spark):
    docs = create_df(spark, [], SCHEMA)
    assert_rows_equal(apply_mix(plan_mix(docs, assign_cyclic_weights(docs, (1,)))), [])
