"""Tests for data skew handling, broadcast joins and physical query plans."""

import re
from collections import Counter
from itertools import accumulate

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support import (
    assert_rows_equal,
    get_data_dir,
    get_executed_plan,
    create_df,
    to_tuples,
)
from wordcast.operators.joins import (
    CachedJoinRows,
    CachedLookupTable,
    fits_broadcast,
    lookup,
    lookup_all,
)
from wordcast.operators.ordering import add_row_numbers, add_running_totals, top_k
from wordcast.plans import inputs
from wordcast.session import configured
from wordcast.sources.scratch import MaterializedTable, store

ROWS = 12_000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a table where a third of the rows share one hot key and another third have a null key."""
    key = F.expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END").cast("int")
    return store(spark.range(ROWS).select(key.alias("key")))


@pytest.fixture(scope="module")
def table(spark):
    return store(
        spark.range(7, 5 * ROWS, 2).select(
            F.col("id").alias("key"), (F.col("id") * 10).alias("value")
        )
    )


def max_task_share(df):
    partition_sizes = Counter(
        partition_id for (partition_id,) in to_tuples(df.select(F.spark_partition_id()))
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    "threshold", ["1g", "300k", "-1"], ids=["small table", "few rows", "both large"]
)
def test_every_lookup_strategy_matches_plain_join(spark, skewed, table, how, threshold):
    expected = to_tuples(skewed.df.join(table.df, "key", how))
    with configured(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert_rows_equal(lookup(skewed, table, ["key"], how), expected)


def test_hot_and_null_keys_are_spread_across_partitions(like_a_cluster, skewed, table):
    assert max_task_share(skewed.df.join(table.df, "key", "left")) > 1 / 3
    assert max_task_share(lookup(skewed, table, ["key"])) < 1 / 4


def test_lookup_all_handles_skew_per_join_key(spark, like_a_cluster, table):
    df = spark.range(ROWS).selectExpr(
        "if(id % 2 = 0, 7, id) AS first", "if(id % 2 = 1, 9, id) AS second"
    )
    lookups = [
        (table.renamed(**{key: "key", f"{key}_value": "value"}), [key])
        for key in df.columns
    ]
    joined_df = lookup_all(df, lookups)
    assert_rows_equal(
        joined_df,
        to_tuples(
            df.join(lookups[0][0].df, "first", "left").join(
                lookups[1][0].df, "second", "left"
            )
        ),
    )
    assert max_task_share(joined_df) < 1 / 4


@pytest.mark.parametrize(
    ("threshold", "fits"),
    [("2048", True), ("2kb", True), ("2047b", False), ("-1", False)],
)
def test_fits_broadcast_respects_session_threshold(spark, threshold, fits):
    with configured(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        assert (
            fits_broadcast(MaterializedTable(spark.range(1), rows=1, size=2048)) == fits
        )


def test_cached_join_rows_are_not_reshuffled(like_a_cluster, skewed, table):
    rows = skewed.select(F.col("key").cast("long"))
    with CachedJoinRows(rows, ["key"]) as cached_rows:
        joined_df = cached_rows.join(table)
        assert_rows_equal(joined_df, to_tuples(rows.df.join(table.df, "key")))
        plan_above_cache = get_executed_plan(joined_df).partition("InMemoryTableScan")[
            0
        ]
        assert (
            "ShuffledHashJoin" in plan_above_cache
            and "Exchange" not in plan_above_cache
        )


def test_cached_lookup_table_supports_repeated_joins_and_unpersists_on_exit(
    spark, like_a_cluster, skewed, table
):
    with CachedLookupTable(table, ["key"]) as cached_table:
        joined_dfs = [cached_table.join(skewed.df, how) for how in ("left", "anti")]
    assert not spark.sparkContext._jsc.getPersistentRDDs()
    assert_rows_equal(joined_dfs[0], to_tuples(skewed.df.join(table.df, "key", "left")))
    assert_rows_equal(joined_dfs[1], to_tuples(skewed.df.join(table.df, "key", "anti")))


def test_table_too_large_for_hash_join_uses_sort_merge_join(skewed, table):
    joined_df = lookup(
        skewed, MaterializedTable(table.df, rows=10**12, size=10**14), ["key"]
    )
    assert "SortMergeJoin" in get_executed_plan(joined_df)
    assert_rows_equal(joined_df, to_tuples(skewed.df.join(table.df, "key", "left")))


def test_row_numbers_are_global_across_partitions(spark, like_a_cluster):
    rows = [(i * 7919 % 1000, i) for i in range(3000)]
    numbered_df = add_row_numbers(
        create_df(spark, rows, "score int, id int"), [F.desc("score"), "id"], "place"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[0], row[1]))
    assert_rows_equal(
        numbered_df,
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 1)],
    )


@pytest.mark.parametrize("keys", [["key"], []], ids=["by key", "whole table"])
def test_running_totals_continue_across_partitions_of_skewed_group(
    spark, like_a_cluster, keys
):
    rows = [(20 if i % 2 else i % 41, i, i % 13) for i in range(20_000)]
    actual_df = add_running_totals(
        create_df(spark, rows, "key int, id int, value long"),
        keys,
        [F.desc("id")],
        "value",
    )

    expected = []
    for key in {row[0] for row in rows} if keys else [None]:
        group = [row for row in reversed(rows) if key in (None, row[0])]
        running_totals = list(accumulate(row[2] for row in group))
        expected += [
            (*row, rank, running_totals[rank - 1], len(group), running_totals[-1])
            for rank, row in enumerate(group, 1)
        ]
    assert_rows_equal(actual_df, expected)


def test_task_retries_do_not_change_stored_rows_or_metrics(
    like_a_cluster, skewed, table
):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("the executor went away")

    joined_df = lookup(skewed, table, ["key"])
    stored = store(
        joined_df.mapInArrow(fail_once, joined_df.schema), total=F.sum("value")
    )
    expected = to_tuples(skewed.df.join(table.df, "key", "left"))
    assert_rows_equal(stored.df, expected)
    assert (stored.rows, stored.facts["total"]) == (
        ROWS,
        sum(value or 0 for _, value in expected),
    )


def test_top_k_applies_partial_limit_before_shuffle_even_after_join_on_same_key(
    like_a_cluster, skewed, table
):
    plan = get_executed_plan(
        top_k(lookup(skewed, table, ["key"]), ["key"], ["value"], 3)
    )
    assert re.search(
        r"Exchange hashpartitioning\(key#\d+, 8\).*\n.*WindowGroupLimit .* Partial",
        plan,
    )


def test_word_counts_use_column_pruning_and_partial_aggregation(spark):
    plan = get_executed_plan(inputs.load_word_counts(spark, get_data_dir("sf0.001")))
    assert "ReadSchema: struct<w1:string,match_count:bigint>" in plan
    assert "GreaterThan(match_count,0)" in plan and "partial_sum" in plan
