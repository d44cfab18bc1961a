"""Ranks, row numbers and running totals that avoid moving an entire table or group into a single partition.

Every `order` must be a total ordering, with no ties, so that results are deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.numbers import coalesce_zero
from wordcast.operators.joins import shuffle_partition_count
from wordcast.sources.scratch import MaterializedTable, store

SortOrder = Sequence[Column | str]

_FEWEST_ROWS_PER_SLICE = 2000
_QUANTILE_ERROR = 0.001


def top_k(df: DataFrame, keys: Sequence[str], order: SortOrder, k: int) -> DataFrame:
    """Return the first `k` rows of each group, with a 1-based `rank`.

    Spark applies the limit in each task before the shuffle, so a hot group shuffles at most `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def top_n_by_score(
    rows: MaterializedTable, score: str, ties: SortOrder, n: int
) -> DataFrame:
    """Return exactly the `n` highest-scoring rows, nulls last, without a global sort.

    Two approximate quantiles around the n-th score split the rows into three buckets. These are counted, and only the
    bucket containing the n-th row is ranked. A poor estimate therefore affects performance but never the result.
    """
    top_fraction = n / max(rows.rows, 1)
    probabilities = [
        min(max(1 - top_fraction + sign * 2 * _QUANTILE_ERROR, 0.0), 1.0)
        for sign in (-1, 1)
    ]
    low, high = rows.df.approxQuantile(score, probabilities, _QUANTILE_ERROR) or (
        0.0,
        0.0,
    )
    bucket = F.when(F.col(score) > high, 0).when(F.col(score) >= low, 1).otherwise(2)
    bucket_offsets = [
        0,
        *rows.df.agg(F.count_if(bucket < 1), F.count_if(bucket < 2)).first(),
    ]
    cutoff_bucket = sum(offset < n for offset in bucket_offsets[1:])
    ranked_df = add_row_numbers(
        rows.df.where(bucket == cutoff_bucket), [F.desc(score), *ties], "_rank"
    )
    return rows.df.where(bucket < cutoff_bucket).union(
        ranked_df.where(F.col("_rank") <= n - bucket_offsets[cutoff_bucket]).drop(
            "_rank"
        )
    )


def add_row_numbers(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a global 1-based row number using a single range shuffle."""
    sorted_df = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return number_blocks(
        sorted_df.withColumn("_task", F.spark_partition_id()), ["_task"], name
    ).drop("_task")


def number_blocks(
    df: DataFrame, block: Sequence[str], name: str, block_order: SortOrder | None = None
) -> DataFrame:
    """Add row numbers to already sorted rows without shuffling them.

    The `block` columns identify a row's partition or file split. Blocks are ordered by `block_order` if given, or by
    these columns otherwise. Only one summary row per block is moved to a single partition and then broadcast.
    """
    indexed_df = store(df.withColumn("_place", F.monotonically_increasing_id())).df
    cumulative_rows = F.sum("_rows").over(Window.orderBy(*(block_order or block)))
    offsets_df = (
        indexed_df.groupBy(*block)
        .agg(F.count("*").alias("_rows"), F.max("_place").alias("_last"))
        .select(*block, (cumulative_rows - F.col("_last")).alias("_shift"))
    )
    row_number = F.col("_place") + F.col("_shift")
    return indexed_df.join(F.broadcast(offsets_df), list(block)).select(
        *df.columns, row_number.alias(name)
    )


def add_running_totals(
    df: DataFrame, keys: Sequence[str], order: SortOrder, value: Column | str
) -> DataFrame:
    """Add the `rank` and `running` sum of `value` within each group, plus the group's size (`members`) and `total`.

    Rows are evenly range-partitioned by `keys`, which must be non-null, and `order`, so a large group spans many
    partitions. Sums are computed within each partition, then offset by the group's totals in preceding partitions.
    """
    local_window = Window.partitionBy("_slice", *keys).orderBy(*order)
    running_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    materialized = store(df)
    num_partitions = min(
        shuffle_partition_count(df.sparkSession),
        materialized.rows // _FEWEST_ROWS_PER_SLICE + 1,
    )
    partitioned_df = materialized.df.repartitionByRange(
        num_partitions, *keys, *order
    ).withColumn("_slice", F.spark_partition_id())
    # Repartition by ID, since hash partitioning could send several ranges to the same task.
    local_totals_df = store(
        partitioned_df.repartitionById(num_partitions, F.col("_slice")).select(
            "*",
            F.count("*").over(running_window).alias("rank"),
            F.sum(value).over(running_window).alias("running"),
            F.count("*").over(full_window).alias("members"),
            F.sum(value).over(full_window).alias("total"),
        )
    ).df
    materialized.discard()
    return local_totals_df.join(
        F.broadcast(_partition_offsets(local_totals_df, keys)),
        ["_slice", *keys],
        "left",
    ).select(
        *df.columns,
        (coalesce_zero("_rank") + F.col("rank")).alias("rank"),
        (coalesce_zero("_running") + F.col("running")).alias("running"),
        F.coalesce("_members", "members").alias("members"),
        F.coalesce("_total", "total").alias("total"),
    )


def _partition_offsets(local_totals_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's row count and sum over its preceding partitions and over all of its partitions.

    Only a partition's first and last groups can span other partitions, so this returns at most two rows per partition.
    """
    group_summary = F.struct(*keys, "members", "total")
    group_window = Window.partitionBy(*keys).orderBy("_slice")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        local_totals_df.where(F.col("rank") == 1)
        .groupBy("_slice")
        .agg(
            F.array_distinct(F.array(F.min(group_summary), F.max(group_summary))).alias(
                "ends"
            )
        )
        .select("_slice", F.inline("ends"))
        .select(
            "_slice",
            *keys,
            F.sum("members").over(preceding_window).alias("_rank"),
            F.sum("total").over(preceding_window).alias("_running"),
            F.sum("members").over(full_window).alias("_members"),
            F.sum("total").over(full_window).alias("_total"),
        )
    )
