"""Group locality-sensitive hashing (LSH) buckets into bounded work units without enumerating candidate pairs.

Similar items collide in many hash tables, while almost all items fall only in singleton buckets, so the first stage
shuffles only keys. A bucket's *leader* is its smallest node ID, and all buckets with the same leader form a
*neighbourhood*. An item appears once per neighbourhood, with the list of hash tables that placed it there. Two items
are a candidate pair if their lists share a table.

Large neighbourhoods are split into blocks. Each *tile* (one block or a pair of blocks) can run in a separate task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordcast.llm.frames import save
from wordcast.operators.joins import lookup, repartition_without_coalescing
from wordcast.sources.scratch import MaterializedTable

TILE_KEYS = ("leader", "low", "high")

_BYTES_PER_KEY_ROW = 32


def build_neighbourhoods(
    items: MaterializedTable, bucket_keys: Column, num_tables: int
) -> DataFrame:
    """Return (leader, node, tables) for items that each have a unique `node` ID.

    `bucket_keys` is an array with one key per hash table. Keys must not collide across tables.
    """
    keys_df = items.df.select(
        "node", F.posexplode(bucket_keys).alias("table", "bucket")
    )
    leaders = save(
        keys_df.groupBy("bucket")
        .agg(F.min("node").alias("leader"), F.count("*").alias("members"))
        .where(F.col("members") > 1)
        .drop("members")
    )
    keys_with_stats = MaterializedTable(
        keys_df, items.rows * num_tables, items.rows * num_tables * _BYTES_PER_KEY_ROW
    )
    collisions = lookup(keys_with_stats, leaders, ["bucket"], "inner")
    return collisions.groupBy("leader", "node").agg(
        F.collect_list("table").alias("tables")
    )


def assign_block(num_blocks: Column) -> Column:
    """Hash each member to a zero-based block. Salting by leader groups members differently in each neighbourhood."""
    return F.pmod(F.xxhash64("leader", "node"), num_blocks)


def tile_within_blocks(members: DataFrame, block: Column) -> DataFrame:
    """Assign each block to its own tile."""
    return members.withColumn("block", block).withColumns(
        {"low": F.col("block"), "high": F.col("block")}
    )


def outsiders_against_all(members: MaterializedTable) -> DataFrame:
    """Build tiles covering all pairs in a neighbourhood except those within its largest `group`.

    Pairs within that group are already resolved and need no comparison. `load` is the fraction of a block that a
    member occupies. Members outside the largest group fill the first blocks, which are paired with every block.
    """
    largest_group = F.max(F.struct("load", "group"))
    block_layout = save(
        members.df.groupBy("leader", "group")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            largest_group["group"].alias("main"),
            F.ceil(largest_group["load"]).alias("inner"),
            F.ceil(F.sum("load") - largest_group["load"]).alias("outer"),
        )
        .where(F.col("outer") > 0)
    )
    is_outside_main = F.col("group") != F.col("main")
    outer_blocks = F.col("outer")
    inner_blocks = F.col("inner")
    block = F.when(is_outside_main, assign_block(outer_blocks)).otherwise(
        outer_blocks + assign_block(inner_blocks)
    )
    paired_blocks = F.sequence(
        F.lit(0),
        F.when(is_outside_main, outer_blocks + inner_blocks).otherwise(outer_blocks)
        - 1,
    )
    return (
        lookup(members, block_layout, ["leader"], "inner")
        .select(
            *members.df.drop("load").columns,
            block.alias("block"),
            F.explode(paired_blocks).alias("other"),
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .drop("other")
    )


def partition_by_tile(tiled_df: DataFrame, *sort_cols: str) -> DataFrame:
    """Repartition by tile across all tasks, keeping each tile's rows contiguous and sorted by `sort_cols`."""
    return repartition_without_coalescing(tiled_df, TILE_KEYS).sortWithinPartitions(
        *TILE_KEYS, *sort_cols
    )
