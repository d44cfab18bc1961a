"""Skew-resistant joins for data in which one word or context accounts for a large share of the rows.

Word frequencies follow Zipf's law, so almost every join in the library has hot keys on one side, `rows`. The other
side, the lookup `table`, has a modest number of rows per key. The join strategy depends on their measured sizes
and on the session's `spark.sql.autoBroadcastJoinThreshold`:

1. If the table is small, it is broadcast and `rows` is not shuffled.
2. If `rows` is small, its key hashes are broadcast instead, and only matching table rows are shuffled.
3. If `rows` is large, each hot key is salted across several tasks and its table rows are replicated to each of them.

A row's salt is derived from its position in the materialized files, so even duplicate rows are distributed across
tasks, and salts are deterministic across task retries.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, ExitStack
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.session import configured
from wordcast.sources.scratch import (
    MaterializedTable,
    as_dataframe,
    ensure_materialized,
    estimate_row_size,
    store,
)

JoinKeys = Sequence[str]
LookupTables = Sequence[tuple[MaterializedTable, JoinKeys]]

_BYTES_PER_HASH = 16
_SAMPLED_ROWS_PER_TASK = 400
_SAMPLED_ROWS_PER_SALT = 100
# Use a shuffle hash join up to this table size per task. Above it, use a sort-merge join, which can spill to disk.
_HASH_JOIN_BYTES_PER_TASK = 64 << 20
_MAX_COMMON_WORDS = 1 << 17
_MAX_COMMON_WORD_BYTES = 128


def lookup(
    rows: DataFrame | MaterializedTable,
    table: DataFrame | MaterializedTable,
    keys: JoinKeys,
    how: str = "left",
) -> DataFrame:
    """Join skewed `rows` to `table` on columns of the same name; `how` is left, inner, semi or anti."""
    return lookup_all(rows, [(ensure_materialized(table), keys)], how)


def lookup_all(
    rows: DataFrame | MaterializedTable, tables: LookupTables, how: str = "left"
) -> DataFrame:
    """Join `rows` to several lookup tables, detecting all hot keys in one scan. All join keys must be in `rows`."""
    prepared_df, join_tables = _prepare_lookup(rows, tables, how)
    return join_tables(prepared_df, tables).drop("_row")


def lookup_words(
    rows: DataFrame | MaterializedTable,
    tables: LookupTables,
    vocabulary: MaterializedTable,
    most: int = _MAX_COMMON_WORDS,
) -> DataFrame:
    """Left join like `lookup_all`, but avoid shuffling rows of common words for the joins with word tables.

    `vocabulary` has a word's key columns followed by its frequency; word tables are those with the same number of keys.
    Their rows for up to `most` common words are broadcast, and joined last so that the values are never shuffled.
    Rows containing a rarer word are shuffled as usual, as are all rows if the session has broadcast joins disabled.
    """
    num_word_keys = len(vocabulary.df.columns) - 1
    word_tables = [
        (table, keys) for table, keys in tables if len(keys) == num_word_keys
    ]
    other_tables = [
        (table, keys) for table, keys in tables if len(keys) != num_word_keys
    ]
    if _broadcast_threshold(vocabulary.df.sparkSession) < 0 or all(
        fits_broadcast(table) for table, _ in word_tables
    ):
        return lookup_all(rows, tables)
    rows = ensure_materialized(rows)
    if fits_broadcast(rows):
        return lookup_all(rows, tables)

    common_words_df = _select_common_words(vocabulary, most)
    is_common = F.col("_common")
    flagged_df, join_tables = _prepare_lookup(rows, tables, "left")
    flagged_df = flagged_df.withColumn("_common", F.lit(True))
    for _, keys in word_tables:
        flagged_df = flagged_df.join(
            F.broadcast(common_words_df.toDF(*keys).withColumn("_found", F.lit(True))),
            list(keys),
            "left",
        )
        flagged_df = flagged_df.withColumn(
            "_common", is_common & F.isnotnull("_found")
        ).drop("_found")
    rare_df = join_tables(flagged_df.where(~is_common), word_tables)
    joined_df = join_tables(
        flagged_df.where(is_common).unionByName(rare_df, allowMissingColumns=True),
        other_tables,
    )
    for table, keys in word_tables:
        value_cols = table.df.drop(*keys).columns
        common_lookup_df = table.df.join(
            F.broadcast(common_words_df.toDF(*keys)), list(keys), "semi"
        )
        common_lookup_df = common_lookup_df.select(
            *keys, F.lit(True).alias("_common"), F.struct(*value_cols).alias("_values")
        )
        joined_df = joined_df.join(
            F.broadcast(common_lookup_df), [*keys, "_common"], "left"
        )
        joined_df = joined_df.withColumns(
            {name: F.coalesce(name, F.col("_values")[name]) for name in value_cols}
        ).drop("_values")

    output_cols = rows.df.columns
    for table, keys in tables:
        output_cols = list(dict.fromkeys([*keys, *output_cols, *table.df.columns]))
    return joined_df.select(output_cols)


def _select_common_words(vocabulary: MaterializedTable, most: int) -> DataFrame:
    """Return the keys of up to `most` frequent, short words. Only a histogram of log frequencies is collected."""
    *keys, frequency_col = vocabulary.df.columns
    words_df = vocabulary.df.where(
        estimate_row_size(vocabulary.df) <= _MAX_COMMON_WORD_BYTES
    )
    if vocabulary.rows > most:
        bucket = F.floor(8 * F.log2(frequency_col))
        histogram = sorted(
            words_df.groupBy(bucket).count().dropna().collect(), reverse=True
        )
        cumulative_counts = accumulate(count for _, count in histogram)
        words_df = words_df.where(
            bucket.isin(
                [
                    bucket_id
                    for (bucket_id, _), total in zip(histogram, cumulative_counts)
                    if total <= most
                ]
            )
        )
    return store(words_df.select(keys).distinct()).df


def _prepare_lookup(
    rows: DataFrame | MaterializedTable, tables: LookupTables, how: str
) -> tuple[DataFrame, Callable[[DataFrame, LookupTables], DataFrame]]:
    """Return the rows, with a `_row` ID if salting is needed, and a function joining any subset to any of `tables`."""
    large_table_keys = [keys for table, keys in tables if not fits_broadcast(table)]
    if large_table_keys:
        rows = ensure_materialized(rows)
    salts = (
        _HotKeySalts(rows, large_table_keys)
        if large_table_keys and not fits_broadcast(rows)
        else None
    )

    def join_tables(joined_df: DataFrame, selected_tables: LookupTables) -> DataFrame:
        for table, keys in selected_tables:
            if fits_broadcast(table):
                joined_df = joined_df.join(F.broadcast(table.df), list(keys), how)
            elif salts:
                joined_df = salts.join(
                    salts.spread(joined_df, keys),
                    _prune_lookup_table(table, rows, keys),
                    keys,
                    how,
                )
            else:
                joined_df = joined_df.join(
                    _prune_lookup_table(table, rows, keys).df.hint(
                        _choose_join_hint(table)
                    ),
                    list(keys),
                    how,
                )
        return joined_df

    return salts.rows if salts else as_dataframe(rows), join_tables


class CachedJoinRows(ExitStack):
    """Context manager for joining the same rows to a new lookup table in each iteration.

    Once a table is too large to broadcast, the rows are salted, partitioned and cached, so only tables are shuffled.
    """

    def __init__(self, rows: MaterializedTable, keys: JoinKeys):
        super().__init__()
        self._rows, self._keys = rows, keys

    def find_hot_keys(self) -> CachedJoinRows:
        """Detect hot keys eagerly instead of on first use. Required when each iteration has its own `scratch_scope`."""
        self._salts = _HotKeySalts(self._rows, [self._keys])
        return self

    def join(self, table: MaterializedTable, how: str = "inner") -> DataFrame:
        if fits_broadcast(table):
            return lookup(self._rows, table, self._keys, how)
        return self._salts.join(self._placed, table, self._keys, how)

    @cached_property
    def _salts(self) -> _HotKeySalts:
        return _HotKeySalts(self._rows, [self._keys])

    @cached_property
    def _placed(self) -> DataFrame:
        salted_df = self._salts.spread(self._salts.rows, self._keys).drop("_row")
        return _partition_and_cache(salted_df, [*self._keys, "_salt"], self)


class CachedLookupTable(ExitStack):
    """Context manager for joining new rows to the same lookup table in each iteration.

    A table that is too large to broadcast is partitioned and cached once, and each iteration shuffles only its rows.
    Rows with a hot key are not shuffled; the few table rows for those keys are broadcast instead.
    """

    def __init__(self, table: MaterializedTable, keys: JoinKeys):
        super().__init__()
        self._table, self._keys = table, list(keys)

    def join(self, rows: DataFrame | MaterializedTable, how: str = "left") -> DataFrame:
        if fits_broadcast(self._table):
            return lookup(rows, self._table, self._keys, how)
        rows = ensure_materialized(rows)
        cached_df = self._placed.hint("merge")
        if fits_broadcast(rows):
            return rows.df.join(cached_df, self._keys, how)
        salts = _HotKeySalts(rows, [self._keys])
        hot_df, non_hot_df = salts.split(rows.df, self._keys)
        hot_lookup_df, _ = salts.split(self._placed, self._keys)
        return non_hot_df.join(cached_df, self._keys, how).union(
            hot_df.join(F.broadcast(hot_lookup_df), self._keys, how)
        )

    @cached_property
    def _placed(self) -> DataFrame:
        return _partition_and_cache(self._table.df, self._keys, self)


@dataclass(frozen=True)
class KeySubset:
    """The rows whose key satisfies `condition`. If no such key is hot, `partitioned_by` can name the key columns."""

    condition: Column
    partitioned_by: JoinKeys = ()

    def of(self, table: MaterializedTable) -> MaterializedTable:
        return table.where(self.condition)

    def placed(self, table: MaterializedTable) -> MaterializedTable:
        """Filter `table` to this subset and partition it once for all later steps whose keys include `partitioned_by`.

        A task then holds the data for several steps, such as two joins, so the partition count is doubled.
        """
        subset = self.of(table)
        if not self.partitioned_by:
            return subset
        return table.derived(
            subset.df.repartition(
                2 * shuffle_partition_count(table.df.sparkSession), *self.partitioned_by
            )
        )

    def lookup(
        self,
        rows: DataFrame | MaterializedTable,
        tables: LookupTables,
        how: str = "left",
    ) -> DataFrame:
        """Join this subset of `rows` to tables from `placed`. Unless the keys are hot, all joins share one shuffle."""
        rows = rows.where(self.condition)
        if not self.partitioned_by:
            return lookup_all(rows, tables, how)
        joined_df = as_dataframe(rows)
        for table, keys in tables:
            strategy = (
                "broadcast" if fits_broadcast(table) else _choose_join_hint(table)
            )
            joined_df = joined_df.join(table.df.hint(strategy), list(keys), how)
        return joined_df


def split_off_hot_keys(
    tables: Sequence[MaterializedTable], keys: JoinKeys
) -> list[KeySubset]:
    """Return the subset of keys that are not hot in any table, followed by the subset of hot keys if there are any.

    Hot keys are defined as in `_HotKeySalts`, so at most about four hashes per task and table are collected.
    """
    sample_size = _SAMPLED_ROWS_PER_TASK * shuffle_partition_count(
        tables[0].df.sparkSession
    )
    sample_dfs = (
        table.df.sample(min(1.0, sample_size / max(table.rows, 1)), seed=0)
        for table in tables
    )
    hashed_dfs = (
        sample_df.select(F.lit(i).alias("table"), _key_hash(keys).alias("hash"))
        for i, sample_df in enumerate(sample_dfs)
    )
    hash_counts_df = (
        reduce(DataFrame.union, hashed_dfs).groupBy("table", "hash").count()
    )
    hot_hashes = sorted(
        {
            row["hash"]
            for row in hash_counts_df.where(
                F.col("count") > _SAMPLED_ROWS_PER_SALT
            ).collect()
        }
    )
    is_hot = _key_hash(keys).isin(hot_hashes)
    return (
        [KeySubset(~is_hot, keys), KeySubset(is_hot)]
        if hot_hashes
        else [KeySubset(F.lit(True), keys)]
    )


def preserve_join_partitioning(spark: SparkSession) -> AbstractContextManager[None]:
    """Let joins executed in this context reuse a partitioning on some of their keys, e.g. from `KeySubset.placed`."""
    return configured(spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"})


def fits_broadcast(table: MaterializedTable) -> bool:
    """Return whether the table's measured size is within the session's broadcast threshold."""
    return table.size <= _broadcast_threshold(table.df.sparkSession)


def materialize_before_sort(
    joined_df: DataFrame, largest_table: MaterializedTable
) -> DataFrame:
    """Materialize the result of a shuffle join, because a sort runs its input stage twice, first to sample it."""
    return joined_df if fits_broadcast(largest_table) else store(joined_df).df


def shuffle_partition_count(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before adaptive query execution (AQE) coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_without_coalescing(df: DataFrame, keys: JoinKeys) -> DataFrame:
    """Repartition by `keys` without AQE coalescing, which merges partitions by byte size rather than compute cost."""
    return df.repartition(shuffle_partition_count(df.sparkSession), *keys)


class _HotKeySalts:
    """The hot keys in `rows` and the number of salt values assigned to each.

    A key is hot if it accounts for over a quarter of an average task's share of a sample. There are therefore at
    most about four hot keys per task and set of key columns, regardless of data size. The sample only affects
    partitioning; every row is joined.
    """

    def __init__(self, rows: MaterializedTable, key_sets: Sequence[JoinKeys]):
        sample_size = _SAMPLED_ROWS_PER_TASK * shuffle_partition_count(
            rows.df.sparkSession
        )
        sample_df = rows.df.sample(min(1.0, sample_size / max(rows.rows, 1)), seed=0)
        key_hashes = map(_key_hash, dict.fromkeys(map(tuple, key_sets)))
        hot_keys_df = (
            sample_df.select(F.explode(F.array(*key_hashes)).alias("_hash"))
            .groupBy("_hash")
            .agg(
                F.ceil(F.count("*") / _SAMPLED_ROWS_PER_SALT).cast("int").alias("_ways")
            )
            .where(F.col("_ways") > 1)
        )
        self._hot = F.broadcast(store(hot_keys_df).df)
        self.rows = rows.df.withColumn("_row", F.monotonically_increasing_id())

    def spread(self, rows: DataFrame, keys: JoinKeys) -> DataFrame:
        salt = F.pmod(F.xxhash64("_row"), F.coalesce("_ways", F.lit(1))).cast("int")
        return self._with_ways(rows, keys).select(*rows.columns, salt.alias("_salt"))

    def join(
        self, salted_df: DataFrame, table: MaterializedTable, keys: JoinKeys, how: str
    ) -> DataFrame:
        all_salts = F.explode(F.sequence(F.lit(0), F.coalesce("_ways", F.lit(1)) - 1))
        replicated_df = self._with_ways(table.df, keys).select(
            *table.df.columns, all_salts.alias("_salt")
        )
        return salted_df.join(
            replicated_df.hint(_choose_join_hint(table)), [*keys, "_salt"], how
        ).drop("_salt")

    def split(self, df: DataFrame, keys: JoinKeys) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows with a hot key and the remaining rows."""
        flagged_df = self._with_ways(df, keys)
        is_hot = F.isnotnull("_ways")
        return flagged_df.where(is_hot).select(df.columns), flagged_df.where(
            ~is_hot
        ).select(df.columns)

    def _with_ways(self, df: DataFrame, keys: JoinKeys) -> DataFrame:
        return df.withColumn("_hash", _key_hash(keys)).join(self._hot, "_hash", "left")


def _key_hash(keys: JoinKeys) -> Column:
    """Hash the join keys as strings, so equal values match even if one side is int and the other bigint."""
    return F.xxhash64(
        F.lit(" ".join(keys)), *(F.col(key).cast("string") for key in keys)
    )


def _prune_lookup_table(
    table: MaterializedTable, rows: MaterializedTable, keys: JoinKeys
) -> MaterializedTable:
    """Filter `table` to the keys present in `rows`, if `rows` is small enough for a broadcast semi join."""
    if (
        2 * rows.rows > table.rows
        or rows.rows * _BYTES_PER_HASH > _broadcast_threshold(rows.df.sparkSession)
    ):
        return table
    key_hashes_df = F.broadcast(rows.df.select(_key_hash(keys).alias("_hash")))
    matched_df = (
        table.df.withColumn("_hash", _key_hash(keys))
        .join(key_hashes_df, "_hash", "semi")
        .drop("_hash")
    )
    return table.derived(matched_df)


def _choose_join_hint(table: MaterializedTable) -> str:
    """Choose a shuffle join hint. Without one, Spark would decide whether to broadcast by compressed file size."""
    return (
        "shuffle_hash"
        if table.size
        <= _HASH_JOIN_BYTES_PER_TASK * shuffle_partition_count(table.df.sparkSession)
        else "merge"
    )


def _partition_and_cache(
    df: DataFrame, keys: JoinKeys, exit_stack: ExitStack
) -> DataFrame:
    """Partition, sort and cache materialized rows. Lost cache blocks are recomputed from the underlying files."""
    cached_df = (
        repartition_without_coalescing(df, keys).sortWithinPartitions(*keys).persist()
    )
    exit_stack.callback(cached_df.unpersist)
    # The planner only uses a cache's partitioning once the cache is populated.
    cached_df.count()
    return cached_df


def _broadcast_threshold(spark: SparkSession) -> int:
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    number, unit = re.fullmatch(
        r"(-?\d+)([kmgtp]?)b?", threshold.strip().lower()
    ).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)
