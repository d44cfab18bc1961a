"""DataFrame helpers shared by the operators: materialization, wide-row joins and passthrough columns."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators.joins import fits_broadcast, shuffle_partition_count
from wordcast.session import configured
from wordcast.sources.scratch import MaterializedTable, store

_SAVE_CONF = {
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: each batch of texts is copied several times, off-heap and in the Python worker.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def save(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Materialize a DataFrame in the shared checkpoint directory and clean up its upstream shuffle files."""
    with configured(df.sparkSession, _SAVE_CONF):
        return store(df, **metrics)


def discard(*tables: MaterializedTable) -> None:
    for table in tables:
        table.discard()


def attach(
    df: DataFrame, table: MaterializedTable, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `table` to `df` on an id key.

    Ids are never skewed, so wide rows do not need the materialization and salting that `lookup` performs. The table
    is broadcast only if its measured size is small enough.
    """
    return df.join(
        table.df.hint("broadcast" if fits_broadcast(table) else "merge"),
        list(join_keys),
        how,
    )


def get_num_partitions(spark: SparkSession, total_size: int, max_per_task: int) -> int:
    """Return the shuffle partition count, increased if needed to keep each task within `max_per_task`."""
    return max(shuffle_partition_count(spark), math.ceil(total_size / max_per_task))


def quoted_col(name: str) -> Column:
    """Return the column with this exact name, even if it contains dots or backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def passthrough_struct(df: DataFrame, replaced_cols: Iterable[str]) -> Column:
    """Pack all columns except `replaced_cols` into a struct named `row` to avoid name collisions."""
    excluded = {name.lower() for name in replaced_cols}
    return F.struct(
        *(quoted_col(name) for name in df.columns if name.lower() not in excluded)
    ).alias("row")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once. Inside a lambda, Spark would otherwise recompute it per element."""
    return F.transform(F.array(value), lambda x: func(x))[0]
