"""Intermediate tables materialized in the cluster's shared checkpoint directory.

A result that is read more than once, or that ends an iteration, is written as Parquet. This truncates its lineage,
protects it from executor loss, and collects size statistics that later joins use to decide what to broadcast.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field, replace
from functools import wraps
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from wordcast.session import configured, is_local
from wordcast.sources.files import ManagedFolder

_scope_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)
_stored_table_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "stored_tables", default=None
)

_LOW_FOOTPRINT_WRITE_CONF = {
    # Without this, shuffle files stay on disk until the driver happens to run garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Without this, each task buffers and sorts all its rows just to write a few partition directories.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def get_checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by `spark.checkpoint.dir`. Only a local session may go without one."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="wordcast-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> ManagedFolder:
    """Create a shared directory that is deleted when the application or the enclosing `scratch_scope` exits."""
    folder = ManagedFolder(spark, get_checkpoint_root(spark), "wordcast")
    if (tracked_folders := _scope_folders.get()) is not None:
        tracked_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block, so long-running jobs do not exhaust storage."""
    tracked_folders: list[ManagedFolder] = []
    token = _scope_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in tracked_folders:
            folder.remove()


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to delete its scratch tables when it returns or fails, except those its result reads."""

    @wraps(job)
    def wrapper(*args: Any, **kwargs: Any) -> DataFrame:
        tracked_folders: list[ManagedFolder] = []
        token = _stored_table_folders.set(tracked_folders)
        scanned_paths = ""
        try:
            result = job(*args, **kwargs)
            scanned_paths = _get_scanned_folders(result) if tracked_folders else ""
            return result
        finally:
            _stored_table_folders.reset(token)
            for folder in tracked_folders:
                if folder.path.rpartition("/")[2] not in scanned_paths:
                    folder.remove()
                elif (outer_folders := _stored_table_folders.get()) is not None:
                    outer_folders.append(folder)

    return wrapper


def _get_scanned_folders(df: DataFrame) -> str:
    """Return the root paths a plan and its subqueries scan. Unlike `inputFiles`, skips optimization and listing."""
    jvm = df.sparkSession.sparkContext._jvm
    plan = df._jdf.queryExecution().analyzed()
    as_list = jvm.scala.jdk.javaapi.CollectionConverters.asJava
    root_paths = []
    for leaf in (
        leaf
        for subplan in [plan, *as_list(plan.subqueriesAll())]
        for leaf in as_list(subplan.collectLeaves())
    ):
        if (
            leaf.nodeName() == "LogicalRelation"
            and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        ):
            root_paths.append(leaf.relation().location().rootPaths().toString())
    return " ".join(root_paths)


@dataclass(frozen=True)
class MaterializedTable:
    """A materialized table with upper bounds on its row count and uncompressed size in bytes."""

    df: DataFrame
    rows: int
    size: int
    facts: Mapping[str, Any] = field(default_factory=dict)
    folder: ManagedFolder | None = None

    def derived(self, df: DataFrame) -> MaterializedTable:
        """Wrap a DataFrame known to be no larger than this table, reusing these bounds without materializing it."""
        return MaterializedTable(df, self.rows, self.size)

    def select(self, *columns: Column | str) -> MaterializedTable:
        """Project a subset of the columns, optionally renamed or split."""
        return self.derived(self.df.select(*columns))

    def renamed(self, *passthrough_cols: str, **aliases: str) -> MaterializedTable:
        """Select only the named columns, renaming those passed as `new="old"`."""
        return self.select(
            *passthrough_cols, *(F.col(old).alias(new) for new, old in aliases.items())
        )

    def where(self, condition: Column) -> MaterializedTable:
        return self.derived(self.df.where(condition))

    def in_session(self, spark: SparkSession) -> MaterializedTable:
        """Reload a table returned by `store` in another session."""
        return replace(
            self, df=spark.read.schema(self.df.schema).parquet(self.folder.path)
        )

    def discard(self) -> None:
        """Delete the table's scratch files. The table must not be read afterwards."""
        if self.folder:
            self.folder.remove()


def estimate_row_size(df: DataFrame) -> Column:
    """Return an expression that estimates each row's in-memory size in bytes."""
    return F.expr(_struct_size_expr(df.schema))


def _struct_size_expr(schema: StructType, prefix: str = "") -> str:
    variable_sizes = filter(
        None, (_variable_size_expr(struct_field, prefix) for struct_field in schema)
    )
    return " + ".join(
        [
            f"{8 * (len(schema) + 1)}L",
            *(f"coalesce({size}, 0)" for size in variable_sizes),
        ]
    )


def _variable_size_expr(struct_field: StructField, prefix: str) -> str | None:
    name = f"{prefix}`{struct_field.name.replace('`', '``')}`"
    data_type = struct_field.dataType
    if isinstance(data_type, StructType):
        return _struct_size_expr(data_type, f"{name}.")
    if isinstance(data_type, (StringType, BinaryType)):
        return f"octet_length({name})"
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return f"8L * array_size({name})"
    return (
        None if isinstance(data_type, AtomicType) else f"octet_length(to_json({name}))"
    )


def low_footprint_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which writes stream rows to their partitions and delete shuffle files on completion."""
    return configured(spark, _LOW_FOOTPRINT_WRITE_CONF)


def store(
    df: DataFrame,
    partition_by: Sequence[str] = (),
    at: str | None = None,
    **metrics: Column,
) -> MaterializedTable:
    """Materialize a DataFrame in a scratch directory, or at the new path `at`, and read it back.

    Row count, size and any extra aggregate `metrics` (returned in `facts`) are observed during the write. They are
    exact even when tasks are retried, because Spark counts each task of a job's final stage only once.
    """
    spark = df.sparkSession
    folder = None if at else create_scratch_folder(spark)
    if folder and (tracked_folders := _stored_table_folders.get()) is not None:
        tracked_folders.append(folder)
    path = at or folder.path
    observation = Observation()
    writer = df.observe(
        observation, *_build_stats_aggregates(df, metrics)
    ).write.partitionBy(*partition_by)
    with low_footprint_writes(spark):
        writer.parquet(path, mode="errorifexists" if at else "append")
    return _build_materialized_table(
        spark.read.schema(df.schema).parquet(path), observation.get, folder
    )


def collect_table_stats(df: DataFrame, **metrics: Column) -> MaterializedTable:
    """Collect statistics for a table that is already on disk, scanning it once without copying it."""
    return _build_materialized_table(
        df, df.agg(*_build_stats_aggregates(df, metrics)).first().asDict()
    )


def _build_stats_aggregates(
    df: DataFrame, metrics: Mapping[str, Column]
) -> list[Column]:
    aggregates = {
        "_rows": F.count("*"),
        "_size": F.sum(estimate_row_size(df)),
        **metrics,
    }
    return [aggregate.alias(name) for name, aggregate in aggregates.items()]


def _build_materialized_table(
    df: DataFrame, stats: dict[str, Any], folder: ManagedFolder | None = None
) -> MaterializedTable:
    return MaterializedTable(
        df, stats.pop("_rows"), stats.pop("_size") or 0, stats, folder
    )


def ensure_materialized(table: DataFrame | MaterializedTable) -> MaterializedTable:
    return table if isinstance(table, MaterializedTable) else store(table)


def as_dataframe(table: DataFrame | MaterializedTable) -> DataFrame:
    return table.df if isinstance(table, MaterializedTable) else table
