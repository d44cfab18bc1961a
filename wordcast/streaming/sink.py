"""Exactly-once sink shared by all streaming jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordcast.session import is_local
from wordcast.sources.files import HadoopFileSystem
from wordcast.sources.scratch import MaterializedTable, scratch_scope, store
from wordcast.sources.snapshots import Snapshot

# Duplicates can arrive at any time, so state is never evicted. Use RocksDB to keep it on disk instead of the heap.
_ROCKSDB_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_snapshot_sink(
    stream_df: DataFrame,
    snapshot_dir: str,
    update_snapshot: Callable[[Snapshot, DataFrame], Snapshot],
    trigger_interval: str | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Start a query that publishes `update_snapshot(snapshot, batch_df)` to `snapshot_dir` for each micro-batch.

    The batch ID is committed with the tables, so an already committed batch is skipped if Spark retries it.
    The query stops after processing all available data unless `trigger_interval` is set, e.g. to '1 minute'.
    If `keep_versions` is set, older versions are expired after each batch.
    """
    snapshot, checkpoint_dir = (
        Snapshot.latest(stream_df.sparkSession, snapshot_dir),
        f"{snapshot_dir}/checkpoint",
    )
    if "batch" in snapshot.notes and not HadoopFileSystem(
        stream_df.sparkSession, snapshot_dir
    ).exists(checkpoint_dir):
        raise FileNotFoundError(
            f"{checkpoint_dir} is gone, so it is unknown which rows the tables already hold"
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        nonlocal snapshot
        if batch_id <= snapshot.notes.get("batch", -1):
            # Run a no-op write because stateful operators only commit their state if the batch is executed.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            snapshot = (
                update_snapshot(snapshot, batch_df).note(batch=batch_id).publish()
            )
        if keep_versions is not None:
            snapshot.expire(keep_versions)

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    ).start()


def start_stateful_snapshot_sink(
    stream_df: DataFrame,
    snapshot_dir: str,
    update_snapshot: Callable[[Snapshot, MaterializedTable], Snapshot],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Run `start_snapshot_sink` on a deduplicated or aggregated stream. Each batch holds the new and updated rows."""
    spark = stream_df.sparkSession

    def materialize_and_update(snapshot: Snapshot, batch_df: DataFrame) -> Snapshot:
        # Materialize the batch so the stateful operators run only once. Read it back in the outer session to restore
        # adaptive query execution, which is disabled in a stateful query's session.
        return update_snapshot(snapshot, store(batch_df).in_session(spark))

    settings = dict(_ROCKSDB_STATE_STORE_CONF)
    if is_local(spark):
        # Each batch opens and commits one state store per partition; the default of 200 overloads a single machine.
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    with _temporary_conf_defaults(spark, settings):
        return start_snapshot_sink(
            stream_df, snapshot_dir, materialize_and_update, trigger_interval
        )


def deduplicate_requests(requests_df: DataFrame) -> DataFrame:
    """Deduplicate a stream by `request_id`, no matter how late the duplicates arrive."""
    return requests_df.mapInArrow(
        _deduplicate_before_shuffle, requests_df.schema
    ).dropDuplicates(["request_id"])


def _deduplicate_before_shuffle(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch so a retry storm cannot overload one task. Streams do no map-side deduplication."""
    for batch in batches:
        _, first_indices = np.unique(batch["request_id"].to_numpy(), return_index=True)
        yield batch.take(first_indices)


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any settings not already set on the session. A query started here keeps its own copy."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
