"""Streaming file sources that read from an inbox directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from wordcast.sources.corpus import select_lines_with_file_name

# Process a backlog in micro-batches of roughly this size, so that a failure only reprocesses one batch.
BATCH_BYTES = 64 << 30


def watch_text(
    spark: SparkSession, inbox: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the text files arriving in `inbox` as a stream of (file_name, line) rows."""
    return select_lines_with_file_name(
        _create_stream_reader(spark, batch_bytes).text(inbox)
    )


def read_parquet_stream(
    spark: SparkSession,
    inbox: str,
    schema: StructType | str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Read the Parquet files arriving in `inbox` as a stream."""
    return _create_stream_reader(spark, batch_bytes).schema(schema).parquet(inbox)


def _create_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    return spark.readStream.options(
        recursiveFileLookup=True, maxBytesPerTrigger=batch_bytes
    )
