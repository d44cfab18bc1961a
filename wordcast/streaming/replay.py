"""Replay an archived table through a streaming job to backfill its tables or test a deployment.

The rows are split into `waves` groups of files, which are moved into an inbox directory one group at a time. For
each group, the job restarts from its checkpoint and stops once it has caught up, as it would under a scheduler.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast.sources.corpus import prepare_text_output
from wordcast.sources.scratch import low_footprint_writes, create_scratch_folder
from wordcast.sources.tables import spread
from wordcast.streaming.inbox import read_parquet_stream, watch_text

StreamingJob = Callable[[DataFrame], StreamingQuery]


def replay_text(lines_df: DataFrame, job: StreamingJob, waves: int = 3) -> None:
    """Replay the `line` column as text files."""
    _replay(
        prepare_text_output(spread(lines_df), files_per_task=waves),
        "text",
        watch_text,
        job,
        waves,
    )


def replay_table(df: DataFrame, job: StreamingJob, waves: int = 3) -> None:
    """Replay the rows as Parquet files."""
    _replay(
        spread(df),
        "parquet",
        lambda spark, inbox_dir: read_parquet_stream(spark, inbox_dir, df.schema),
        job,
        waves,
    )


def _replay(
    df: DataFrame,
    file_format: str,
    read_stream: Callable[[SparkSession, str], DataFrame],
    job: StreamingJob,
    waves: int,
) -> None:
    scratch_folder = create_scratch_folder(df.sparkSession)
    staging_dir = f"{scratch_folder.path}/waiting"
    inbox_dir = f"{scratch_folder.path}/inbox"
    with_wave_df = df.withColumn("wave", F.monotonically_increasing_id() % waves)
    with low_footprint_writes(df.sparkSession):
        with_wave_df.write.partitionBy("wave").format(file_format).save(staging_dir)
    for partition_name in scratch_folder.names(staging_dir):
        scratch_folder.move(
            f"{staging_dir}/{partition_name}",
            f"{inbox_dir}/{partition_name.replace('=', '-')}",
        )
        job(read_stream(df.sparkSession, inbox_dir)).awaitTermination()
    scratch_folder.remove()
