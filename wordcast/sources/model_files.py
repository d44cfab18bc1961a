"""Readers and writers for sorted text files.

Sorting, formatting and writing always run in parallel. When a consumer needs a single file, the part files are
concatenated afterwards. The caller alone decides whether the output is a file or a directory; data size never does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import CONTEXT, TRIGRAM
from wordcast.operators.ordering import number_blocks, add_running_totals
from wordcast.operators.ranking import model_order, order_model
from wordcast.sources.corpus import write_text
from wordcast.sources.files import workshop_for
from wordcast.sources.scratch import store
from wordcast.sources.splicing import concat_part_files
from wordcast.sources.stages import STAGE_FORMATS, format_stage


def write_single_file(lines: DataFrame, path: str) -> None:
    """Atomically write the `line` column to a single new file, preserving row order."""
    with workshop_for(lines.sparkSession, path) as staging_dir:
        write_text(lines, f"{staging_dir.path}/lines")
        concat_part_files(
            lines.sparkSession, staging_dir, {f"{staging_dir.path}/lines": path}
        )


def write_ordered(lines: DataFrame, path: str, single_file: bool) -> None:
    """Write the `line` column in row order, as a single file or a directory of ordered part files."""
    (write_single_file if single_file else write_text)(lines, path)


def write_model(model: DataFrame, path: str, single_file: bool = False) -> None:
    """Write `w1 w2 w3 TAB p` lines in model order, as a directory of ordered part files or a single file."""
    write_ordered(
        format_stage(order_model(model.select(*TRIGRAM, "p")), "model"),
        path,
        single_file,
    )


def read_model(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_model` output as (line_no, w1, w2, w3, p) rows. Even a single file is read in parallel."""
    return _read_numbered(spark, path).drop("shard_no")


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_shards` output as (shard_no, line_no, w1, w2, w3, p) rows, with lines numbered across shards."""
    return _read_numbered(spark, f"{path}/shards")


def _read_numbered(spark: SparkSession, path: str) -> DataFrame:
    lines = spark.read.text(path, recursiveFileLookup=True).withColumnRenamed(
        "value", "line"
    )
    parsed_df = lines.select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        *STAGE_FORMATS["model"].columns(),
    )
    split_keys = ["file_path", "file_block_start"]
    shard_no, part_no = (
        F.regexp_extract("file_path", pattern, 1).try_cast("int")
        for pattern in (r"/shard-([0-9]+)\.txt$", r"/part-([0-9]+)-[^/]*$")
    )
    numbered_df = number_blocks(
        parsed_df, split_keys, "line_no", [shard_no, part_no, *split_keys]
    )
    return numbered_df.select(shard_no.alias("shard_no"), "line_no", *TRIGRAM, "p")


def write_shards(sharded_model: DataFrame, path: str) -> None:
    """Write a model with a `shard_no` column as one sorted file per shard, plus an `index` table.

    The index holds each shard's first context, last context and row count. Multiple tasks can write each shard.
    """
    context = F.struct(*CONTEXT)
    index = sharded_model.groupBy("shard_no").agg(
        F.min(context).alias("first_context"),
        F.max(context).alias("last_context"),
        F.count("*").alias("row_count"),
    )
    lines = sharded_model.orderBy("shard_no", *model_order()).select(
        "shard_no", STAGE_FORMATS["model"].printed().alias("line")
    )
    with workshop_for(sharded_model.sparkSession, path) as staging_dir:
        parts_dir = f"{staging_dir.path}/parts"
        result_dir = f"{staging_dir.path}/result"
        lines.write.partitionBy("shard_no").text(parts_dir)
        staging_dir.make_folder(f"{result_dir}/shards")
        shard_numbers = (
            int(name.removeprefix("shard_no=")) for name in staging_dir.names(parts_dir)
        )
        targets = {
            f"{parts_dir}/shard_no={shard_no}": f"{result_dir}/shards/shard-{shard_no:05d}.txt"
            for shard_no in shard_numbers
        }
        concat_part_files(sharded_model.sparkSession, staging_dir, targets)
        index.write.parquet(f"{result_dir}/index")
        staging_dir.move(result_dir, path)


def write_indexed(model: DataFrame, path: str) -> DataFrame:
    """Write the `line` of each (w1, w2, w3, p) row to a sorted `model.txt` in a new directory, with an `index` table.

    Returns the index, (w1, w2, byte_offset, byte_length, line_count, first_w3), which lets a client fetch one
    context with a range request. Nothing is published unless the index's end offset matches the file size.
    """
    spark, model = model.sparkSession, store(model).df
    first_w3 = F.min(F.struct(F.isnotnull("p"), -F.col("p"), "w3"))["w3"]
    context_stats = model.groupBy(*CONTEXT).agg(
        F.sum(F.octet_length("line") + 1).alias("byte_length"),
        F.count("*").alias("line_count"),
        first_w3.alias("first_w3"),
    )
    offset = (F.col("running") - F.col("byte_length")).alias("byte_offset")
    index = add_running_totals(context_stats, [], CONTEXT, "byte_length").select(
        *CONTEXT, offset, *context_stats.columns[2:]
    )
    with workshop_for(spark, path) as staging_dir:
        result_dir = f"{staging_dir.path}/result"
        write_single_file(order_model(model), f"{result_dir}/model.txt")
        stored_index = store(
            index,
            at=f"{result_dir}/index",
            end=F.max(F.col("byte_offset") + F.col("byte_length")),
        )
        end_offset = stored_index.facts["end"] or 0
        file_size = staging_dir.sizes(result_dir)["model.txt"]
        if end_offset != file_size:
            raise OSError(
                f"the index ends at byte {end_offset}, but the model file has {file_size}"
            )
        staging_dir.move(result_dir, path)
    return spark.read.schema(index.schema).parquet(f"{path}/index")
