"""Corpus validation and format conversion at ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.fields import OK
from wordcast.operators.audits import summarize_verdicts_by_file
from wordcast.operators.records import (
    MalformedCorpusError,
    validate_lines,
    validate_yearly_lines,
)
from wordcast.sources.corpus import read_sequencefile, write_text
from wordcast.sources.files import HadoopFileSystem, workshop_for
from wordcast.sources.scratch import store

_CONVERTED = {
    "record_key": "bigint",
    "ngram": "string",
    "n": "int",
    "pub_year": "int",
    "match_count": "bigint",
    "page_count": "bigint",
    "volume_count": "bigint",
    "decade": "int",
}


def validate_corpus(
    lines: DataFrame, folder: str, count_field: int = 1, strict: bool = False
) -> DataFrame:
    """Validate (file_name, line) rows and write the results to a new directory, `folder`.

    Valid lines go to text files in `sound` and malformed lines to the `quarantine` table. Returns line counts by file
    and verdict. The corpus is read and parsed once. The directory is published only when complete, so an interrupted
    job is safe to rerun. If `strict` is set, any malformed line raises `MalformedCorpusError`.
    """
    is_malformed = F.col("verdict") != OK
    validated = validate_lines(lines, {"cnt": count_field}).select(
        "file_name", "verdict", "line"
    )
    validated = store(validated, bad=F.count_if(is_malformed))
    if strict and validated.facts["bad"]:
        raise MalformedCorpusError(
            f"{validated.facts['bad']} malformed lines, such as {validated.df.where(is_malformed).first()}"
        )
    with workshop_for(lines.sparkSession, folder) as staging:
        result_dir = f"{staging.path}/result"
        quarantine = (
            validated.df.where(is_malformed)
            .groupBy(*validated.df.columns)
            .agg(F.count("*").alias("copies"))
        )
        quarantine.write.parquet(f"{result_dir}/quarantine")
        write_text(validated.df.where(~is_malformed), f"{result_dir}/sound")
        staging.move(result_dir, folder)
    return summarize_verdicts_by_file(validated.df.withColumn("copies", F.lit(1)))


def convert_corpus(spark: SparkSession, corpus: str, folder: str) -> DataFrame:
    """Convert five-field SequenceFiles to a Parquet table partitioned by decade, and return the table.

    Valid records go to `table` and rejected records to `quarantine`, both in the new directory `folder`. The directory
    is published only when complete, so a rerun skips the conversion if the table already exists.
    """
    if not HadoopFileSystem(spark, folder).exists(f"{folder}/table"):
        _write_converted(
            validate_yearly_lines(read_sequencefile(spark, corpus)), folder
        )
    schema = ", ".join(
        f"{column} {data_type}" for column, data_type in _CONVERTED.items()
    )
    return spark.read.schema(schema).parquet(f"{folder}/table")


def _write_converted(validated: DataFrame, folder: str) -> None:
    """Write valid and rejected records in a single pass, staging each rejected record's raw line in `ngram`."""
    is_valid = F.col("verdict") == OK
    rows = validated.withColumns(
        {
            "ngram": F.when(is_valid, F.col("ngram")).otherwise(F.col("line")),
            "decade": F.when(is_valid, F.col("decade")),
        }
    )
    with workshop_for(validated.sparkSession, folder) as staging:
        partitioned_dir = f"{staging.path}/written"
        result_dir = f"{staging.path}/result"
        # Rebalance to even out file sizes and split skewed partitions: recent decades hold most of the rows.
        rebalanced = rows.select(*_CONVERTED, "verdict").hint(
            "rebalance", "verdict", "decade"
        )
        rebalanced.write.partitionBy("verdict", "decade").parquet(partitioned_dir)
        staging.make_folder(f"{partitioned_dir}/verdict={OK}")
        staging.move(f"{partitioned_dir}/verdict={OK}", f"{result_dir}/table")
        rejected = validated.sparkSession.read.schema(
            "record_key bigint, ngram string, verdict string"
        ).parquet(partitioned_dir)
        rejected.selectExpr(
            "record_key", "verdict AS reason", "ngram AS line"
        ).write.parquet(f"{result_dir}/quarantine")
        staging.move(result_dir, folder)
