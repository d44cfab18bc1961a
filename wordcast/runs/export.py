"""Export a columnar corpus as compressed SequenceFiles for use as pipeline input."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.fields import OK, tab_field
from wordcast.functions.text import TRIGRAM, fullmatch, join_words
from wordcast.sources.corpus import read_sequencefile, write_sequencefile
from wordcast.sources.files import HadoopFileSystem, workshop_for
from wordcast.sources.scratch import collect_table_stats, store

COUNTS = ("match_count", "page_count", "volume_count")

_SPLITS_PER_FILE = 4


def export_sequence_files(ngrams: DataFrame, output_dir: str) -> DataFrame:
    """Write `n-gram TAB year TAB matches TAB pages TAB volumes` records to `corpus` in a new output directory.

    Counts are summed per n-gram and year, treating null and negative values as zero. Rows that cannot be serialized
    in this format, or that have no matches, go to the `quarantine` table with a `verdict`. The files are
    block-compressed and are published only if reading them back with multiple splits per file gives the same row
    count, match total and checksum. Returns the exported records as (ngram, pub_year, line).
    """
    spark = ngrams.sparkSession
    validated = _add_verdict_column(ngrams)
    sums = (F.sum(F.greatest(count_col, F.lit(0))) for count_col in COUNTS)
    lines = (
        validated.where(F.col("verdict") == OK)
        .select(join_words(*TRIGRAM).alias("ngram"), "pub_year", *COUNTS)
        .groupBy("ngram", "pub_year")
        .agg(F.concat_ws("\t", "ngram", "pub_year", *sums).alias("line"))
    )
    metrics = {
        "matches": F.sum(tab_field("line", 2).cast("long")),
        "checksum": F.bit_xor(F.xxhash64("line")),
    }
    records = store(
        lines.select(F.monotonically_increasing_id().alias("record_key"), "line"),
        **metrics,
    )
    with workshop_for(spark, output_dir) as staging:
        result_dir = f"{staging.path}/result"
        validated.where(F.col("verdict") != OK).write.parquet(
            f"{result_dir}/quarantine"
        )
        write_sequencefile(records.df, f"{result_dir}/corpus", compressed=True)
        read_stats = collect_table_stats(
            _read_in_splits(spark, f"{result_dir}/corpus"), **metrics
        )
        if (read_stats.rows, read_stats.facts) != (records.rows, records.facts):
            raise OSError(
                f"wrote {records.rows} records with {records.facts}, but read {read_stats.rows} with {read_stats.facts}"
            )
        staging.move(result_dir, output_dir)
    fields = [
        tab_field("line", 0).alias("ngram"),
        tab_field("line", 1).cast("int").alias("pub_year"),
        "line",
    ]
    return _read_in_splits(spark, f"{output_dir}/corpus").select(*fields)


def _add_verdict_column(ngrams: DataFrame) -> DataFrame:
    has_valid_tokens = reduce(
        and_, (F.isnull(token) | fullmatch(token, r"[^ \t\r\n]++") for token in TRIGRAM)
    )
    has_missing_token = F.isnull("w1") | (F.isnull("w2") & F.isnotnull("w3"))
    verdict = (
        F.when(F.isnull("match_count") | (F.col("match_count") <= 0), "no_matches")
        .when(F.isnull("pub_year") | ~F.col("pub_year").between(0, 9999), "bad_year")
        .when(has_missing_token | ~has_valid_tokens, "bad_token")
        .otherwise(OK)
    )
    return ngrams.withColumn("verdict", verdict)


def _read_in_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read SequenceFiles with multiple splits per file. Hadoop does not split files smaller than about 100 KB."""
    return read_sequencefile(
        spark, path, _SPLITS_PER_FILE * len(HadoopFileSystem(spark, path).names(path))
    )
