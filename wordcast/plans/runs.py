"""File-to-file pipeline runs and their individual steps, using input files archived as tables of lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import audits
from wordcast.operators.model import split_partials
from wordcast.operators.records import parse_records
from wordcast.plans.inputs import (
    TOTAL_FILE,
    resolve_output_dir,
    unpack_sequence_files,
    unpack_text_files,
    read_text_table,
)
from wordcast.runs import export, intake, steps
from wordcast.runs.run import Run, RunSettings
from wordcast.sources.scratch import frees_scratch
from wordcast.sources.stages import read_stage
from wordcast.sources.tables import SCHEMAS, read_columns, table_path

TOTAL_GRAM = "*C0*"


@frees_scratch
def build_model_text(
    spark: SparkSession, data_dir: str, out: str | None = None, single_file: bool = True
) -> DataFrame:
    """Run all four steps on the text corpus and return the lines of the sorted model file."""
    corpus_path = unpack_text_files(spark, data_dir)
    return steps.result(
        steps.start(
            spark,
            resolve_output_dir(spark, out),
            corpus_path,
            "text",
            single_file=single_file,
        )
    )


@frees_scratch
def build_model_sequence(
    spark: SparkSession, data_dir: str, out: str | None = None, single_file: bool = True
) -> DataFrame:
    """Run all four steps on the SequenceFile corpus, deduplicating the output on context and probability."""
    root = resolve_output_dir(spark, out)
    corpus_path = unpack_sequence_files(spark, data_dir)
    return steps.result(
        steps.start(
            spark, root, corpus_path, "seq", ties="collapse", single_file=single_file
        )
    )


@frees_scratch
def count_step(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Count n-grams in the text corpus and return the saved counts, plus the corpus total as the gram '*C0*'."""
    run = steps.create(
        spark,
        resolve_output_dir(spark, out),
        unpack_text_files(spark, data_dir),
        "text",
    )
    steps.count(run)
    total = read_stage(spark, "total", run.total_path).select(
        F.lit(TOTAL_GRAM), F.lit(0), "c0"
    )
    return steps.read_saved_counts(run).select("gram", "n", "cnt").union(total)


@frees_scratch
def join_step(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Join the saved trigram counts to their unigram and bigram counts, returning one row per lookup."""
    run = Run(spark, resolve_output_dir(spark, out))
    steps.adopt(run, "count", read_text_table(spark, data_dir, "join_input"))
    return split_partials(steps.join(run))


@frees_scratch
def calculate_step(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Merge each trigram's saved lookups and compute its probability using the saved corpus total."""
    run = Run(spark, resolve_output_dir(spark, out))
    lines = read_text_table(spark, data_dir, "calculate_input")
    is_total = F.col("file_name") == TOTAL_FILE
    steps.adopt(run, "join", lines.where(~is_total), lines.where(is_total))
    return steps.calculate(run)


@frees_scratch
def sort_step(
    spark: SparkSession, data_dir: str, out: str | None = None, single_file: bool = True
) -> DataFrame:
    """Sort saved probabilities, deduplicating on context and probability. Writes a single file by default."""
    run = Run(spark, resolve_output_dir(spark, out)).configure(
        RunSettings(ties="collapse", single_file=single_file)
    )
    steps.adopt(run, "calculate", read_text_table(spark, data_dir, "sort_input"))
    steps.sort(run)
    return steps.result(run)


@frees_scratch
def validate_corpus_lines(
    spark: SparkSession, data_dir: str, out: str | None = None, strict: bool = False
) -> DataFrame:
    """Quarantine malformed lines in the text corpus and report validation results per file."""
    output_dir = f"{resolve_output_dir(spark, out)}/validated"
    return intake.validate_corpus(
        read_text_table(spark, data_dir, "corpus_lines"), output_dir, strict=strict
    )


@frees_scratch
def convert_sequence_corpus(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert the SequenceFile corpus to a typed Parquet table partitioned by decade."""
    corpus_path = unpack_sequence_files(spark, data_dir)
    return intake.convert_corpus(
        spark, corpus_path, f"{resolve_output_dir(spark, out)}/converted"
    )


@frees_scratch
def export_sequence_corpus(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Export the yearly corpus as block-compressed SequenceFiles and return the records read back from them."""
    schema = SCHEMAS["yearly_ngrams"] | dict.fromkeys(export.COUNTS, "bigint")
    ngrams = read_columns(spark, table_path(data_dir, "yearly_ngrams"), schema)
    return export.export_sequence_files(
        ngrams, f"{resolve_output_dir(spark, out)}/sequences"
    )


@frees_scratch
def step_record_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reduce input records for each step of a run over the SequenceFile corpus."""
    return audits.count_records_by_stage(
        parse_records(
            read_text_table(spark, data_dir, "sequence_records"), on_malformed="drop"
        )
    )
