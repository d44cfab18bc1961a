"""Jobs that expose each operator's intermediate output, for tracing the lineage of a count or probability."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import TRIGRAM
from wordcast.operators import audits, counting, model, ranking, records
from wordcast.operators.counting import NgramCounts
from wordcast.operators.ordering import add_row_numbers
from wordcast.plans.inputs import (
    TOTAL_FILE,
    resolve_output_dir,
    unpack_sequence_files,
    unpack_text_files,
    read_text_table,
)
from wordcast.sources import corpus, model_files, stages
from wordcast.sources.scratch import MaterializedTable
from wordcast.sources.tables import read_table


def read_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the lines of the text corpus from files, as a pipeline run does."""
    return corpus.read_text(spark, unpack_text_files(spark, data_dir)).select("line")


def read_sequencefile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of the SequenceFile corpus from files, as a pipeline run does."""
    return corpus.read_sequencefile(spark, unpack_sequence_files(spark, data_dir))


def parse_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the text corpus into an n-gram and a weight, dropping malformed lines."""
    return records.parse_records(
        read_text_table(spark, data_dir, "corpus_lines"), on_malformed="drop"
    )


def expand_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each record into one row per prefix, each with the record's weight."""
    return counting.expand_prefixes(parse_records(spark, data_dir)).select(
        "n", "gram", "cnt"
    )


def filter_alphabet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the prefixes whose tokens are all valid words."""
    return counting.filter_alphabet(expand_prefixes(spark, data_dir))


def ngram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the weights for each distinct prefix."""
    return counting.count_ngrams(filter_alphabet(spark, data_dir))


def corpus_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sum of the unigram counts."""
    return counting.compute_corpus_total(filter_alphabet(spark, data_dir))


def split_by_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unigram, bigram and trigram counts with one column per word, padding shorter n-grams with nulls."""
    counts_by_order = counting.split_by_order(_load_counts(spark, data_dir).grams.df)
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts_by_order
    ).select(*TRIGRAM, "cnt")


def join_middle_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trigram to the count of its second word."""
    return model.join_middle_word(*_load_trigrams_and_counts(spark, data_dir)).select(
        *TRIGRAM, "n3", "c1"
    )


def join_last_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trigram to the count of its third word."""
    return model.join_last_word(*_load_trigrams_and_counts(spark, data_dir)).select(
        *TRIGRAM, "n3", "n1"
    )


def join_context_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trigram to the count of its context bigram (w1, w2)."""
    return model.join_context_bigram(
        *_load_trigrams_and_counts(spark, data_dir)
    ).select(*TRIGRAM, "n3", "c2")


def join_suffix_bigram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each trigram to the count of its suffix bigram (w2, w3)."""
    return model.join_suffix_bigram(*_load_trigrams_and_counts(spark, data_dir)).select(
        *TRIGRAM, "n3", "n2"
    )


def attach_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the corpus total to each trigram row."""
    trigrams, counts = _load_trigrams_and_counts(spark, data_dir)
    return model.attach_total(trigrams.df, counts.total)


def interpolation_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigram with the interpolation weights of its bigram and trigram estimates."""
    features = model.trigram_features(_load_counts(spark, data_dir))
    return model.add_interpolation_weights(features).select(
        *TRIGRAM, "n2", "n3", "k2", "k3"
    )


def trigram_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trigram with its probability, unsorted."""
    return model.build_trigram_model(_load_counts(spark, data_dir)).select(
        *TRIGRAM, "p"
    )


def collapse_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the model to one row per context and probability."""
    return ranking.collapse_ties(trigram_probability(spark, data_dir))


def order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the rows of the model in its global sort order."""
    numbered = add_row_numbers(
        trigram_probability(spark, data_dir), ranking.model_order(), "line_no"
    )
    return numbered.select("line_no", *TRIGRAM, "p")


def build_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sorted model of the text corpus end to end, without intermediate stage files."""
    return model.build_model(parse_records(spark, data_dir))


def write_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write the model as a folder of globally sorted text files and read it back."""
    path = f"{resolve_output_dir(spark, out)}/model"
    model_files.write_model(trigram_probability(spark, data_dir), path)
    return model_files.read_model(spark, path)


def record_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reduce input records for each stage of a pipeline run over the text corpus."""
    return audits.count_records_by_stage(parse_records(spark, data_dir))


def merge_partials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge a run's saved partial join results into one row per trigram."""
    return model.merge_partials(
        stages.parse_stage(_read_saved_lines(spark, data_dir)["partials"], "partials")
    )


def stage_io(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Write cleaned copies of all four kinds of saved stage files and return their lines, labelled by `kind`."""
    out = resolve_output_dir(spark, out)
    stage_dfs = []
    for kind, lines in _read_saved_lines(spark, data_dir).items():
        stages.write_stage(stages.parse_stage(lines, kind), kind, f"{out}/{kind}")
        cleaned_lines = stages.format_stage(
            stages.read_stage(spark, kind, f"{out}/{kind}"), kind
        )
        stage_dfs.append(cleaned_lines.select(F.lit(kind).alias("kind"), "line"))
    return reduce(DataFrame.union, stage_dfs)


def _load_counts(spark: SparkSession, data_dir: str) -> NgramCounts:
    return NgramCounts.of(ngram_counts(spark, data_dir))


def _load_trigrams_and_counts(
    spark: SparkSession, data_dir: str
) -> tuple[MaterializedTable, NgramCounts]:
    counts = _load_counts(spark, data_dir)
    return counts.trigrams.renamed(*TRIGRAM, n3="cnt"), counts


def _read_saved_lines(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    join_output = read_table(spark, data_dir, "calculate_input")
    return {
        "counts": read_table(spark, data_dir, "join_input"),
        "total": join_output.where(F.col("file_name") == TOTAL_FILE),
        "partials": join_output.where(F.col("file_name") != TOTAL_FILE),
        "model": read_table(spark, data_dir, "sort_input"),
    }
