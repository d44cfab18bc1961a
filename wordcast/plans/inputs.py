"""Input loaders and path helpers shared by most jobs."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from wordcast.functions.text import TRIGRAM
from wordcast.operators.counting import NgramCounts, count_order
from wordcast.operators.model import build_defined_model
from wordcast.operators.records import to_weighted_rows
from wordcast.sources.corpus import write_sequencefile, write_text
from wordcast.sources.scratch import create_scratch_folder
from wordcast.sources.tables import read_table, spread

# The `file_name` value in the archived `calculate_input` table that identifies the corpus total.
TOTAL_FILE = "C0"

_counts_path: ContextVar[str | None] = ContextVar("reused_counts", default=None)


@contextmanager
def reusing_counts(counts: str | None) -> Iterator[None]:
    """Make jobs in this block load the `counts` written by `build_model_table` instead of recounting the corpus.

    The caller must ensure the counts come from the same corpus. Jobs that need row-level data still read the corpus.
    """
    token = _counts_path.set(counts)
    try:
        yield
    finally:
        _counts_path.reset(token)


def resolve_output_dir(spark: SparkSession, out: str | None) -> str:
    return out.rstrip("/") if out else create_scratch_folder(spark).path


def corpus_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of the yearly corpus, with their weight as `cnt`."""
    return to_weighted_rows(read_table(spark, data_dir, "yearly_ngrams"))


def load_corpus_counts(spark: SparkSession, data_dir: str) -> NgramCounts:
    return _load_reused_counts(spark) or NgramCounts.of_corpus(
        read_table(spark, data_dir, "yearly_ngrams")
    )


def load_corpus_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model of the yearly corpus, excluding rows with an undefined probability."""
    return build_defined_model(load_corpus_counts(spark, data_dir))


def load_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the unigram counts of the yearly corpus, as (word, cnt)."""
    return _load_counts_for_order(spark, data_dir, 1).withColumnRenamed("w1", "word")


def load_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the bigram counts of the yearly corpus, as (w1, w2, cnt)."""
    return _load_counts_for_order(spark, data_dir, 2)


def load_trigram_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the trigram counts of the yearly corpus, as (w1, w2, w3, cnt)."""
    return _load_counts_for_order(spark, data_dir, 3)


def _load_counts_for_order(spark: SparkSession, data_dir: str, n: int) -> DataFrame:
    reused_counts = _load_reused_counts(spark)
    return (
        reused_counts.order(*TRIGRAM[:n]).df
        if reused_counts
        else count_order(corpus_rows(spark, data_dir), n)
    )


def _load_reused_counts(spark: SparkSession) -> NgramCounts | None:
    path = _counts_path.get()
    return NgramCounts.load(spark, path) if path else None


def read_text_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of lines or free text, repartitioned across all cores because parsing is CPU-heavy per byte."""
    return spread(read_table(spark, data_dir, name))


def unpack_text_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived text corpus into a scratch folder of text files."""
    corpus_dir = f"{create_scratch_folder(spark).path}/corpus"
    write_text(read_text_table(spark, data_dir, "corpus_lines"), corpus_dir)
    return corpus_dir


def unpack_sequence_files(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived SequenceFile corpus into a scratch folder of SequenceFiles."""
    corpus_dir = f"{create_scratch_folder(spark).path}/corpus"
    write_sequencefile(read_text_table(spark, data_dir, "sequence_records"), corpus_dir)
    return corpus_dir
