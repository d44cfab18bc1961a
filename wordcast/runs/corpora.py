"""Count n-grams in multiple corpora stored in different formats."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import HEBREW, TRIGRAM
from wordcast.operators.counting import count_records, count_rows
from wordcast.operators.records import split_records_and_rejects, to_weighted_rows
from wordcast.sources.corpus import FORMATS, read_corpus
from wordcast.sources.tables import read_columns, spread

_SUPPORTED_FORMATS = (*FORMATS, "lines", "columns")
_TRIGRAM_SCHEMA = {**dict.fromkeys(TRIGRAM, "string"), "match_count": "bigint"}


@dataclass(frozen=True)
class Corpus:
    """A corpus source: 'text' or 'seq' files, or a Parquet table of raw 'lines' or of w1, w2, w3 'columns'.

    `count_field` is the index of the tab-separated weight field. The 'columns' format uses `match_count` instead.
    """

    name: str
    path: str
    file_format: str
    count_field: int = 1

    def __post_init__(self) -> None:
        if self.file_format not in _SUPPORTED_FORMATS:
            raise ValueError(
                f"the format must be one of {_SUPPORTED_FORMATS}, not {self.file_format!r}"
            )
        if not self.name.isidentifier():
            raise ValueError(
                f"the name of a corpus names a column, so it cannot be {self.name!r}"
            )


def count_corpora(
    spark: SparkSession,
    corpora: Sequence[Corpus],
    quarantine_path: str,
    alphabet: str = HEBREW,
) -> dict[str, DataFrame]:
    """Return unigram, bigram and trigram counts per corpus. Quarantine malformed lines, partitioned by `corpus`."""
    if len({corpus.name for corpus in corpora}) < len(corpora):
        raise ValueError("every corpus needs a name of its own")
    counts = {}
    for corpus in corpora:
        if corpus.file_format == "columns":
            counts[corpus.name] = count_rows(
                to_weighted_rows(read_columns(spark, corpus.path, _TRIGRAM_SCHEMA)),
                alphabet,
            )
        else:
            records, rejected = split_records_and_rejects(
                _read_corpus_lines(spark, corpus), corpus.count_field
            )
            rejected.write.parquet(f"{quarantine_path}/corpus={corpus.name}")
            counts[corpus.name] = count_records(records, alphabet, longest=3)
    return counts


def _read_corpus_lines(spark: SparkSession, corpus: Corpus) -> DataFrame:
    if corpus.file_format == "lines":
        return spread(read_columns(spark, corpus.path, {"line": "string"})).withColumn(
            "file_name", F.lit(corpus.path)
        )
    return read_corpus(spark, corpus.path, corpus.file_format)
