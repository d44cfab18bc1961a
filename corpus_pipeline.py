"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_FOLDER RESULT_FOLDER

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but the last return
the `documents` schema. Handling of nulls, duplicate rows and other edge cases follows the underlying operator. Extra
columns are dropped, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.frames import save
from wordcast.llm.jobs import (
    DOCUMENTS,
    SEQUENCE_TOKENS,
    get_surrogate_key,
    tokenize_documents,
    plan_training_mix,
)
from wordcast.llm.language import fit_languages, identify_languages
from wordcast.llm.mixing import apply_mix
from wordcast.llm.near_duplicates import drop_near_duplicates
from wordcast.llm.packing import pack
from wordcast.llm.pii import replace_pii
from wordcast.session import get_spark_session
from wordcast.sources.tables import read_columns, spread, table_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters (including null text) or whose language is ambiguous.

    The model is trained on the input's `lang` labels. Unlabeled documents are classified like any other.
    """
    docs = docs.select(*DOCUMENTS)
    return (
        identify_languages(docs, fit_languages(docs))
        .where(~F.col("rejected"))
        .select(*DOCUMENTS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group (Jaccard similarity >= 0.8 on five-word shingles).

    Duplicate rows are kept once. Documents with no words or a null doc_id are never grouped and are retained.
    """
    return drop_near_duplicates(docs.select(*DOCUMENTS), shingle_words=5, threshold=0.8)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values. All rows are retained, and null text stays null."""
    return _recompute_char_counts(
        replace_pii(docs.select(*DOCUMENTS), get_surrogate_key(spark))
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source, including null, to its target share. Drop documents with no words.

    Repeated documents keep their doc_id. The document that crosses a source's budget is truncated at the limit.
    """
    return _recompute_char_counts(apply_mix(plan_training_mix(docs.select(*DOCUMENTS))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk's token `ids` and position in a training sequence. Null text is treated as empty."""
    return pack(tokenize_documents(docs), SEQUENCE_TOKENS).withColumn(
        "ids_crc32", F.crc32("ids")
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("pii_surrogates", replace_personal_data),
    ("source_mixing", mix_to_weights),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`. Each result is written as Parquet to the checkpoint directory and read back."""
    docs = spread(read_columns(spark, table_path(sf_dir, "documents"), DOCUMENTS))
    prev_checkpoint = None
    for _, stage in STAGES:
        checkpoint = save(stage(spark, docs, sf_dir))
        if prev_checkpoint:
            prev_checkpoint.discard()
        docs, prev_checkpoint = checkpoint.df, checkpoint
    return docs


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(*DOCUMENTS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument("data", help="the folder that holds documents.parquet")
    parser.add_argument("result", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_spark_session(), arguments.data).write.parquet(arguments.result)
