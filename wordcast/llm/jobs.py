"""Predefined jobs. Each applies one operator, with production settings, to a full table in a data directory."""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.llm.extraction import extract_text
from wordcast.llm.language import fit_languages, identify_languages
from wordcast.llm.mixing import assign_cyclic_weights, plan_mix
from wordcast.llm.near_duplicates import near_duplicate_groups
from wordcast.llm.packing import pack
from wordcast.llm.pii import replace_pii
from wordcast.llm.quality import score_quality
from wordcast.llm.similar_vectors import similar_vector_groups
from wordcast.llm.substrings import remove_repeats
from wordcast.llm.tokens import tokenize
from wordcast.llm.url_filter import apply_url_rules
from wordcast.llm.words import extract_words
from wordcast.sources.tables import create_literal_df, read_columns, spread, table_path

log = logging.getLogger(__name__)

DOCUMENTS = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
NUM_FOLDS = 5
# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.wordcast.surrogate.secret"
SOURCE_WEIGHTS = (3, 1, 2)
MIX_SHARE = 1.5
MAX_EPOCHS = 2
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 1
SEQUENCE_TOKENS = 4096


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word spans seen in an earlier document, and return word counts and a hash of the remaining words."""
    cleaned_df = remove_repeats(_read_documents(spark, data_dir), window=13).withColumn(
        "kept", extract_words("text")
    )
    return cleaned_df.select(
        "doc_id",
        (F.size("kept") + F.col("n_removed")).alias("n_words"),
        "n_removed",
        F.sha2(F.concat_ws(" ", "kept"), 256).alias("kept_sha256"),
    )


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with one fifth of the documents `held_out` from training for evaluation."""
    is_held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS == 0, F.lit(True)
    )
    docs = _read_documents(spark, data_dir, "lang").withColumn("held_out", is_held_out)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "ambiguous"
    )


def filter_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict for each page. URLs that match no rule are allowed."""
    rule_structs = F.array(*(F.struct(*map(F.lit, rule)) for rule in URL_RULES))
    rules_df = create_literal_df(spark, F.inline(rule_structs)).toDF(
        "host", "path", "verdict"
    )
    return apply_url_rules(_read_pages(spark, data_dir).drop("html"), rules_df).drop(
        "url"
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to a group, linking pairs with a cosine similarity of at least 0.95."""
    return similar_vector_groups(
        spark.read.parquet(table_path(data_dir, "embeddings")), threshold=0.95
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a group, linking pairs whose word bigrams have a Jaccard similarity of at least 0.8."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), shingle_words=2, threshold=0.8
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, and whether the document and its source pass the rules."""
    scored_df = score_quality(_read_documents(spark, data_dir, "source"), host="source")
    return scored_df.select(*scored_df.drop("n_lines").columns, "n_lines")


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences, with a checksum of its token ids."""
    chunks_df = tokenize_documents(_read_documents(spark, data_dir), tokenizer_dir)
    return pack(
        chunks_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def replace_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its PII replaced by surrogates, along with their positions."""
    return replace_pii(_read_documents(spark, data_dir), get_surrogate_key(spark))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extract_text(spread(_read_pages(spark, data_dir))).select(
        "page_id", "url", "text", n_chars, "n_shared_lines"
    )


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    plan_df = plan_training_mix(_read_documents(spark, data_dir, "source"))
    return plan_df.select("doc_id", "size", "source_size", "target", "taken", "source")


JOBS = (
    filter_urls,
    extract_main_text,
    predict_languages,
    apply_quality_rules,
    group_near_duplicates,
    group_similar_embeddings,
    remove_repeated_passages,
    replace_personal_data,
    mix_sources,
    pack_documents,
)


def plan_training_mix(docs: DataFrame) -> DataFrame:
    return plan_mix(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_SHARE, MAX_EPOCHS
    )


def tokenize_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize the documents. `tokenizer_dir` defaults to the TOKENIZER_DIR environment variable."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return tokenize(docs, tokenizer_path, EOS_TOKEN_ID, SEQUENCE_TOKENS, by_word=True)


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the session's secret for PII surrogates. If unset, a public default keeps trial runs reproducible."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        log.warning(
            "%s is not set, so anyone can test a guess against the surrogates",
            SURROGATE_KEY_SETTING,
        )
    return (secret or "public trial key").encode()


def _read_documents(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    schema = {name: DOCUMENTS[name] for name in ("doc_id", "text", *extra_columns)}
    return spread(read_columns(spark, table_path(data_dir, "documents"), schema))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_columns(spark, table_path(data_dir, "pages"), PAGES_SCHEMA)
