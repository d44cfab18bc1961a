"""Jobs that export the model in formats used by serving systems and decoders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.text import HEBREW, TRIGRAM
from wordcast.operators import backoff, serving
from wordcast.operators.joins import materialize_before_sort
from wordcast.operators.model import build_defined_model
from wordcast.plans.inputs import (
    load_corpus_counts,
    load_corpus_model,
    resolve_output_dir,
)
from wordcast.sources.arpa import write_arpa
from wordcast.sources.model_files import read_shards, write_indexed, write_shards
from wordcast.sources.scratch import frees_scratch, store
from wordcast.sources.stages import STAGE_FORMATS, parse_stage
from wordcast.sources.tables import read_table, save_table


@frees_scratch
def sort_model_into_shards(
    spark: SparkSession, data_dir: str, out: str | None = None, shards: int = 16
) -> DataFrame:
    """Export the saved probabilities as sorted shards with an index, keeping all tied rows."""
    model_dir = f"{resolve_output_dir(spark, out)}/model"
    saved_model = parse_stage(read_table(spark, data_dir, "sort_input"), "model")
    write_shards(
        serving.assign_shards(
            saved_model.groupBy(*TRIGRAM).agg(F.max("p").alias("p")), shards
        ),
        model_dir,
    )
    return read_shards(spark, model_dir)


@frees_scratch
def index_model_file(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write each trigram's highest-probability saved line to one sorted file and return a byte-offset index by context."""
    lines = read_table(spark, data_dir, "sort_input")
    stage_format = STAGE_FORMATS["model"]
    best_line = F.min(F.struct(F.isnull("p"), -F.col("p"), "line"))["line"].alias(
        "line"
    )
    valid_lines = lines.where(stage_format.usable(HEBREW)).select(
        "line", *stage_format.columns()
    )
    model = valid_lines.groupBy(*TRIGRAM).agg(F.max("p").alias("p"), best_line)
    return write_indexed(model, f"{resolve_output_dir(spark, out)}/indexed")


@frees_scratch
def export_encoded_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Write a `vocabulary` table with dense IDs and a `trigrams` table of sorted ID triples."""
    out = resolve_output_dir(spark, out)
    counts = load_corpus_counts(spark, data_dir)
    model = store(build_defined_model(counts).select(*TRIGRAM, "p"))
    vocabulary = store(
        serving.build_model_vocabulary(model.df, counts.words.df),
        at=f"{out}/vocabulary",
    )
    encoded = materialize_before_sort(
        serving.encode_model(model, vocabulary), vocabulary
    )
    return save_table(encoded.orderBy("id1", "id2", "id3"), f"{out}/trigrams")


@frees_scratch
def export_backoff_model(
    spark: SparkSession, data_dir: str, out: str | None = None, single_file: bool = True
) -> DataFrame:
    """Build a normalised Witten-Bell model from the counts and write it in ARPA format."""
    model = backoff.build_witten_bell_model(load_corpus_counts(spark, data_dir))
    return write_arpa(
        backoff.to_log10(model),
        f"{resolve_output_dir(spark, out)}/model.arpa",
        single_file,
    )


@frees_scratch
def prune_backoff_model(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    keep: float = 0.25,
    max_grams: int | None = None,
    single_file: bool = True,
) -> DataFrame:
    """Write the ARPA model, pruned by relative entropy to a fraction or fixed number of its bigrams and trigrams."""
    model = backoff.prune_by_entropy(
        backoff.build_witten_bell_model(load_corpus_counts(spark, data_dir)),
        keep,
        max_grams,
    )
    return write_arpa(
        backoff.to_log10(model),
        f"{resolve_output_dir(spark, out)}/pruned.arpa",
        single_file,
    )


@frees_scratch
def prune_model_to_half(
    spark: SparkSession, data_dir: str, out: str | None = None, keep: float = 0.5
) -> DataFrame:
    """Write the `keep` fraction of trigrams with the highest gain over the unigram and bigram estimates."""
    return save_table(
        serving.prune_by_gain(load_corpus_model(spark, data_dir), keep),
        f"{resolve_output_dir(spark, out)}/model",
    )


@frees_scratch
def quantize_model(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Quantize the probabilities to one-byte codes and write the `model` and `codebook` tables."""
    out = resolve_output_dir(spark, out)
    quantized, codebook = serving.quantize(load_corpus_model(spark, data_dir))
    return serving.dequantize(
        save_table(quantized, f"{out}/model"), save_table(codebook, f"{out}/codebook")
    )
