"""Data quality reports for corpora, count tables and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.fields import OK
from wordcast.functions.numbers import argmax_label, coalesce_zero, sum_where
from wordcast.functions.text import (
    CONTEXT,
    HEBREW,
    TRIGRAM,
    fullmatch,
    split_gram,
    is_word,
    without_last_word,
)
from wordcast.operators.counting import NgramCounts, count_records
from wordcast.sources.scratch import store

# The cantillation marks, vowel points and punctuation that can appear within Hebrew words.
_HEBREW_DIACRITICS = r"\x{0591}-\x{05C7}"


def summarize_verdicts_by_file(verdict_counts: DataFrame) -> DataFrame:
    """Sum (file_name, verdict, copies) rows by file and verdict, and flag files in which every line is valid."""
    file_ok = F.bool_and(F.col("verdict") == OK).over(Window.partitionBy("file_name"))
    line_counts = verdict_counts.groupBy("file_name", "verdict").agg(
        F.sum("copies").alias("line_count")
    )
    return line_counts.withColumn("file_ok", file_ok)


def count_records_by_stage(records: DataFrame, alphabet: str = HEBREW) -> DataFrame:
    """Count the records that each pipeline stage would reduce for this corpus, as (stage, records).

    Giving each record a weight of 1 yields, in a single pass, both the prefixes processed by the count stage and
    the distinct n-grams processed by later stages.
    """
    counts = count_records(
        records.groupBy("ngram").agg(F.count("*").alias("cnt")), alphabet
    )
    n = F.col("n")
    w1, w2, w3 = split_gram("gram", TRIGRAM)
    num_lookups = 4 - (w2 == w3).cast("long") - ((w1 == w2) & (w2 == w3)).cast("long")
    stages = {
        "count": coalesce_zero(F.sum("cnt")) + sum_where(n == 1, "cnt"),
        "join": sum_where(n == 3, num_lookups) + F.count_if(n != 3),
        "calculate": sum_where(n == 3, num_lookups),
        "sort": F.count_if(n == 3),
    }
    stages["total"] = sum(stages.values())
    stage_counts = counts.agg(
        *(count_expr.alias(stage) for stage, count_expr in stages.items())
    )
    return stage_counts.unpivot([], list(stages), "stage", "records")


def summarize_filter_losses(df: DataFrame) -> DataFrame:
    """Count weighted corpus rows truncated by the Hebrew filter, by position and kind of the first invalid token."""
    token_no = F.coalesce(
        *(
            F.when(~F.coalesce(is_word(w), F.lit(False)), position)
            for position, w in enumerate(TRIGRAM, 1)
        ),
        F.lit(0),
    )
    token = F.col("token")
    has_letter = token.rlike(f"[{HEBREW}]")
    kind = (
        F.when(F.col("token_no") == 0, "accepted")
        .when(token.isNull() | (token == ""), "missing")
        .when(has_letter & is_word(token, HEBREW + _HEBREW_DIACRITICS), "pointed")
        .when(has_letter, "mixed")
        .when(fullmatch(token, "[0-9]++"), "number")
        .when(fullmatch(token, "[A-Za-z]++"), "latin")
        .otherwise("other")
    )
    losses = (
        df.withColumn("token_no", token_no)
        .withColumn("token", F.get(F.array(*TRIGRAM), F.col("token_no") - 1))
        .groupBy("token_no", kind.alias("kind"))
        .agg(F.count("*").alias("row_count"), F.sum("cnt").alias("weight"))
    )
    losses = store(losses, weight=F.sum("weight"))
    return losses.df.withColumn(
        "share", F.col("weight") / F.lit(losses.facts["weight"])
    )


def audit_counts(saved_counts: DataFrame) -> DataFrame:
    """Find inconsistencies in saved (n, gram, cnt) rows, returning one row per n-gram and problem.

    'repeated' and 'conflicting' n-grams have duplicate rows, with equal and differing counts respectively. A 'missing'
    n-gram has no row although a longer n-gram extends it. A 'too_small' count is below the sum of its extensions.
    """
    ngrams = saved_counts.groupBy("n", "gram").agg(
        F.max("cnt").alias("cnt"),
        F.min("cnt").alias("smallest"),
        F.count("*").alias("lines"),
    )
    ngrams = store(ngrams).df
    extensions = (
        ngrams.where(F.col("n") > 1)
        .groupBy(without_last_word("gram").alias("gram"))
        .agg(F.sum("cnt").alias("extension_sum"))
    )
    cnt = F.col("cnt")
    checks = {
        "repeated": (F.col("lines") > 1) & (F.col("smallest") == cnt),
        "conflicting": F.col("smallest") < cnt,
        "missing": cnt.isNull(),
        "too_small": cnt < F.col("extension_sum"),
    }
    problem = F.explode(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return (
        ngrams.join(extensions, "gram", "full")
        .select(
            "gram",
            problem.alias("problem"),
            "cnt",
            coalesce_zero("extension_sum").alias("extension_sum"),
        )
        .where(F.isnotnull("problem"))
    )


def find_missing_lookups(counts: NgramCounts) -> DataFrame:
    """Find second and third trigram words that have no unigram count, and report how many trigrams are affected."""
    trigrams = counts.trigrams.df
    middle_word_stats = (
        trigrams.groupBy(*CONTEXT)
        .agg(F.count("*").alias("trigrams"), F.sum("cnt").alias("cnt"))
        .groupBy(F.col("w2").alias("word"))
        .agg(
            F.sum("trigrams").alias("as_middle"),
            F.count("*").alias("contexts_lost"),
            F.sum("cnt").alias("weight_lost"),
        )
    )
    last_word_stats = trigrams.groupBy(F.col("w3").alias("word")).agg(
        F.count("*").alias("as_last")
    )
    return (
        middle_word_stats.join(last_word_stats, "word", "full")
        .join(counts.words.df, "word", "anti")
        .select("word", "as_middle", "as_last", "contexts_lost", "weight_lost")
        .fillna(0)
    )


def summarize_tie_losses(model: DataFrame) -> DataFrame:
    """For each tie, report the word `collapse_ties` would keep and the number and weight of rows it would drop."""
    lost_weight = F.sum("n3") - F.min_by("n3", "w3")
    return (
        model.groupBy(*CONTEXT, "p")
        .agg(
            F.min("w3").alias("kept_w3"),
            (F.count("*") - 1).alias("lost_rows"),
            lost_weight.alias("lost_weight"),
        )
        .where(F.col("lost_rows") > 0)
        .select(*CONTEXT, "kept_w3", "p", "lost_rows", "lost_weight")
    )


def context_profile(model: DataFrame) -> DataFrame:
    """Compute each context's continuation count, its weight with no third word, and the mass and entropy of `p`."""
    mass = F.sum("p")
    # The entropy of the normalized p/mass is log2(mass) - sum(p log2 p)/mass, which needs only one pass.
    entropy = F.log2(mass) - F.try_divide(F.sum(F.col("p") * F.log2("p")), mass)
    entropy = F.when(F.count("p") == 1, 0.0).when(
        mass.isNotNull(), F.greatest(entropy, F.lit(0.0))
    )
    return model.groupBy(*CONTEXT).agg(
        F.count("*").alias("continuations"),
        F.max("c2").alias("c2"),
        (F.max("c2") - F.sum("n3")).alias("unfinished"),
        mass.alias("mass"),
        entropy.alias("entropy_bits"),
    )


def compare_models(old: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two models per context: row counts, overlap, top words and the L1 distance of `p`.

    Rows with a null `p` are ignored, and duplicate trigrams within a model use their maximum `p`.
    """
    old, new = (
        model.select(*TRIGRAM, F.col("p").alias(name))
        for model, name in ((old, "old"), (new, "new"))
    )
    combined = (
        old.unionByName(new, allowMissingColumns=True)
        .groupBy(*TRIGRAM)
        .agg(F.max("old").alias("old"), F.max("new").alias("new"))
        .dropna(how="all", subset=["old", "new"])
    )
    return combined.groupBy(*CONTEXT).agg(
        F.count("old").alias("old_rows"),
        F.count("new").alias("new_rows"),
        F.count_if(F.isnotnull("old") & F.isnotnull("new")).alias("shared_rows"),
        argmax_label("w3", F.col("old")).alias("old_top"),
        argmax_label("w3", F.col("new")).alias("new_top"),
        F.sum(F.abs(coalesce_zero("old") - coalesce_zero("new"))).alias("distance"),
    )
