"""The four steps of a run. Each saves its output as text and can run on its own from the previous step's output.

Within one process, each step also passes its typed result to the next, which avoids re-parsing and re-aggregating.
"""

from __future__ import annotations

import logging
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.functions.smoothing import LOWER_SLOTS, SLOTS
from wordcast.functions.text import TRIGRAM
from wordcast.operators.counting import NgramCounts, compute_corpus_total, count_records
from wordcast.operators.model import (
    attach_total,
    join_slots,
    merge_partials,
    split_partials,
    add_trigram_probability,
)
from wordcast.operators.ranking import resolve_ties
from wordcast.operators.records import split_records_and_rejects
from wordcast.runs.run import StepAttempt, Run, RunSettings
from wordcast.sources.corpus import read_corpus, read_text, write_text
from wordcast.sources.files import HadoopFileSystem
from wordcast.sources.model_files import read_model, write_model, write_single_file
from wordcast.sources.scratch import store
from wordcast.sources.stages import (
    parse_stage,
    read_stage,
    get_invalid_lines,
    write_stage,
)

log = logging.getLogger(__name__)


def create(
    spark: SparkSession,
    root: str,
    corpus: str,
    file_format: str,
    run_id: str | None = None,
    **options: Any,
) -> Run:
    """Configure a run for a corpus directory without starting it. `options` are passed to `RunSettings`."""
    settings = RunSettings(corpus, file_format, **options)
    return Run(spark, root, run_id).configure(
        replace(settings, corpus=HadoopFileSystem(spark, corpus).locate(corpus))
    )


def start(
    spark: SparkSession,
    root: str,
    corpus: str,
    file_format: str,
    run_id: str | None = None,
    **options: Any,
) -> Run:
    """Create a run and execute all four steps."""
    return resume(create(spark, root, corpus, file_format, run_id, **options))


def resume(run: Run) -> Run:
    """Execute the steps after the last completed one. A failed step aborts the run; call this again to retry."""
    if run.is_finished("count"):
        restore_total(run)
    step_functions = {
        "count": count,
        "join": join,
        "calculate": calculate,
        "sort": sort,
    }
    upstream_args = ()
    for step in run.open_steps():
        log.info("run %s: starting the %s step", run.run_id, step)
        upstream_args = (step_functions[step](run, *upstream_args),)
    return run


def count(run: Run) -> NgramCounts:
    """Count every prefix of the corpus's n-grams, and save the counts and the total."""
    settings = run.settings()
    with run.attempt("count") as attempt:
        if settings.corpus is None:
            raise ValueError(f"run {run.run_id} has neither counts nor a corpus")
        lines = read_corpus(run.spark, settings.corpus, settings.file_format)
        records, rejected = split_records_and_rejects(
            lines, settings.count_field, settings.strict
        )
        rejected.write.parquet(attempt.quarantine)
        counts = NgramCounts.of(count_records(records, settings.alphabet))
        write_stage(counts.grams.df, "counts", attempt.output)
    _save_total(run, counts.total)
    return counts


def join(run: Run, counts: NgramCounts | None = None) -> DataFrame:
    """Join unigram and bigram counts to every trigram (null if unmatched) and save one line per lookup."""
    with run.attempt("join") as attempt:
        if counts is None:
            counts = NgramCounts.of(
                _deduplicate_counts(_load_step_output(run, "count", "counts", attempt))
            )
        trigrams = counts.trigrams.renamed(*TRIGRAM, n3="cnt")
        joined = store(
            join_slots(trigrams, counts, LOWER_SLOTS).select(*TRIGRAM, *SLOTS)
        ).df
        write_stage(split_partials(joined), "partials", attempt.output)
    return joined


def calculate(run: Run, joined: DataFrame | None = None) -> DataFrame:
    """Compute and save each trigram's probability. Return the probabilities with their input counts."""
    with run.attempt("calculate") as attempt:
        if joined is None:
            features = store(
                merge_partials(_load_step_output(run, "join", "partials", attempt))
            ).df
        else:
            features = joined.fillna(0, list(SLOTS))
        model = add_trigram_probability(
            attach_total(features, read_saved_total(run))
        ).drop("c0")
        write_stage(model, "model", attempt.output)
    return model


def sort(run: Run, model: DataFrame | None = None) -> None:
    """Sort the model and write it."""
    settings = run.settings()
    with run.attempt("sort") as attempt:
        if model is None:
            model = _load_step_output(run, "calculate", "model", attempt)
        write_model(
            resolve_ties(model, settings.ties), attempt.output, settings.single_file
        )


def result(run: Run) -> DataFrame:
    """Read a completed run's model as (line_no, w1, w2, w3, p) rows."""
    return read_model(run.spark, run.finished("sort").output)


def read_saved_counts(run: Run) -> DataFrame:
    return read_stage(
        run.spark, "counts", run.finished("count").output, run.settings().alphabet
    )


def read_saved_total(run: Run) -> int:
    """Return the maximum value in the run's total file, or 0 if none. A truncated copy can only be smaller."""
    if not run.files.exists(run.total_path):
        raise FileNotFoundError(
            f"run {run.run_id} has no total; resuming the run restores it from the counts"
        )
    return (
        read_stage(run.spark, "total", run.total_path).agg(F.max("c0")).first()[0] or 0
    )


def restore_total(run: Run) -> None:
    """Recompute a missing total from the saved unigram counts."""
    if not run.files.exists(run.total_path):
        _save_total(
            run,
            compute_corpus_total(_deduplicate_counts(read_saved_counts(run)))
            .first()
            .c0,
        )


def adopt(
    run: Run, step: str, lines: DataFrame, total_lines: DataFrame | None = None
) -> None:
    """Import externally produced raw lines as a step's completed output, and optionally import the total."""
    with run.attempt(step) as attempt:
        write_text(lines, attempt.output)
        if total_lines is not None:
            write_single_file(total_lines, run.total_path)


def _save_total(run: Run, total: int) -> None:
    run.files.create_note(run.total_path, f"{total}\n")


def _load_step_output(
    run: Run, step: str, stage: str, attempt: StepAttempt
) -> DataFrame:
    """Parse an earlier step's output into typed rows, writing invalid lines to the attempt's quarantine."""
    alphabet = run.settings().alphabet
    lines = read_text(run.spark, run.finished(step).output)
    get_invalid_lines(lines, stage, alphabet).write.parquet(attempt.quarantine)
    return parse_stage(lines, stage, alphabet)


def _deduplicate_counts(counts: DataFrame) -> DataFrame:
    """Keep the maximum count per n-gram, since copied files may contain duplicate or truncated lines."""
    return counts.groupBy("n", "gram").agg(F.max("cnt").alias("cnt"))
