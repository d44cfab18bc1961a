"""Build trigram next-word models and analyse n-gram corpora on Spark."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from typing import Any, get_args, get_type_hints

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from wordcast.functions.text import HEBREW, LETTERS
from wordcast.operators.ranking import TIE_MODES
from wordcast.plans.catalog import JOBS
from wordcast.plans.inputs import reusing_counts
from wordcast.runs import steps
from wordcast.runs.run import STEPS, Run, RunSettings
from wordcast.session import get_spark_session
from wordcast.sources.corpus import FORMATS, read_text

_ALPHABETS = {"hebrew": HEBREW, "letters": LETTERS}
_RUN_COMMANDS = {
    "run": (steps.resume, "count, join, calculate and sort a corpus"),
    "count": (steps.count, "count a corpus and stop"),
    "join": (steps.join, "attach word and pair counts to a run's trigrams"),
    "calculate": (steps.calculate, "compute a run's probabilities"),
    "sort": (steps.sort, "write a run's ordered model"),
    "resume": (steps.resume, "finish a run that stopped"),
}
_CORPUS_COMMANDS = ("run", "count")


def main(argv: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("wordcast").setLevel(logging.INFO)
    try:
        options.action(options)
    except (AnalysisException, OSError, ValueError) as error:
        print(f"wordcast: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wordcast", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    for name, (_, help_text) in _RUN_COMMANDS.items():
        subparser = subparsers.add_parser(name, help=help_text)
        subparser.add_argument(
            "--root", required=True, help="the folder that holds all runs"
        )
        subparser.add_argument("--run-id", required=name not in _CORPUS_COMMANDS)
        subparser.set_defaults(action=_execute_run_command)
        if name in _CORPUS_COMMANDS:
            _add_corpus_arguments(subparser)

    adopt_parser = subparsers.add_parser(
        "adopt", help="start a run from a step's files that were made elsewhere"
    )
    adopt_parser.add_argument(
        "step", choices=STEPS[:-1], help="the step whose output the files are"
    )
    adopt_parser.add_argument("files", help="the folder of text files")
    adopt_parser.add_argument(
        "--total", help="the file with the corpus total, for a run without counts"
    )
    adopt_parser.add_argument(
        "--root", required=True, help="the folder that holds all runs"
    )
    adopt_parser.add_argument("--run-id")
    _add_model_arguments(adopt_parser)
    adopt_parser.set_defaults(action=_adopt_step_output)

    subparsers.add_parser("jobs", help="list the ready-made jobs").set_defaults(
        action=_list_jobs
    )
    job_parser = subparsers.add_parser(
        "job", help="run a ready-made job on a data folder"
    )
    job_parser.add_argument("name", choices=JOBS, metavar="NAME")
    job_parser.add_argument("--data", required=True, help="the folder of input tables")
    job_parser.add_argument(
        "--counts",
        help="the counts of an earlier build_model_table, to use instead of recounting",
    )
    job_parser.add_argument(
        "--result",
        help="write the result to this new Parquet table instead of showing its start",
    )
    job_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the job",
    )
    job_parser.set_defaults(action=_run_job)
    return parser


def _add_corpus_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("corpus", help="the folder of corpus files")
    parser.add_argument("--format", choices=FORMATS, required=True)
    parser.add_argument(
        "--count-field", type=int, default=1, help="the tab field that holds the weight"
    )
    parser.add_argument(
        "--strict", action="store_true", help="fail on a malformed line"
    )
    _add_model_arguments(parser)


def _add_model_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--alphabet",
        default="hebrew",
        help="hebrew, letters, or a range of letters such as a-z",
    )
    parser.add_argument(
        "--ties",
        choices=TIE_MODES,
        default="keep",
        help="what to do with equally likely words",
    )
    parser.add_argument(
        "--parts",
        action="store_true",
        help="leave the model as ordered parts, not as one file",
    )


def _execute_run_command(options: argparse.Namespace) -> None:
    spark = get_spark_session(options.master)
    run = (
        _create_run(spark, options)
        if options.command in _CORPUS_COMMANDS
        else Run(spark, options.root, options.run_id)
    )
    print(f"run id: {run.run_id}")
    handler, _ = _RUN_COMMANDS[options.command]
    handler(run)
    if run.is_finished("sort"):
        print(f"model: {run.finished('sort').output}")


def _create_run(spark: SparkSession, options: argparse.Namespace) -> Run:
    settings = {
        "count_field": options.count_field,
        "strict": options.strict,
        **_get_model_settings(options),
    }
    return steps.create(
        spark, options.root, options.corpus, options.format, options.run_id, **settings
    )


def _adopt_step_output(options: argparse.Namespace) -> None:
    spark = get_spark_session(options.master)
    lines_df = read_text(spark, options.files)
    total_df = read_text(spark, options.total) if options.total else None
    run = Run(spark, options.root, options.run_id).configure(
        RunSettings(**_get_model_settings(options))
    )
    print(f"run id: {run.run_id}")
    steps.adopt(run, options.step, lines_df, total_df)


def _get_model_settings(options: argparse.Namespace) -> dict[str, Any]:
    alphabet = _ALPHABETS.get(options.alphabet, options.alphabet)
    return {
        "alphabet": alphabet,
        "ties": options.ties,
        "single_file": not options.parts,
    }


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in JOBS.items():
        parameters = "".join(
            f" [{key}={default}]" for key, default in _get_job_parameters(name).items()
        )
        print(f"{name}{parameters}\n    {inspect.getdoc(job)}")


def _run_job(options: argparse.Namespace) -> None:
    settings = dict(_parse_setting(options.name, setting) for setting in options.set)
    with reusing_counts(options.counts):
        result_df = JOBS[options.name](
            get_spark_session(options.master), options.data, **settings
        )
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show()


def _get_job_parameters(job_name: str) -> dict[str, Any]:
    parameters = inspect.signature(JOBS[job_name]).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_setting(job_name: str, setting: str) -> tuple[str, Any]:
    name, _, raw_value = setting.partition("=")
    defaults = _get_job_parameters(job_name)
    if name not in defaults:
        raise ValueError(
            f"{job_name} has no parameter {name!r}; it takes: {', '.join(defaults) or 'none'}"
        )
    type_hint = get_type_hints(JOBS[job_name])[name]
    value_type, *_ = get_args(type_hint) or [type_hint]
    return name, (
        bool(json.loads(raw_value.lower()))
        if value_type is bool
        else value_type(raw_value)
    )
