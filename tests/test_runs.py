"""Tests for end-to-end runs, individual steps, resuming and the CLI. The malformed lines are synthetic."""

from pathlib import Path

import pytest

from tests.support import (
    assert_rows_equal,
    get_file_mtimes,
    create_df,
    hebrew,
    to_tuples,
)
from tests.test_model import EXPECTED, RECORDS
from wordcast import cli
from wordcast.operators.records import MalformedCorpusError
from wordcast.runs import intake, steps
from wordcast.runs.corpora import Corpus, count_corpora
from wordcast.runs.run import STEPS, Run
from wordcast.sources.corpus import write_sequencefile
from wordcast.sources.files import HadoopFileSystem

LINES = [hebrew(f"{ngram}\t{weight}") for ngram, weight in RECORDS]
MODEL = [
    (line_no, *hebrew(row[0]).split(), row[-1])
    for line_no, row in enumerate(EXPECTED, 1)
]


@pytest.fixture
def corpus(tmp_path):
    corpus_dir = tmp_path / "corpus"
    corpus_dir.mkdir()
    (corpus_dir / "first.txt").write_text("\n".join(LINES[:8]), "utf-8")
    (corpus_dir / "second.txt").write_text("\n".join([*LINES[8:], "no tab"]), "utf-8")
    return str(corpus_dir)


@pytest.fixture
def root(tmp_path):
    return str(tmp_path / "runs")


def write_sequence_files(spark, output_dir, lines):
    write_sequencefile(
        create_df(spark, enumerate(lines), "record_key long, line string"),
        str(output_dir),
    )
    return str(output_dir)


def test_run_writes_step_outputs_and_single_sorted_file(spark, root, corpus):
    run = steps.start(spark, root, corpus, "text", "first")

    assert_rows_equal(steps.result(run), MODEL)
    output_lines = Path(run.finished("sort").output).read_text("utf-8").splitlines()
    assert (output_lines[0], output_lines[-1]) == (
        hebrew("a a a") + "\t0.7501602887109409",
        hebrew("d e b") + "\tNaN",
    )
    assert Path(root, "first", "C0").read_text() == "35\n"
    assert [spark.read.text(run.finished(step).output).count() for step in STEPS] == [
        22,
        41,
        11,
        11,
    ]
    assert_rows_equal(
        spark.read.parquet(run.finished("count").quarantine),
        [("second.txt", "no_tab", "no tab", 1)],
    )

    mtimes_before = get_file_mtimes(Path(root))
    steps.resume(Run(spark, root, "first"))
    with pytest.raises(FileExistsError):
        steps.count(run)
    with pytest.raises(ValueError, match="other settings"):
        steps.start(spark, root, corpus, "text", "first", ties="collapse")
    assert get_file_mtimes(Path(root)) == mtimes_before


@pytest.mark.parametrize("lost_file", [*(f"{step}/FINISHED" for step in STEPS), "C0"])
def test_run_interrupted_at_any_step_resumes_by_id(
    spark, root, corpus, monkeypatch, lost_file
):
    original_create_note = HadoopFileSystem.create_note

    def fail_on_lost_file(fs, path, text):
        if path.endswith(lost_file):
            raise ConnectionError("the cluster went away")
        original_create_note(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(HadoopFileSystem, "create_note", fail_on_lost_file)
        steps.start(spark, root, corpus, "text", "stopped")
    assert not Run(spark, root, "stopped").is_finished("sort")

    mtimes_before = get_file_mtimes(Path(root))
    assert_rows_equal(steps.result(steps.resume(Run(spark, root, "stopped"))), MODEL)
    assert mtimes_before.items() <= get_file_mtimes(Path(root)).items()


def test_strict_run_fails_on_malformed_line(spark, root, corpus):
    with pytest.raises(MalformedCorpusError):
        steps.start(spark, root, corpus, "text", "strict", strict=True)
    assert not any(map(Run(spark, root, "strict").is_finished, STEPS))


@pytest.mark.parametrize(
    ("file_format", "run_id"), [("csv", "fine"), ("text", "../outside")]
)
def test_rejects_invalid_format_or_run_id_before_writing(
    spark, root, corpus, file_format, run_id
):
    with pytest.raises(ValueError):
        steps.start(spark, root, corpus, file_format, run_id)
    assert not Path(root).exists()


def test_missing_corpus_path_does_not_reserve_run_id(spark, root, corpus):
    with pytest.raises(FileNotFoundError):
        steps.create(spark, root, f"{corpus}/*.seq", "seq", "spring")
    assert (
        steps.count(
            steps.create(spark, root, f"{corpus}/f*.txt", "text", "spring")
        ).total
        == 15
    )


def test_step_quarantines_malformed_input(spark, root):
    run = Run(spark, root)
    with pytest.raises(FileNotFoundError, match="count step"):
        steps.join(run)
    count_lines = [
        hebrew("a b c\t7"),
        hebrew("a b\t10"),
        hebrew("a b\t1"),
        hebrew("a b"),
    ]
    steps.adopt(run, "count", create_df(spark, zip(count_lines), "line string"))
    steps.join(run)
    assert (hebrew("a b c\t-1 -1 10 -1 7"),) in to_tuples(
        spark.read.text(run.finished("join").output)
    )
    assert_rows_equal(
        spark.read.parquet(run.finished("join").quarantine).select("line"),
        [(hebrew("a b"),)],
    )


def test_cli_runs_steps_individually(spark, tmp_path, root, capsys):
    corpus = write_sequence_files(
        spark,
        tmp_path / "seq",
        [f"{ngram}\t1999\t{weight}" for ngram, weight in RECORDS],
    )
    run_args = ["--root", root, "--run-id", "manual"]
    settings_args = [
        "--format",
        "seq",
        "--count-field",
        "2",
        "--alphabet",
        "a-z",
        "--ties",
        "collapse",
    ]
    assert cli.main(["count", corpus, *run_args, *settings_args]) == 0
    assert cli.main(["sort", *run_args]) == 1
    assert "has not finished its calculate step" in capsys.readouterr().err
    assert [cli.main([step, *run_args]) for step in STEPS[1:]] == [0, 0, 0]

    model_path = Path(capsys.readouterr().out.splitlines()[-1].removeprefix("model: "))
    output_trigrams = [
        line.partition("\t")[0] for line in model_path.read_text().splitlines()
    ]
    assert output_trigrams == [
        row[0] for row in EXPECTED if row[0] not in ("b c y", "d e b")
    ]


def test_cli_resumes_run_from_external_step_output(spark, tmp_path, root):
    slots = ["10 -1 -1 -1 7", "-1 7 -1 -1 7", "-1 -1 10 -1 7", "-1 -1 -1 9 7"]
    (tmp_path / "joined.txt").write_text("".join(f"a b c\t{line}\n" for line in slots))
    (tmp_path / "total.txt").write_text("35")
    run_args = ["--root", root, "--run-id", "adopted"]
    input_args = [
        f"{tmp_path}/joined.txt",
        "--total",
        f"{tmp_path}/total.txt",
        "--alphabet",
        "a-z",
    ]
    assert (
        cli.main(["adopt", "join", *input_args, *run_args])
        == cli.main(["resume", *run_args])
        == 0
    )
    assert_rows_equal(
        steps.result(Run(spark, root, "adopted")),
        [(1, "a", "b", "c", 0.7091451514562028)],
    )


def test_validation_writes_valid_and_quarantined_lines_atomically(
    spark, tmp_path, monkeypatch
):
    rows = [
        ("a.txt", "a  \t+1\tmore"),
        ("b.txt", "b\t2"),
        ("b.txt", "b\tx"),
        ("b.txt", "b\tx"),
    ]
    lines_df = create_df(spark, rows, "file_name string, line string")
    with pytest.raises(MalformedCorpusError):
        intake.validate_corpus(lines_df, f"{tmp_path}/checked", strict=True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(intake, "write_text", lambda *_: 1 / 0)
        intake.validate_corpus(lines_df, f"{tmp_path}/checked")
    assert not any(tmp_path.iterdir())

    report_df = intake.validate_corpus(lines_df, f"{tmp_path}/checked")
    assert_rows_equal(
        report_df,
        [
            ("a.txt", "ok", 1, True),
            ("b.txt", "ok", 1, False),
            ("b.txt", "bad_weight", 2, False),
        ],
    )
    assert_rows_equal(
        spark.read.text(f"{tmp_path}/checked/sound"), [("a  \t+1\tmore",), ("b\t2",)]
    )
    assert_rows_equal(
        spark.read.parquet(f"{tmp_path}/checked/quarantine"),
        [("b.txt", "bad_weight", "b\tx", 2)],
    )


def test_conversion_partitions_by_decade_and_is_idempotent(spark, tmp_path):
    corpus = write_sequence_files(
        spark,
        tmp_path / "seq",
        ["a b \t1999\t3\t2\t1", "a\t7\t1\t1\t1", "a\tx\t1\t1\t1", None],
    )
    output_dir = tmp_path / "converted"
    expected = [(0, "a b", 2, 1999, 3, 2, 1, 1990), (1, "a", 1, 7, 1, 1, 1, 0)]
    assert_rows_equal(intake.convert_corpus(spark, corpus, str(output_dir)), expected)
    assert sorted(path.name for path in (output_dir / "table").iterdir()) == [
        "decade=0",
        "decade=1990",
    ]
    assert_rows_equal(
        spark.read.parquet(f"{output_dir}/quarantine"),
        [(2, "bad_year", "a\tx\t1\t1\t1"), (3, "empty", "")],
    )

    mtimes_before = get_file_mtimes(output_dir)
    assert_rows_equal(intake.convert_corpus(spark, corpus, str(output_dir)), expected)
    assert get_file_mtimes(output_dir) == mtimes_before


def test_each_corpus_has_its_own_format_count_field_and_quarantine(
    spark, tmp_path, corpus
):
    yearly_path = write_sequence_files(
        spark, tmp_path / "seq", [hebrew("a") + "\tany year\t6", hebrew("a\t1999")]
    )
    corpora = [
        Corpus("plain", corpus, "text"),
        Corpus("yearly", yearly_path, "seq", count_field=2),
    ]
    counts = count_corpora(spark, corpora, f"{tmp_path}/quarantine")
    assert counts["plain"].count() == 22
    assert_rows_equal(counts["yearly"], [(1, hebrew("a"), 6)])
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").select(
        "corpus", "verdict"
    )
    assert_rows_equal(quarantined_df, [("plain", "no_tab"), ("yearly", "bad_weight")])
