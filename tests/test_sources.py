"""Tests for input tables, corpus files, stage files and sorted model files."""

import random
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, create_df, run_sql, to_tuples
from wordcast.plans import inputs_sql
from wordcast.plans.inspection import stage_io
from wordcast.session import configured
from wordcast.sources import corpus, model_files, stages
from wordcast.sources.files import HadoopFileSystem
from wordcast.sources.scratch import (
    get_checkpoint_root,
    frees_scratch,
    scratch_scope,
    store,
)
from wordcast.sources.tables import read_table, spread

MODEL_SCHEMA = "w1 string, w2 string, w3 string, p double"


def test_read_table_rejects_missing_or_mistyped_columns(spark, tmp_path):
    create_df(spark, [(1,)], "w1 int").write.parquet(f"{tmp_path}/word_pairs.parquet")
    with pytest.raises(
        ValueError,
        match="w1 must be string but is int; w2 must be string but is missing",
    ):
        read_table(spark, str(tmp_path), "word_pairs")


def test_text_files_preserve_quotes_boms_and_unicode_separators(spark, tmp_path):
    lines = [("\ufeffa\t1",), ('" a\t2',), ("a\\\t\u2028\x85",), ("",), ("\ufeffb\t1",)]
    corpus.write_text(
        create_df(spark, lines, "line string").coalesce(1), f"{tmp_path}/text"
    )
    assert_rows_equal(
        corpus.read_corpus(spark, f"{tmp_path}/text", "text").select("line"), lines
    )


def test_sequence_files_always_use_long_writable_keys(spark, tmp_path):
    records = [(1, "a\t1"), (2**40, "\u05d0 \U0001d51e\t2"), (-1, ""), (1, "a\t1")]
    corpus.write_sequencefile(
        create_df(spark, records, "record_key long, line string").coalesce(1),
        f"{tmp_path}/seq",
    )
    header = (tmp_path / "seq" / "part-00000").read_bytes()[:80]
    assert b"io.LongWritable" in header and b"io.Text" in header
    assert_rows_equal(corpus.read_sequencefile(spark, f"{tmp_path}/seq"), records)


def test_block_compressed_sequence_file_is_read_in_multiple_splits(spark, tmp_path):
    rng = random.Random(0)
    records = [(2**33 + key, f"a b {rng.random()}\t{key}") for key in range(50_000)]
    codec = "org.apache.hadoop.io.compress.DefaultCodec"
    with hadoop_settings(spark, {"io.seqfile.compress.blocksize": "5000"}):
        spark.sparkContext.parallelize(records, 1).saveAsSequenceFile(
            f"{tmp_path}/seq", codec
        )
    # The two header flags before the codec name indicate compression and block compression.
    assert (
        b"\x01\x01" + bytes([len(codec)]) + codec.encode()
        in (tmp_path / "seq" / "part-00000").read_bytes()[:200]
    )
    rows = to_tuples(
        corpus.read_sequencefile(spark, f"{tmp_path}/seq").withColumn(
            "split", F.spark_partition_id()
        )
    )
    assert sorted(row[:2] for row in rows) == records
    assert len({row[2] for row in rows}) >= min(
        spark.sparkContext.defaultParallelism, 4
    )


@pytest.mark.parametrize(
    ("kind", "schema", "rows", "lines"),
    [
        (
            "counts",
            "n int, gram string, cnt long",
            [(4, "a b c d", 2**40)],
            ["a b c d\t1099511627776"],
        ),
        ("total", "c0 long", [(35,)], ["35"]),
        (
            "partials",
            "w1 string, w2 string, w3 string, c1 long, n1 long, c2 long, n2 long, n3 long",
            [("a", "b", "c", None, 0, 10, None, 7)],
            ["a b c\t-1 0 10 -1 7"],
        ),
        (
            "model",
            MODEL_SCHEMA,
            [("a", "b", "c", p) for p in (0.1 + 0.2, 1e-4, None, float("inf"))],
            [
                "a b c\t0.30000000000000004",
                "a b c\t1.0E-4",
                "a b c\tNaN",
                "a b c\t1.0E999",
            ],
        ),
    ],
)
def test_stage_files_round_trip(spark, tmp_path, kind, schema, rows, lines):
    stages.write_stage(create_df(spark, rows, schema), kind, f"{tmp_path}/stage")
    assert sorted(
        row.value for row in spark.read.text(f"{tmp_path}/stage").collect()
    ) == sorted(lines)
    assert set(
        to_tuples(stages.read_stage(spark, kind, f"{tmp_path}/stage", "a-z"))
    ) == set(rows)


def test_parse_stage_handles_very_long_ngram(spark):
    lines_df = create_df(spark, [(" ".join(["ab"] * 20_000) + "\t1",)], "line string")
    assert stages.parse_stage(lines_df, "counts", "a-z").first().n == 20_000


def test_cleaned_stage_files_contain_valid_lines(spark, odd_data):
    lines_by_kind = {kind: [] for kind in stages.STAGE_FORMATS}
    for kind, line in to_tuples(stage_io(spark, odd_data)):
        lines_by_kind[kind].append(line.split("\t"))

    def fetch_expected(query):
        return to_tuples(run_sql(odd_data, query))

    assert sorted(lines_by_kind["total"]) == [["900"], ["90000"], ["90000"]]
    assert_rows_equal(
        lines_by_kind["counts"],
        fetch_expected(f"SELECT gram, cnt::VARCHAR FROM {inputs_sql.SAVED_COUNTS}"),
    )
    model_rows = [
        (*gram.split(), None if p == "NaN" else float(p))
        for gram, p in lines_by_kind["model"]
    ]
    assert_rows_equal(model_rows, fetch_expected(f"FROM {inputs_sql.SAVED_MODEL}"))
    trigrams = {tuple(gram.split()) for gram, _ in lines_by_kind["partials"]}
    assert_rows_equal(
        trigrams, fetch_expected(f"SELECT w1, w2, w3 FROM {inputs_sql.MERGED_PARTIALS}")
    )


@pytest.mark.parametrize("single_file", [True, False])
def test_model_round_trip_preserves_order_across_partitions(
    spark, like_a_cluster, tmp_path, single_file
):
    rng = random.Random(1)
    words = ["a", "ab", "b", "ａ", "\U0001d51e"]
    rows = [
        (w1, w2, f"w{i:03}", rng.choice([None, 0.5, 2e-5]))
        for w1 in words
        for w2 in words
        for i in range(40)
    ]
    path = tmp_path / "model"
    model_files.write_model(
        create_df(spark, rng.sample(rows, len(rows)), MODEL_SCHEMA),
        str(path),
        single_file,
    )

    rows.sort(key=lambda row: (row[0], row[1], -(row[3] or 9), row[2]))
    part_files = [path] if single_file else sorted(path.glob("part-*"))
    written_trigrams = [
        line.partition("\t")[0]
        for part in part_files
        for line in part.read_text("utf-8").splitlines()
    ]
    assert written_trigrams == [" ".join(row[:3]) for row in rows]
    assert [entry.name for entry in tmp_path.iterdir() if entry.suffix != ".crc"] == [
        "model"
    ]
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": 1500,
            "spark.sql.files.openCostInBytes": 0,
        },
    ):
        numbered_df = model_files.read_model(spark, str(path))
    assert_rows_equal(
        numbered_df, [(line_no, *row) for line_no, row in enumerate(rows, 1)]
    )


def create_descending_df(spark):
    return (
        spark.range(500)
        .orderBy(F.desc("id"))
        .select(F.col("id").cast("string").alias("line"))
    )


@contextmanager
def hadoop_settings(spark, settings):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    original_settings = {key: hadoop_conf.get(key) for key in settings}
    for key, value in settings.items():
        hadoop_conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            hadoop_conf.unset(key) if value is None else hadoop_conf.set(key, value)


@pytest.mark.parametrize("store_kind", ["with concat", "mounted", "streams only"])
def test_write_single_file_merges_parts_on_each_filesystem_type(
    spark, like_a_cluster, tmp_path, store_kind
):
    settings = {
        "fs.viewfs.mounttable.store.link./out": tmp_path.as_uri(),
        "fs.viewfs.impl.disable.cache": "true",
    }
    if store_kind == "with concat":
        settings |= {
            "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
            "fs.file.impl.disable.cache": "true",
        }
    output_dir = "viewfs://store/out" if store_kind == "streams only" else tmp_path
    with hadoop_settings(spark, settings):
        model_files.write_single_file(
            create_descending_df(spark), f"{output_dir}/numbers"
        )
        assert spark.read.text(f"{output_dir}/numbers").count() == 500
    assert (tmp_path / "numbers").read_text().split() == [
        str(number) for number in reversed(range(500))
    ]


def test_existing_files_are_not_overwritten(spark, tmp_path):
    path = tmp_path / "precious"
    path.write_text("kept")
    with pytest.raises(FileExistsError):
        model_files.write_model(
            create_df(spark, [], MODEL_SCHEMA), str(path), single_file=True
        )
    with pytest.raises(FileExistsError):
        HadoopFileSystem(spark, str(path)).create_note(str(path), "lost")
    assert path.read_text() == "kept"


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_scratch_tables_collect_stats_and_are_stored_in_checkpoint_dir(spark):
    with scratch_scope():
        table = store(
            create_df(spark, [("abc", 1), (None, 2)], "word string, cnt long"),
            total=F.sum("cnt"),
        )
        table_dir = Path(table.folder.path.removeprefix("file:"))
        assert (
            table.folder.path.startswith(get_checkpoint_root(spark))
            and table_dir.is_dir()
        )
        assert (table.rows, table.size, table.facts) == (2, 2 * 24 + 3, {"total": 3})
    assert not table_dir.exists() and table_dir.parent.is_dir()


def test_job_retains_only_scratch_tables_referenced_by_result(spark):
    tables = []

    @frees_scratch
    def job():
        tables.extend(store(spark.range(size)) for size in (1, 2, 3))
        return tables[1].df.select(F.col("id") + tables[2].df.agg(F.sum("id")).scalar())

    assert_rows_equal(job(), [(3,), (4,)])
    assert [
        Path(table.folder.path.removeprefix("file:")).exists() for table in tables
    ] == [False, True, True]


def test_single_row_group_file_is_repartitioned_regardless_of_input_splits(
    spark, tmp_path
):
    spark.range(50_000, numPartitions=1).write.parquet(f"{tmp_path}/table")
    with configured(spark, {"spark.sql.files.openCostInBytes": 0}):
        partition_sizes_df = (
            spread(spark.read.parquet(f"{tmp_path}/table"))
            .groupBy(F.spark_partition_id())
            .count()
        )
        assert 2 * partition_sizes_df.count() >= spark.sparkContext.defaultParallelism
