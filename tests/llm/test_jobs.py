"""Integration tests for the built-in jobs and the corpus pipeline, run on the sample tables."""

from __future__ import annotations

import html
import math
import re
from collections import Counter
from pathlib import Path
from zlib import crc32

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import brute
from tests.llm.samples import (
    DOCUMENTS_SCHEMA,
    edge_case_texts,
    with_conflicting_columns,
    words,
)
from tests.support import (
    create_arrow_table,
    assert_rows_equal,
    get_data_dir,
    create_df,
    to_tuples,
)
from wordcast.llm import jobs, jobs_sql
from wordcast.llm.__main__ import main
from wordcast.sources.scratch import store


@pytest.fixture
def data() -> str:
    return get_data_dir("sf0.001")


def read_table_rows(data_dir: str, table_name: str) -> list[tuple]:
    return to_tuples(pq.read_table(f"{data_dir}/{table_name}.parquet"))


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (jobs.remove_repeated_passages, jobs_sql.REMOVE_REPEATED_PASSAGES),
        (jobs.filter_urls, jobs_sql.FILTER_URLS),
    ],
    ids=["passages", "urls"],
)
def test_matches_sql(spark, data, job, statement):
    with duckdb.connect() as conn:
        for table_name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {table_name} AS FROM '{data}/{table_name}.parquet'"
            )
        assert_rows_equal(job(spark, data), conn.sql(statement).fetchall())


def test_predicts_language_of_held_out_documents(spark, data):
    labels = {row[0]: row[2] for row in read_table_rows(data, "documents")}
    predictions = dict(
        to_tuples(
            jobs.predict_languages(spark, data)
            .where("held_out")
            .select("doc_id", "lang_pred")
        )
    )
    assert set(predictions) == {
        doc_id for doc_id in labels if crc32(str(doc_id).encode()) % 5 == 0
    }
    assert len(predictions.items() & labels.items()) >= 0.95 * len(predictions)


def test_extraction_returns_article_text(spark, data):
    def get_article_text(page: str) -> str:
        blocks = re.split(
            r"<[^>]*>", re.search(r"<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, url, get_article_text(page), len(get_article_text(page)))
        for page_id, url, page in read_table_rows(data, "pages")
    ]
    assert_rows_equal(
        jobs.extract_main_text(spark, data).drop("n_shared_lines"), expected
    )


def test_cli_writes_output(spark, data, tmp_path):
    main(
        [
            "apply_quality_rules",
            "--data",
            data,
            "--result",
            f"{tmp_path}/judged.parquet",
        ]
    )
    assert {row[0] for row in read_table_rows(str(tmp_path), "judged")} == {
        row[0] for row in read_table_rows(data, "documents")
    }


def test_pipeline_stages_on_sample_and_edge_case_rows(spark, data):
    rows = read_table_rows(data, "documents") + [
        (*row, None, None, None) for row in edge_case_texts()
    ]
    docs = with_conflicting_columns(create_df(spark, rows, DOCUMENTS_SCHEMA))
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        output_df = store(stage(spark, docs, data)).df
        assert len(stage_outputs) == 4 or output_df.columns == list(jobs.DOCUMENTS)
        stage_outputs.append(to_tuples(output_df))
        docs = with_conflicting_columns(output_df)
    filtered, deduped, masked, mixed, packed = stage_outputs

    assert (
        not Counter(filtered) - Counter(rows)
        and all(text for _, text, *_ in filtered)
        and len(filtered) >= 0.9 * len(rows)
    )
    groups = brute.near_duplicate_groups([row[:2] for row in filtered], 5)
    assert_rows_equal(
        deduped, {row for row, group in zip(filtered, groups) if group[3]}
    )

    emails = {
        email for row in deduped for email in re.findall(r"[\w.]+@[\w.]+\w", row[1])
    }
    assert emails and not any(email in row[1] for row in masked for email in emails)
    assert Counter(row[0] for row in masked) == Counter(row[0] for row in deduped)

    words_before, words_after = (
        sum(len(words(row[1])) for row in output) for output in (masked, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=21) and all(
        row[4] == len(row[1]) for row in mixed
    )

    assert Counter(row[0] for row in packed if row[1] == 0) == Counter(
        row[0] for row in mixed
    )
    assert (
        len({row[5] for row in packed})
        <= math.ceil(sum(row[3] for row in packed) / 4096) + 1
    )


def test_pipeline_handles_empty_input(spark, tmp_path: Path):
    pq.write_table(
        create_arrow_table([], DOCUMENTS_SCHEMA), tmp_path / "documents.parquet"
    )
    assert_rows_equal(corpus_pipeline.run(spark, str(tmp_path)), [])
