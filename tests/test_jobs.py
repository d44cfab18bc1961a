"""Test the catalog jobs against their reference SQL and on empty tables."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from tests.support import assert_matches_sql, get_data_dir
from wordcast.plans.catalog import JOBS


def get_reference_sql(job_name):
    module_name = f"{JOBS[job_name].__module__}_sql"
    return (
        getattr(import_module(module_name), job_name.upper(), None)
        if find_spec(module_name)
        else None
    )


JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]
REPRESENTATIVE_JOBS = [
    "build_model_text",
    "export_backoff_model",
    "refresh_top_words",
    "context_profile",
    "collocations",
    "score_passages",
    "complete_typed_words",
    "stream_model_upkeep",
    "build_model",
]


def assert_job_matches_sql(spark, job_name, data_dir):
    assert_matches_sql(
        JOBS[job_name](spark, data_dir), data_dir, get_reference_sql(job_name)
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_data, name):
    assert_job_matches_sql(spark, name, odd_data)


@pytest.mark.parametrize("name", ["build_model_text", "build_model_sequence"])
def test_full_builds_match_sql_on_sample_tables(spark, name):
    assert_job_matches_sql(spark, name, get_data_dir("sf0.001"))


@pytest.mark.parametrize("name", REPRESENTATIVE_JOBS)
def test_matches_sql_with_cluster_config(spark, like_a_cluster, odd_data, name):
    assert_job_matches_sql(spark, name, odd_data)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_without_broadcasts(spark, like_a_cluster, name):
    assert_job_matches_sql(spark, name, get_data_dir("sf0.01"))


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", JOBS)
def test_handles_empty_tables(spark, empty_data, name):
    if name in JOBS_WITH_SQL:
        assert_job_matches_sql(spark, name, empty_data)
    else:
        assert len(JOBS[name](spark, empty_data).collect()) == (
            7 if name == "tune_decoder_weight" else 0
        )
