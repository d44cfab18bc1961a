"""Verify that jobs return the same rows when shuffle files are lost mid-run, as happens on executor failure."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from threading import Event

import pytest
from pyspark.sql import SparkSession

from tests.support import assert_rows_equal, get_data_dir, to_tuples
from wordcast.llm import jobs
from wordcast.session import configured

_POLL_SECONDS = 0.005


@contextmanager
def losing_shuffle_files(spark: SparkSession) -> Iterator[set[int]]:
    """Unregister all shuffle outputs once per stage observed partially complete. Yield the affected stage IDs."""
    tracker = spark.sparkContext.statusTracker()
    affected_stages = set()
    stop_event = Event()
    map_output_tracker = spark.sparkContext._jsc.sc().env().mapOutputTracker()

    def inject_failures() -> None:
        while not stop_event.wait(_POLL_SECONDS):
            for stage in filter(
                None,
                map(
                    tracker.getStageInfo,
                    set(tracker.getActiveStageIds()) - affected_stages,
                ),
            ):
                if stage.numCompletedTasks:
                    affected_stages.add(stage.stageId)
                    map_output_tracker.removeOutputsOnExecutor(
                        spark.conf.get("spark.executor.id")
                    )

    with ThreadPoolExecutor(1) as thread_pool:
        future = thread_pool.submit(inject_failures)
        try:
            yield affected_stages
        finally:
            stop_event.set()
        future.result()


@pytest.mark.parametrize("job", jobs.JOBS, ids=lambda job: job.__name__)
def test_result_is_unchanged_after_shuffle_file_loss(spark, job):
    data_dir = get_data_dir("sf0.001")
    more_tasks_than_cores = {
        "spark.sql.shuffle.partitions": 2 * spark.sparkContext.defaultParallelism,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with configured(spark, more_tasks_than_cores):
        baseline = to_tuples(job(spark, data_dir))
        with losing_shuffle_files(spark) as affected_stages:
            recovered = to_tuples(job(spark, data_dir))
    assert_rows_equal(recovered, baseline)
    if not affected_stages:
        pytest.skip("every stage ended before it could be disturbed")
