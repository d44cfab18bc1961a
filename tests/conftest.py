from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import generate_edge_case_rows
from tests.support import NO_BROADCAST, write_tables
from wordcast.session import configured, get_spark_session
from wordcast.sources.scratch import scratch_scope


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--exhaustive",
        action="store_true",
        help="also run every job on further tables and settings",
    )


def pytest_collection_modifyitems(
    config: pytest.Config, items: list[pytest.Item]
) -> None:
    if not config.getoption("--exhaustive", default=False):
        config.hook.pytest_deselected(
            items=[item for item in items if "exhaustive" in item.keywords]
        )
        items[:] = [item for item in items if "exhaustive" not in item.keywords]


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a local Spark session that uses all cores and retries failed tasks once."""
    session = get_spark_session(
        "local[*,2]", {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def tidy_scratch() -> Iterator[None]:
    with scratch_scope():
        yield


@pytest.fixture
def like_a_cluster(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and shuffle partition coalescing to mimic a cluster-scale run."""
    with configured(spark, NO_BROADCAST):
        yield


@pytest.fixture(scope="session")
def odd_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def empty_data(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
