"""Shared fixtures for the Spark session, input tables and query results."""

import os
from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor, wait
from contextlib import suppress

import pytest
from pyspark.sql import SparkSession

from deedworks.session import get_spark_session
from tests import awkward_tables
from tests.builders import InputTables

_SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "6g",
    "spark.ui.showConsoleProgress": "false",
    # The tables are tiny, so zeroing a full-sized memory page would dominate task time.
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=1g",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    warehouse_conf = {
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse"))
    }
    session = get_spark_session("local[*]", _SPARK_CONF | warehouse_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _get_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01")
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def given_dir() -> str:
    """Return the path to the smallest provided dataset."""
    return _get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir() -> str:
    """Return the path to a provided dataset large enough for training and estimation."""
    return _get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a synthetic dataset with frequent key collisions and edge-case values."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"), seed=1)


@pytest.fixture(scope="session", autouse=True)
def query_results(
    request: pytest.FixtureRequest, spark: SparkSession
) -> Iterator[dict[tuple, Future]]:
    """Yield a result future for each ``(query, tables)`` parameter pair in the selected tests.

    ``tables`` is an ``InputTables`` instance or the name of a fixture that returns a data directory.

    On tiny tables, single-threaded query planning dominates the runtime. The queries therefore run
    concurrently in the background, in a separate session, while the other tests execute.
    """
    session = spark.newSession()

    def run_query(query: Callable, data_dir: str):
        return query(session, data_dir).toArrow()

    def resolve_data_dir(tables: InputTables | str) -> str:
        if isinstance(tables, InputTables):
            return tables.write(
                request.getfixturevalue("tmp_path_factory").mktemp("example")
            )
        return request.getfixturevalue(tables)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "query" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(4), {}
    for query, tables in ((case["query"], case["tables"]) for case in cases):
        # If a dataset is missing, the affected test is skipped later, when it requests that dataset.
        with suppress(pytest.skip.Exception):
            futures[query, tables] = pool.submit(
                run_query, query, resolve_data_dir(tables)
            )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def idle_spark(spark: SparkSession, query_results: dict[tuple, Future]) -> SparkSession:
    """Return the session once background queries finish, for tests that disrupt or measure all running jobs."""
    wait(query_results.values())
    return spark
