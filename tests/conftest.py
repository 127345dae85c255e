import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import SparkSession

from tallyfit.functions import sketches
from tallyfit.session import short_job_config
from tests import awkward
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone far from UTC to expose time-zone-dependent code."""
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.default.parallelism", "3")
        .config(map=short_job_config())
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.log.level", "ERROR")
        .getOrCreate()
    )
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Provide a setter for session options and restore the original values after the test."""
    original_values = {}

    def set_option(name, value):
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, value)

    yield set_option
    for name, value in original_values.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture(
    params=[1, sketches.TASKS_PER_MERGE], ids=["merged in two steps", "merged at once"]
)
def any_merge_tree(request, monkeypatch):
    monkeypatch.setattr(sketches, "TASKS_PER_MERGE", request.param)


@pytest.fixture
def tables(request):
    """Return the tables directory selected for the test by ``parametrize_tables``."""
    return request.getfixturevalue(f"{request.param}_tables")


@pytest.fixture
def result(request, running_queries):
    """Return the result of running the test's ``query`` on its ``tables``, as an Arrow table."""
    return running_queries[request.node].result()


@pytest.fixture(scope="module")
def running_queries(request, spark):
    """Run a module's test queries concurrently, since on small tables they spend most of their time waiting."""

    def run_query(query, tables_dir):
        return query(spark, tables_dir).toArrow()

    params_by_test = {
        test: test.callspec.params
        for test in request.session.items
        if test.module is request.module and "result" in test.fixturenames
    }
    pool = ThreadPoolExecutor(4)
    yield {
        test: pool.submit(
            run_query,
            params["query"],
            request.getfixturevalue(f"{params['tables']}_tables"),
        )
        for test, params in params_by_test.items()
    }
    pool.shutdown(cancel_futures=True)
    assert not spark.streams.active, "a query left a stream running"
    assert (
        spark._jsparkSession.sharedState().cacheManager().isEmpty()
    ), "a query left data cached"


@pytest.fixture(scope="session")
def tiny_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def small_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_tables(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), awkward.TABLES)


@pytest.fixture(scope="session")
def empty_tables(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in awkward.TABLES}
    )
