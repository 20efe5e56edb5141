"""Shared fixtures for the Spark session and test tables."""

import os
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyflow.plans.workspace import release_workspace, scratch_table
from tallyflow.session import get_session, scoped_settings
from tests.comparing import LARGE_INPUT_CONF, assert_matches_sql, get_physical_plan
from tests.lakes import write_lake, write_edge_case_lake


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "2",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.log.level": "OFF",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Prevent Python workers from importing the package from the working directory, as on a cluster.
        "spark.executorEnv.PYTHONSAFEPATH": "1",
        # Results must not depend on the session time zone, so run the tests in an unusual one.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
    }
    session = get_session("tests", "local[*]", conf)
    yield session
    release_workspace(session)


@pytest.fixture(scope="session")
def small_lake():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_lake():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_lake(tmp_path_factory):
    return write_edge_case_lake(tmp_path_factory.mktemp("odd_lake"))


@pytest.fixture(scope="session")
def empty_lake(tmp_path_factory):
    return write_lake(tmp_path_factory.mktemp("empty_lake"))


@pytest.fixture
def table(spark):
    """Return an unused table name."""
    return scratch_table(spark, "test")


@pytest.fixture
def as_if_large(spark):
    with scoped_settings(spark, LARGE_INPUT_CONF):
        yield


@pytest.fixture
def tiny_splits(spark):
    """Force small files to span many input splits and Arrow batches."""
    conf = {
        "spark.sql.files.maxPartitionBytes": "200",
        "spark.sql.files.openCostInBytes": "0",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "3",
    }
    with scoped_settings(spark, conf):
        yield


@pytest.fixture(scope="module")
def sql_comparisons(request, spark, small_lake, odd_lake, empty_lake):
    """Map each ``(query, statement, lake)`` test case in a module to a future for its SQL comparison.

    Planning dominates the runtime of small queries, so they run concurrently, each in its own session.
    """
    lakes = {
        "small": (small_lake, {}),
        "odd": (odd_lake, LARGE_INPUT_CONF),
        "empty": (empty_lake, {}),
    }

    def compare(query, statement, lake):
        data_dir, conf = lakes[lake]
        session = spark.newSession()
        with scoped_settings(session, conf):
            df = query(session, data_dir)
            assert_matches_sql(df, data_dir, statement)
            assert not re.search(
                "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(df)
            )

    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [
        item.callspec.params
        for item in module_items
        if "sql_comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (case["query"], case["statement"], case["lake"]): pool.submit(compare, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)
