"""Shared fixtures for the Spark session and test datasets."""

import os
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import pytest

from repurchase.session import build_session
from tests import shops


def pytest_addoption(parser):
    parser.addoption(
        "--sample",
        help="the folder of sample tables under TEST_DATA_DIR, if not sf0.01",
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving, which must not affect the shop's wall-clock times."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.checkpoint.dir": str(tmp_dir / "shared"),
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.stage.maxConsecutiveAttempts": "50",
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
    }
    session = build_session("repurchase-tests", "local[4]", settings, log_level="OFF")
    yield session
    session.stop()


@pytest.fixture(scope="module")
def start_query(spark):
    """Provide a memoized function that submits a query on a data directory and returns a future for its result.

    On small tables, scheduling overhead dominates, so several concurrent queries take little longer than one.
    """
    pool = ThreadPoolExecutor(6)
    yield cache(
        lambda query, data_dir: pool.submit(lambda: query(spark, data_dir).toArrow())
    )
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_of(request, start_query):
    """Provide a function that returns the result of `query` and prefetches the test's other selected queries."""

    def get_result(query, data_dir: str):
        for item in request.session.items:
            if item.function is request.function:
                start_query(item.callspec.params["query"], data_dir)
        return start_query(query, data_dir).result()

    return get_result


@pytest.fixture(scope="session")
def sample_shop(request) -> str:
    return os.path.join(
        os.environ["TEST_DATA_DIR"], request.config.getoption("--sample") or "sf0.01"
    )


@pytest.fixture(scope="session")
def awkward_shop(tmp_path_factory) -> str:
    return shops.make_edge_case_shop().save(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def habitual_shop(tmp_path_factory) -> str:
    return shops.make_repeat_customer_shop().save(tmp_path_factory.mktemp("habitual"))


@pytest.fixture(
    params=["habitual_shop", pytest.param("sample_shop", marks=pytest.mark.sample_data)]
)
def large_shop(request) -> str:
    """Provide each dataset that has enough customers to train a model."""
    return request.getfixturevalue(request.param)
