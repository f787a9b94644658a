import os
from pathlib import Path

import pytest

from meterlake import build_session
from tests.records import write_edge_case_tables, write_realistic_tables, write_tables

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving time. Results must not depend on the time zone."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def _get_or_create_test_data(tmp_path_factory, name: str, n_trips: int) -> str:
    """Return the path of dataset ``name`` in ``TEST_DATA_DIR``, or generate ``n_trips`` synthetic trips if unset."""
    if "TEST_DATA_DIR" in os.environ:
        return str(Path(os.environ["TEST_DATA_DIR"]) / name)
    return write_realistic_tables(tmp_path_factory.mktemp("tables"), n_trips)


@pytest.fixture(scope="session")
def small_tables(tmp_path_factory) -> str:
    return _get_or_create_test_data(tmp_path_factory, "sf0.001", 3_000)


@pytest.fixture(scope="session")
def medium_tables(tmp_path_factory) -> str:
    return _get_or_create_test_data(tmp_path_factory, "sf0.01", 30_000)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
