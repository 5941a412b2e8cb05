"""Fixtures shared by all tests."""

import os
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from cauris.session import build_session, session_settings
from cauris.sources.tables import StoredTable
from tests.helpers import LARGE_DATA_CONFIG
from tests.rows import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        # The tests run thousands of tiny queries, so startup overhead matters more than throughput.
        "spark.buffer.pageSize": "1m",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a zone far from UTC with daylight saving time to catch time-zone-dependent results.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_data() -> Path:
    """Return the directory that holds the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def make_data(tmp_path):
    """Return a factory that writes a data directory from rows keyed by table name.

    Omitted tables are empty or hold a few default rows.
    """
    return lambda **tables: write_tables(tmp_path / "data", **tables)


@pytest.fixture
def warehouse_dir(tmp_path) -> str:
    return str(tmp_path / "warehouse")


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture
def stopping_at(monkeypatch):
    """Return a context manager that fails the job just before or after the nth table write commits."""

    @contextmanager
    def inject_failure(nth: int, after: bool = False):
        original_publish = StoredTable._publish
        write_counter = count(1)

        def failing_publish(table, *args):
            should_fail = next(write_counter) == nth
            if after or not should_fail:
                original_publish(table, *args)
            if should_fail:
                raise InterruptedError("stopped by the test")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(StoredTable, "_publish", failing_publish)
            yield

    return inject_failure
