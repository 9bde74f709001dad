"""Shared fixtures: a Spark session, the sample data, and two small generated datasets."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from hydrostar.session import GROUP_ROW_LIMIT, build_session
from hydrostar.sources.store import Store, Table
from tests.tables import make_edge_case_rows, small_town_rows, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session in a time zone with DST, which must not affect any result."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={temp_dir / 'derby.log'}",
        },
    )
    yield session
    session.stop()


@contextmanager
def settings(spark, values):
    """Set Spark config values within a block and unset them on exit."""
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in values:
            spark.conf.unset(name)


@pytest.fixture
def at_scale(spark):
    """Force large-table code paths by disabling auto-broadcast joins and splitting groups."""
    with settings(
        spark, {GROUP_ROW_LIMIT: "25", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


@pytest.fixture(scope="session")
def sample_data():
    """Return the directory containing the sample tables at three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd(tmp_path_factory):
    """Write edge-case tables with ties, extreme values, nulls, orphans and redelivered records."""
    return write_tables(tmp_path_factory.mktemp("odd"), **make_edge_case_rows())


@pytest.fixture(scope="session")
def small_town(tmp_path_factory):
    """Write clean tables small enough to compute expected results by hand."""
    return write_tables(tmp_path_factory.mktemp("town"), **small_town_rows())


@pytest.fixture
def store(spark, tmp_path):
    """Return an empty store."""
    return Store(spark, tmp_path / "store")


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@pytest.fixture
def stop_before(monkeypatch):
    """Return a context manager that injects and expects a crash before a matching table write."""

    @contextmanager
    def inject_crash(table_name, kind=None):
        original_write = Table._write

        def failing_write(table, write_kind, *args):
            if table.spec.name == table_name and kind in (None, write_kind):
                raise SimulatedCrash("stopped on purpose")
            return original_write(table, write_kind, *args)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped on purpose"
        ):
            patch.setattr(Table, "_write", failing_write)
            yield

    return inject_crash
