"""Shared fixtures: a local Spark session and the source table directories."""

from __future__ import annotations

import os
import sys
import time

import pytest

from tests.odd_tables import generate_edge_case_tables, write_tables
from tunelake.session import start_session
from tunelake.sinks.tables import Warehouse

JVM_OPTIONS = (
    # The tables are small, so tests finish faster with the C1 JIT compiler than with C2.
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Without its native library, Hadoop spawns a process for every file it writes.
    "-Djdk.lang.Process.launchMechanism=VFORK" if sys.platform == "linux" else "",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    # Python converts timestamps to naive datetimes in the local time zone, which the tests assume is UTC.
    os.environ["TZ"] = "UTC"
    time.tzset()
    settings = {
        "spark.driver.memory": "6g",
        "spark.driver.extraJavaOptions": " ".join(JVM_OPTIONS),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("tunelake-tests", "local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture(scope="session")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("odd"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(params=["medium", "odd"])
def data_dir(request):
    """Parametrize a test over the realistic and edge-case datasets."""
    return request.getfixturevalue(f"{request.param}_dir")
