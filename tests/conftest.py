"""Shared fixtures for the Spark session and the test data directories."""

import os
from pathlib import Path

import pytest

from barloom.operators.skew import MAX_ROWS_SETTING
from barloom.session import build_session, session_setting
from tests.support.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone far from the market's and with daylight saving, which must not affect results."""
    session = build_session(
        "barloom-tests",
        "local[*]",
        {
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.shuffle.partitions": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "1m",
            "spark.driver.memory": "3g",
            "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_tables(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium_tables(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["medium_tables", "odd_tables"])
def tables(request):
    """Run a test once on typical market data and once on a small dataset with malformed records."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def cut_long_series(spark):
    """Lower the skew threshold so that any group of more than 12 rows is too large for a single task."""
    with session_setting(spark, MAX_ROWS_SETTING, "12"):
        yield


@pytest.fixture(params=["whole", "cut"])
def either_layout(request):
    """Run a test once with unsplit series and once with series split into blocks."""
    if request.param == "cut":
        request.getfixturevalue("cut_long_series")
