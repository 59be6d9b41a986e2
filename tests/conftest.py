"""Shared pytest fixtures for the Spark session and test datasets."""

import pytest

from salesmart.session import build_session, session_settings
from tests.odd_market import generate_edge_case_market
from tests.support import LARGE_DATA_SETTINGS, write_raw


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Yield a local session in a time zone whose midnight DST gap must not affect results."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/Sao_Paulo",
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    """Force shuffle joins and many partitions so that small inputs are planned like large ones."""
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory):
    """Return a data directory of small edge-case tables with dirty, skewed data."""
    return write_raw(tmp_path_factory.mktemp("odd"), **generate_edge_case_market())


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory):
    """Return a data directory in which every table is empty."""
    return write_raw(tmp_path_factory.mktemp("empty"))
