"""Shared pytest fixtures."""

import os
from pathlib import Path

import pytest

from forecourt.session import build_session
from tests import made_up
from tests.helpers import LARGE_DATA_CONF, add_tables, session_settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    config = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", config)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the folder containing the sample datasets."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def market_dir(tmp_path_factory) -> str:
    """Create a data folder with all tables of the synthetic market dataset."""
    return add_tables(tmp_path_factory.mktemp("market"), **made_up.market())


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_CONF):
        yield


@pytest.fixture(params=["small", "large"])
def at_any_size(request, spark):
    """Parametrize a test over the small-input and large-input code paths."""
    with session_settings(spark, LARGE_DATA_CONF if request.param == "large" else {}):
        yield
