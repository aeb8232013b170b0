"""Fixtures for the shared Spark session, sample tables and forcing large-data code paths."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from marginscope.session import build_session
from marginscope.sources.files import create_literal_df
from tests.datasets import (
    LARGE_DATA_SETTINGS,
    write_edge_case_tables,
    write_empty_tables,
)

# The tests run thousands of tiny tasks, for which large memory pages and the JVM's optimising
# compiler are pure overhead.
SESSION_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    "spark.buffer.pageSize": "1m",
    "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark():
    session = build_session("marginscope-tests", "local[*]", SESSION_SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def large_dir() -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(tiny_dir, tmp_path_factory) -> str:
    return write_edge_case_tables(Path(tiny_dir), tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tiny_dir, tmp_path_factory) -> str:
    return write_empty_tables(Path(tiny_dir), tmp_path_factory.mktemp("empty"))


@pytest.fixture
def frame(spark):
    """Return a factory that builds a DataFrame from a schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    overridden_keys = []

    def apply_settings(settings: dict[str, str]) -> None:
        for key, value in settings.items():
            spark.conf.set(key, value)
            overridden_keys.append(key)

    yield apply_settings
    for key in overridden_keys:
        spark.conf.unset(key)


@pytest.fixture
def as_if_large(configure):
    """Simulate very large tables by disabling auto-broadcast and lowering the size thresholds."""
    configure(LARGE_DATA_SETTINGS)


@pytest.fixture(params=["small", "large"])
def at_any_size(request):
    """Run a test once with the default settings and once with the large-data settings."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")
