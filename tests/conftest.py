"""Shared fixtures for the Spark session and test tables."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from hirelens.operators import joins
from hirelens.session import build_session
from tests.samples import PROFESSIONS, generate_edge_case_tables, write_tables

SETTINGS = {
    "spark.master": "local[*]",
    "spark.sql.shuffle.partitions": "8",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
    # Use a large, fractional UTC offset so that jobs that depend on the session time zone fail.
    "spark.sql.session.timeZone": "Australia/Darwin",
}


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    session = build_session("hirelens tests", SETTINGS)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the folder that holds the test tables at several scales."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory) -> str:
    """Return a source folder with a small edge-case dataset for every table."""
    return write_tables(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture
def source_of(tmp_path_factory) -> Callable[..., str]:
    """Return a factory that writes the given tables to a new source folder, with sample professions by default."""
    return lambda **tables: write_tables(
        tmp_path_factory.mktemp("source"), **{"professions": PROFESSIONS, **tables}
    )


@pytest.fixture
def target(tmp_path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def no_broadcast(spark, monkeypatch) -> Iterator[None]:
    """Disable broadcast joins to force the join strategy used for large tables."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request) -> None:
    """Run a test once with broadcast joins and once with shuffle joins."""
    if request.param == "shuffled":
        request.getfixturevalue("no_broadcast")
