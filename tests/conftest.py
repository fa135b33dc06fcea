from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import SparkSession

from lakeward.session import build_session
from lakeward.sources.jdbc import Database
from tests.awkward_tables import write_edge_case_tables, write_empty_tables

# Exercise large-data code paths on small tables: no automatic broadcast joins, multiple partitions per group.
LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}
NON_UTC_CONFIG = {"spark.sql.session.timeZone": "America/St_Johns"}


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    tmp_dir = tmp_path_factory.mktemp("spark")
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture
def as_if_large(spark) -> Iterator[None]:
    with session_settings(spark, LARGE_DATA_CONFIG):
        yield


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory) -> str:
    tmp_dir = tmp_path_factory.mktemp("empty")
    write_empty_tables(tmp_dir)
    return str(tmp_dir)


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, spark) -> Iterator[str]:
    """Yield each dataset directory. The edge-case dataset runs with large-data settings and a non-UTC time zone."""
    with session_settings(
        spark, LARGE_DATA_CONFIG | NON_UTC_CONFIG if request.param == "awkward" else {}
    ):
        yield request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture
def database(spark, tmp_path) -> Database:
    """Return an empty in-memory Derby database embedded in the Spark driver JVM."""
    return Database(f"jdbc:derby:memory:{tmp_path.name};create=true")
