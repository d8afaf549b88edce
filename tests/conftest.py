from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from tests.rows import write_export
from tillstar.operators.sizes import TINY_SETTING
from tillstar.session import build_session
from tillstar.sources.export import Export

pytest.register_assert_rewrite("tests.comparison")

# Force the query plans used for tables that are too large to broadcast or fit in a single task.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    TINY_SETTING: "0",
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    conf = {"spark.sql.shuffle.partitions": "8", "spark.driver.memory": "6g"}
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory containing the sample exports sf0.001, sf0.01 and sf0.1."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def export_of(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable:
    """Return a factory that builds an export from rows keyed by table name. Omitted tables are empty."""
    return lambda **tables: Export(
        spark, write_export(tmp_path_factory.mktemp("export"), tables)
    )


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield set_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    for key, value in LARGE_DATA_CONF.items():
        configure(key, value)


@pytest.fixture(scope="session")
def spark_as_if_large(spark: SparkSession) -> SparkSession:
    session = spark.newSession()
    for key, value in LARGE_DATA_CONF.items():
        session.conf.set(key, value)
    return session
