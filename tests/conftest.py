"""Shared pytest fixtures, including the Spark session and input data directories."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from duewatch.operators.forest import FOREST_BYTES_CONF
from duewatch.operators.skew import BROADCAST_BYTES_CONF, HOT_KEY_ROWS_CONF
from duewatch.session import open_session
from duewatch.sources.warehouse import Warehouse
from tests.made_up import EdgeCaseTables, write_tables

pytest.register_assert_rewrite("tests.compare")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = open_session(
        "local[*]",
        {
            "spark.driver.host": "127.0.0.1",
            "spark.driver.bindAddress": "127.0.0.1",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            "spark.default.parallelism": "4",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_dir() -> str:
    """Dataset of about 2,500 shipments."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    """Dataset of about 25,000 shipments, enough for the models to reach their expected accuracy."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables() -> dict[str, list[dict]]:
    return EdgeCaseTables(seed=1).tables()


@pytest.fixture(scope="session")
def odd_dir(
    tmp_path_factory: pytest.TempPathFactory, odd_tables: dict[str, list[dict]]
) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_tables)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), f"test_{uuid4().hex[:12]}")


@pytest.fixture
def set_conf(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark session config for one test and restore it afterwards."""
    original_conf = {}

    def override_conf(key: str, value: object) -> None:
        original_conf.setdefault(key, spark.conf.get(key, None))
        spark.conf.set(key, str(value))

    yield override_conf
    for key, value in original_conf.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


@pytest.fixture
def as_if_huge(set_conf: Callable[[str, object], None]) -> None:
    """Force the large-table code paths: hot-key handling, many partitions and no broadcasts."""
    set_conf(BROADCAST_BYTES_CONF, 0)
    set_conf(FOREST_BYTES_CONF, 0)
    set_conf(HOT_KEY_ROWS_CONF, 20)
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
