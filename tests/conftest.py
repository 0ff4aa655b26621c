from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from martwright.session import CHECKPOINT_SETTING, build_session
from martwright.sources.catalog import open_tables
from martwright.storage.snapshot import Snapshot
from martwright.storage.warehouse import Warehouse
from tests.support.building import write_tables
from tests.support.messy import MessyDataGenerator


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark) -> Iterator[Callable[[str, str], None]]:
    """Yield a function that overrides a Spark config value for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: str) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_conf.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure) -> None:
    """Disable automatic broadcast joins and partition coalescing to simulate query plans for large tables."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def given(spark, tmp_path_factory) -> Callable[[dict], Snapshot]:
    """Return a factory that builds an input snapshot from a table-to-rows mapping. Omitted tables are empty."""
    return lambda rows_by_table: open_tables(
        spark, write_tables(tmp_path_factory.mktemp("tables"), rows_by_table)
    )


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("messy"), MessyDataGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_agency(data_folder) -> str:
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def large_agency(data_folder) -> str:
    return str(data_folder / "sf0.1")
