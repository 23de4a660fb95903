"""Shared fixtures for the Spark session, data directories and lakehouse environments."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.odd_tables import write_edge_case_tables
from ticketlake.lakehouse import Lakehouse
from ticketlake.sandbox import sandbox
from ticketlake.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Yield a session that retries failed tasks once and uses a DST time zone, which must not affect any result."""
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.driver.memory": "4g",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*,2]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return a data directory of realistic tables."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of small tables in which nearly every row is an edge case."""
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a data directory of empty tables."""
    return write_edge_case_tables(tmp_path_factory.mktemp("empty"), rows=0)


@pytest.fixture(scope="session")
def all_dirs(data_dir: str, odd_dir: str, empty_dir: str) -> list[str]:
    """Return the realistic, edge-case and empty data directories."""
    return [data_dir, odd_dir, empty_dir]


@pytest.fixture
def lake(spark: SparkSession) -> Lakehouse:
    """Return an initialized sandbox lakehouse with no tables."""
    return sandbox(spark)
