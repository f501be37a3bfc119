from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from loanbook.operators.skew import HOT_ROWS_SETTING
from loanbook.session import build_session
from loanbook.storage.files import Location
from loanbook.storage.warehouse import Warehouse
from tests.portfolios import messy_tables, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            # Limit AQE coalescing so that tiny tables with a thousand partition directories are written in parallel.
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.driver.host": "127.0.0.1",
            "spark.driver.memory": "4g",
            # Disable the C2 JIT compiler: its overhead outweighs the speedup for hundreds of tiny queries.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample data at all three scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_folder(data_root: Path) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def large_folder(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("messy"), **messy_tables())


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="class")
def hot_keys(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold to 30 rows so that small tables exercise the skew-handling code paths."""
    spark.conf.set(HOT_ROWS_SETTING, "30")
    yield
    spark.conf.unset(HOT_ROWS_SETTING)


@pytest.fixture
def location(spark: SparkSession, tmp_path: Path) -> Location:
    return Location(spark, tmp_path)


@pytest.fixture
def warehouse(location: Location) -> Warehouse:
    return Warehouse(location / "warehouse")
