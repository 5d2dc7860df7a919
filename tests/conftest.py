import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from fleetledger.session import session_builder, sql_settings
from tests.awkward_tables import generate_edge_case_tables
from tests.helpers import LARGE_SCALE_SETTINGS, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = (
        session_builder("fleetledger-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        # Skip the optimising JIT compiler, which is wasted on the tests' thousands of short-lived generated classes.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("set TEST_DATA_DIR to the folder that holds the sample tables")
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_root() -> Path:
    """The folder that holds the sample tables at three scales."""
    return _data_root()


@pytest.fixture
def at_large_scale(spark: SparkSession) -> Iterator[None]:
    """Force small DataFrames through the large-scale code paths."""
    with sql_settings(spark, LARGE_SCALE_SETTINGS):
        yield


class _LazyDataDirs(dict):
    """Resolves sample directories lazily, so tests on generated tables can run without sample data."""

    def __missing__(self, name: str) -> str:
        return str(_data_root() / {"sample": "sf0.01", "large": "sf0.1"}[name])


@pytest.fixture(scope="session")
def folders(tmp_path_factory: pytest.TempPathFactory) -> dict[str, str]:
    """Return input directories by dataset name: two samples, the edge-case tables and empty tables."""
    return _LazyDataDirs(
        awkward=write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        empty=write_tables(tmp_path_factory.mktemp("empty")),
    )
