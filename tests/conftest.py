import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from shopdex.session import build_session
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_tables

# These reduce overhead across thousands of tiny jobs without affecting query plans or results.
LOW_OVERHEAD_SETTINGS = {
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "spark.driver.extraJavaOptions": "-XX:ReservedCodeCacheSize=512m",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    temp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "shopdex-tests",
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.sql.shuffle.partitions": "8",
            # Dates must be computed in UTC regardless of the session time zone.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.checkpoint.dir": str(temp_dir / "shared"),
            **LOW_OVERHEAD_SETTINGS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def sample_data_dir(scale_factor: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01.",
            returncode=4,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of realistic tables with about a thousand shops."""
    return sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of realistic tables with about a hundred shops."""
    return sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), files=3, **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))
