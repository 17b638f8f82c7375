import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from meterlens.scaling.limits import MAX_BROADCAST_BYTES, MAX_GROUP_ROWS
from meterlens.session import build_session
from tests import odd_tables
from tests.support import settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    session = build_session(
        {
            "spark.master": "local[4,2]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "4",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001 and sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Sample dataset with one year of data for 40 meters."""
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Sample dataset with one year of data for 4 meters."""
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return odd_tables.write(tmp_path_factory.mktemp("odd"), odd_tables.build_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    tables = {
        name: table.slice(0, 0) for name, table in odd_tables.build_tables().items()
    }
    return odd_tables.write(tmp_path_factory.mktemp("empty"), tables)


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths: no broadcast joins, no partition coalescing, and oversized groups."""
    large_data_conf = {
        MAX_GROUP_ROWS: 240,
        MAX_BROADCAST_BYTES: 0,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    with settings(spark, large_data_conf):
        yield


@pytest.fixture(params=["sample", "odd", "oversized"])
def varied_dir(request: pytest.FixtureRequest) -> str:
    """The `data_dir` datasets, plus the tiny dataset with its largest meter exceeding the group size limit."""
    if request.param != "oversized":
        return request.getfixturevalue(f"{request.param}_dir")
    request.getfixturevalue("as_if_large")
    return request.getfixturevalue("tiny_dir")
