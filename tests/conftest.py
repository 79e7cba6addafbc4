"""Shared fixtures for the Spark session and export directories."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tallyhouse.session import changed_settings, create_local_session
from tests.exports import generate_edge_case_rows, write_exports
from tests.support import LARGE_SCALE_CONFIG


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a session in a time zone with daylight saving time to expose time zone dependencies."""
    session = create_local_session(
        cores=8,
        settings={
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def at_scale(spark: SparkSession) -> Iterator[None]:
    """Treat every table as large."""
    with changed_settings(spark, LARGE_SCALE_CONFIG):
        yield


@pytest.fixture(params=["small", "at_scale"])
def either_scale(request: pytest.FixtureRequest) -> None:
    """Run a test with and without small-table optimizations."""
    if request.param == "at_scale":
        request.getfixturevalue("at_scale")


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return a temporary output path for a job."""
    return str(tmp_path / "target")


@pytest.fixture(scope="session")
def data_folder() -> Path:
    """Return the directory containing generated exports at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def realistic(data_folder: Path) -> str:
    """Return the path to generated exports with about 2,000 goals."""
    return str(data_folder / "sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write small exports with many edge cases and one hot goal key, and return their path."""
    return write_exports(
        tmp_path_factory.mktemp("messy"), **generate_edge_case_rows(seed=1)
    )


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write empty exports and return their path."""
    return write_exports(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["realistic", "messy", "empty"])
def any_exports(request: pytest.FixtureRequest) -> str:
    """Run a test against each of the three export directories."""
    return request.getfixturevalue(request.param)
