"""Shared fixtures: a local Spark session and the test datasets."""

from __future__ import annotations

import os
from collections.abc import Iterator
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from matchmill.session import CHECKPOINT_DIR, build_session, scoped_setting
from matchmill.sources.layout import Table
from matchmill.sources.warehouse import Warehouse
from tests.awkward import LARGE_SCALE_CONF, generate_edge_case_tables
from tests.building import write_exports


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a Spark session in a zone far from UTC with daylight saving, to expose time zone dependencies."""
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
            "spark.sql.ui.retainedExecutions": "10",
            "spark.ui.showConsoleProgress": "false",
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("shared")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at three scale factors."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def large_sample_dir(data_root: Path) -> str:
    return str(data_root / "sf0.1")


@pytest.fixture(scope="session")
def awkward_rows() -> dict[Table, list[dict]]:
    return generate_edge_case_tables(seed=1)


@pytest.fixture(scope="session")
def awkward_dir(
    spark: SparkSession, awkward_rows: dict, tmp_path_factory: pytest.TempPathFactory
) -> str:
    return write_exports(tmp_path_factory.mktemp("awkward"), awkward_rows)


@pytest.fixture(scope="session")
def empty_dir(spark: SparkSession, tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_exports(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture
def warehouse(spark: SparkSession, tmp_path: Path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-scale code paths on small test data."""
    with ExitStack() as stack:
        for setting in LARGE_SCALE_CONF.items():
            stack.enter_context(scoped_setting(spark, *setting))
        yield


@pytest.fixture(params=["small", "as_if_huge"])
def at_any_scale(request: pytest.FixtureRequest) -> None:
    """Run a test twice: with the default settings and with ``as_if_huge``."""
    if request.param == "as_if_huge":
        request.getfixturevalue("as_if_huge")
