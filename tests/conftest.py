from __future__ import annotations

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dunlake.session import build_session
from tests.samples import SMALL_DELIVERY, make_edge_case_tables
from tests.support import settings, write_extracts, write_files


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def portfolio() -> str:
    """Path to the provided test portfolio of about 1,500 customers."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def large_portfolio() -> str:
    """Path to the provided test portfolio of about 15,000 customers."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.1"


@pytest.fixture(scope="session")
def awkward(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a small portfolio of edge cases: nulls, ties, duplicates and boundary values."""
    return write_extracts(tmp_path_factory.mktemp("awkward"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Path to a portfolio of empty tables."""
    return write_extracts(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def lake_root(tmp_path) -> str:
    """Root of a lake with `SMALL_DELIVERY` as Bronze CSV. Its expected results were calculated by hand."""
    return write_files(tmp_path / "lake", SMALL_DELIVERY)


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def either_mode(spark: SparkSession, request: pytest.FixtureRequest) -> Iterator[None]:
    with settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield


@pytest.fixture
def spread_out(spark: SparkSession) -> Iterator[None]:
    """Disable partition coalescing and automatic broadcast joins so that small data behaves like large data."""
    overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with settings(spark, overrides):
        yield
