"""Shared Spark session and dataset fixtures."""

import os
from pathlib import Path

import pytest

from ledgerline.session import build_session
from ledgerline.sources.scratch import CHECKPOINT_DIR
from tests.awkward import generate_edge_case_tables
from tests.support import LARGE_DATA_SETTINGS, make_session, write_tables

# For thousands of tiny queries, JIT-optimising the generated code costs more time than it saves.
_FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            CHECKPOINT_DIR: str(tmp_path_factory.mktemp("working")),
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a large UTC offset with daylight saving to catch time zone dependencies.
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": _FAST_JIT_OPTIONS,
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(
    scope="session", params=[{}, LARGE_DATA_SETTINGS], ids=["small", "as_if_huge"]
)
def any_scale(request, spark):
    """Run a test twice: with default settings, and on the code paths for large, skewed input."""
    return make_session(spark, request.param)


@pytest.fixture(scope="session")
def samples() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"), {})
