"""Shared fixtures for the Spark session and input tables."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables
from tickvane.operators.features import build_training_table
from tickvane.operators.joins import BROADCAST_SETTING
from tickvane.operators.layout import LARGE_KEY_SETTING
from tickvane.session import CHECKPOINT_SETTING, build_session, overridden

pytest.register_assert_rewrite("tests.comparison")


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Results must not depend on the time zone, so test in one with a half-hour offset and DST transitions.
            "spark.sql.session.timeZone": "America/St_Johns",
            CHECKPOINT_SETTING: str(tmp_path_factory.mktemp("workspace")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the directory of the generated tables with the smallest scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write the edge-case tables to a temporary directory and return its path."""
    data_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_dir)
    return str(data_dir)


@pytest.fixture
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Force the large-table code paths on small inputs: keys are split into blocks and joins are salted."""
    with overridden(spark, {LARGE_KEY_SETTING: "48", BROADCAST_SETTING: "0"}):
        yield
