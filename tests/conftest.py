"""Shared fixtures for the Spark session and the input data directories."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import SparkSession

from gaugeline.operators.groups import MAX_GROUP_ROWS_SETTING
from gaugeline.operators.joins import TILE_ROWS_SETTING
from gaugeline.operators.sampling import MIN_PIECE_ROWS_SETTING
from gaugeline.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """A session with low size thresholds, so small tables exercise the code paths for hot keys.

    Its time zone is deliberately far from UTC.
    """
    settings = {
        "spark.master": "local[4]",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        MIN_PIECE_ROWS_SETTING: "100",
        MAX_GROUP_ROWS_SETTING: "500",
        TILE_ROWS_SETTING: "20",
    }
    session = build_session("gaugeline tests", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override a session setting for one test."""
    original_settings = {}

    def override_setting(name: str, value: object) -> None:
        original_settings.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, str(value))

    yield override_setting
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture(scope="session")
def sample_dir() -> Callable[[str], str]:
    """Resolve the sample data directory for a scale factor, such as `sf0.01`."""
    return lambda scale: os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def busy_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    """A few minutes of dense, slightly out-of-order data, skewed to one sensor, with no late rows."""
    return made_up.write_tables(
        tmp_path_factory.mktemp("busy"), made_up.baseline_rows()
    )


@pytest.fixture(scope="session")
def awkward_dir(
    tmp_path_factory: pytest.TempPathFactory, sample_dir: Callable[[str], str]
) -> str:
    """The smallest sample tables combined with the baseline rows and all edge-case rows."""
    data_dir = tmp_path_factory.mktemp("awkward")
    return made_up.write_tables(
        data_dir,
        made_up.baseline_rows(),
        made_up.edge_case_rows(),
        base=sample_dir("sf0.001"),
    )
