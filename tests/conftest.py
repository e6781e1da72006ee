"""Shared fixtures for the Spark session and test data folders."""

import os
from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from dewline.folders import CHECKPOINT_DIR_KEY
from dewline.ml.models import FULL_MODELS
from dewline.ml.training import train
from dewline.operators.sequences import MIN_SLICE_ROWS_SETTING
from dewline.plans.training.inputs import read_valid_samples
from dewline.runtime import build_session, setting
from tests.awkward import generate_edge_case_tables
from tests.support import write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Create a session in a non-UTC time zone to catch results that depend on the time zone."""
    spark_conf = {
        "spark.driver.memory": "4g",
        # The optimising JIT compiler is not worth its overhead on tables this small.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        CHECKPOINT_DIR_KEY: str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_slices(spark: SparkSession) -> Iterator[None]:
    """Lower the minimum slice size so a sequence of a few dozen rows is split across tasks."""
    with setting(spark, MIN_SLICE_ROWS_SETTING, "3"):
        yield


@pytest.fixture(scope="session")
def small_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def fleet_data() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_data(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def model_dir(spark: SparkSession, fleet_data: str, tmp_path_factory) -> str:
    """Train the three models and return the folder they are saved in."""
    output_dir = str(tmp_path_factory.mktemp("models"))
    train(read_valid_samples(spark, fleet_data), FULL_MODELS, output_dir)
    return output_dir
