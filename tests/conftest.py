"""Shared fixtures for the SparkSession, execution plans and test data directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import small_tables
from tests.support import FORCE_DISTRIBUTED_CONF
from tidemark import Location


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a DST time zone on a UTC JVM. Results must not depend on the time zone."""
    return (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Los_Angeles")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("checkpoints")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.driver.memory", "4g")
        .config("spark.driver.extraJavaOptions", "-Duser.timezone=UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


@pytest.fixture
def split_plans(spark):
    for name, value in FORCE_DISTRIBUTED_CONF.items():
        spark.conf.set(name, value)
    yield
    for name in FORCE_DISTRIBUTED_CONF:
        spark.conf.unset(name)


@pytest.fixture(params=["plain", "split"])
def any_plan(request):
    """Run the test with both the small-input and the large-input execution plans."""
    if request.param == "split":
        request.getfixturevalue("split_plans")


@pytest.fixture
def place(spark, tmp_path):
    return Location(spark, tmp_path)


@pytest.fixture(scope="session")
def sample_folder():
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.001")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory):
    return small_tables.write(
        tmp_path_factory.mktemp("awkward"),
        small_tables.generate_edge_case_tables(seed=1),
    )
