import os
from contextlib import ExitStack

import hypothesis
import pytest
from pyspark.sql import SparkSession

from sensorframe.schemas import TABLE_SCHEMAS
from sensorframe.session import temporary_settings
from sensorframe.sources.workspace import Workspace
from tests.support import odd_study
from tests.support.tables import append_rows

hypothesis.settings.register_profile(
    "repeatable",
    derandomize=True,
    deadline=None,
    max_examples=300,
    suppress_health_check=["too_slow"],
)
hypothesis.settings.load_profile("repeatable")


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = SparkSession.getActiveSession() or (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "3g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(tmp_path_factory.mktemp("shared")))
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        # Results must not depend on the time zone. This one has a half-hour offset and a DST gap in March.
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def configure(spark):
    """Yield a function that overrides a Spark session setting for the duration of one test."""
    with ExitStack() as stack:
        yield lambda name, value: stack.enter_context(
            temporary_settings(spark, {name: value})
        )


@pytest.fixture
def workspace(spark):
    return Workspace.fresh(spark)


@pytest.fixture(scope="session")
def large_study_dir():
    """Return the directory of a test dataset with enough examples to measure model accuracy."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def study_dir():
    """Return the directory of the small test dataset."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory):
    """Write small tables of edge-case rows and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("odd"))
    odd_study.write(data_dir)
    return data_dir


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    """Write all tables, empty except for ``model_weights``, and return their directory."""
    data_dir = str(tmp_path_factory.mktemp("empty"))
    for name in TABLE_SCHEMAS:
        append_rows(
            data_dir, name, odd_study.model_weights() if name == "model_weights" else []
        )
    return data_dir
