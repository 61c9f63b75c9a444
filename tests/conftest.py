import os
from contextlib import ExitStack
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward, panel
from tests.support import write_tables
from transfer_atlas.operators import skew
from transfer_atlas.sources.outputs import OutputFolder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.sql.maxMetadataStringLength", "1000")
        # Use a time zone with DST; results must not depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tiny_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward.TABLES)


@pytest.fixture(scope="session")
def panel_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("panel"), **panel.TABLES)


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def outputs(spark, tmp_path):
    return OutputFolder(spark, str(tmp_path / "outputs"))


@pytest.fixture
def session_setting(spark):
    """Yield a function that sets a Spark config value for the duration of a test."""
    with ExitStack() as cleanup:

        def set_conf(key, value):
            spark.conf.set(key, value)
            cleanup.callback(spark.conf.unset, key)

        yield set_conf


@pytest.fixture
def many_partitions(session_setting):
    """Disable AQE partition coalescing so small shuffles keep multiple partitions."""
    session_setting("spark.sql.adaptive.coalescePartitions.enabled", "false")


@pytest.fixture
def as_if_large(monkeypatch, session_setting, many_partitions):
    """Force large-table code paths on small inputs: skew joins and many small Arrow batches."""
    monkeypatch.setattr(skew, "BROADCAST_KEYS", 8)
    monkeypatch.setattr(skew, "SMALLEST_PART", 2)
    session_setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    session_setting("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
