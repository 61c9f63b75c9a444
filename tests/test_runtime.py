"""Tests for shared storage, concurrent execution and settings."""

from types import SimpleNamespace

import pytest

from transfer_atlas.runtime import run_concurrently, get_shared_dir
from transfer_atlas.settings import Settings


def stub_cluster_session(**conf):
    """Return a stub YARN session with only the attributes ``get_shared_dir`` reads."""
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_uses_configured_checkpoint_dir():
    session = stub_cluster_session(**{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(stub_cluster_session())


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_settings_file_overrides_only_specified_keys():
    settings = Settings.from_toml("[clusters]\ncluster_counts = [2, 3]")
    assert (settings.clusters.cluster_counts, settings.clusters.starts) == ((2, 3), 20)
    assert settings.monthly == Settings().monthly


@pytest.mark.parametrize(
    "text",
    [
        "[weather]",
        "monthly = 3",
        "[monthly]\nseasonality = [1, 1]",
        "[monthly]\nterritory_cycle = 0",
        "[programme]\ncsv_header = ['ano']",
        "[forecast]\ntrees = 0",
        "[clusters]\ncluster_counts = [1, 2]",
        "[anomalies]\ncontamination = 3",
    ],
)
def test_invalid_settings_are_rejected(text):
    with pytest.raises(ValueError):
        Settings.from_toml(text)
