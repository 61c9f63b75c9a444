"""Tests that scratch cleanup deletes only intermediate tables that are no longer needed."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from tests.support import collect_tuples
from transfer_atlas.sources.scratch import ScratchTables


def get_table_dir(df):
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_keep_only_deletes_upstream_table_without_affecting_others(spark):
    scratch = ScratchTables()
    other_job_df = ScratchTables().store(spark.range(1))
    upstream_df = scratch.store(spark.range(3))
    downstream_df = scratch.store(upstream_df.selectExpr("id * 2 AS id"))
    scratch.keep_only(downstream_df)
    assert not get_table_dir(upstream_df).exists()
    assert collect_tuples(downstream_df) == collect_tuples(spark.range(0, 6, 2))
    assert other_job_df.count() == 1


def test_keep_only_rejects_derived_dataframe_without_deleting_source(spark):
    scratch = ScratchTables()
    stored_df = scratch.store(spark.range(3))
    with pytest.raises(ValueError, match="derived"):
        scratch.keep_only(stored_df.filter("id > 0"))
    assert stored_df.count() == 3
