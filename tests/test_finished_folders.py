"""Tests that jobs run on a finished output folder keep it consistent or mark it as unfinished."""

import shutil

import pytest

from tests.support import (
    assert_same_rows,
    run_reference_sql,
    file_stamps,
    collect_tuples,
)
from transfer_atlas.operators.monthly import build_monthly_table
from transfer_atlas.operators.summary import summarise
from transfer_atlas.plans import refresh, revise
from transfer_atlas.plans.publish import save_annual
from transfer_atlas.queries import discover_queries, jobs
from transfer_atlas.sources.inputs import INDICATORS, REVISIONS
from transfer_atlas.sources.outputs import (
    ANNUAL,
    ANOMALIES,
    CLUSTERS,
    MONTHLY,
    MONTHLY_SERIES,
    QUARANTINE,
    SUMMARY,
    TABLE_SUMMARY,
    OutputFolder,
)

QUERIES = discover_queries()


@pytest.fixture(scope="module")
def original(spark, awkward_dir, tmp_path_factory):
    outputs = OutputFolder(spark, str(tmp_path_factory.mktemp("original")))
    refresh.refresh(INDICATORS.read(spark, awkward_dir), outputs)
    return outputs


@pytest.fixture
def finished(original, outputs):
    shutil.copytree(original.root, outputs.root)
    return outputs


def assert_consistent(outputs):
    annual, monthly, summary = (
        outputs.read(table) for table in (ANNUAL, MONTHLY, SUMMARY)
    )
    assert refresh.is_finished(outputs)
    assert_same_rows(monthly, build_monthly_table(annual))
    assert_same_rows(
        outputs.read(MONTHLY_SERIES), monthly.select(*MONTHLY_SERIES.columns)
    )
    assert_same_rows(outputs.read(TABLE_SUMMARY), summarise(annual, monthly))
    key_columns = ("territory_id", "territory_name", "year")
    latest = annual.filter(annual.year == summary.first().latest_year)
    assert collect_tuples(outputs.read(CLUSTERS), *key_columns) == collect_tuples(
        latest, *key_columns
    )
    assert outputs.read(ANOMALIES).select(*monthly.columns).exceptAll(monthly).isEmpty()


@pytest.mark.parametrize("name", ["revision_merge", "monthly_revision_refresh"])
def test_merge_propagates_to_all_outputs(spark, awkward_dir, finished, name):
    QUERIES[name](spark, awkward_dir, finished.root)
    assert_same_rows(
        finished.read(ANNUAL), run_reference_sql("revision_merge", awkward_dir)
    )
    assert_consistent(finished)


def test_republish_is_idempotent_and_not_reverted_by_check_or_refit(
    spark, awkward_dir, finished
):
    after, before = collect_tuples(
        jobs.republish_after_revisions(spark, awkward_dir, finished.root)
    )
    assert before[1:8] == tuple(
        run_reference_sql("run_summary", awkward_dir).to_pylist()[0].values()
    )
    # The revisions add 2024 data for one territory.
    assert (before[-2], after[-2:], after[-5]) == (2023, (2024, 1), after[6])

    table_paths = [finished.location(table) for table in (ANNUAL, MONTHLY)]
    stamps_before = list(map(file_stamps, table_paths))
    QUERIES["output_acceptance_checks"](spark, awkward_dir, finished.root).collect()
    jobs.models_from_saved_tables(spark, awkward_dir, finished.root)
    assert_consistent(finished)
    rerun_result = jobs.republish_after_revisions(spark, awkward_dir, finished.root)
    assert collect_tuples(rerun_result.drop("stage")) == [after[1:]] * 2
    assert list(map(file_stamps, table_paths)) == stamps_before


def test_interrupted_republish_is_unfinished_until_retried(
    spark, awkward_dir, finished, monkeypatch
):
    def raise_interrupted(*args):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(refresh, "refit_models", raise_interrupted)
        jobs.republish_after_revisions(spark, awkward_dir, finished.root)
    assert not refresh.is_finished(finished)
    refresh.refresh_with_revisions(REVISIONS.read(spark, awkward_dir), finished)
    assert_consistent(finished)


@pytest.mark.parametrize(
    "step, table", [(save_annual, INDICATORS), (revise.merge_annual, REVISIONS)]
)
def test_writing_only_annual_table_marks_run_unfinished(
    spark, awkward_dir, finished, step, table
):
    step(table.read(spark, awkward_dir), finished)
    assert not refresh.is_finished(finished)


@pytest.mark.parametrize(
    "name", ["transfer_forecast", "territory_clusters", "monthly_anomalies"]
)
def test_replacing_one_model_marks_run_unfinished(spark, empty_dir, finished, name):
    QUERIES[name](spark, empty_dir, finished.root)
    assert not refresh.is_finished(finished)


def test_full_refresh_is_valid_and_idempotent(spark, tiny_dir, outputs):
    summary = jobs.full_refresh(spark, tiny_dir, outputs.root).first()
    assert summary.monthly_rows > 0 and summary.monthly_rows % 12 == 0
    assert summary.mean_withdrawal_rate_pct > 90 and summary.regression_r2 <= 1
    assert 3 <= summary.clusters <= 6 and -1 <= summary.silhouette_score <= 1
    assert 0 < summary.anomaly_rows < 0.03 * (summary.monthly_rows - 1) + 1
    assert_same_rows(
        outputs.read(QUARANTINE), run_reference_sql("csv_rejects", tiny_dir)
    )
    assert_consistent(outputs)

    first_run = [outputs.read(dataset).toArrow() for dataset in refresh.SERVED_OUTPUTS]
    jobs.full_refresh(spark, tiny_dir, outputs.root)
    for dataset, expected in zip(refresh.SERVED_OUTPUTS, first_run):
        assert_same_rows(outputs.read(dataset), expected)
