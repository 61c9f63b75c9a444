"""Tests for batch job outputs and failure recovery."""

import json
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import (
    SMALL_FOREST,
    assert_same_rows,
    run_reference_sql,
    file_stamps,
    collect_tuples,
)
from transfer_atlas.operators import charts
from transfer_atlas.operators.monthly import build_monthly_table
from transfer_atlas.plans import refresh, revise, training
from transfer_atlas.plans.dashboard import Dashboard
from transfer_atlas.plans.publish import (
    publish,
    save_annual,
    save_tables,
    invalidate_summary,
)
from transfer_atlas.queries import jobs
from transfer_atlas.sources import files
from transfer_atlas.sources.inputs import INDICATORS, REVISIONS
from transfer_atlas.sources.outputs import (
    ANNUAL,
    ANOMALIES,
    CLUSTERS,
    MONTHLY,
    MONTHLY_SERIES,
    PREDICTIONS,
    SUMMARY,
    TABLE_SUMMARY,
    IncompleteOutputs,
    OutputFolder,
)


class SimulatedCrash(Exception):
    """Raised to simulate a process crash at a specific step."""


@pytest.fixture(scope="module")
def finished(spark, tmp_path_factory):
    return OutputFolder(spark, str(tmp_path_factory.mktemp("finished")))


@pytest.fixture(scope="module", autouse=True)
def loads(spark, panel_dir, finished):
    """Run the two loads that complete ``finished`` after a run interrupted before training."""
    return collect_tuples(jobs.rebuild_missing_outputs(spark, panel_dir, finished.root))


def test_interrupted_run_is_rebuilt_once(loads, finished, panel_dir):
    (headline,) = collect_tuples(Dashboard(finished).headline())
    assert loads == [(1, True, *headline), (2, False, *headline)]
    assert_same_rows(
        finished.read(TABLE_SUMMARY), run_reference_sql("run_summary", panel_dir)
    )


def test_summary_and_report_match_model_outputs(finished, panel_dir):
    summary = finished.read(SUMMARY).first()
    examples = run_reference_sql("forecast_features", panel_dir)
    tables = (PREDICTIONS, CLUSTERS, ANOMALIES)
    n_predictions, n_territories, n_anomalies = (
        finished.read(table).count() for table in tables
    )
    assert summary.anomaly_rows == n_anomalies > 0
    assert (
        summary.clusters == finished.read(CLUSTERS).select("cluster").distinct().count()
    )
    anomaly_pct = round(100 * n_anomalies / summary.monthly_rows, 2)
    assert collect_tuples(training.build_model_report(finished)) == [
        (
            "anomaly_detection",
            "isolation_forest",
            summary.monthly_rows,
            n_anomalies,
            anomaly_pct,
        ),
        (
            "clustering",
            "kmeans",
            n_territories,
            n_territories,
            summary.silhouette_score,
        ),
        (
            "regression",
            "random_forest_regressor",
            len(examples),
            n_predictions,
            summary.regression_r2,
        ),
    ]


def test_models_from_saved_tables_match_full_run(spark, panel_dir, finished):
    report = jobs.models_from_saved_tables(spark, panel_dir)
    assert_same_rows(report, training.build_model_report(finished))


def test_dashboard_refresh_is_read_only_and_needs_no_raw_data(
    spark, empty_dir, finished
):
    stamps_before = file_stamps(finished.root)
    charts_2021, charts_2015 = (
        jobs.dashboard_refresh(spark, empty_dir, finished.root, year).toPandas()
        for year in (2021, 2015)
    )
    assert file_stamps(finished.root) == stamps_before
    assert charts_2021["chart"].nunique() == 8
    assert set(charts_2021["chart"]) - set(charts_2015["chart"]) == {
        "paid_vs_withdrawn_by_month",
        "top_territories_by_gap",
        "risk_band_counts",
        "anomaly_ranking",
    }
    months = charts_2021.query("chart == 'paid_vs_withdrawn_by_month'").sort_values(
        "position"
    )
    expected = collect_tuples(
        charts.sum_payments_and_withdrawals(
            finished.read(MONTHLY).filter("year = 2021")
        )
    )
    assert months.values[:, 1:].tolist() == [
        [m, str(m), *sums] for _, m, *sums in expected
    ]


def test_charts_from_saved_tables_match_reference_sql(finished, panel_dir):
    for name, chart_df in list(Dashboard(finished).charts().items())[:5]:
        assert_same_rows(
            chart_df, run_reference_sql(name, panel_dir), tolerance=1e-12, ordered=True
        )


def test_scatter_plots_count_all_points_and_label_single_point_bins(
    spark, panel_dir, finished
):
    markers = jobs.dashboard_scatter_plots(spark, panel_dir, finished.root).toPandas()
    assert markers.groupby("chart")["points"].sum().to_dict() == {
        "clusters": finished.read(CLUSTERS).count(),
        "forecast": finished.read(PREDICTIONS).count(),
        "anomalies": finished.read(ANOMALIES).filter("year = 2023").count(),
    }
    null_count = (
        finished.read(ANOMALIES).filter("year = 2023 AND paid_est IS NULL").count()
    )
    assert (
        markers["points"][markers["x"].isna() & markers["y"].isna()].sum()
        == null_count
        > 0
    )
    bins = defaultdict(list)
    for row in finished.read(CLUSTERS).collect():
        point = np.array([row.beneficiaries, row.total_value])
        bin_index = np.floor(np.sign(point) * np.log1p(np.abs(point)) * 8)
        bins[str(row.cluster), *bin_index].append(
            (point, row.territory_name, row.avg_value)
        )
    cluster_markers = markers.query("chart == 'clusters'")
    assert len(cluster_markers) == len(bins)
    for (series, *_), members in bins.items():
        points, names, avg_values = zip(*members)
        at_centroid = np.isclose(
            cluster_markers[["x", "y"]], np.mean(points, axis=0)
        ).all(axis=1)
        marker = cluster_markers[at_centroid][
            ["series", "points", "territory_name"]
        ].values.tolist()
        assert marker == [[series, len(names), names[0] if len(names) == 1 else None]]
        assert cluster_markers[at_centroid]["avg_value"].item() == pytest.approx(
            np.mean(avg_values)
        )


def test_scatter_plots_report_their_data_year(finished):
    years = collect_tuples(
        Dashboard(finished).scatter_plots(2021).select("chart", "year").distinct()
    )
    assert years == [("anomalies", 2021), ("clusters", 2023), ("forecast", 2023)]


def test_scorecard_includes_all_territories_and_findings(spark, panel_dir, finished):
    scorecard = jobs.audit_scorecard(spark, panel_dir, finished.root).toPandas()
    monthly = run_reference_sql("latest_monthly_rows", panel_dir).to_pandas()
    assert len(scorecard) == scorecard["cluster"].count() == len(monthly) / 12
    assert (
        scorecard["predicted"].count()
        == finished.read(PREDICTIONS).count()
        < len(scorecard)
    )
    assert scorecard["gap"].sum() == pytest.approx(monthly["gap"].sum())
    assert scorecard["risk_months"].sum() == (monthly["risk_band"] != "baixo").sum()
    assert (
        scorecard["anomaly_months"].sum()
        == finished.read(ANOMALIES).filter("year = 2023").count()
    )


@pytest.mark.parametrize(
    "dataset", refresh.SERVED_OUTPUTS, ids=lambda dataset: dataset.name
)
def test_missing_success_marker_requires_rebuild(finished, monkeypatch, dataset):
    assert refresh.is_finished(finished)
    marker = f"{finished.location(dataset)}/_SUCCESS"
    exists = files.exists
    monkeypatch.setattr(
        files, "exists", lambda spark, path: path != marker and exists(spark, path)
    )
    assert not refresh.is_finished(finished)


def test_publish_invalidates_stale_models(spark, empty_dir, awkward_dir, outputs):
    summary = refresh.refresh(INDICATORS.read(spark, empty_dir), outputs)
    assert collect_tuples(summary) == [
        (0, 0, None, None, None, 0, None, None, None, None, 0)
    ]
    assert refresh.is_finished(outputs) and Dashboard(outputs).series().isEmpty()
    publish(INDICATORS.read(spark, awkward_dir), outputs)
    assert not refresh.is_finished(outputs)


def test_refresh_rejects_partially_published_tables(spark, awkward_dir, outputs):
    indicators = INDICATORS.read(spark, awkward_dir)
    publish(indicators, outputs)
    invalidate_summary(outputs)
    save_annual(indicators.filter("year < 2023"), outputs)
    with pytest.raises(IncompleteOutputs):
        refresh.refresh_models(outputs)
    Path(outputs.location(ANNUAL), "_SUCCESS").unlink()
    with pytest.raises(IncompleteOutputs):
        refresh.refresh_with_revisions(REVISIONS.read(spark, awkward_dir), outputs)


def test_publish_fully_overwrites_previous_run(
    spark, awkward_dir, outputs, session_setting
):
    session_setting("spark.sql.sources.partitionOverwriteMode", "dynamic")
    session_setting("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    indicators = INDICATORS.read(spark, awkward_dir)
    publish(indicators.withColumn("year", col("year") + 20), outputs)
    publish(indicators, outputs)
    assert outputs.is_complete(ANNUAL)
    assert_same_rows(
        outputs.read(ANNUAL), run_reference_sql("annual_metrics", awkward_dir)
    )
    assert_same_rows(
        outputs.read(MONTHLY), run_reference_sql("monthly_metrics", awkward_dir)
    )
    assert_same_rows(
        outputs.read(MONTHLY_SERIES), run_reference_sql("publish_tables", awkward_dir)
    )
    (summary_file,) = Path(outputs.location(SUMMARY)).glob("*.json")
    expected = run_reference_sql("run_summary", awkward_dir).to_pylist()
    assert [json.loads(summary_file.read_text(encoding="utf-8"))] == expected


@pytest.mark.parametrize("stop_at", range(4))
def test_merge_recovers_from_crash_at_any_step(spark, awkward_dir, outputs, stop_at):
    save_tables(INDICATORS.read(spark, awkward_dir), outputs)
    revisions = REVISIONS.read(spark, awkward_dir)
    steps = iter(range(4))
    write_text = files.write_text

    def write_or_crash(*args):
        if next(steps) == stop_at:
            raise SimulatedCrash
        write_text(*args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "write_text", write_or_crash)
        revise.merge_and_report(revisions, outputs)
    revise.merge_and_report(revisions, outputs)
    assert outputs.is_complete(ANNUAL) and outputs.is_complete(MONTHLY)
    assert_same_rows(
        outputs.read(ANNUAL), run_reference_sql("revision_merge", awkward_dir)
    )
    assert_same_rows(outputs.read(MONTHLY), build_monthly_table(outputs.read(ANNUAL)))


def test_resume_commits_staged_files_unchanged_after_crash(spark, awkward_dir, outputs):
    annual_df = save_annual(INDICATORS.read(spark, awkward_dir), outputs)
    years = sorted({row.year for row in annual_df.collect()})
    shifted_df = annual_df.withColumn("year", col("year") + 1)
    expected = collect_tuples(shifted_df)
    original_move = files.move_children
    table_dir = Path(outputs.location(ANNUAL))
    staged = {}

    def read_files(pattern):
        return {
            (file.parent.name, file.name): file.read_bytes()
            for file in table_dir.glob(pattern)
        }

    def move_and_crash(session, source_dir, target_dir):
        staged.update(read_files("_staged/rows/*/*.parquet"))
        original_move(session, source_dir, target_dir)
        if files.exists(session, source_dir):
            raise SimulatedCrash

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(files, "move_children", move_and_crash)
        outputs.replace_years(
            ANNUAL, sorted({*years, *(year + 1 for year in years)}), shifted_df
        )
    assert not outputs.is_complete(ANNUAL)
    outputs.resume(ANNUAL)
    assert Counter(collect_tuples(outputs.read_complete(ANNUAL))) == Counter(expected)
    assert len(staged) > 1 and staged.items() <= read_files("year=*/*.parquet").items()
    assert not read_files("_staged/rows/*/*.parquet")


def test_merge_joins_only_revised_territories(spark, awkward_dir, outputs, monkeypatch):
    annual_df = save_annual(INDICATORS.read(spark, awkward_dir), outputs)
    revisions = REVISIONS.read(spark, awkward_dir)
    original_apply = revise.apply_changes
    joined_ids = set()
    unrevised_ids = set(collect_tuples(annual_df, "territory_id")) - set(
        collect_tuples(revisions, "territory_id")
    )

    def spy_apply_changes(df, *args):
        joined_ids.update(collect_tuples(df, "territory_id"))
        return original_apply(df, *args)

    monkeypatch.setattr(revise, "apply_changes", spy_apply_changes)
    revise.merge_annual(revisions, outputs)
    assert joined_ids and unrevised_ids and joined_ids.isdisjoint(unrevised_ids)
    assert_same_rows(
        outputs.read(ANNUAL), run_reference_sql("revision_merge", awkward_dir)
    )


def test_revisions_update_all_outputs_and_skip_unaffected_partitions(
    spark, awkward_dir, outputs
):
    publish(INDICATORS.read(spark, awkward_dir), outputs)
    revisions = REVISIONS.read(spark, awkward_dir)
    unrevised_partition = f"{outputs.location(ANNUAL)}/year=2019"
    stamps_before = file_stamps(unrevised_partition)
    refresh.refresh_with_revisions(revisions, outputs, SMALL_FOREST)
    assert file_stamps(unrevised_partition) == stamps_before != {}
    assert (
        refresh.is_finished(outputs)
        and outputs.read(SUMMARY).first().latest_year == 2024
    )
    assert collect_tuples(outputs.read(CLUSTERS), "territory_id", "year") == [
        (99, 2024)
    ]
    series = outputs.read(MONTHLY_SERIES)
    assert_same_rows(series, outputs.read(MONTHLY).select(*series.columns))

    stamps_after_merge = file_stamps(outputs.root)
    assert revise.merge_annual(revisions, outputs).isEmpty()
    assert file_stamps(outputs.root) == stamps_after_merge
