"""End-to-end CLI tests, from synthetic CSV input to the dashboard."""

import csv
import json

import pytest

from tests import awkward, panel
from tests.support import PROGRAMME, assert_same_rows, run_reference_sql, file_stamps
from transfer_atlas.cli import main
from transfer_atlas.queries import discover_queries
from transfer_atlas.streaming.indicators import RevisionsInForce

SETTINGS = """
[programme]
category = "Renda Certa"

[forecast]
trees = 8

[clusters]
cluster_counts = [2]
"""


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return json.loads(capsys.readouterr().out)

    return run_cli


def test_custom_programme_runs_from_csv_to_dashboard(run, panel_dir, tmp_path):
    csv_path, settings_path, output_dir = (
        tmp_path / name for name in ("in.csv", "rules.toml", "saved")
    )
    settings_path.write_text(SETTINGS)
    with csv_path.open("w", encoding="utf-8", newline="") as file:
        writer = csv.writer(file)
        writer.writerow(["linha", *awkward.HEADER.split(",")])
        for fields in panel.TABLES["indicator_rows"][::-1]:
            writer.writerow(
                "Renda Certa" if field == PROGRAMME else field for field in fields
            )

    summary = run("refresh", csv_path, output_dir, "--settings", settings_path)
    assert (
        run_reference_sql("run_summary", panel_dir).to_pylist()[0].items()
        <= summary.items()
    )
    assert summary["clusters"] == 2

    scores = {
        job["job"]: job["score"]
        for job in run("refit", output_dir, "--settings", settings_path)
    }
    assert scores["regression"] == summary["regression_r2"]
    assert scores["clustering"] == summary["silhouette_score"]

    stamps_before = file_stamps(output_dir)
    assert (
        run("refresh", tmp_path / "absent.csv", output_dir, "--if-missing") == summary
    )
    assert (
        run("check", output_dir)
        == run_reference_sql("output_acceptance_checks", panel_dir).to_pylist()
    )
    dashboard = run("dashboard", output_dir, "--year", 2021)
    assert dashboard["headline"].items() <= summary.items()
    assert (
        dashboard["years"]
        == run_reference_sql("available_years", panel_dir).to_pylist()
    )
    assert [row["year"] for row in dashboard["charts"]["top_territories_by_value"]] == [
        2021
    ] * 15
    assert file_stamps(output_dir) == stamps_before


def test_query_does_not_overwrite_existing_folder(run, awkward_dir, tmp_path):
    args = ("query", awkward_dir, tmp_path / "result", "input_quality_report")
    assert run(*args) == {"query": "input_quality_report", "rows": 6}
    with pytest.raises(SystemExit, match="already exists"):
        run(*args)


def test_stream_processes_all_available_input(run, awkward_dir, outputs):
    run("stream", awkward_dir, outputs.root, "revisions_in_force")
    expected = run_reference_sql("stream_latest_revisions", awkward_dir)
    assert_same_rows(RevisionsInForce(outputs).result(), expected)


def test_lists_every_query_with_description(run):
    descriptions = run("list")
    assert descriptions.keys() == discover_queries().keys() and all(
        descriptions.values()
    )


def test_dashboard_requires_finished_run(run, tmp_path):
    with pytest.raises(SystemExit, match="no finished run"):
        run("dashboard", tmp_path)


def test_unknown_setting_fails_fast(run, tmp_path, capsys):
    (tmp_path / "rules.toml").write_text("[monthly]\nfirst_yaer = 2020")
    with pytest.raises(SystemExit):
        run("refit", tmp_path, "--settings", tmp_path / "rules.toml")
    assert "first_yaer" in capsys.readouterr().err
