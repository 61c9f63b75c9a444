"""Batch jobs that write tables: ingestion, publishing, refreshes, revisions and serving."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from transfer_atlas.operators.revisions import build_version_history
from transfer_atlas.plans import refresh, revise, training
from transfer_atlas.plans.dashboard import Dashboard
from transfer_atlas.plans.ingest import ingest
from transfer_atlas.plans.publish import ensure_annual, ensure_tables, publish
from transfer_atlas.runtime import materialize
from transfer_atlas.sources.delivery import validate_lines, get_rejected_lines
from transfer_atlas.sources.inputs import DELIVERY_LINES, INDICATORS, REVISIONS
from transfer_atlas.sources.outputs import (
    ANNUAL,
    FIGURE_HISTORY,
    MONTHLY,
    MONTHLY_SERIES,
    QUARANTINE,
    SUMMARY,
    OutputFolder,
)


def csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the programme's rows from the CSV delivery into a typed table.

    Headers and blank lines are skipped, and malformed lines are quarantined. Duplicates are kept
    with their line numbers, which the annual table uses for deduplication.
    """
    return ingest(DELIVERY_LINES.read(spark, data_dir), OutputFolder(spark, output_dir))


def csv_rejects(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid CSV lines, each with its rejection reason.

    Lines are saved verbatim with their file name and line number so that the publisher can fix
    them. Lines from all programmes are validated.
    """
    rejected = get_rejected_lines(validate_lines(DELIVERY_LINES.read(spark, data_dir)))
    return OutputFolder(spark, output_dir).save(QUARANTINE, rejected)


def publish_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save the annual and monthly tables and the summary, and return the narrow monthly series.

    Existing tables are fully overwritten, including any years absent from this run.
    """
    outputs = OutputFolder(spark, output_dir)
    publish(INDICATORS.read(spark, data_dir), outputs)
    return outputs.read(MONTHLY_SERIES)


def full_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild all tables and models from the CSV delivery and return the final summary.

    This is the main job. It ingests the lines, publishes the tables, fits the three models on the
    saved tables and adds their scores to the summary.
    """
    lines = DELIVERY_LINES.read(spark, data_dir)
    return refresh.refresh_from_lines(lines, OutputFolder(spark, output_dir))


def models_from_saved_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit all models using only the saved annual and monthly tables, and report on each.

    Returns one row per model with its input and output row counts and key metric. The two tables
    are built only if missing, and any existing summary is updated with the new scores. Fails if
    the output folder was left incomplete by an interrupted publish.
    """
    outputs = OutputFolder(spark, output_dir)
    ensure_tables(INDICATORS.read(spark, data_dir), outputs)
    if outputs.exists(SUMMARY):
        refresh.refresh_models(outputs)
    else:
        training.refit_models(outputs)
    return training.build_model_report(outputs)


def rebuild_missing_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate a run interrupted before model training, then load the headline metrics twice.

    The first load must rebuild everything, and the second must skip the rebuild.
    """
    indicators = INDICATORS.read(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)

    def load_headline(attempt: int) -> DataFrame:
        rebuilt = lit(refresh.ensure_outputs(indicators, outputs)).alias("rebuilt")
        headline = Dashboard(outputs).headline()
        return materialize(headline.select(lit(attempt).alias("attempt"), rebuilt, "*"))

    publish(indicators, outputs)
    return load_headline(1).unionByName(load_headline(2))


def _load_dashboard(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Dashboard:
    outputs = OutputFolder(spark, output_dir)
    refresh.ensure_outputs(INDICATORS.read(spark, data_dir), outputs)
    return Dashboard(outputs)


def dashboard_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2021
) -> DataFrame:
    """Return all chart data for a year from the saved tables, building them only if missing.

    There is one row per chart and position, with a label and up to two values. If ``output_dir``
    holds a completed run, selecting another year triggers no training or writes.
    """
    return _load_dashboard(spark, data_dir, output_dir).series(year)


def dashboard_scatter_plots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    year: int | None = None,
) -> DataFrame:
    """Return the cluster, forecast and anomaly scatter plots, aggregated into markers to render.

    No points are dropped: each marker has a count of the points it represents, and points with a
    missing coordinate are grouped into a marker with no position.
    """
    return _load_dashboard(spark, data_dir, output_dir).scatter_plots(year)


def audit_scorecard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each territory's metrics and model results, building saved tables only if missing.

    Used to prioritise audits. There is one row per territory in the latest year, with its gap,
    at-risk and flagged months, cluster and forecast error.
    """
    return _load_dashboard(spark, data_dir, output_dir).scorecard()


def revision_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the annual table, building it if missing, and return the saved table.

    A revision can update, insert or retract a value, and rows with no remaining values are deleted.
    Growth is recomputed because revising one year also affects the next. Any downstream outputs in
    the folder are refreshed too.
    """
    outputs = OutputFolder(spark, output_dir)
    if outputs.exists(MONTHLY):
        monthly_revision_refresh(spark, data_dir, outputs.root)
    else:
        ensure_annual(INDICATORS.read(spark, data_dir), outputs)
        revise.merge_annual(REVISIONS.read(spark, data_dir), outputs)
    return outputs.read(ANNUAL)


def monthly_revision_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge revisions into the main tables, building them if missing, and count monthly changes.

    Returns inserted, updated, deleted and unchanged row counts by year, with estimated payments
    before and after, so that consumers can assess the impact of a batch of revisions. If the folder
    has a summary, the series, models and summary are refreshed too.
    """
    revisions = REVISIONS.read(spark, data_dir)
    outputs = OutputFolder(spark, output_dir)
    ensure_tables(INDICATORS.read(spark, data_dir), outputs)
    if outputs.exists(SUMMARY):
        return refresh.refresh_with_revisions(revisions, outputs)
    return revise.merge_and_report(revisions, outputs)


def republish_after_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Propagate revisions to a completed run's tables, models and summary, and compare results.

    Returns two rows, 'before' and 'after', with the saved summary and derived table sizes at each
    stage. The outputs are built first only if the folder has no completed run.
    """
    outputs = OutputFolder(spark, output_dir)

    def describe_stage(stage: str) -> DataFrame:
        return refresh.describe_run(outputs).select(lit(stage).alias("stage"), "*")

    refresh.ensure_outputs(INDICATORS.read(spark, data_dir), outputs)
    before = describe_stage("before")
    refresh.refresh_with_revisions(REVISIONS.read(spark, data_dir), outputs)
    return before.unionByName(describe_stage("after"))


def figure_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save every version of each indicator value with its validity period (SCD Type 2).

    Supports point-in-time audits of the published data. A null ``valid_from`` marks the original
    publication, a null ``valid_to`` the current version and a null value a retraction.
    """
    versions = build_version_history(
        INDICATORS.read(spark, data_dir), REVISIONS.read(spark, data_dir)
    )
    return OutputFolder(spark, output_dir).save(FIGURE_HISTORY, versions)
