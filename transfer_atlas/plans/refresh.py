"""Run the full pipeline (tables, models and final summary) and recover from interrupted runs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from transfer_atlas.plans.ingest import ingest, ingest_files
from transfer_atlas.plans.publish import (
    finish_publishing,
    is_published,
    publish,
    invalidate_model_fields,
    invalidate_summary,
)
from transfer_atlas.plans.revise import merge_and_report
from transfer_atlas.plans.training import refit_models
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import Settings
from transfer_atlas.sources.outputs import (
    ANNUAL,
    ANOMALIES,
    ANOMALY_METRICS,
    CLUSTER_METRICS,
    CLUSTERS,
    FORECAST_METRICS,
    MONTHLY,
    MONTHLY_SERIES,
    PREDICTIONS,
    SUMMARY,
    TABLE_SUMMARY,
    Dataset,
    IncompleteOutputs,
    OutputFolder,
)

# Datasets read by the dashboard.
SERVED_OUTPUTS = (SUMMARY, ANNUAL, MONTHLY, PREDICTIONS, CLUSTERS, ANOMALIES)

# Maps each model field in the summary to its source metrics dataset and field.
_MODEL_SUMMARY_FIELDS = {
    "regression_r2": (FORECAST_METRICS, "r2"),
    "clusters": (CLUSTER_METRICS, "clusters"),
    "silhouette_score": (CLUSTER_METRICS, "silhouette_score"),
    "anomaly_rows": (ANOMALY_METRICS, "anomaly_rows"),
}


def _fit_models_and_update_summary(
    summary: DataFrame, outputs: OutputFolder, settings: Settings
) -> DataFrame:
    """Fit the models and add their fields to the summary, which marks the run as finished."""
    refit_models(outputs, settings)
    model_fields = {
        name: outputs.read(dataset).select(field).scalar()
        for name, (dataset, field) in _MODEL_SUMMARY_FIELDS.items()
    }
    return outputs.save(SUMMARY, summary.withColumns(model_fields))


def refresh(
    indicators: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Rebuild all outputs from a long indicator table and return the saved summary."""
    return _fit_models_and_update_summary(
        publish(indicators, outputs, settings), outputs, settings
    )


def refresh_models(outputs: OutputFolder, settings: Settings = Settings()) -> DataFrame:
    """Rebuild the model outputs from the published tables and return the saved summary."""
    if not is_published(outputs):
        raise IncompleteOutputs(f"{outputs.root} holds no fully published tables")
    invalidate_model_fields(outputs)
    return _fit_models_and_update_summary(
        materialize(outputs.read(TABLE_SUMMARY)), outputs, settings
    )


def refresh_with_revisions(
    revisions: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Propagate revisions to all saved outputs and return the monthly changes by year."""
    invalidate_summary(outputs)
    report = merge_and_report(revisions, outputs, settings)
    _fit_models_and_update_summary(finish_publishing(outputs), outputs, settings)
    return report


def refresh_from_lines(
    lines: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Rebuild all outputs from the lines of a CSV delivery and return the saved summary."""
    return refresh(ingest(lines, outputs, settings.programme), outputs, settings)


def refresh_from_files(
    delivery: str, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Rebuild all outputs from a CSV file or folder and return the saved summary."""
    return refresh(
        ingest_files(delivery, outputs, settings.programme), outputs, settings
    )


def is_finished(outputs: OutputFolder) -> bool:
    """Return whether all served outputs are complete and the summary is from a finished run."""
    if not all(outputs.is_complete(dataset) for dataset in SERVED_OUTPUTS):
        return False
    # The anomaly count is the only model field guaranteed to be non-null after a finished run.
    return not outputs.read(SUMMARY).dropna(subset="anomaly_rows").isEmpty()


def ensure_outputs(
    indicators: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> bool:
    """Rebuild all outputs unless the last run finished, and return whether they were rebuilt."""
    if is_finished(outputs):
        return False
    refresh(indicators, outputs, settings)
    return True


def describe_run(outputs: OutputFolder) -> DataFrame:
    """Materialize a finished run's summary row with the row counts and years of derived tables."""

    def aggregate_to_scalar(dataset: Dataset, aggregate: Column) -> Column:
        return outputs.read(dataset).agg(aggregate).scalar()

    table_stats = {
        "series_rows": aggregate_to_scalar(MONTHLY_SERIES, count("*")),
        "forecast_year": aggregate_to_scalar(PREDICTIONS, F.max("year")),
        "forecast_rows": aggregate_to_scalar(PREDICTIONS, count("*")),
        "cluster_year": aggregate_to_scalar(CLUSTERS, F.max("year")),
        "cluster_rows": aggregate_to_scalar(CLUSTERS, count("*")),
    }
    return materialize(outputs.read(SUMMARY).withColumns(table_stats))
