"""Publish the annual table, the monthly tables and the summary."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transfer_atlas.operators.annual import ANNUAL_KEY, annual_table
from transfer_atlas.operators.monthly import build_monthly_table
from transfer_atlas.operators.summary import summarise
from transfer_atlas.runtime import run_concurrently, materialize
from transfer_atlas.settings import Settings
from transfer_atlas.sources.outputs import (
    ANNUAL,
    MONTHLY,
    MONTHLY_SERIES,
    TABLE_SUMMARY,
    OutputFolder,
)


def invalidate_summary(outputs: OutputFolder) -> None:
    """Truncate any existing summary so it cannot mark a mix of old and new outputs as complete.

    Must be called before any write to the annual or monthly table.
    """
    if outputs.exists(TABLE_SUMMARY):
        outputs.empty(TABLE_SUMMARY)


def invalidate_model_fields(outputs: OutputFolder) -> None:
    """Clear an existing summary's model fields before a refit, keeping its table fields valid."""
    if outputs.is_complete(TABLE_SUMMARY):
        outputs.save(TABLE_SUMMARY, materialize(outputs.read(TABLE_SUMMARY)))


def save_annual(
    indicators: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Build and save the annual table, and return the saved table."""
    invalidate_summary(outputs)
    # Without the rebalance, every task would write a small file to every year partition.
    annual = annual_table(indicators, settings.programme).hint("rebalance", "year")
    return outputs.save(ANNUAL, annual)


def build_monthly_output(
    annual: DataFrame, settings: Settings = Settings()
) -> DataFrame:
    """Build the monthly table from a saved annual table, repartitioned for writing."""
    # Recent years span few files, which gives too little parallelism for a 12x row expansion.
    return build_monthly_table(annual.repartition(*ANNUAL_KEY), settings.monthly)


def save_tables(
    indicators: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> tuple[DataFrame, DataFrame]:
    """Build and save the annual and monthly tables with one scan of the input; return both."""
    annual = save_annual(indicators, outputs, settings)
    return annual, outputs.save(MONTHLY, build_monthly_output(annual, settings))


def ensure_annual(
    indicators: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> None:
    """Save the annual table only if none is committed, as an existing one may contain revisions."""
    if not outputs.is_committed(ANNUAL):
        # A monthly table derived from a previous annual table would be stale, so rebuild it too.
        (save_tables if outputs.exists(MONTHLY) else save_annual)(
            indicators, outputs, settings
        )


def ensure_tables(
    indicators: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> None:
    """Ensure the annual and monthly tables are committed, building only what is missing or stale."""
    ensure_annual(indicators, outputs, settings)
    if not outputs.is_committed(MONTHLY):
        invalidate_summary(outputs)
        outputs.save(
            MONTHLY, build_monthly_output(outputs.read_complete(ANNUAL), settings)
        )


def finish_publishing(outputs: OutputFolder) -> DataFrame:
    """Write the narrow monthly series, then the summary, from the saved annual and monthly tables.

    Returns the materialized summary, which stays readable after the saved one is overwritten.
    """
    annual = outputs.read(ANNUAL)
    monthly = outputs.read(MONTHLY)
    summary, _ = run_concurrently(
        outputs.spark,
        lambda: materialize(summarise(annual, monthly)),
        lambda: outputs.save(MONTHLY_SERIES, monthly),
    )
    outputs.save(TABLE_SUMMARY, summary)
    return summary


def publish(
    indicators: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Overwrite the annual and monthly tables, the series and the summary; return the summary."""
    save_tables(indicators, outputs, settings)
    return finish_publishing(outputs)


def is_published(outputs: OutputFolder) -> bool:
    """Return whether both main tables are complete and a summary marks them as consistent."""
    all_complete = all(
        outputs.is_complete(dataset) for dataset in (ANNUAL, MONTHLY, TABLE_SUMMARY)
    )
    return all_complete and not outputs.read(TABLE_SUMMARY).isEmpty()
