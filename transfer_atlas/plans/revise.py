"""Incrementally merge revisions into the saved tables.

Only revised territories are recomputed, and only year partitions with changed rows are
overwritten. Each step diffs its result against the saved table, so it is idempotent: rerunning
it after an interrupted or completed run produces the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from transfer_atlas.functions.numeric import money_sum
from transfer_atlas.operators.annual import ANNUAL_KEY, filter_programme_cells
from transfer_atlas.operators.monthly import filter_recent_years
from transfer_atlas.operators.revisions import (
    CHANGE_KINDS,
    apply_changes,
    apply_revisions,
    revisions_in_force,
    diff_rows,
)
from transfer_atlas.operators.skew import broadcast_if_small
from transfer_atlas.plans.publish import build_monthly_output, invalidate_summary
from transfer_atlas.runtime import materialize
from transfer_atlas.settings import Settings
from transfer_atlas.sources.outputs import ANNUAL, MONTHLY, Dataset, OutputFolder

# Maximum number of revised territory IDs to broadcast, at about 70 bytes each.
BROADCAST_TERRITORY_LIMIT = 1_500_000


def _load_merge_target(outputs: OutputFolder, table: Dataset) -> DataFrame:
    """Read the target table after completing any interrupted merge into it."""
    outputs.resume(table)
    return outputs.read_complete(table)


def _overwrite_changed_years(
    outputs: OutputFolder, table: Dataset, changes: DataFrame, rows: DataFrame
) -> None:
    """Overwrite the year partitions that contain changes, if any."""
    if years := sorted(row.year for row in changes.select("year").distinct().collect()):
        invalidate_summary(outputs)
        outputs.replace_years(table, years, rows)


def merge_annual(
    revisions: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Apply revisions to the saved annual table, and return the rows that changed.

    Rows of unrevised territories are copied through unchanged, bypassing the joins on the annual key.
    """
    target_df = _load_merge_target(outputs, ANNUAL)
    programme = settings.programme
    territory_ids = (
        filter_programme_cells(revisions, programme).select("territory_id").distinct()
    )
    revised_ids = broadcast_if_small(territory_ids, BROADCAST_TERRITORY_LIMIT)
    affected_df, unaffected_df = (
        target_df.join(revised_ids, "territory_id", how)
        for how in ("left_semi", "left_anti")
    )
    revised_df = apply_revisions(
        affected_df, revisions_in_force(revisions, programme), programme
    )
    changes = materialize(diff_rows(affected_df, revised_df, ANNUAL_KEY))
    merged_df = apply_changes(affected_df, changes, ANNUAL_KEY).hint(
        "rebalance", "year"
    )
    _overwrite_changed_years(
        outputs, ANNUAL, changes, unaffected_df.unionByName(merged_df)
    )
    return changes


def update_monthly(outputs: OutputFolder, settings: Settings = Settings()) -> DataFrame:
    """Sync the saved monthly table with the saved annual table.

    Monthly rows are derived from an annual row and repeat its columns, so all twelve change
    together and comparing January is enough. Returns the annual rows whose months changed.
    """
    annual = filter_recent_years(_load_merge_target(outputs, ANNUAL), settings.monthly)
    january_df = (
        _load_merge_target(outputs, MONTHLY)
        .filter(col("month") == 1)
        .select(*ANNUAL.columns)
    )
    changes = materialize(diff_rows(january_df, annual, ANNUAL_KEY))
    _overwrite_changed_years(
        outputs, MONTHLY, changes, build_monthly_output(annual, settings)
    )
    return changes


def merge_and_report(
    revisions: DataFrame, outputs: OutputFolder, settings: Settings = Settings()
) -> DataFrame:
    """Merge revisions into the annual and monthly tables, and count the monthly changes by year."""

    def compute_yearly_totals(stage: str) -> DataFrame:
        totals = [
            count("*").alias(f"rows_{stage}"),
            money_sum("paid_est").alias(f"paid_{stage}"),
        ]
        return materialize(
            _load_merge_target(outputs, MONTHLY).groupBy("year").agg(*totals)
        )

    totals_before = compute_yearly_totals("before")
    merge_annual(revisions, outputs, settings)
    change_count_aggs = [
        (12 * count_if(col("change") == kind)).alias(kind) for kind in CHANGE_KINDS
    ]
    change_counts = (
        update_monthly(outputs, settings).groupBy("year").agg(*change_count_aggs)
    )
    unchanged = col("rows_after") - col("inserted") - col("updated")
    return (
        totals_before.join(compute_yearly_totals("after"), "year", "full")
        .join(change_counts, "year", "left")
        .fillna(0)
        .select(
            "year",
            *CHANGE_KINDS,
            unchanged.alias("unchanged"),
            "paid_before",
            "paid_after",
        )
    )
