"""Apply revisions (corrections, retractions and new years) and compute row-level changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    bool_or,
    col,
    lag,
    lead,
    max_by,
    min_by,
    row_number,
    struct,
    when,
)

from transfer_atlas.operators.annual import (
    ANNUAL_KEY,
    CELL_KEY,
    MEASURES,
    filter_programme_cells,
    with_growth,
)
from transfer_atlas.settings import Programme

CHANGE_KINDS = ("inserted", "updated", "deleted")


def revisions_in_force(
    revisions: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Return the latest revision of each cell. A null value marks a retraction.

    The max aggregate is unaffected by duplicates and arrival order, so this also works on streams.
    """
    latest = F.max(struct("published_at", "revision_id", "value")).alias("latest")
    return (
        filter_programme_cells(revisions, programme)
        .groupBy(*CELL_KEY)
        .agg(latest)
        .select(*CELL_KEY, "latest.revision_id", "latest.value")
        .withColumn("retracted", col("value").isNull())
    )


def build_version_history(
    indicators: DataFrame, revisions: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Build an SCD Type 2 history of each cell, with ``valid_from`` and ``valid_to``.

    Versions are numbered from 1, starting with the published value, if any. A revision creates a
    version only if it changes the current value; the highest revision ID breaks timestamp ties.
    Duplicates are aggregated before the shuffle, so a cell's window has one row per timestamp.
    """
    published = (
        filter_programme_cells(indicators, programme)
        .dropna(subset="value")
        .groupBy(*CELL_KEY)
        .agg(min_by("value", "line_no").alias("value"))
    )
    revised = (
        filter_programme_cells(revisions, programme)
        .groupBy(*CELL_KEY, col("published_at").alias("valid_from"))
        .agg(
            max_by("value", "revision_id").alias("value"),
            F.max("revision_id").alias("revision_id"),
        )
    )
    cell_window = Window.partitionBy(*CELL_KEY).orderBy(asc_nulls_first("valid_from"))
    return (
        revised.unionByName(published, allowMissingColumns=True)
        .withColumn("in_force", lag("value").over(cell_window))
        .filter("value IS DISTINCT FROM in_force")
        .select(
            *CELL_KEY,
            row_number().over(cell_window).alias("version"),
            "value",
            "revision_id",
            "valid_from",
            lead("valid_from").over(cell_window).alias("valid_to"),
        )
    )


def apply_revisions(
    annual: DataFrame, latest_revisions: DataFrame, programme: Programme = Programme()
) -> DataFrame:
    """Apply the latest revisions to the annual table and recompute growth.

    ``annual`` must hold the full history of the territories it covers, since changing one year
    also changes the next year's growth. Rows whose measures are all null are dropped.
    """
    revision_aggs, measure_columns = [], []
    for measure, label in programme.labels.items():
        matches_label = col("indicator") == label
        revision_aggs.append(bool_or(matches_label).alias(f"has_new_{measure}"))
        revision_aggs.append(
            F.max(when(matches_label, col("value"))).alias(f"new_{measure}")
        )
        revised_value = when(col(f"has_new_{measure}"), col(f"new_{measure}"))
        measure_columns.append(revised_value.otherwise(col(measure)).alias(measure))
    merged = annual.join(
        latest_revisions.groupBy(*ANNUAL_KEY).agg(*revision_aggs),
        list(ANNUAL_KEY),
        "full",
    )
    return with_growth(
        merged.select(*ANNUAL_KEY, *measure_columns).dropna("all", subset=MEASURES)
    )


def diff_rows(old_df: DataFrame, new_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows that differ between two versions of a table, with their new values.

    ``change`` marks each row as inserted, updated or deleted. The comparison is null-safe.
    """
    values = struct(*(column for column in old_df.columns if column not in key))
    joined = old_df.select(*key, values.alias("old")).join(
        new_df.select(*key, values.alias("new")), list(key), "full"
    )
    change_kind = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "deleted")
        .otherwise("updated")
    )
    changed = joined.filter(~col("old").eqNullSafe(col("new")))
    return changed.select(*key, "new.*", change_kind.alias("change"))


def apply_changes(
    table: DataFrame, changes: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Apply the inserts, updates and deletes from ``diff_rows`` to a table."""
    upserts = changes.filter(col("change") != "deleted").select(*table.columns)
    return table.join(changes, list(key), "left_anti").unionByName(upserts)
