"""Data quality reports on invalid or missing values in the published indicators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from transfer_atlas.models.imputation import impute_totals
from transfer_atlas.operators import quality, sketches
from transfer_atlas.operators.repair import repair_indicators
from transfer_atlas.plans.publish import ensure_tables
from transfer_atlas.queries.tables import annual_metrics, monthly_metrics
from transfer_atlas.settings import PUBLISHED_FIELDS, MonthlyRules
from transfer_atlas.sources.inputs import INDICATORS, TERRITORIES
from transfer_atlas.sources.outputs import ANNUAL, MONTHLY, REPAIRED_ROWS, OutputFolder


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that reach the annual table, and the dropped rows by reason.

    Always returns six outcomes. Each raw row has exactly one, so the counts sum to the input row
    count. Each outcome also includes the number of territories affected.
    """
    return quality.audit_row_outcomes(INDICATORS.read(spark, data_dir))


def approx_coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate distinct count of reporting territories per indicator and year.

    Profiles a new load across all programmes in one scan to reveal missing indicators and misspelt
    labels. Row counts are exact and territory counts come from a sketch.
    """
    return sketches.estimate_reporting_territories(INDICATORS.read(spark, data_dir))


def duplicate_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate indicator records, with their spread and the record kept by deduplication.

    Returns one row per territory, name, year and indicator. Multiple distinct values mean that the
    source records conflict, so keeping the earliest line affects the result.
    """
    return quality.find_duplicate_cells(INDICATORS.read(spark, data_dir))


def missing_year_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in each territory's time series, where growth and lags span multiple years.

    Returns one row per range of consecutive missing years. ``missing_everywhere`` distinguishes a
    year that was never published from one that the territory failed to report.
    """
    return quality.find_year_gaps(annual_metrics(spark, data_dir))


def territory_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report renames, misspellings and names shared by multiple territories.

    Returns one row per code and name. A code with multiple names has its annual rows split, and
    codes that share a name are merged in rankings by name.
    """
    return quality.build_name_history(annual_metrics(spark, data_dir))


def average_benefit_check(
    spark: SparkSession, data_dir: str, tolerance_pct: float = 10.0
) -> DataFrame:
    """Find rows where the reported mean benefit does not match the transfer per family.

    A deviation beyond ``tolerance_pct`` in either direction suggests an error in one of the three
    values. The reported benefit is returned alongside the implied one and is never overwritten.
    """
    return quality.find_benefit_mismatches(
        annual_metrics(spark, data_dir), tolerance_pct
    )


def allocation_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each year's monthly estimates against the published transfer.

    Returns one row per recent annual row with a non-null total, exact to the cent. The default
    seasonal weights sum to 12.02, so a relative drift of 1/600 is expected.
    """
    return quality.compute_allocation_drift(monthly_metrics(spark, data_dir))


def missing_total_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing transfer totals from territory and year effects.

    Returns one row per null total. ``observations`` is the number of the territory's own values
    used in the estimate.
    """
    return impute_totals(annual_metrics(spark, data_dir))


def output_acceptance_checks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the saved annual and monthly tables, building them only if missing.

    Returns one row for each of six checks, with counts of units checked and failed. Failed checks
    do not raise; the caller serving the tables decides what is acceptable.
    """
    outputs = OutputFolder(spark, output_dir)
    ensure_tables(INDICATORS.read(spark, data_dir), outputs)
    annual = outputs.read_complete(ANNUAL)
    monthly = outputs.read_complete(MONTHLY)
    return quality.run_acceptance_checks(annual, monthly, MonthlyRules().first_year)


def indicator_repair(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair misspelt labels, inconsistent names and missing codes in the raw rows and save them.

    All rows are kept, with flags for what changed. The raw table is not modified; pass the output's
    ``repaired`` subfolder as ``data_dir`` to build the annual table from the repaired rows.
    """
    repaired = repair_indicators(
        INDICATORS.read(spark, data_dir), TERRITORIES.read(spark, data_dir)
    )
    renamed = repaired.withColumnsRenamed(
        {internal: published for published, internal in PUBLISHED_FIELDS.items()}
    )
    return OutputFolder(spark, output_dir).save(REPAIRED_ROWS, renamed)
