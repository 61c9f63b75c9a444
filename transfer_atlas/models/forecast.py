"""Transfer forecasting: lag features, time-based train/test split, prediction and evaluation."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    covar_pop,
    desc,
    inline,
    lag,
    lead,
    lit,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    var_pop,
    when,
)

from transfer_atlas.models.regression_forest import RegressionForest
from transfer_atlas.operators.annual import TERRITORY_KEY, history, latest_year
from transfer_atlas.runtime import run_concurrently, materialize
from transfer_atlas.settings import ForecastSettings

# Maps each lag feature to its source column in the annual table and its offset in rows.
LAGS = {
    "lag_value_1": ("total_value", 1),
    "lag_value_2": ("total_value", 2),
    "lag_beneficiaries_1": ("beneficiaries", 1),
    "lag_avg_1": ("avg_value", 1),
    "lag_growth_1": ("value_growth_pct", 1),
}
FEATURES = ("year", *LAGS)


def build_lagged_examples(annual_df: DataFrame) -> DataFrame:
    """Add lag features and ``target`` to the annual data, dropping rows with missing values."""
    window = history()
    lags = {
        name: lag(column, offset).over(window)
        for name, (column, offset) in LAGS.items()
    }
    return annual_df.withColumns({**lags, "target": col("total_value")}).dropna()


def with_train_test_split(examples_df: DataFrame) -> DataFrame:
    """Mark the latest year as 'test' and all earlier years as 'train'."""
    is_latest = col("year") == latest_year(examples_df)
    return examples_df.withColumn("split", when(is_latest, "test").otherwise("train"))


def _fit(train_df: DataFrame, settings: ForecastSettings) -> RegressionForest | None:
    return RegressionForest.fit(train_df, FEATURES, "target", settings)


def _predict(
    train_df: DataFrame, df: DataFrame, settings: ForecastSettings
) -> DataFrame:
    """Fit a forest and score ``df``, rounding to cents. Return no rows without training data."""
    forest = _fit(train_df, settings)
    if forest is None:
        return df.limit(0).withColumn("predicted", lit(None).cast("double"))
    return forest.predict(df, "predicted").withColumn(
        "predicted", F.round("predicted", 2)
    )


def _get_recent_years(examples_df: DataFrame, num_years: int) -> list[int]:
    years_df = examples_df.select("year").distinct()
    return [row.year for row in years_df.orderBy(desc("year")).take(num_years)]


def _split_at_year(df: DataFrame, year: int | None) -> tuple[DataFrame, DataFrame]:
    """Split into training rows before ``year`` and test rows in it (default: the latest year)."""
    test_year = lit(df.agg(F.max("year")).first()[0] if year is None else year)
    return df.filter(col("year") < test_year), df.filter(col("year") == test_year)


def predict_year(
    examples_df: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    year: int | None = None,
) -> DataFrame:
    """Predict the examples for ``year`` (default: the latest), training only on earlier years."""
    error = F.round(F.abs(col("target") - col("predicted")), 2)
    return _predict(*_split_at_year(examples_df, year), settings).withColumn(
        "absolute_error", error
    )


def predict_next_year(
    annual_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Forecast the year after the last published one, training on all available years."""
    window = history()
    lags = {
        name: lag(column, offset - 1).over(window)
        for name, (column, offset) in LAGS.items()
    }
    next_year_df = (
        annual_df.withColumns({**lags, "next_year": lead("year").over(window)})
        .filter(col("next_year").isNull() & (col("year") == latest_year(annual_df)))
        .select(*TERRITORY_KEY, (col("year") + 1).alias("year"), *LAGS)
        .dropna()
    )
    return _predict(
        materialize(build_lagged_examples(annual_df)), next_year_df, settings
    )


def _mean_squared_error(prediction_col: str) -> Column:
    return avg(F.pow(col(prediction_col) - col("target"), 2))


def _mean_absolute_error(prediction: Column) -> Column:
    return avg(F.abs(prediction - col("target")))


def _r2(prediction_col: str) -> Column:
    unexplained_ratio = try_divide(
        _mean_squared_error(prediction_col), var_pop("target")
    )
    return when(F.min("target") < F.max("target"), 1 - unexplained_ratio)


def _build_metric_columns() -> list[Column]:
    return [
        F.round(_r2("predicted"), 4).alias("r2"),
        F.round(_mean_absolute_error(col("predicted")), 2).alias("mae"),
    ]


def compute_prediction_metrics(predictions_df: DataFrame) -> DataFrame:
    """Return one row with the model name, test year, R squared, MAE and test row count."""
    return predictions_df.agg(
        lit("random_forest_regressor").alias("model"),
        F.max("year").alias("test_year"),
        *_build_metric_columns(),
        count("*").alias("rows_tested"),
    )


def naive_backtest(examples_df: DataFrame) -> DataFrame:
    """Compute yearly error metrics for a naive baseline that predicts the previous value."""
    return examples_df.groupBy("year").agg(
        count("*").alias("rows_tested"),
        _mean_absolute_error(col("lag_value_1")).alias("mae"),
        sqrt(_mean_squared_error("lag_value_1")).alias("rmse"),
        _r2("lag_value_1").alias("r2"),
    )


def _backtest_year(
    df: DataFrame, settings: ForecastSettings, year: int | None
) -> DataFrame:
    """Evaluate the model on one test year, alongside the naive and mean baselines."""
    train_df, test_df = _split_at_year(df, year)
    rows_trained, mean_target = train_df.agg(count("*"), avg("target")).first()
    return (
        _predict(train_df, test_df, settings)
        .groupBy(col("year").alias("test_year"))
        .agg(
            lit(rows_trained).cast("long").alias("rows_trained"),
            count("*").alias("rows_tested"),
            *_build_metric_columns(),
            _mean_absolute_error(col("lag_value_1")).alias("naive_mae"),
            _mean_absolute_error(lit(mean_target)).alias("mean_mae"),
        )
    )


def backtest(
    examples_df: DataFrame,
    settings: ForecastSettings = ForecastSettings(),
    years: int = 3,
) -> DataFrame:
    """Run a walk-forward backtest on the most recent years, training each on earlier years only.

    A year with no earlier training data is omitted from the result.
    """
    test_years = _get_recent_years(examples_df, years) or [None]
    jobs = [partial(_backtest_year, examples_df, settings, year) for year in test_years]
    return reduce(
        DataFrame.unionByName, run_concurrently(examples_df.sparkSession, *jobs)
    )


def compute_feature_importance(
    examples_df: DataFrame, settings: ForecastSettings = ForecastSettings()
) -> DataFrame:
    """Return each feature's importance in the forest and Pearson correlation with the target."""
    train_df, _ = _split_at_year(examples_df, None)
    forest = _fit(train_df, settings)
    importances = forest.importances() if forest else {}

    def build_stats(feature: str) -> Column:
        std_product = stddev_pop(feature) * stddev_pop("target")
        return struct(
            lit(feature).alias("feature"),
            lit(importances.get(feature)).cast("double").alias("importance"),
            try_divide(covar_pop(feature, "target"), std_product).alias(
                "target_correlation"
            ),
        )

    return train_df.agg(array(*map(build_stats, FEATURES)).alias("rows")).select(
        inline("rows")
    )
