"""Queries for evaluating the linear trend forecast and running more advanced models."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add

from ratelab import defaults
from ratelab.functions import lines
from ratelab.operators import (
    evaluation,
    next_day,
    refits,
    regimes,
    robust,
    seasonal,
    smoothing,
)
from ratelab.plans import inputs

# Last training date (inclusive); later dates are held out for testing.
CUTOFF = datetime.date(2024, 3, 1)


def rolling_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit each currency's trend daily over a rolling 30-day window."""
    return refits.fit_rolling_trend(inputs.load_usable_rows(spark, data_dir))


def forecast_revisions(
    spark: SparkSession,
    data_dir: str,
    target_date: datetime.date = datetime.date(2024, 4, 15),
) -> DataFrame:
    """Track how the forecast for ``target_date`` changes as each day's data is added."""
    return refits.compute_forecast_revisions(
        inputs.load_usable_rows(spark, data_dir), target_date
    )


def trend_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute goodness-of-fit metrics for each currency's linear trend."""
    return refits.compute_diagnostics(inputs.load_usable_rows(spark, data_dir))


def forecast_backtest(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Compute the errors of the trend and flat forecasts over a 30-day holdout."""
    return evaluation.backtest(inputs.load_usable_rows(spark, data_dir), cutoff)


def interval_coverage(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Compute each currency's 95% prediction interval coverage over a 30-day holdout."""
    return evaluation.compute_interval_coverage(
        inputs.load_usable_rows(spark, data_dir), cutoff
    )


def forecast_error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the errors of the trend and flat forecasts at each forecast horizon."""
    return evaluation.compute_error_by_horizon(inputs.load_usable_rows(spark, data_dir))


def select_history_length(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Select the best training window length, in days, for each currency's trend."""
    return evaluation.select_best_history_length(
        inputs.load_usable_rows(spark, data_dir), cutoff
    )


def robust_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each currency's linear trend with outliers removed."""
    end_of_horizon = date_add("last_date", defaults.HORIZON_DAYS)
    models = robust.fit_trimmed_trend(inputs.load_usable_rows(spark, data_dir))
    return models.select("*", "line.*").select(
        "currency",
        "n_obs",
        "n_kept",
        col("n_refits").alias("n_rounds"),
        "last_date",
        lines.reported_slope().alias("slope"),
        lines.predict_rate(end_of_horizon).alias("day_30_rate"),
    )


def smoothed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days ahead using exponential smoothing of the daily closes."""
    return smoothing.forecast_smoothed(inputs.closes(spark, data_dir))


def seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days ahead, selecting drift, weekday and autoregressive terms per currency."""
    return seasonal.forecast_seasonal(inputs.closes(spark, data_dir))


def trend_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each currency's history into regimes at trend change points."""
    return regimes.detect_regimes(inputs.closes(spark, data_dir))


def learned_next_day(
    spark: SparkSession, data_dir: str, cutoff: datetime.date = CUTOFF
) -> DataFrame:
    """Return actual and predicted closes after the cutoff, using one model for all currencies."""
    return next_day.predict_holdout(inputs.closes(spark, data_dir), cutoff)
