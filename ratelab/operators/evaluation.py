"""Out-of-sample evaluation of forecast accuracy."""

import datetime
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    explode,
    inline,
    lit,
    size,
    sqrt,
    struct,
    when,
)

from ratelab import defaults
from ratelab.functions import lines
from ratelab.functions.numbers import zero_if_negligible
from ratelab.operators import refits, trend
from ratelab.operators.joins import join_lookup
from ratelab.operators.ordering import by_day

# Errors below this fraction of the mean absolute test rate are treated as rounding noise.
ERROR_TOLERANCE = 1e-9

HISTORY_DAYS = (1, 7, 30, 90)


def backtest(
    df: DataFrame, cutoff: datetime.date, horizon: int = defaults.HORIZON_DAYS
) -> DataFrame:
    """Compute per-currency error metrics for the trend and flat forecasts made on ``cutoff``."""
    daily_stats = refits.compute_daily_stats(df.filter(col("date") <= cutoff))
    forecasts = (
        refits.fit_over_window(
            daily_stats, Window.unboundedPreceding, Window.unboundedFollowing
        )
        .filter(col("date") == col("last_date"))
        .select("currency", "n_obs", "day_mean", lines.as_struct().alias("line"))
    )
    error = lines.predict_rate("date", col("line")) - col("rate")
    metrics = {
        "trend_mae": avg(F.abs(error)),
        "trend_rmse": sqrt(avg(error * error)),
        "trend_bias": avg(error),
        "flat_mae": avg(F.abs(col("day_mean") - col("rate"))),
    }
    return (
        join_lookup(
            _filter_holdout(df, cutoff, horizon), forecasts, trend.SERIES_KEYS, "inner"
        )
        .groupBy("currency")
        .agg(
            F.max("n_obs").alias("n_train"),
            count("*").alias("n_test"),
            *(
                zero_if_negligible(metric, _error_tolerance()).alias(name)
                for name, metric in metrics.items()
            ),
        )
    )


def compute_interval_coverage(
    df: DataFrame, cutoff: datetime.date, horizon: int = defaults.HORIZON_DAYS
) -> DataFrame:
    """Count, per currency, the holdout rows outside the prediction interval as of ``cutoff``.

    The interval assumes independent residuals, but those of a drifting rate are autocorrelated, so
    ``coverage`` is usually well below the nominal 95%. This measures the shortfall.
    """
    intervals = refits.fit_with_intervals(df.filter(col("date") <= cutoff)).select(
        "currency",
        "n_obs",
        "mean_day",
        "mean_rate",
        "mean_abs_rate",
        "slope",
        "sxx",
        "sse",
    )
    residual = col("rate") - lines.predict_rate("date")
    half_width = refits.interval_half_width("date") + ERROR_TOLERANCE * col(
        "mean_abs_rate"
    )
    return (
        join_lookup(
            _filter_holdout(df, cutoff, horizon), intervals, trend.SERIES_KEYS, "inner"
        )
        .groupBy("currency")
        .agg(
            count("*").alias("n_test"),
            count_if(residual < -half_width).alias("n_below"),
            count_if(residual > half_width).alias("n_above"),
        )
        .withColumn("coverage", 1 - (col("n_below") + col("n_above")) / col("n_test"))
    )


def select_best_history_length(
    df: DataFrame,
    cutoff: datetime.date,
    lengths: Sequence[int] = HISTORY_DAYS,
    horizon: int = defaults.HORIZON_DAYS,
) -> DataFrame:
    """Select, per currency, the days of history up to ``cutoff`` that minimize holdout MAE.

    Ties go to the shortest length. All lengths are evaluated with one scan of the history and
    one scan of the holdout rows.
    """
    age = datediff(lit(cutoff), "date")
    history = df.filter(
        col("date").between(cutoff - datetime.timedelta(max(lengths)), cutoff)
    )
    partial_fits = (
        trend.fit(history, ["currency", "date"])
        .withColumn("length", explode(lit(list(lengths))))
        .filter(age < col("length"))
    )
    line_by_length = {
        n: F.max(when(col("length") == n, lines.as_struct())) for n in lengths
    }
    candidates = (
        trend.merge_partial_fits(partial_fits, ["currency", "length"])
        .groupBy("currency")
        .agg(*(line.alias(f"line_{n}") for n, line in line_by_length.items()))
    )

    def evaluate_length(n: int) -> Column:
        error = lines.predict_rate("date", col(f"line_{n}")) - col("rate")
        return struct(lit(n).alias("days"), avg(F.abs(error)).alias("mae"))

    min_mae = array_min(col("trials.mae"))
    best_trials = F.filter(
        "trials", lambda trial: trial["mae"] - min_mae <= col("noise")
    )
    return (
        join_lookup(
            _filter_holdout(df, cutoff, horizon), candidates, trend.SERIES_KEYS, "inner"
        )
        .groupBy("currency")
        .agg(
            array(*map(evaluate_length, lengths)).alias("trials"),
            _error_tolerance().alias("noise"),
        )
        .withColumn("chosen", array_min(best_trials))
        .select(
            "currency",
            size(array_compact("trials.mae")).alias("n_candidates"),
            col("chosen.days").alias("history_days"),
            zero_if_negligible(col("chosen.mae"), col("noise")).alias("mae"),
        )
    )


def compute_error_by_horizon(
    df: DataFrame, horizon: int = defaults.HORIZON_DAYS
) -> DataFrame:
    """Compute the walk-forward mean relative error of the trend and flat forecasts by horizon.

    A window pairs each forecast origin with at most ``horizon`` later days of the same currency.
    """
    trend.validate_horizon(horizon)
    daily_stats = refits.compute_daily_stats(df.filter(col("rate") > 0))
    outcome = struct(col("date").alias("target"), col("day_mean").alias("actual"))
    outcomes = collect_list(outcome).over(by_day().rangeBetween(1, horizon))

    def mean_relative_error(forecast: Column) -> Column:
        return avg(F.abs(forecast - col("actual")) / col("actual"))

    return (
        refits.fit_over_window(daily_stats, Window.unboundedPreceding)
        .withColumn("outcomes", outcomes)
        .select("date", "day_mean", lines.as_struct().alias("line"), inline("outcomes"))
        .groupBy(datediff("target", "date").alias("horizon"))
        .agg(
            count("*").alias("n_cases"),
            mean_relative_error(lines.predict_rate("target", col("line"))).alias(
                "trend_error"
            ),
            mean_relative_error(col("day_mean")).alias("flat_error"),
        )
    )


def _filter_holdout(df: DataFrame, cutoff: datetime.date, horizon: int) -> DataFrame:
    trend.validate_horizon(horizon)
    end_date = cutoff + datetime.timedelta(horizon)
    return df.filter((col("date") > cutoff) & (col("date") <= end_date))


def _error_tolerance() -> Column:
    return ERROR_TOLERANCE * avg(F.abs("rate"))
