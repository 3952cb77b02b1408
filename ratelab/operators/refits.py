"""Rolling and expanding linear regressions, fit diagnostics and prediction intervals.

The input is scanned once and aggregated per currency and day. These daily statistics are
sufficient to fit any date range, so each refit is a window over a currency's daily rows.
"""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    date_add,
    explode_outer,
    first,
    greatest,
    lag,
    lit,
    sqrt,
    struct,
    try_divide,
    unix_date,
    var_pop,
    when,
)

from ratelab import defaults
from ratelab.functions import lines
from ratelab.functions.numbers import zero_if_negligible
from ratelab.operators.ordering import by_day
from ratelab.operators.trend import explode_horizon

# Standard normal quantile for a two-sided 95% interval.
Z_95 = 1.96

# Numerical noise thresholds for residuals (relative to the mean absolute rate) and r-squared.
RESIDUAL_TOLERANCE = 1e-7
R_SQUARED_TOLERANCE = 1e-12


def compute_daily_stats(observations: DataFrame) -> DataFrame:
    """Compute the count, mean, spread, min and max of valid rates per currency and date."""
    return observations.groupBy("currency", "date").agg(
        F.count("*").alias("day_n"),
        avg("rate").alias("day_mean"),
        (var_pop("rate") * F.count("*")).alias("day_syy"),
        F.min("rate").alias("day_min"),
        F.max("rate").alias("day_max"),
        F.sum(F.abs("rate")).alias("day_abs_sum"),
    )


def fit_over_window(
    daily_stats: DataFrame, start: int, end: int = Window.currentRow
) -> DataFrame:
    """Add to each row its currency's linear fit over the day offsets ``start`` to ``end``.

    Dates and rates are measured relative to the first day in the window, which keeps the sums
    small and independent of rates outside the window.
    """
    window = by_day().rangeBetween(start, end)
    day_struct = struct(
        "date", "day_n", "day_mean", "day_min", "day_max", "day_abs_sum"
    )
    origin = {
        "origin_day": first(unix_date("date")).over(window),
        "origin_rate": first("day_mean").over(window),
    }
    with_origin = daily_stats.withColumns(origin)
    aggregates = _window_aggregates(col("day"))
    if start == Window.unboundedPreceding:
        # A currency's expanding windows all start on the same day, so running sums suffice.
        running_aggregates = {
            name: expr.over(window) for name, expr in aggregates.items()
        }
        aggregated = with_origin.withColumn("day", day_struct).withColumns(
            running_aggregates
        )
    else:
        # The window already partitions by currency, so the groupBy needs no extra shuffle.
        aggregated = (
            daily_stats.withColumns(
                origin | {"span": collect_list(day_struct).over(window)}
            )
            .select(*with_origin.columns, explode_outer("span").alias("day"))
            .groupBy(with_origin.columns)
            .agg(*(expr.alias(name) for name, expr in aggregates.items()))
        )
    count = col("n_obs")
    sum_x = col("sum_x")
    sum_y = col("sum_y")
    return (
        aggregated.withColumns(
            {
                "mean_day": col("origin_day") + sum_x / count,
                "mean_rate": col("origin_rate") + sum_y / count,
                "mean_abs_rate": col("abs_sum") / count,
                "sxx": col("sum_xx") - sum_x * sum_x / count,
                "sxy": col("sum_xy") - sum_x * sum_y / count,
            }
        )
        .withColumns(lines.solve_coefficients())
        .drop("day", *origin, "abs_sum", "sum_x", "sum_y", "sum_xx", "sum_xy")
    )


def fit_rolling_trend(observations: DataFrame, period_days: int = 30) -> DataFrame:
    """Fit a linear trend per currency over the ``period_days`` days ending on each date."""
    return fit_over_window(compute_daily_stats(observations), 1 - period_days).select(
        "currency",
        "date",
        "n_obs",
        lines.reported_slope().alias("slope"),
        lines.predict_rate(date_add("date", 1)).alias("next_day_rate"),
    )


def compute_forecast_revisions(
    observations: DataFrame, target_date: datetime.date
) -> DataFrame:
    """Return the forecast for ``target_date`` as of each day of data, with the previous one."""
    return (
        fit_over_window(compute_daily_stats(observations), Window.unboundedPreceding)
        .withColumn("forecasted_rate", lines.predict_rate(lit(target_date)))
        .select(
            "currency",
            col("date").alias("run_date"),
            "n_obs",
            "forecasted_rate",
            lag("forecasted_rate").over(by_day()).alias("previous_rate"),
        )
    )


def fit_with_residuals(observations: DataFrame) -> DataFrame:
    """Fit each currency's trend, with ``sse`` (sum of squared residuals) and ``max_abs_residual``.

    Residuals are summed per day instead of derived from the moments, which would cause
    catastrophic cancellation for a near-perfect fit.
    """
    fitted = fit_over_window(
        compute_daily_stats(observations),
        Window.unboundedPreceding,
        Window.unboundedFollowing,
    )
    predicted = lines.predict_rate("date")
    max_abs_residual = greatest(col("day_max") - predicted, predicted - col("day_min"))
    fit_columns = [
        name
        for name in fitted.columns
        if name != "date" and not name.startswith("day_")
    ]
    return fitted.groupBy(*fit_columns).agg(
        F.sum(_sum_squared_deviations(predicted)).alias("sse"),
        F.sum(_sum_squared_deviations(col("mean_rate"))).alias("syy"),
        F.max(max_abs_residual).alias("max_abs_residual"),
    )


def compute_diagnostics(observations: DataFrame) -> DataFrame:
    """Compute goodness-of-fit metrics for each currency's linear trend."""
    tolerance = RESIDUAL_TOLERANCE * col("mean_abs_rate")
    r_squared = try_divide(col("slope") * col("sxy"), "syy")
    return fit_with_residuals(observations).select(
        "currency",
        "n_obs",
        zero_if_negligible(sqrt(col("sse") / col("n_obs")), tolerance).alias("rmse"),
        zero_if_negligible(col("max_abs_residual"), tolerance).alias(
            "max_abs_residual"
        ),
        when(
            ~lines.is_flat(), zero_if_negligible(r_squared, R_SQUARED_TOLERANCE)
        ).alias("r_squared"),
    )


def fit_with_intervals(observations: DataFrame) -> DataFrame:
    """Return the fits that support a prediction interval: at least three rows and two dates."""
    has_enough_data = (col("n_obs") >= 3) & (col("first_date") < col("last_date"))
    return fit_with_residuals(observations).filter(has_enough_data)


def interval_half_width(date_col: str, z: float = Z_95) -> Column:
    """Return the prediction interval half-width at ``date_col`` for ``fit_with_intervals`` rows."""
    n = col("n_obs")
    leverage = 1 / n + (unix_date(date_col) - col("mean_day")) ** 2 / col("sxx")
    return z * sqrt(col("sse") / (n - 2) * (1 + leverage))


def intervals(
    observations: DataFrame, horizon: int = defaults.HORIZON_DAYS, z: float = Z_95
) -> DataFrame:
    """Return the trend forecast with its prediction interval."""
    forecast = lines.predict_rate("date")
    return explode_horizon(
        fit_with_intervals(observations), "last_date", horizon
    ).select(
        "currency",
        "date",
        forecast.alias("forecasted_rate"),
        (forecast - interval_half_width("date", z)).alias("lower_rate"),
        (forecast + interval_half_width("date", z)).alias("upper_rate"),
    )


def _sum_squared_deviations(reference: Column) -> Column:
    """Return the sum of squared deviations of a day's rates from ``reference``."""
    mean = when(col("day_min") == col("day_max"), col("day_min")).otherwise(
        col("day_mean")
    )
    return col("day_syy") + col("day_n") * (mean - reference) ** 2


def _window_aggregates(day: Column) -> dict[str, Column]:
    """Build the aggregates of a window's daily stats, with dates and rates relative to its origin."""
    n = day["day_n"].cast("double")
    x = unix_date(day["date"]) - col("origin_day")
    y = day["day_mean"] - col("origin_rate")
    return {
        "n_obs": F.sum(day["day_n"]),
        "first_date": F.min(day["date"]),
        "last_date": F.max(day["date"]),
        "min_rate": F.min(day["day_min"]),
        "max_rate": F.max(day["day_max"]),
        "abs_sum": F.sum(day["day_abs_sum"]),
        "sum_x": F.sum(n * x),
        "sum_y": F.sum(n * y),
        "sum_xx": F.sum(n * x * x),
        "sum_xy": F.sum(n * x * y),
    }
