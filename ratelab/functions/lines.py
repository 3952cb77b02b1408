"""Least-squares linear regression of rate on day.

A fitted line is represented by its ``slope`` and the centroid (``mean_day``, ``mean_rate``), with
days counted from the epoch. This form needs no shared origin and avoids the precision loss of a
distant intercept. ``sxx``, ``sxy`` and ``syy`` are the centered sums of squares and cross products.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    regr_sxx,
    regr_sxy,
    regr_syy,
    struct,
    try_divide,
    unix_date,
    when,
)

from ratelab.functions.numbers import zero_if_negligible

# A slope below this fraction of the mean absolute rate is treated as rounding error.
SLOPE_TOLERANCE = 1e-10


def moment_aggregates() -> list[Column]:
    """Return the regression aggregates of ``date`` and ``rate``; all support map-side aggregation."""
    day = unix_date("date").cast("double")
    rate = col("rate")
    return [
        count("*").alias("n_obs"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min(rate).alias("min_rate"),
        F.max(rate).alias("max_rate"),
        avg(day).alias("mean_day"),
        avg(rate).alias("mean_rate"),
        avg(F.abs(rate)).alias("mean_abs_rate"),
        regr_sxx(rate, day).alias("sxx"),
        regr_sxy(rate, day).alias("sxy"),
        regr_syy(rate, day).alias("syy"),
    ]


def is_flat() -> Column:
    """Check whether all dates or all rates are equal, making the fit constant at the mean."""
    return (col("first_date") == col("last_date")) | (
        col("min_rate") == col("max_rate")
    )


def solve_coefficients() -> dict[str, Column]:
    """Compute the coefficients from the moments. A constant series keeps its exact rate."""
    is_constant = col("min_rate") == col("max_rate")
    return {
        "mean_rate": when(is_constant, col("min_rate")).otherwise(col("mean_rate")),
        "slope": when(is_flat(), 0.0).otherwise(try_divide("sxy", "sxx")),
    }


def as_struct() -> Column:
    """Pack the row's coefficients into a struct, so that a row can hold several models."""
    return struct("mean_day", "mean_rate", "slope")


def predict_rate(date: Column | str, model: Column | None = None) -> Column:
    """Predict the rate on ``date`` from the ``model`` struct, defaulting to the row's coefficients."""
    model = as_struct() if model is None else model
    return model["mean_rate"] + model["slope"] * (unix_date(date) - model["mean_day"])


def reported_slope() -> Column:
    return zero_if_negligible(col("slope"), SLOPE_TOLERANCE * col("mean_abs_rate"))
