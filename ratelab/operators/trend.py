"""Linear trend forecast: least-squares regression of rate on day, for all series in one aggregate.

Rows are weighted equally, the time of day is ignored, and values are not clamped. The operators
expect rows filtered by ``usable``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    date_add,
    datediff,
    explode,
    lit,
    sequence,
)

from ratelab import defaults
from ratelab.functions import lines
from ratelab.functions.numbers import is_finite
from ratelab.operators.joins import join_lookup
from ratelab.workspace import checkpoint

SERIES_KEYS = ("currency",)


def usable(observations: DataFrame) -> DataFrame:
    """Keep the rows valid for fitting: those with a currency, a date and a finite rate."""
    return observations.filter(
        col("currency").isNotNull() & col("date").isNotNull() & is_finite(col("rate"))
    )


def with_day_index(df: DataFrame) -> DataFrame:
    """Add ``origin_date``, the earliest date of all series, and ``days_since_start`` from it."""
    origin = df.agg(F.min("date")).scalar()
    return df.withColumn("origin_date", origin).withColumn(
        "days_since_start", datediff("date", "origin_date")
    )


def build_training_set(df: DataFrame) -> DataFrame:
    """Build the regression input, with the day index as the only feature and the rate as label."""
    return with_day_index(df).select(
        "seq",
        "currency",
        "origin_date",
        "days_since_start",
        array(col("days_since_start").cast("double")).alias("features"),
        col("rate").alias("label"),
    )


def build_feature_vectors(df: DataFrame) -> DataFrame:
    """Build the training set with ``features`` as an MLlib vector, for any MLlib regressor."""
    assembler = VectorAssembler(inputCols=["days_since_start"], outputCol="features")
    return assembler.transform(build_training_set(df).drop("features"))


def fit(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Fit one linear model per series and include its moments. Supports streaming input."""
    return (
        df.groupBy(*keys)
        .agg(*lines.moment_aggregates())
        .withColumns(lines.solve_coefficients())
    )


def merge_partial_fits(
    partial_fits: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Merge partial fits into one model per series, using only their moments.

    Uses the update rule of Chan, Golub and LeVeque, which adds the within-group and between-group
    sums of squares. A series should have few partial fits, such as one per day.
    """
    n = col("n_obs")
    series_window = Window.partitionBy(*keys)

    def deviation(mean_col: str) -> Column:
        return col(mean_col) - F.sum(n * col(mean_col)).over(series_window) / F.sum(
            n
        ).over(series_window)

    def pooled_mean(mean_col: str) -> Column:
        return (F.sum(n * col(mean_col)) / F.sum(n)).alias(mean_col)

    dx, dy = col("dx"), col("dy")
    return (
        partial_fits.withColumns(
            {"dx": deviation("mean_day"), "dy": deviation("mean_rate")}
        )
        .groupBy(*keys)
        .agg(
            F.sum(n).alias("n_obs"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.min("min_rate").alias("min_rate"),
            F.max("max_rate").alias("max_rate"),
            pooled_mean("mean_day"),
            pooled_mean("mean_rate"),
            pooled_mean("mean_abs_rate"),
            F.sum(col("sxx") + n * dx * dx).alias("sxx"),
            F.sum(col("sxy") + n * dx * dy).alias("sxy"),
            F.sum(col("syy") + n * dy * dy).alias("syy"),
        )
        .withColumns(lines.solve_coefficients())
    )


def with_origin(models: DataFrame) -> DataFrame:
    """Add the shared ``origin_date``, and each model's ``last_day`` and ``intercept`` from it.

    The origin is derived from the models, so the observations are scanned only once.
    """
    models = checkpoint(models)
    return (
        models.withColumn("origin_date", models.agg(F.min("first_date")).scalar())
        .withColumn("slope", lines.reported_slope())
        .withColumn("last_day", datediff("last_date", "origin_date"))
        .withColumn("intercept", lines.predict_rate("origin_date"))
    )


def validate_horizon(horizon: int) -> None:
    if horizon < 1:
        raise ValueError(f"the horizon must be at least 1 day, not {horizon}")


def explode_horizon(
    df: DataFrame, date_col: str, horizon: int = defaults.HORIZON_DAYS
) -> DataFrame:
    """Repeat each row for ``days_ahead`` 1 to ``horizon``, offsetting ``date`` from ``date_col``."""
    validate_horizon(horizon)
    days_ahead = explode(sequence(lit(1), lit(horizon)))
    return df.withColumn("days_ahead", days_ahead).withColumn(
        "date", date_add(date_col, "days_ahead")
    )


def extrapolate(
    models: DataFrame,
    horizon: int = defaults.HORIZON_DAYS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Forecast each series for the ``horizon`` days after its own last date."""
    return explode_horizon(models, "last_date", horizon).select(
        "date", *keys, lines.predict_rate("date").alias("forecasted_rate")
    )


def fit_daily_levels(df: DataFrame) -> DataFrame:
    """Fit a constant level, the day's mean rate, per ``run_date`` and currency."""
    return df.groupBy(col("date").alias("run_date"), "currency").agg(
        avg("rate").alias("forecasted_rate")
    )


def aggregate_rate_totals(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count rows and sum rates per currency and ``group_cols``, for ``fit_levels_from_totals``."""
    aggregates = count("*").alias("n_obs"), F.sum("rate").alias("rate_sum")
    return df.groupBy("currency", *group_cols).agg(*aggregates)


def fit_levels_from_totals(totals: DataFrame) -> DataFrame:
    """Compute daily levels from all the ``aggregate_rate_totals`` rows of each ``date``."""
    return totals.groupBy(col("date").alias("run_date"), "currency").agg(
        (F.sum("rate_sum") / F.sum("n_obs")).alias("forecasted_rate")
    )


def extrapolate_levels(
    levels: DataFrame, horizon: int = defaults.HORIZON_DAYS
) -> DataFrame:
    """Build the daily forecast by carrying each daily level forward from its run date."""
    return explode_horizon(levels, "run_date", horizon).select(
        "run_date", "date", "currency", "forecasted_rate"
    )


def score(models: DataFrame, df: DataFrame, date_col: str) -> DataFrame:
    """Add ``forecasted_rate`` and ``days_ahead`` for the date in each row's ``date_col``.

    Both are null for a row without a date or whose currency has no model.
    """
    model_lookup = models.select(
        "currency", lines.as_struct().alias("line"), "last_date"
    )
    return join_lookup(df, model_lookup, SERIES_KEYS).select(
        *df.columns,
        datediff(date_col, "last_date").alias("days_ahead"),
        lines.predict_rate(date_col, col("line")).alias("forecasted_rate"),
    )


def union_by_method(forecasts: dict[str, DataFrame]) -> DataFrame:
    """Union the forecasts, labelling each with its ``method``; overlapping rows are all kept."""
    labelled = (
        forecast.select(
            lit(method).alias("method"), "date", "currency", "forecasted_rate"
        )
        for method, forecast in forecasts.items()
    )
    return reduce(DataFrame.unionByName, labelled)


def summarize_series(df: DataFrame) -> DataFrame:
    """Return each series' size, date range and lag behind the latest date of all series."""
    series_stats = checkpoint(
        df.groupBy("currency", "date")
        .count()
        .groupBy("currency")
        .agg(
            F.sum("count").alias("n_obs"),
            count("*").alias("n_days"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    return series_stats.withColumn(
        "origin_date", series_stats.agg(F.min("first_date")).scalar()
    ).select(
        "currency",
        "n_obs",
        "n_days",
        "origin_date",
        "first_date",
        "last_date",
        datediff("last_date", "origin_date").alias("last_day"),
        datediff(series_stats.agg(F.max("last_date")).scalar(), "last_date").alias(
            "days_behind"
        ),
    )
