"""Forecast with per-currency model selection and optional weekly seasonality and AR(1) errors.

A daily log return is an expected return plus a residual. The expected return is zero, a constant
drift, or one mean per weekday. Residuals may also follow a first-order autoregression, AR(1).
This gives six candidate models, and the Bayesian information criterion (BIC) selects one.

Drift usually does not persist, so the forecast uses a model's drift only to the extent that the
last two weeks support it.

Rates are hard to forecast, so drift or weekly seasonality is used only if the same procedure
clearly beats a naive no-change forecast in a backtest that holds out the last weeks of history.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    datediff,
    exp,
    explode,
    greatest,
    inline,
    lag,
    least,
    lit,
    ln,
    max_by,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from ratelab import defaults
from ratelab.functions.numbers import clip
from ratelab.operators.daily import with_filtered_returns
from ratelab.operators.ordering import by_day
from ratelab.operators.trend import explode_horizon
from ratelab.workspace import checkpoint

# Number of parameters for each expected-return pattern.
PATTERNS = {"level": 0, "drift": 1, "weekly": 7}
RETURNS_PER_PARAMETER = 8
RECENT_DAYS = 14
HOLDOUT_DAYS = 14

# Half of all models win a short backtest by chance, so a model must halve the baseline error.
SELECTION_ERROR_RATIO = 0.5

# Caps the daily error so that one bad close cannot decide the backtest.
MAX_ERROR = 0.1

# Below 1, so that the effect of a residual always decays.
MAX_AR_COEFFICIENT = 0.9

# Keeps the BIC finite for a perfect fit, such as a pegged currency.
MIN_VARIANCE = 1e-16


def forecast_seasonal(
    daily_closes: DataFrame, horizon: int = defaults.HORIZON_DAYS
) -> DataFrame:
    """Forecast each currency from its last close and report the ``model`` used."""
    daily_closes = checkpoint(daily_closes)
    failed_backtest = col("lost_trial")
    fallbacks = {
        "model": regexp_replace("model", "^[a-z]+", "level"),
        "weekday_moves": lit([0.0] * 7),
        "drift": lit(0.0),
    }
    models = select_best_models(daily_closes).join(
        _trials(daily_closes), "currency", "left"
    )
    models = models.withColumns(
        {
            name: when(failed_backtest, fallback).otherwise(col(name))
            for name, fallback in fallbacks.items()
        }
    )
    return _forecast_from_models(models, horizon).select(
        "currency", "date", "model", col("rate").alias("forecasted_rate")
    )


def select_best_models(daily_closes: DataFrame) -> DataFrame:
    """Return the name, parameters and latest state of each currency's lowest-BIC model."""
    residual = col("surprise")
    prev_residual = col("surprise_before")
    expected_by_weekday = [
        coalesce(F.max(when(F.weekday("date") == weekday, col("expected"))), lit(0.0))
        for weekday in range(7)
    ]
    fits = (
        _compute_residuals(daily_closes)
        .groupBy("currency", "pattern", "n_parameters")
        .agg(
            count(residual).alias("n"),
            F.sum(residual * residual).alias("syy"),
            F.sum(residual * prev_residual).alias("sxy"),
            F.sum(when(residual.isNotNull(), prev_residual * prev_residual)).alias(
                "sxx"
            ),
            array(*expected_by_weekday).alias("expected_moves"),
            max_by("recent_drift", "date").alias("recent_drift"),
            F.max("date").alias("last_date"),
            max_by("steady_rate", "date").alias("last_rate"),
            coalesce(max_by(residual, "date"), lit(0.0)).alias("last_surprise"),
        )
        .fillna(0.0, ["syy", "sxy", "sxx", "recent_drift"])
    )

    n = col("n")
    has_ar_term = col("carries")
    ar_coef = col("carry_over")
    fitted_ar_coef = coalesce(
        clip(try_divide("sxy", "sxx"), MAX_AR_COEFFICIENT), lit(0.0)
    )
    n_parameters = col("n_parameters") + has_ar_term.cast("int")
    sse = col("syy") - 2 * ar_coef * col("sxy") + ar_coef * ar_coef * col("sxx")
    variance = greatest(try_divide(sse, n), lit(MIN_VARIANCE))
    bic = n * ln(variance) + n_parameters * ln(greatest(n, lit(1)))
    rank_window = Window.partitionBy("currency").orderBy(bic, n_parameters, "pattern")
    drift = sum(col("expected_moves")[weekday] for weekday in range(7)) / 7
    clipped_drift = sort_array(array(lit(0.0), drift, "recent_drift"))[1]
    return (
        fits.withColumn("carries", explode(lit([False, True])))
        .filter(n >= RETURNS_PER_PARAMETER * n_parameters)
        .withColumn("carry_over", when(has_ar_term, fitted_ar_coef).otherwise(0.0))
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") == 1)
        .select(
            "currency",
            concat_ws("+", "pattern", when(has_ar_term, "carry_over")).alias("model"),
            transform("expected_moves", lambda x: x - drift).alias("weekday_moves"),
            clipped_drift.alias("drift"),
            "carry_over",
            "last_date",
            "last_rate",
            "last_surprise",
        )
    )


def _forecast_from_models(models: DataFrame, horizon: int) -> DataFrame:
    days_ahead = col("days_ahead")
    ar_coef = col("carry_over")
    expected_return = col("weekday_moves")[F.weekday("date")] + col("drift")
    log_return = expected_return + col("last_surprise") * F.pow(ar_coef, days_ahead)
    cumulative_window = Window.partitionBy("currency").orderBy("days_ahead")
    rate = col("last_rate") * exp(F.sum(log_return).over(cumulative_window))
    return explode_horizon(models, "last_date", horizon).select(
        "currency", "date", "model", "last_rate", rate.alias("rate")
    )


def _trials(daily_closes: DataFrame) -> DataFrame:
    """Backtest each currency that has holdout data against a naive no-change forecast.

    ``lost_trial`` is true if the model does not beat the baseline by the required margin.
    """
    last_date = F.max("date").over(Window.partitionBy("currency"))
    with_age = daily_closes.withColumn("age", datediff(last_date, "date"))
    training_closes = with_age.filter(col("age") >= HOLDOUT_DAYS).drop("age")

    def sum_errors(name: str) -> Column:
        return F.sum(least(F.abs(ln(name) - ln("close_rate")), lit(MAX_ERROR)))

    return (
        _forecast_from_models(select_best_models(training_closes), HOLDOUT_DAYS)
        .join(
            daily_closes.select("currency", "date", "close_rate"), ["currency", "date"]
        )
        .groupBy("currency")
        .agg(
            (
                sum_errors("rate") > SELECTION_ERROR_RATIO * sum_errors("last_rate")
            ).alias("lost_trial")
        )
    )


def _compute_residuals(daily_closes: DataFrame) -> DataFrame:
    """Compute the expected return, residual (``surprise``) and its lag per day and pattern."""
    log_return = col("move")
    expected_returns = {
        "level": lit(0.0),
        "drift": avg(log_return).over(Window.partitionBy("currency")),
        "weekly": avg(log_return).over(
            Window.partitionBy("currency", F.weekday("date"))
        ),
    }

    def build_candidate(pattern: str) -> Column:
        return struct(
            lit(pattern).alias("pattern"),
            lit(PATTERNS[pattern]).alias("n_parameters"),
            col(pattern).alias("expected"),
        )

    candidates = inline(array(*map(build_candidate, PATTERNS)))
    # A day has a return only if the previous day has a close, so lag() gives exactly that day.
    pattern_window = Window.partitionBy("currency", "pattern").orderBy("date")
    return (
        with_filtered_returns(daily_closes)
        .withColumn(
            "recent_drift",
            avg(log_return).over(by_day().rangeBetween(1 - RECENT_DAYS, 0)),
        )
        .withColumns(expected_returns)
        .select(
            "currency", "date", "steady_rate", "recent_drift", log_return, candidates
        )
        .withColumn("surprise", log_return - col("expected"))
        .withColumn("surprise_before", lag("surprise").over(pattern_window))
    )
