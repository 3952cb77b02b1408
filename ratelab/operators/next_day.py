"""A model pooled across all currencies that predicts the next close from past returns."""

import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, coalesce, col, exp, greatest, lit, when

from ratelab.functions.numbers import clip
from ratelab.operators.daily import LARGEST_MOVE, with_filtered_returns
from ratelab.operators.ordering import by_day
from ratelab.workspace import checkpoint

# Returns are scaled by the currency's mean absolute return over the previous SCALE_DAYS, so that
# low- and high-volatility currencies contribute equally, then clipped to MAX_SCALED_RETURN.
SCALE_DAYS = 60
MIN_SCALE = 1e-4
MAX_SCALED_RETURN = 5.0

# A currency is inactive on weekends if its weekend volatility is below this fraction of its scale.
INACTIVE_FRACTION = 0.7
SATURDAY, SUNDAY, MONDAY = 5, 6, 0

LAGS = (1, 2, 3)
RIDGE = 1e-3

# Floating-point sums depend on summation order, so round the coefficients for reproducibility.
COEFFICIENT_DECIMALS = 6


def build_examples(daily_closes_df: DataFrame) -> DataFrame:
    """Build an example for each close that has a previous close, with features in ``inputs``.

    The features are three lagged returns and the trailing mean return, crossed with the day type:
    a regular day, or the Saturday, Sunday or Monday of a currency that is inactive on weekends.
    """
    log_return = col("move")
    weekday = F.weekday("date")
    lookback_window = by_day().rangeBetween(-SCALE_DAYS, -1)
    history_cols = {
        "scale": greatest(avg(F.abs(log_return)).over(lookback_window), lit(MIN_SCALE)),
        "weekend_scale": avg(when(weekday >= SATURDAY, F.abs(log_return))).over(
            lookback_window
        ),
        "drift": avg(log_return).over(lookback_window),
        **{
            f"move_{lag}": F.max(log_return).over(by_day().rangeBetween(-lag, -lag))
            for lag in LAGS
        },
        "anchor_rate": F.lag("steady_rate").over(by_day()),
    }
    is_weekend_inactive = col("weekend_scale") < INACTIVE_FRACTION * col("scale")
    day_type = when(
        is_weekend_inactive & weekday.isin(SATURDAY, SUNDAY, MONDAY), weekday
    ).otherwise(-1)
    signals = [
        _scale_return(col(name)) for name in ("drift", *(f"move_{lag}" for lag in LAGS))
    ]
    features = [
        when(col("kind") == day, col("signals")[index]).otherwise(0.0)
        for day in (-1, SATURDAY, SUNDAY, MONDAY)
        for index in range(len(signals))
    ]
    return (
        with_filtered_returns(daily_closes_df)
        .withColumns(history_cols)
        .filter(col("previous_rate").isNotNull())
        .withColumns({"kind": day_type, "signals": array(*signals)})
        .select(
            "currency",
            "date",
            "previous_rate",
            col("close_rate").alias("actual_rate"),
            "anchor_rate",
            "scale",
            array(*features).alias("inputs"),
            when(log_return.isNotNull(), _scale_return(log_return)).alias("label"),
        )
    )


def train(training_df: DataFrame) -> list[float]:
    """Fit ridge coefficients for ``inputs``. Return ``[]`` if the labels are absent or constant."""
    labelled_df = training_df.filter(col("label").isNotNull())
    if not labelled_df.agg(F.min("label") < F.max("label")).first()[0]:
        return []
    regression = LinearRegression(
        fitIntercept=False, standardization=False, regParam=RIDGE, solver="normal"
    )
    model = regression.fit(
        labelled_df.select(array_to_vector("inputs").alias("features"), "label")
    )
    return [round(float(weight), COEFFICIENT_DECIMALS) for weight in model.coefficients]


def predict(examples_df: DataFrame, coefficients: list[float]) -> DataFrame:
    """Add ``predicted_rate`` to ``build_examples`` rows. Empty coefficients predict no change."""
    terms = (weight * col("inputs")[index] for index, weight in enumerate(coefficients))
    predicted_return = clip(sum(terms, lit(0.0)) * col("scale"), LARGEST_MOVE)
    return examples_df.select(
        "currency",
        "date",
        "previous_rate",
        "actual_rate",
        (col("anchor_rate") * exp(predicted_return)).alias("predicted_rate"),
    )


def predict_holdout(daily_closes_df: DataFrame, cutoff: datetime.date) -> DataFrame:
    """Train on the closes up to ``cutoff`` and predict each later close from the preceding days."""
    examples_df = checkpoint(build_examples(daily_closes_df))
    is_training = col("date") <= cutoff
    return predict(
        examples_df.filter(~is_training), train(examples_df.filter(is_training))
    )


def _scale_return(log_return: Column) -> Column:
    return coalesce(clip(log_return / col("scale"), MAX_SCALED_RETURN), lit(0.0))
