"""Holt's linear exponential smoothing, which weights recent closes more than a linear fit does."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    datediff,
    inline,
    lit,
    sort_array,
    struct,
)

from ratelab import defaults
from ratelab.operators.trend import explode_horizon

# Fractions of each day's forecast error used to update the level and the trend.
LEVEL_GAIN = 0.5
TREND_GAIN = 0.05


def forecast_smoothed(
    daily_closes: DataFrame,
    horizon: int = defaults.HORIZON_DAYS,
    level_gain: float = LEVEL_GAIN,
    trend_gain: float = TREND_GAIN,
) -> DataFrame:
    """Extrapolate each currency's smoothed level and trend beyond its last close.

    On days without a close, the level follows the trend. The recurrence is computed as a fold over
    each currency's closes, of which there is at most one per day.
    """

    def build_state(date: Column, level: Column, trend: Column) -> Column:
        return struct(
            date.alias("last_date"), level.alias("level"), trend.alias("trend")
        )

    def update_state(state: Column, day: Column) -> Column:
        predicted = state["level"] + state["trend"] * datediff(
            day["date"], state["last_date"]
        )
        error = day["close_rate"] - predicted
        return build_state(
            day["date"],
            predicted + level_gain * error,
            state["trend"] + trend_gain * error,
        )

    first_day = col("days")[0]
    final_state = aggregate(
        "days",
        build_state(first_day["date"], first_day["close_rate"], lit(0.0)),
        update_state,
    )
    smoothed = (
        daily_closes.groupBy("currency")
        .agg(sort_array(collect_list(struct("date", "close_rate"))).alias("days"))
        .select("currency", inline(array(final_state)))
    )
    return explode_horizon(smoothed, "last_date", horizon).select(
        "currency",
        "date",
        (col("level") + col("days_ahead") * col("trend")).alias("forecasted_rate"),
    )
