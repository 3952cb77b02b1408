"""Impact of late-arriving quotes and corrections on the daily forecast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, max_by, when

from ratelab.functions.numbers import zero_if_negligible
from ratelab.functions.times import utc_day
from ratelab.operators.versions import KEY_COLUMNS

# Revisions below this fraction of the rate are rounding error and do not warrant a rerun.
REVISION_TOLERANCE = 1e-7


def compute_forecast_impact(quotes_df: DataFrame) -> DataFrame:
    """Compare the end-of-day forecast with the current one per UTC ``run_date`` and currency.

    ``quotes_df`` comes from ``payloads.quotes``. The daily forecast averages the latest version of
    each quote. If none was fetched by end of day, ``day_end_rate`` and ``revision`` are null.

    Both forecasts are computed in one pass. Duplicates and corrections are resolved per quote
    time, which also spreads a hot currency, and the means are partially aggregated before their
    shuffle.
    """
    is_on_time = utc_day("fetched_at") <= utc_day("timestamp")
    final_rate = col("final_rate")
    day_end_rate = col("day_end_rate")
    return (
        quotes_df.groupBy(*KEY_COLUMNS)
        .agg(
            max_by("rate", when(is_on_time, col("seq"))).alias("day_end_rate"),
            max_by("rate", "seq").alias("final_rate"),
        )
        .groupBy(utc_day("timestamp").alias("run_date"), "currency")
        .agg(
            count(day_end_rate).alias("n_day_end"),
            count(final_rate).alias("n_final"),
            avg(day_end_rate).alias("day_end_rate"),
            avg(final_rate).alias("final_rate"),
        )
        .withColumn(
            "revision",
            zero_if_negligible(
                final_rate - day_end_rate, REVISION_TOLERANCE * F.abs(final_rate)
            ),
        )
    )
