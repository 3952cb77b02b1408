"""Hourly rates per currency, falling back to the secondary provider for gaps in the store."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from ratelab.functions.numbers import is_finite_positive
from ratelab.functions.times import utc_hour
from ratelab.operators import versions

STORE, FALLBACK = "store", "provider_b"
VALUES = ("rate", "timestamp", "seq")


def compute_hourly_rates(
    observations: DataFrame, fallback_quotes: DataFrame
) -> DataFrame:
    """Return each UTC hour's latest effective rate, or else its latest positive fallback quote.

    ``source`` records which was used. Rates are not adjusted or forward-filled, so an hour missing
    from both sources produces no row. The sources are unioned and aggregated once, and grouping by
    hour spreads a skewed currency across partitions.
    """
    stored = versions.get_effective_rates(observations)
    fallback = fallback_quotes.filter(is_finite_positive(col("rate")))
    is_stored = col("is_stored")

    def get_latest_value(name: str) -> Column:
        conditions = (is_stored, ~is_stored)
        return coalesce(
            *(max_by(name, when(cond, versions.recency_key())) for cond in conditions)
        )

    return (
        stored.select("currency", *VALUES, lit(True).alias("is_stored"))
        .unionAll(fallback.select("currency", *VALUES, lit(False)))
        .groupBy("currency", utc_hour("timestamp").alias("hour_start"))
        .agg(
            when(F.max(is_stored), STORE).otherwise(FALLBACK).alias("source"),
            *(get_latest_value(name).alias(name) for name in VALUES),
        )
    )
