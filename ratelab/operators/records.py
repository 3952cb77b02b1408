"""Cast and validate extracted quote records, whose timestamps are still in epoch seconds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, when

from ratelab import defaults, schemas
from ratelab.functions.numbers import is_finite
from ratelab.functions.times import from_epoch, is_valid_epoch, local_day
from ratelab.operators.ordering import get_top_n


def cast_to_observations(
    records: DataFrame, zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Cast all records to observations. An invalid epoch yields a null timestamp and date."""
    return (
        records.withColumn("timestamp", from_epoch(col("timestamp")))
        .withColumn("date", local_day("timestamp", zone))
        .select(*schemas.OBSERVATION_COLUMNS)
    )


def get_valid_observations(
    records: DataFrame, zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Return the records that pass validation, cast to observations."""
    return cast_to_observations(records.filter(_is_valid()), zone)


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the invalid records unchanged, with the first failed check as ``reason``."""
    reason = (
        when(col("currency").isNull(), "missing_currency")
        .when(is_finite(col("rate")), "bad_timestamp")
        .otherwise("bad_rate")
    )
    return records.filter(~_is_valid().eqNullSafe(True)).withColumn("reason", reason)


def preview(observations: DataFrame, n: int = defaults.PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n`` rows of a batch in arrival order."""
    return get_top_n(observations, [asc("seq"), asc("currency")], n)


def _is_valid() -> Column:
    return (
        col("currency").isNotNull()
        & is_finite(col("rate"))
        & is_valid_epoch(col("timestamp"))
    )
