"""Shared query inputs, loaded from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ratelab.operators import daily, reconcile, trend, versions
from ratelab.sources import landing, tables


def responses(spark: SparkSession, data_dir: str, once_each: bool = False) -> DataFrame:
    """Load the first provider's responses, for a query that parses them all."""
    table_path = tables.path(data_dir, "rate_payloads")
    return landing.read_responses(spark, table_path, once_each=once_each)


def conversions(
    spark: SparkSession, data_dir: str, once_each: bool = False
) -> DataFrame:
    """Load the second provider's responses, for a query that parses them all."""
    table_path = tables.path(data_dir, "conversion_payloads")
    return landing.read_responses(spark, table_path, once_each=once_each)


def load_usable_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all observations valid for fitting, including duplicates and corrections."""
    return trend.usable(tables.read(spark, data_dir, "observations"))


def load_effective_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one positive rate per currency and timestamp, after corrections."""
    return versions.get_effective_rates(tables.read(spark, data_dir, "observations"))


def closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the last effective rate per currency and UTC day."""
    return daily.closes(tables.read(spark, data_dir, "observations"))


def load_latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rates from the second provider's latest valid response."""
    return reconcile.get_latest_quotes(
        tables.read(spark, data_dir, "conversion_payloads")
    )
