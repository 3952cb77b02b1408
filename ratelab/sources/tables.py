"""The service's six tables, each stored as ``<name>.parquet`` in one data directory."""

from pyspark.sql import DataFrame, SparkSession

from ratelab import schemas
from ratelab.sources import files

SCHEMAS = {
    "observations": schemas.OBSERVATION,
    "quote_records": schemas.QUOTE_RECORD,
    "rate_payloads": schemas.ENVELOPE,
    "conversion_payloads": schemas.ENVELOPE,
    "watchlists": schemas.WATCHLIST,
    "rate_requests": schemas.RATE_REQUEST,
}


def path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return files.read(spark, SCHEMAS[name], path(data_dir, name))


def n_bytes(spark: SparkSession, data_dir: str, name: str) -> int:
    return files.Location(spark, path(data_dir, name)).n_bytes()
