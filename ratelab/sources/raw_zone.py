"""The raw zone: every response stored unmodified for replay, partitioned by fetch date."""

from pyspark.sql import DataFrame, SparkSession

from ratelab import schemas
from ratelab.functions.times import utc_day
from ratelab.sources import files


def archive(responses: DataFrame, root: str) -> None:
    """Append complete, unparsed envelopes, including failed polls and duplicates."""
    envelopes = responses.select(
        *schemas.ENVELOPE_COLUMNS, utc_day("fetched_at").alias("fetch_date")
    )
    files.append_partitions(envelopes, root, "fetch_date")


def read(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, schemas.RAW_ZONE)
