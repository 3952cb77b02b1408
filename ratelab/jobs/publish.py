"""Publish an hourly rate table with failover for primary provider outages."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratelab import defaults, schemas
from ratelab.functions.times import utc_day
from ratelab.operators import failover, outcomes, payloads
from ratelab.operators.payloads import CONVERSIONS_FEED
from ratelab.session import run_concurrently
from ratelab.sources import files, quarantine, store
from ratelab.workspace import cached

log = logging.getLogger(__name__)


def publish_hourly_rates(
    conversions: DataFrame,
    store_root: str,
    table_root: str,
    rejects_root: str,
    base: str = defaults.BASE_CURRENCY,
    since: datetime.date | None = None,
) -> None:
    """Write ``failover.compute_hourly_rates`` by UTC date and quarantine invalid responses.

    The store is not modified. Each date partition that has a rate is fully overwritten, so an hour
    filled from ``conversions`` reverts to the store's rate once one is available. With ``since``,
    earlier partitions are left unchanged and the scans skip their row groups.
    """
    spark = conversions.sparkSession
    store.validate_metadata(spark, store_root, base=base)
    _require_separate_path(spark, table_root, store_root)
    observations = store.read(spark, store_root)
    responses = payloads.filter_by_base(conversions, base)
    if since is not None:
        start = lit(f"{since} 00:00:00Z").cast("timestamp")
        observations = observations.filter(col("timestamp") >= start)
        responses = responses.filter(col("fetched_at") >= start)
    validated = payloads.validate_responses(responses, CONVERSIONS_FEED)
    with cached(validated):
        log.info(
            "responses for %s: %s",
            table_root,
            outcomes.collect_batch_outcomes(validated),
        )
        hourly_rates = failover.compute_hourly_rates(
            observations, payloads.accepted(validated)
        )
        rates_with_date = hourly_rates.withColumn("date", utc_day("hour_start"))
        run_concurrently(
            spark,
            lambda: files.replace_partitions(rates_with_date, table_root, "date"),
            lambda: quarantine.add_responses(
                payloads.get_rejects(validated), rejects_root
            ),
        )


def read_hourly_rates(spark: SparkSession, table_root: str) -> DataFrame:
    return files.read_table(spark, table_root, schemas.HOURLY_RATE)


def _require_separate_path(
    spark: SparkSession, table_root: str, store_root: str
) -> None:
    """Raise if the output path is inside the store or holds a different kind of table.

    The hourly table has all the columns of a store, so it could be mistaken for a store with a
    newer schema.
    """
    table_uri, store_uri = (
        files.Location(spark, root).uri() for root in (table_root, store_root)
    )
    if f"{table_uri}/".startswith(f"{store_uri}/"):
        raise ValueError(f"{table_root} must lie apart from the store at {store_root}")
    days = files.partition_values(spark, table_root, "date")
    for partition_path in files.partition_folders(table_root, "date", days[:1]):
        files.require_columns(
            spark.read.parquet(partition_path), ("hour_start", "source"), table_root
        )
