"""The table of the latest rate per currency, hash-bucketed by currency."""

from pyspark.sql import DataFrame, SparkSession

from ratelab import schemas
from ratelab.operators import profile
from ratelab.sources.keyed import NUM_BUCKETS, KeyedTable


def read(spark: SparkSession, root: str) -> DataFrame:
    """Read the full table, including any pending journal. A missing table reads as empty."""
    return KeyedTable(spark, root, schemas.LATEST_RATE).read()


def update(rates: DataFrame, root: str, num_buckets: int = NUM_BUCKETS) -> list[int]:
    """Upsert rates that are newer than the stored ones and return the rewritten buckets.

    Only the buckets of the incoming currencies are read, and only changed buckets are written. A
    new table records ``num_buckets``; an existing table keeps its bucket count.
    """
    table = KeyedTable(rates.sparkSession, root, schemas.LATEST_RATE)
    return sorted(
        map(int, table.update(rates, table.hashed_folder(num_buckets), _merge_latest))
    )


def _merge_latest(saved: DataFrame, offered: DataFrame) -> DataFrame:
    return profile.latest(saved.unionByName(offered))
