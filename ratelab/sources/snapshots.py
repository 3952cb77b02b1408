"""The legacy store layout: one small Parquet directory per snapshot, ``<day>/<time>.parquet``."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, nullif, regexp_extract, substring_index

from ratelab import schemas
from ratelab.sources import files, footers

DATE_DIR_GLOB = "[0-9][0-9][0-9][0-9]-[0-9][0-9]-[0-9][0-9]"

# Captures a data file's directory as ``<day>/<time>``.
SNAPSHOT_PATH_PATTERN = r"/(\d{4}-\d{2}-\d{2}/\d{2}-\d{2}-\d{2})\.parquet/[^/]+\z"


def list_snapshot_dates(spark: SparkSession, root: str) -> list[str]:
    """List the dates that have a legacy snapshot directory under ``root``."""
    return files.Location(spark, root).names(DATE_DIR_GLOB)


def read(
    spark: SparkSession, root: str, days: Collection[str] | None = None
) -> DataFrame:
    """Read all or selected days as observations, with the source directory in ``snapshot``.

    This layout has no ``seq``, so it is set to 0. Null dates are filled from the directory name.
    A missing root reads as empty; a corrupt file or a missing column raises an error.
    """
    selected_days = [
        day for day in list_snapshot_dates(spark, root) if days is None or day in days
    ]
    day_paths = [f"{root}/{day}" for day in selected_days]
    if not day_paths:
        if days is None and files.Location(spark, root).has_data():
            raise ValueError(f"{root} has no folders named by day")
        return files.empty_table(spark, schemas.MIGRATED_OBSERVATION)
    paths = [root] if days is None else day_paths
    df = files.read(spark, schemas.SNAPSHOT, *paths, recursiveFileLookup=True)
    footers.require_columns(df, schemas.SNAPSHOT_COLUMNS)
    snapshot_id = nullif(
        regexp_extract("_metadata.file_path", SNAPSHOT_PATH_PATTERN, 1), lit("")
    )
    snapshot_date = substring_index("snapshot", "/", 1).cast("date")
    return df.withColumn("snapshot", snapshot_id).select(
        "currency",
        "rate",
        "timestamp",
        coalesce("date", snapshot_date).alias("date"),
        lit(0).cast("bigint").alias("seq"),
        "snapshot",
    )
