"""The table of daily forecast runs, partitioned by ``run_date``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from ratelab import schemas
from ratelab.operators import trend
from ratelab.sources import files
from ratelab.sources.files import Location


def save(levels: DataFrame, root: str, horizon: int) -> None:
    """Save the forecast from ``trend.fit_daily_levels``, overwriting each run's partition.

    The levels are rebalanced before being expanded to one row per day of the horizon.
    """
    forecast = trend.extrapolate_levels(files.rebalance(levels, "run_date"), horizon)
    files.replace_partitions(forecast, root, "run_date", is_balanced=True)


def read(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, schemas.FORECAST_RUN)


def find_stale_runs(
    spark: SparkSession, root: str, sources: Mapping[str, str]
) -> list[str]:
    """Return the run dates that have no marker matching their source fingerprint."""
    return [
        day
        for day, marker in _get_source_markers(spark, root, sources).items()
        if not marker.exists()
    ]


def record_sources(spark: SparkSession, root: str, sources: Mapping[str, str]) -> None:
    """Write a source marker in each run's partition. Overwriting a run removes its marker."""
    files.touch_all(_get_source_markers(spark, root, sources).values())


def get_totals_path(root: str) -> str:
    """Return the path of the slice totals used to refresh runs. It is hidden from table readers."""
    return f"{root}/_totals/slices"


def list_completed_runs(spark: SparkSession, root: str) -> list[str]:
    """List the saved run dates. A run's partition is moved into place only once it is complete."""
    return files.partition_values(spark, root, "run_date")


def summarise(forecasts: DataFrame) -> DataFrame:
    """Return the date range, row count and forecast level for each run and currency."""
    return forecasts.groupBy("run_date", "currency").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_rows"),
        F.max("forecasted_rate").alias("forecasted_rate"),
    )


def _get_source_markers(
    spark: SparkSession, root: str, sources: Mapping[str, str]
) -> dict[str, Location]:
    table = Location(spark, root)
    return {
        day: table / f"run_date={day}/_of-{source}" for day, source in sources.items()
    }
