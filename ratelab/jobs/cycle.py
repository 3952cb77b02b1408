"""Run the ingest, forecast and verify jobs end to end against a single store."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by

from ratelab import defaults, schemas
from ratelab.jobs import forecast, ingest, verify
from ratelab.operators import reconcile, trend
from ratelab.session import run_concurrently
from ratelab.sources import files, store


@dataclass(frozen=True)
class CyclePaths:
    """Table paths for a cycle, all under one root directory."""

    root: str

    @property
    def store(self) -> str:
        return f"{self.root}/store"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def forecast(self) -> str:
        return f"{self.root}/forecast"

    @property
    def report(self) -> str:
        return f"{self.root}/report"


def run(
    responses_df: DataFrame,
    conversions_df: DataFrame,
    paths: CyclePaths,
    base: str = defaults.BASE_CURRENCY,
    symbols: Sequence[str] | None = None,
    zone: str = defaults.TIME_ZONE,
    horizon: int = defaults.HORIZON_DAYS,
    watchlist: Sequence[str] = defaults.WATCHLIST,
) -> None:
    """Ingest, then forecast and verify concurrently. Each step is idempotent, so rerun after a failure."""
    spark = responses_df.sparkSession
    trend.validate_horizon(horizon)
    ingest.ingest_responses(
        responses_df, paths.store, paths.rejects, base, symbols, zone
    )
    run_concurrently(
        spark,
        lambda: forecast.forecast_history(spark, paths.store, paths.forecast, horizon),
        lambda: verify.verify(conversions_df, paths.store, watchlist, base).save(
            paths.report
        ),
    )


def build_summary(
    conversions_df: DataFrame, paths: CyclePaths, base: str = defaults.BASE_CURRENCY
) -> DataFrame:
    """Summarize each stored currency: row count, latest stored and quoted rates, end-of-horizon forecast."""
    spark = conversions_df.sparkSession
    stored_df = (
        store.read(spark, paths.store)
        .groupBy("currency")
        .agg(
            count("*").alias("n_obs"), max_by("rate", "timestamp").alias("stored_rate")
        )
    )
    quotes_df = reconcile.get_latest_quotes(conversions_df, base).withColumnRenamed(
        "rate", "quoted_rate"
    )
    last_forecast_df = (
        files.read_table(spark, paths.forecast, schemas.FORECAST)
        .groupBy("currency")
        .agg(
            F.max("date").alias("forecast_date"),
            max_by("forecasted_rate", "date").alias("forecasted_rate"),
        )
    )
    return (
        stored_df.join(last_forecast_df, "currency")
        .join(quotes_df, "currency", "left")
        .select(
            "currency",
            "n_obs",
            "stored_rate",
            "quoted_rate",
            F.abs(col("quoted_rate") - col("stored_rate")).alias("difference"),
            "forecast_date",
            "forecasted_rate",
        )
    )
