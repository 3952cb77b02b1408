"""Queries that fit, save and apply the linear trend models."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, date_add, lit

from ratelab import defaults, schemas
from ratelab.functions import lines
from ratelab.functions.times import utc_day
from ratelab.jobs import forecast, ingest, maintenance
from ratelab.operators import late_quotes, payloads, records, refits, trend, versions
from ratelab.plans import inputs
from ratelab.sources import files, runs, store, tables
from ratelab.workspace import new_scratch_path

RUN_DATE = datetime.date(2024, 3, 28)


def forecast_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend to each currency's full history and forecast 30 days past its last date."""
    scratch_dir = new_scratch_path(spark, "forecast")
    forecast.forecast_history(spark, tables.path(data_dir, "observations"), scratch_dir)
    return files.read_table(spark, scratch_dir, schemas.FORECAST)


def forecast_day(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Run the daily job on one day of a date-partitioned store, forecasting 30 days ahead."""
    scratch_dir = new_scratch_path(spark, "daily")
    store.append(
        store.read(spark, tables.path(data_dir, "observations")), f"{scratch_dir}/store"
    )
    forecast.forecast_days(
        spark, f"{scratch_dir}/store", f"{scratch_dir}/runs", [run_date]
    )
    return runs.read(spark, f"{scratch_dir}/runs")


def forecast_backfill(
    spark: SparkSession,
    data_dir: str,
    cutoff_date: datetime.date = datetime.date(2024, 2, 1),
) -> DataFrame:
    """Run the daily job until ``cutoff_date``, backfill the rest and summarize all runs."""
    runs_root = new_scratch_path(spark, "runs")
    store_root = tables.path(data_dir, "observations")
    forecast.backfill(spark, store_root, runs_root, before=cutoff_date)
    forecast.backfill(spark, store_root, runs_root)
    return runs.summarise(runs.read(spark, runs_root))


def rerun_forecast(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Run two days, then rerun the later for the watchlist and the earlier for no currencies."""
    runs_root = new_scratch_path(spark, "runs")
    store_root = tables.path(data_dir, "observations")
    previous_day = run_date - datetime.timedelta(days=1)
    for day, currencies in (
        (previous_day, None),
        (run_date, None),
        (run_date, defaults.WATCHLIST),
        (previous_day, ()),
    ):
        forecast.forecast_days(
            spark, store_root, runs_root, [day], currencies=currencies
        )
    return runs.read(spark, runs_root)


def refreshed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending quotes, then recompute stale runs from per-slice totals and summarize them."""
    scratch_dir = new_scratch_path(spark, "refresh")
    store_root = f"{scratch_dir}/store"
    runs_root = f"{scratch_dir}/runs"
    maintenance.refile(spark, tables.path(data_dir, "observations"), store_root)
    forecast.refresh_daily_forecasts(spark, store_root, runs_root)
    pending = tables.read(spark, data_dir, "quote_records")
    ingest.ingest_records(pending, store_root, f"{scratch_dir}/rejects")
    refreshed_dates = forecast.refresh_daily_forecasts(spark, store_root, runs_root)
    saved_runs = runs.read(spark, runs_root)
    return runs.summarise(
        saved_runs.filter(col("run_date").cast("string").isin(refreshed_dates))
    )


def late_quote_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late quotes and corrections revise daily forecasts, to decide which to rerun."""
    responses = payloads.filter_by_base(inputs.responses(spark, data_dir))
    return late_quotes.compute_forecast_impact(
        payloads.quotes(responses, payloads.RATES_FEED)
    )


def union_forecasts(
    spark: SparkSession, data_dir: str, run_date: datetime.date = RUN_DATE
) -> DataFrame:
    """Union the daily forecast and the trend forecast, labelled by ``method``."""
    observations = inputs.load_usable_rows(spark, data_dir)
    levels = trend.fit_daily_levels(observations.filter(col("date") == run_date))
    return trend.union_by_method(
        {
            "day": trend.extrapolate_levels(levels),
            "trend": trend.extrapolate(trend.fit(observations)),
        }
    )


def forecast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the trend of each currency pair directly from the first provider's feed."""
    pair_keys = ("base", "currency")
    quotes = payloads.quotes(inputs.responses(spark, data_dir), payloads.RATES_FEED)
    rates = versions.get_latest_versions(
        quotes.drop("fetched_at"), (*pair_keys, "timestamp")
    )
    models = trend.fit(rates.withColumn("date", utc_day("timestamp")), pair_keys)
    return trend.extrapolate(models, keys=pair_keys).select(
        *pair_keys, "date", "forecasted_rate"
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trend forecast with a 95% prediction interval."""
    return refits.intervals(inputs.load_usable_rows(spark, data_dir))


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the regression input from all usable rows: day index as feature, rate as label."""
    return trend.build_training_set(inputs.load_usable_rows(spark, data_dir))


def fit_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model per currency; return its slope and intercept at the shared origin."""
    scratch_dir = new_scratch_path(spark, "models")
    forecast.fit_models(spark, tables.path(data_dir, "observations"), scratch_dir)
    return forecast.read_models(spark, scratch_dir).select(
        "currency", "origin_date", "n_obs", "last_day", "slope", "intercept"
    )


def update_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update saved models with pending quote records, without rereading history."""
    scratch_dir = new_scratch_path(spark, "models")
    forecast.fit_models(
        spark, tables.path(data_dir, "observations"), f"{scratch_dir}/history"
    )
    batch = records.get_valid_observations(
        tables.read(spark, data_dir, "quote_records")
    )
    forecast.update_models(batch, f"{scratch_dir}/history", f"{scratch_dir}/updated")
    previous_models = forecast.read_models(spark, f"{scratch_dir}/history")
    return (
        forecast.read_models(spark, f"{scratch_dir}/updated")
        .join(
            previous_models.select("currency", col("n_obs").alias("n_before")),
            "currency",
            "left",
        )
        .select(
            "currency",
            "n_obs",
            (col("n_obs") - coalesce("n_before", lit(0))).alias("n_new"),
            "last_date",
            "slope",
            lines.predict_rate(date_add("last_date", 1)).alias("next_day_rate"),
        )
    )


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the rate for each request; the prediction is null if its currency has no model."""
    requests = tables.read(spark, data_dir, "rate_requests")
    distinct_requests = requests.select(
        "request_id", "currency", "target_date"
    ).distinct()
    return trend.score(
        trend.fit(inputs.load_usable_rows(spark, data_dir)),
        distinct_requests,
        "target_date",
    )
