"""Individual ingest, forecast and verification steps, exposed as standalone queries.

Use these to debug a job by inspecting one step's output over the full input.
"""

import datetime

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, try_element_at

from ratelab import defaults, schemas
from ratelab.functions import comparison, times
from ratelab.operators import payloads, profile, reconcile, records, trend
from ratelab.plans import inputs
from ratelab.plans.forecasting import RUN_DATE
from ratelab.sources import landing, store, tables

# Ingest


def payload_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both providers' raw responses from the landing zone."""
    rate_payloads, conversion_payloads = (
        landing.read(spark, tables.path(data_dir, name))
        for name in ("rate_payloads", "conversion_payloads")
    )
    return rate_payloads.unionByName(conversion_payloads)


def quote_lookup(
    spark: SparkSession, data_dir: str, currency: str = "IDR"
) -> DataFrame:
    """Return the rate for ``currency`` in each provider A response, or null if missing."""
    decoded = payloads.decode(_read_responses(spark, data_dir), payloads.RATES_FEED)
    return decoded.select(
        "seq", "base", try_element_at("rates", lit(currency)).alias("rate")
    )


def select_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quotes for the default base and symbols, before they are merged into the store."""
    responses = payloads.filter_by_base(_read_responses(spark, data_dir))
    return payloads.accepted(
        payloads.validate_responses(responses, payloads.RATES_FEED, defaults.SYMBOLS)
    )


def numeric_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each provider A rate to double, returning null if it is not a finite number."""
    entries = payloads.explode_entries(
        _read_responses(spark, data_dir), payloads.RATES_FEED
    )
    return entries.select("seq", "currency", "rate")


def epoch_to_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quote record's epoch seconds and converted timestamp (null if invalid)."""
    epoch = col("timestamp")
    return tables.read(spark, data_dir, "quote_records").select(
        "seq", epoch.alias("epoch"), times.from_epoch(epoch).alias("timestamp")
    )


def typed_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid quote records in the store's schema."""
    return records.get_valid_observations(tables.read(spark, data_dir, "quote_records"))


def observation_date(
    spark: SparkSession, data_dir: str, time_zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Return each row's stored date and its timestamp's local date in ``time_zone``."""
    return _read_store(spark, data_dir).select(
        "seq",
        "timestamp",
        "date",
        times.local_day("timestamp", time_zone).alias("zone_date"),
    )


def snapshot_label(
    spark: SparkSession, data_dir: str, time_zone: str = defaults.TIME_ZONE
) -> DataFrame:
    """Return the label and row count of each snapshot in the store."""
    return (
        _read_store(spark, data_dir)
        .groupBy("timestamp")
        .agg(count("*").alias("n_rows"))
        .withColumn("snapshot_label", times.snapshot_label("timestamp", time_zone))
    )


# Forecast


def scan_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the full store with the same reader the jobs use."""
    return _read_store(spark, data_dir)


def scan_day(
    spark: SparkSession, data_dir: str, day: datetime.date = RUN_DATE
) -> DataFrame:
    """Read a single date from the store, as a daily run does."""
    return store.read(spark, tables.path(data_dir, "observations"), [day])


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the four snapshot columns from the store, dropping the sequence number."""
    return _read_store(spark, data_dir).select(*schemas.SNAPSHOT_COLUMNS)


def run_date(
    spark: SparkSession, data_dir: str, day: datetime.date = RUN_DATE
) -> DataFrame:
    """Return the usable rows for ``day``, with that date as ``run_date``."""
    usable_df = trend.usable(scan_day(spark, data_dir, day))
    return usable_df.select(lit(day).alias("run_date"), "seq", "currency", "rate")


def distinct_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct currencies to forecast."""
    return inputs.load_usable_rows(spark, data_dir).select("currency").distinct()


def origin_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest usable date, which is day index 0 for all series."""
    return inputs.load_usable_rows(spark, data_dir).agg(
        F.min("date").alias("origin_date")
    )


def attach_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the origin date to each usable row."""
    indexed = trend.with_day_index(inputs.load_usable_rows(spark, data_dir))
    return indexed.select("seq", "currency", "date", "origin_date")


def day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day index of each date that has usable rows."""
    return trend.with_day_index(
        inputs.load_usable_rows(spark, data_dir).select("date").distinct()
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return usable rows with ``rate`` as the regression label and the base currency added."""
    return inputs.load_usable_rows(spark, data_dir).select(
        "seq",
        lit(defaults.BASE_CURRENCY).alias("base"),
        "currency",
        col("rate").alias("label"),
    )


def assemble_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each usable row's MLlib feature vector and extract its single element."""
    return trend.build_feature_vectors(inputs.load_usable_rows(spark, data_dir)).select(
        "seq", "currency", vector_to_array("features")[0].alias("feature"), "label"
    )


def last_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's last observed day index, after which its forecast starts."""
    return _fit_models(spark, data_dir).select("currency", "last_day")


def forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day indexes in each currency's forecast horizon."""
    return _build_forecast_horizon(spark, data_dir).select(
        "currency", "days_since_start"
    )


def index_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the forecast horizon's day indexes to dates."""
    date = date_add("origin_date", "days_since_start").alias("date")
    return _build_forecast_horizon(spark, data_dir).select(
        "currency", "days_since_start", date
    )


def score_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable row with its currency's fitted trend value for that date."""
    usable_df = inputs.load_usable_rows(spark, data_dir).select(
        "seq", "currency", "date", "rate"
    )
    return trend.score(trend.fit(usable_df), usable_df, "date").drop("days_ahead")


# Verification


def count_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored rows using file footer metadata."""
    return store.count(spark, tables.path(data_dir, "observations"))


def count_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stored dates, treating null as one value."""
    return profile.totals(profile.tallies(_read_store(spark, data_dir))).select(
        "unique_dates"
    )


def count_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct stored currencies, treating null as one value."""
    return profile.totals(profile.tallies(_read_store(spark, data_dir))).select(
        "unique_currencies"
    )


def rates_to_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored snapshot as a map from currency to rate."""
    return profile.build_snapshots(_read_store(spark, data_dir))


def watchlist_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each watchlist currency's quoted and stored rates, with null where missing."""
    return reconcile.get_watchlist_rates(
        inputs.load_latest_quotes(spark, data_dir), _read_store(spark, data_dir)
    )


def default_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's quoted and stored rates, defaulting to 0 as in the report."""
    rate_columns = {
        name: comparison.rate_or_zero(col(name))
        for name in ("quoted_rate", "stored_rate")
    }
    return (
        _join_quoted_and_stored(spark, data_dir)
        .withColumns(rate_columns)
        .select("currency", *rate_columns)
    )


def guarded_abs_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each currency's reported absolute difference and whether its rates are comparable."""
    rates = col("quoted_rate"), col("stored_rate")
    return _join_quoted_and_stored(spark, data_dir).select(
        "currency",
        comparison.abs_difference_or_zero(*rates).alias("difference"),
        comparison.are_comparable(*rates).alias("comparable"),
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return inputs.responses(spark, data_dir, once_each=True)


def _read_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return store.read(spark, tables.path(data_dir, "observations"))


def _fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend.with_origin(trend.fit(inputs.load_usable_rows(spark, data_dir)))


def _build_forecast_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    horizon_df = trend.explode_horizon(_fit_models(spark, data_dir), "last_date")
    return horizon_df.withColumn(
        "days_since_start", col("last_day") + col("days_ahead")
    )


def _join_quoted_and_stored(spark: SparkSession, data_dir: str) -> DataFrame:
    return reconcile.join_quoted_and_stored(
        inputs.load_latest_quotes(spark, data_dir), _read_store(spark, data_dir)
    )
