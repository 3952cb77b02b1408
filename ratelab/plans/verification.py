"""Queries that profile the store and reconcile it against the second provider."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ratelab import schemas
from ratelab.functions.times import utc_day
from ratelab.jobs import maintenance, verify
from ratelab.operators import cross_checks, payloads, polls, profile, reconcile, trend
from ratelab.plans import inputs
from ratelab.sources import files, store, tables
from ratelab.workspace import new_scratch_path


def verify_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the verification job and return the watchlist comparison from its saved report."""
    report_dir = new_scratch_path(spark, "report")
    conversions = tables.read(spark, data_dir, "conversion_payloads")
    verify.verify(conversions, tables.path(data_dir, "observations")).save(report_dir)
    return files.read_table(spark, f"{report_dir}/comparison", schemas.COMPARISON)


def report_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the watchlist comparison as fixed-width text."""
    quotes = inputs.load_latest_quotes(spark, data_dir)
    observations = _read_observations(spark, data_dir)
    return reconcile.format_report_lines(
        reconcile.compare_watchlist(quotes, observations)
    )


def reconcile_all_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the latest quote with the latest stored rate for every currency in either source."""
    quotes = inputs.load_latest_quotes(spark, data_dir)
    observations = _read_observations(spark, data_dir)
    return reconcile.compare_all(quotes, observations)


def reconcile_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare quoted and stored rates for each user's watchlist, in list order."""
    watchlists = tables.read(spark, data_dir, "watchlists")
    return reconcile.compare_watchlists(
        inputs.load_latest_quotes(spark, data_dir),
        _read_observations(spark, data_dir),
        watchlists,
    )


def reconcile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize deviations of historical quotes from the as-of stored rate, per currency."""
    rates = inputs.load_effective_rates(spark, data_dir)
    return reconcile.compute_historical_deviations(
        inputs.conversions(spark, data_dir), rates
    )


def provider_gap_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both providers' daily closing quotes and the signed relative gap between them."""
    closes = reconcile.compute_provider_closes(
        inputs.responses(spark, data_dir),
        inputs.conversions(spark, data_dir),
        utc_day("timestamp").alias("date"),
    )
    relative_gap = (col("rate_b") - col("rate_a")) / col("rate_a")
    return closes.dropna().withColumn("relative_gap", relative_gap)


def store_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the first provider's USD quotes that are missing or differ in the store, per day."""
    responses = payloads.filter_by_base(inputs.responses(spark, data_dir))
    quotes = payloads.quotes(responses, payloads.RATES_FEED)
    return cross_checks.check_completeness(quotes, _read_observations(spark, data_dir))


def cross_base_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first provider's non-USD-base quotes with cross rates from stored USD rates."""
    quotes = payloads.quotes(inputs.responses(spark, data_dir), payloads.RATES_FEED)
    return cross_checks.compute_cross_base_deviations(
        quotes, inputs.load_effective_rates(spark, data_dir)
    )


def provider_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and quoted currency count for every poll of the second provider."""
    responses = tables.read(spark, data_dir, "conversion_payloads")
    return payloads.count_quotes(responses, payloads.CONVERSIONS_FEED)


def latest_poll_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second provider's latest poll, even if it failed, and latest usable response."""
    responses = payloads.filter_by_base(
        tables.read(spark, data_dir, "conversion_payloads")
    )
    return polls.get_latest_status(responses, payloads.CONVERSIONS_FEED)


def coverage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the currencies in the latest quotes, in the store and in both."""
    return reconcile.coverage(
        inputs.load_latest_quotes(spark, data_dir), _read_observations(spark, data_dir)
    )


def store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of rows, distinct dates and distinct currencies in the store."""
    observations = store.read(spark, tables.path(data_dir, "observations"))
    return profile.totals(profile.tallies(observations))


def newest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent rows in the store."""
    return profile.newest(_read_observations(spark, data_dir))


def latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stored row for each currency, even if its rate is invalid."""
    return profile.latest(_read_observations(spark, data_dir))


def series_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' size, date range and lag behind the store's latest usable date."""
    return trend.summarize_series(inputs.load_usable_rows(spark, data_dir))


def approx_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall profiles by merging saved daily sketches."""
    sketch_dir = new_scratch_path(spark, "sketches")
    maintenance.write_daily_sketches(
        spark, tables.path(data_dir, "observations"), sketch_dir
    )
    return maintenance.estimate_period_profiles(spark, sketch_dir)


def approx_rate_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each currency's typical rate range as a basis for plausibility thresholds."""
    return profile.compute_rate_ranges(_read_observations(spark, data_dir))


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "observations")
