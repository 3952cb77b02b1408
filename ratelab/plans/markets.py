"""Exchange rate queries: daily aggregates, returns, cross rates and conversions."""

from pyspark.sql import DataFrame, SparkSession

from ratelab.jobs import publish
from ratelab.operators import blocs, conversion, daily, payloads
from ratelab.plans import inputs
from ratelab.sources import tables
from ratelab.workspace import new_scratch_path


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the open, high, low, close (OHLC) and mean rate per currency and day."""
    return daily.compute_daily_bars(tables.read(spark, data_dir, "observations"))


def time_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time-weighted and unweighted mean rate per currency and day."""
    return daily.compute_time_weighted_rates(
        inputs.load_effective_rates(spark, data_dir)
    )


def failover_hourly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return hourly rates, falling back to provider B for gaps in the store."""
    output_dir = new_scratch_path(spark, "hourly")
    conversions = inputs.conversions(spark, data_dir)
    store_path = tables.path(data_dir, "observations")
    publish.publish_hourly_rates(
        conversions, store_path, f"{output_dir}/rates", f"{output_dir}/rejects"
    )
    return publish.read_hourly_rates(spark, f"{output_dir}/rates").drop("date")


def monthly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's monthly average, month-end rate and month-over-month change."""
    return daily.aggregate_monthly(inputs.closes(spark, data_dir))


def daily_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each currency's closing rate to cover every calendar day."""
    return daily.forward_fill_closes(inputs.closes(spark, data_dir))


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each currency's daily return, 30-day moving average and 30-day volatility."""
    return daily.volatility(inputs.closes(spark, data_dir))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten currencies with the largest absolute percentage change per day."""
    return daily.get_top_movers(inputs.closes(spark, data_dir))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive daily cross rates against each watchlist currency from the USD rates."""
    return daily.compute_cross_rates(inputs.closes(spark, data_dir))


def watchlist_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each currency's daily returns with those of each watchlist currency."""
    return daily.compute_correlations(inputs.closes(spark, data_dir))


def cluster_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group currencies into eight clusters by their daily returns."""
    return blocs.blocs(daily.compute_returns(inputs.closes(spark, data_dir)))


def convert_amounts_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each requested USD amount using the rate as of the request time."""
    return _convert_requests(spark, data_dir).select(
        "request_id", "currency", "rate_timestamp", "rate", "converted_amount"
    )


def request_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency, count and sum the requests whose rate is missing or over a day old."""
    return conversion.summarize_rate_freshness(_convert_requests(spark, data_dir))


def implied_usd_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive a USD rate for every currency reachable through a chain of provider A quotes."""
    quotes = payloads.quotes(inputs.responses(spark, data_dir), payloads.RATES_FEED)
    return conversion.derive_implied_rates(quotes).withColumnRenamed("rate", "usd_rate")


def _convert_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    requests = tables.read(spark, data_dir, "rate_requests")
    return conversion.convert_amounts(
        requests, inputs.load_effective_rates(spark, data_dir)
    )
