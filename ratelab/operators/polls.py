"""Provider reliability metrics, based on response bodies rather than HTTP status codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, max_by, struct, unix_seconds, when

from ratelab.functions.times import SECONDS_PER_HOUR, utc_day, utc_hour
from ratelab.operators import payloads
from ratelab.operators.ordering import with_preceding_max
from ratelab.operators.profile import approx_percentiles


def polls(responses_df: DataFrame, feed: payloads.Feed) -> DataFrame:
    """Return one row per poll with its ``good`` flag. Bodies are dropped before the shuffle."""
    return (
        payloads.outline(responses_df, feed)
        .select("seq", "fetched_at", "status_code", "timestamp", "good")
        .distinct()
        .withColumn("provider", lit(feed.provider))
    )


def get_latest_status(responses_df: DataFrame, feed: payloads.Feed) -> DataFrame:
    """Return one row with the latest poll, the latest valid poll and the failure count since then.

    The latest poll is reported even if it failed or had no status. Missing values are null.
    """
    latest_valid_seq = payloads.get_latest_valid_seq(responses_df, feed)
    is_latest_valid = col("seq").eqNullSafe(latest_valid_seq)
    recent_df = (
        responses_df
        if latest_valid_seq is None
        else responses_df.filter(col("seq") >= latest_valid_seq)
    )
    # Later bodies are known to be invalid, so avoid parsing them again.
    counts_df = payloads.count_quotes(
        recent_df.withColumn("body", when(is_latest_valid, col("body"))), feed
    )
    return counts_df.agg(
        F.max("seq").alias("seq"),
        *(max_by(name, "seq").alias(name) for name in ("fetched_at", "status_code")),
        *(
            F.max(when(is_latest_valid, col(name))).alias(f"used_{name}")
            for name in ("seq", "fetched_at", "quote_count")
        ),
        count_if(~is_latest_valid).alias("n_failed_since"),
    )


def summarize_daily_health(polls_df: DataFrame) -> DataFrame:
    """Summarize failures, HTTP statuses and hours with a valid poll per provider and fetch date."""
    is_valid = col("good")
    is_status_ok = col("status_code").eqNullSafe(200)
    counts = {
        "n_polls": F.count("*"),
        "n_failed": count_if(~is_valid),
        "n_not_200": count_if(~is_status_ok),
        "n_failed_with_200": count_if(~is_valid & is_status_ok),
    }
    return (
        polls_df.groupBy("provider", utc_hour("fetched_at").alias("hour"))
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max(is_valid).alias("served"),
        )
        .groupBy("provider", utc_day("hour").alias("fetch_date"))
        .agg(
            *(F.sum(name).alias(name) for name in counts),
            count_if("served").cast("int").alias("n_hours_served"),
        )
    )


def find_outages(polls_df: DataFrame) -> DataFrame:
    """Find each provider's runs of consecutive failed polls and their recovery times.

    The failed polls of an outage and the valid poll that ends it share the same preceding valid
    poll, so grouping by that poll identifies the outages.
    """
    order_cols = ("fetched_at", "seq")
    is_valid = col("good")
    is_failed = ~col("good")
    timeline_df = polls_df.select("provider", *order_cols, "good")
    first_failure = F.min(when(is_failed, struct(*order_cols)))
    return (
        with_preceding_max(
            timeline_df,
            ["provider"],
            order_cols,
            when(is_valid, struct(*order_cols)),
            "last_good",
        )
        .groupBy("provider", "last_good")
        .agg(
            first_failure["seq"].alias("first_seq"),
            first_failure["fetched_at"].alias("started_at"),
            F.max(when(is_failed, col("fetched_at"))).alias("last_failed_at"),
            count_if(is_failed).alias("n_failed"),
            F.max(when(is_valid, col("fetched_at"))).alias("recovered_at"),
        )
        .filter(col("n_failed") > 0)
        .drop("last_good")
    )


def summarize_late_arrivals(
    polls_df: DataFrame, late_seconds: int = SECONDS_PER_HOUR
) -> DataFrame:
    """Count the snapshots per quote date that arrived late, on a later day or out of order."""
    snapshots_df = polls_df.filter("good").select(
        "provider", "seq", "fetched_at", "timestamp"
    )
    return (
        with_preceding_max(
            snapshots_df, ["provider"], ["seq"], col("timestamp"), "newest_before"
        )
        .groupBy(utc_day("timestamp").alias("date"))
        .agg(
            F.count("*").alias("n_payloads"),
            count_if(_lag_seconds() > late_seconds).alias("n_late"),
            count_if(utc_day("fetched_at") > utc_day("timestamp")).alias("n_after_day"),
            count_if(col("newest_before") > col("timestamp")).alias("n_out_of_order"),
            F.max(_lag_seconds()).alias("max_lag_seconds"),
        )
    )


def compute_lag_percentiles(polls_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the lag from quote time to fetch time, per fetch date."""
    percentiles = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}
    return (
        polls_df.filter("good")
        .withColumn("lag", _lag_seconds())
        .groupBy(utc_day("fetched_at").alias("fetch_date"))
        .agg(F.count("*").alias("n_payloads"), *approx_percentiles("lag", percentiles))
    )


def _lag_seconds() -> Column:
    return unix_seconds("fetched_at") - unix_seconds("timestamp")
