"""Reconcile stored rates against the second provider's quotes."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lit,
    max_by,
    posexplode,
    try_divide,
    when,
)

from ratelab import defaults
from ratelab.functions import comparison
from ratelab.functions.numbers import finite_or_null
from ratelab.functions.times import seconds_between
from ratelab.operators import payloads, profile
from ratelab.operators.joins import join_as_of, join_lookup
from ratelab.operators.payloads import CONVERSIONS_FEED, RATES_FEED
from ratelab.operators.versions import recency_key


def get_latest_quotes(
    conversions: DataFrame, base: str = defaults.BASE_CURRENCY
) -> DataFrame:
    """Return each ``currency`` and ``rate`` in the second provider's latest valid response."""
    response = payloads.get_latest_valid_response(
        payloads.filter_by_base(conversions, base), CONVERSIONS_FEED
    )
    return payloads.explode_entries(response, CONVERSIONS_FEED).select(
        "currency", "rate"
    )


def join_quoted_and_stored(quotes: DataFrame, observations: DataFrame) -> DataFrame:
    """Full outer join the quoted and latest stored rates, returning one row per currency.

    A non-finite rate becomes null, with no fallback to an older stored row.
    """
    quoted = quotes.select(
        "currency", col("rate").alias("quoted_rate"), lit(True).alias("is_quoted")
    )
    stored = profile.latest(observations.drop("date").dropna(subset="currency")).select(
        "currency",
        finite_or_null(col("rate")).alias("stored_rate"),
        lit(True).alias("is_stored"),
    )
    return quoted.join(stored, "currency", "full").fillna(
        False, ["is_quoted", "is_stored"]
    )


def get_watchlist_rates(
    quotes: DataFrame,
    observations: DataFrame,
    watchlist: Sequence[str] = defaults.WATCHLIST,
) -> DataFrame:
    """Return the quoted and stored rate for each watchlist ``position``, or null where missing."""
    codes = lit(list(watchlist)).cast("array<string>")
    watchlist_entries = quotes.sparkSession.range(1, numPartitions=1).select(
        _explode_watchlist(codes)
    )
    in_watchlist = col("currency").isin(list(watchlist))
    rates = join_quoted_and_stored(
        quotes.filter(in_watchlist), observations.filter(in_watchlist)
    )
    # Both inputs are filtered to the watchlist, which bounds the broadcast size.
    return watchlist_entries.join(broadcast(rates), "currency", "left").select(
        "position", "currency", "quoted_rate", "stored_rate"
    )


def compare_watchlist(
    quotes: DataFrame,
    observations: DataFrame,
    watchlist: Sequence[str] = defaults.WATCHLIST,
) -> DataFrame:
    """Build the verification report. No time alignment or threshold is applied."""
    return get_watchlist_rates(quotes, observations, watchlist).select(
        "position", *_report_columns()
    )


def compare_watchlists(
    quotes: DataFrame, observations: DataFrame, watchlists: DataFrame
) -> DataFrame:
    """Build the verification report for each user's watchlist."""
    watchlist_entries = watchlists.select("list_id", _explode_watchlist(col("codes")))
    rates = join_quoted_and_stored(quotes, observations).select(
        "currency", "quoted_rate", "stored_rate"
    )
    return join_lookup(watchlist_entries, rates, ["currency"]).select(
        "list_id", "position", *_report_columns()
    )


def compare_all(quotes: DataFrame, observations: DataFrame) -> DataFrame:
    """Compare every currency in either input, with a ``status`` showing whether it was compared."""
    quoted = col("quoted_rate")
    stored = col("stored_rate")
    is_comparable = comparison.are_comparable(quoted, stored)
    status = (
        when(~col("is_stored"), "quoted_only")
        .when(~col("is_quoted"), "stored_only")
        .when(is_comparable, "compared")
        .otherwise("not_comparable")
    )
    difference = when(is_comparable, F.abs(quoted - stored))
    return join_quoted_and_stored(quotes, observations).select(
        "currency",
        quoted,
        stored,
        status.alias("status"),
        difference.alias("difference"),
        try_divide(difference, F.abs(quoted)).alias("relative_difference"),
    )


def format_report_lines(report: DataFrame) -> DataFrame:
    """Format the result of ``compare_watchlist`` as fixed-width text."""
    fields = map(col, ("currency", "quoted_rate", "stored_rate", "difference"))
    return report.select(
        "position", comparison.format_report_line(*fields).alias("line")
    )


def coverage(quotes: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the distinct currencies that are quoted, stored (null counts as one) and shared."""
    is_quoted = col("is_quoted")
    is_stored = col("is_stored")
    combined = quotes.select("currency", lit(True).alias("quoted")).unionByName(
        stored.select("currency", lit(False).alias("quoted"))
    )
    return (
        combined.groupBy("currency")
        .agg(F.max("quoted").alias("is_quoted"), (~F.min("quoted")).alias("is_stored"))
        .agg(
            count_if(is_quoted).alias("quoted_currencies"),
            count_if(is_stored).alias("stored_currencies"),
            count_if(is_quoted & is_stored).alias("shared_currencies"),
        )
    )


def compute_historical_deviations(
    conversions: DataFrame, rates: DataFrame, base: str = defaults.BASE_CURRENCY
) -> DataFrame:
    """Summarize, per currency, how the second provider's quotes deviate from the as-of rate."""
    # Deduplicate after decoding so that the join's passes reuse the shuffle of decoded rows.
    decoded = payloads.decode(
        payloads.filter_by_base(conversions, base), CONVERSIONS_FEED
    )
    quotes = (
        decoded.select("seq", "fetched_at", "rates")
        .dropDuplicates(["seq"])
        .select("fetched_at", explode("rates").alias("currency", "quoted_rate"))
        .filter(col("quoted_rate") > 0)
    )
    relative_deviation = F.abs(col("quoted_rate") - col("rate")) / col("rate")
    return (
        join_as_of(quotes, rates, "fetched_at")
        .groupBy("currency")
        .agg(
            count("*").alias("n_quotes"),
            count("rate").alias("n_matched"),
            avg(relative_deviation).alias("mean_gap"),
            F.max(relative_deviation).alias("max_gap"),
            F.max(seconds_between("rate_timestamp", "fetched_at")).alias(
                "max_age_seconds"
            ),
        )
    )


def compute_provider_closes(
    rate_payloads: DataFrame,
    conversions: DataFrame,
    period: Column,
    watchlist: Sequence[str] | None = None,
    base: str = defaults.BASE_CURRENCY,
) -> DataFrame:
    """Return each provider's last positive rate per currency and ``period`` of ``timestamp``.

    The feeds are unioned and aggregated once instead of joined, so this also works on two
    streams without a watermark, which would drop late responses.
    """
    feeds = {RATES_FEED: rate_payloads, CONVERSIONS_FEED: conversions}
    decoded_rates, decoded_conversions = (
        payloads.decode(payloads.filter_by_base(responses, base), feed).select(
            "timestamp", "rates", recency_key().alias(f"recency_{feed.provider}")
        )
        for feed, responses in feeds.items()
    )
    quotes = (
        decoded_rates.unionByName(decoded_conversions, allowMissingColumns=True)
        .filter(col("timestamp").isNotNull())
        .select("*", explode("rates").alias("currency", "rate"))
        .filter(col("rate") > 0)
    )
    if watchlist is not None:
        quotes = quotes.filter(col("currency").isin(list(watchlist)))
    return quotes.groupBy("currency", period).agg(
        *(
            max_by("rate", f"recency_{f.provider}").alias(f"rate_{f.provider}")
            for f in feeds
        )
    )


def _explode_watchlist(codes: Column) -> Column:
    return posexplode(codes).alias("position", "currency")


def _report_columns() -> list[Column]:
    quoted = col("quoted_rate")
    stored = col("stored_rate")
    return [
        col("currency"),
        comparison.rate_or_zero(quoted).alias("quoted_rate"),
        comparison.rate_or_zero(stored).alias("stored_rate"),
        comparison.abs_difference_or_zero(quoted, stored).alias("difference"),
        comparison.are_comparable(quoted, stored).alias("comparable"),
    ]
