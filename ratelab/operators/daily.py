"""Daily aggregates of effective rates: OHLC bars, closes, returns and derived metrics.

Days are UTC dates of the quote timestamp. A close is the last effective rate of its day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    array_sort,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    covar_pop,
    date_add,
    date_sub,
    datediff,
    explode,
    inline,
    lag,
    lead,
    lit,
    ln,
    max_by,
    min_by,
    row_number,
    sequence,
    stddev_pop,
    stddev_samp,
    struct,
    trunc,
    try_divide,
    unix_date,
    unix_micros,
    when,
)

from ratelab import defaults
from ratelab.functions.numbers import is_finite_positive
from ratelab.functions.times import SECONDS_PER_DAY, utc_day
from ratelab.operators.joins import LookupTable, join_lookup
from ratelab.operators.ordering import by_day
from ratelab.operators.versions import get_effective_rates, recency_key
from ratelab.workspace import checkpoint

# Minimum number of returns needed for meaningful per-currency statistics.
LEAST_RETURNS = 20

# Larger log returns are outliers (devaluations or bad quotes) that models should not train on.
LARGEST_MOVE = 0.1

# A close off its rolling median by more than this factor is treated as a decimal point error.
SLIP_FACTOR = 4.0


def bars(rates: DataFrame, period: Column) -> DataFrame:
    """Compute the open, high, low, close and mean rate per currency and ``period``.

    ``rates`` must have one row per currency and timestamp.
    """
    return rates.groupBy("currency", period).agg(
        min_by("rate", "timestamp").alias("open_rate"),
        F.max("rate").alias("high_rate"),
        F.min("rate").alias("low_rate"),
        max_by("rate", "timestamp").alias("close_rate"),
        avg("rate").alias("mean_rate"),
        count("*").alias("n_obs"),
    )


def compute_daily_bars(observations: DataFrame) -> DataFrame:
    return bars(get_effective_rates(observations), utc_day("timestamp").alias("date"))


def compute_time_weighted_rates(rates: DataFrame) -> DataFrame:
    """Compute the time-weighted and unweighted mean rate per currency and day.

    Bursts of quotes bias the unweighted mean; the weighted mean is independent of polling frequency.
    A rate applies until the next one, even across midnight. ``covered_seconds`` is less than a day
    only on a currency's first day. ``rates`` must have one row per currency and timestamp.
    """
    second = (
        unix_micros("timestamp") / 1e6
        - unix_date("date").cast("bigint") * SECONDS_PER_DAY
    )
    day_window = Window.partitionBy("currency", "date").orderBy("second")
    duration = lead("second", default=float(SECONDS_PER_DAY)).over(day_window) - col(
        "second"
    )
    prev_close = lag("close_rate").over(by_day())
    covered_seconds = when(
        prev_close.isNull(), SECONDS_PER_DAY - col("first_second")
    ).otherwise(SECONDS_PER_DAY)
    weighted_sum = col("area") + coalesce(prev_close * col("first_second"), lit(0.0))
    return (
        rates.withColumn("date", utc_day("timestamp"))
        .withColumn("second", second)
        .withColumn("stood", duration)
        .groupBy("currency", "date")
        .agg(
            avg("rate").alias("mean_rate"),
            F.sum(col("rate") * col("stood")).alias("area"),
            F.min("second").alias("first_second"),
            max_by("rate", "second").alias("close_rate"),
        )
        .select(
            "currency",
            "date",
            (weighted_sum / covered_seconds).alias("weighted_rate"),
            "mean_rate",
            covered_seconds.alias("covered_seconds"),
        )
    )


def closes(observations: DataFrame) -> DataFrame:
    """Return one ``close_rate`` for each currency and date with an effective rate.

    The latest write at a day's last timestamp is the close unless its rate is invalid, and is found
    with a map-side combine. Only the few remaining days need a shuffle to resolve all corrections.
    """
    keys = ["currency", "date"]
    quotes = observations.filter(
        col("currency").isNotNull() & col("timestamp").isNotNull()
    )
    quotes = quotes.withColumn("date", utc_day("timestamp"))
    latest = checkpoint(
        quotes.groupBy(*keys).agg(max_by("rate", recency_key()).alias("close_rate"))
    )
    is_valid = is_finite_positive(col("close_rate"))
    unresolved = LookupTable(
        latest.filter(~is_valid.eqNullSafe(True)).select(*keys), keys
    )
    if unresolved.is_empty:
        return latest
    resolved = compute_daily_bars(unresolved.attach(quotes, "semi"))
    return latest.filter(is_valid).unionByName(resolved.select(*keys, "close_rate"))


def with_returns(daily_closes: DataFrame) -> DataFrame:
    """Add ``previous_rate`` and ``log_return``, both null if the previous day has no close."""
    is_consecutive = datediff("date", lag("date").over(by_day())) == 1
    return daily_closes.withColumn(
        "previous_rate", when(is_consecutive, lag("close_rate").over(by_day()))
    ).withColumn("log_return", ln(col("close_rate") / col("previous_rate")))


def compute_returns(daily_closes: DataFrame) -> DataFrame:
    """Compute the daily ``log_return``, dropping days that have none."""
    return with_returns(daily_closes).select("currency", "date", "log_return").dropna()


def with_filtered_returns(daily_closes: DataFrame) -> DataFrame:
    """Extend ``with_returns`` with two outlier-filtered model inputs, computed without look-ahead.

    ``move`` is the log return, or null for an outlier. ``steady_rate`` is the close, or the median
    of the last three closes if the two differ by more than a factor of ``SLIP_FACTOR``.
    """
    close = col("close_rate")
    last_three = array(*(lag(close, days).over(by_day()) for days in range(3)))
    median = array_sort("last_three")[1]
    is_outlier = col("last_three")[2].isNotNull() & (
        (close > SLIP_FACTOR * median) | (SLIP_FACTOR * close < median)
    )
    return (
        with_returns(daily_closes)
        .withColumn("last_three", last_three)
        .withColumn("steady_rate", when(is_outlier, median).otherwise(close))
        .withColumn(
            "move", when(F.abs("log_return") <= LARGEST_MOVE, col("log_return"))
        )
        .drop("last_three")
    )


def aggregate_monthly(daily_closes: DataFrame) -> DataFrame:
    """Compute each month's mean close, last close and month-over-month change."""
    month_window = Window.partitionBy("currency").orderBy("month_start")
    is_consecutive = add_months(lag("month_start").over(month_window), 1) == col(
        "month_start"
    )
    change = col("closing_rate") / lag("closing_rate").over(month_window) - 1
    return (
        daily_closes.groupBy("currency", trunc("date", "month").alias("month_start"))
        .agg(
            count("*").cast("int").alias("n_days"),
            avg("close_rate").alias("average_rate"),
            F.max("date").alias("closing_date"),
            max_by("close_rate", "date").alias("closing_rate"),
        )
        .withColumn("month_change", when(is_consecutive, change))
    )


def forward_fill_closes(daily_closes: DataFrame) -> DataFrame:
    """Forward-fill each currency's daily close through the latest date across all currencies."""
    daily_closes = checkpoint(daily_closes)
    last_day = daily_closes.agg(F.max("date")).scalar()
    valid_to = coalesce(date_sub(lead("date").over(by_day()), 1), col("last_day"))
    return (
        daily_closes.withColumn("last_day", last_day)
        .withColumn("oldest", datediff(valid_to, "date"))
        .withColumn("age_days", explode(sequence(lit(0), "oldest")))
        .select(
            "currency",
            date_add("date", "age_days").alias("date"),
            col("close_rate").alias("rate"),
            "age_days",
        )
    )


def volatility(daily_closes: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute daily returns, their rolling standard deviation and the moving average close."""
    trailing_window = by_day().rangeBetween(1 - window_days, 0)
    return with_returns(daily_closes).select(
        "currency",
        "date",
        "close_rate",
        "log_return",
        avg("close_rate").over(trailing_window).alias("moving_average"),
        count("log_return").over(trailing_window).cast("int").alias("n_returns"),
        stddev_samp("log_return").over(trailing_window).alias("volatility"),
    )


def get_top_movers(daily_closes: DataFrame, n: int = 10) -> DataFrame:
    """Return each day's ``n`` largest relative moves. Tasks apply the limit before the shuffle."""
    rank_window = Window.partitionBy("date").orderBy(
        F.abs("day_change").desc(), "currency"
    )
    return (
        with_returns(daily_closes)
        .filter(col("close_rate") != col("previous_rate"))
        .withColumn("day_change", col("close_rate") / col("previous_rate") - 1)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= n)
        .select(
            "date", "place", "currency", "previous_rate", "close_rate", "day_change"
        )
    )


def compute_cross_rates(
    daily_closes: DataFrame, bases: Sequence[str] = defaults.WATCHLIST
) -> DataFrame:
    """Compute units of each currency per unit of each of ``bases``, using same-day closes."""
    return _join_watchlist(daily_closes, "close_rate", bases).select(
        "date",
        col("watched").alias("base"),
        "currency",
        (col("close_rate") / col("watched_value")).alias("cross_rate"),
    )


def compute_correlations(
    daily_closes: DataFrame,
    watchlist: Sequence[str] = defaults.WATCHLIST,
    min_days: int = LEAST_RETURNS,
) -> DataFrame:
    """Compute the Pearson correlation of each currency's returns with each watchlist currency's."""
    x, y = col("log_return"), col("watched_value")
    both_vary = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    stddev_product = stddev_pop(x) * stddev_pop(y)
    return (
        _join_watchlist(compute_returns(daily_closes), "log_return", watchlist)
        .groupBy("watched", "currency")
        .agg(
            count("*").cast("int").alias("n_days"),
            when(both_vary, try_divide(covar_pop(x, y), stddev_product)).alias(
                "correlation"
            ),
        )
        .filter(col("n_days") >= min_days)
    )


def _join_watchlist(
    days: DataFrame, value_col: str, watchlist: Sequence[str]
) -> DataFrame:
    """Join each row to the same-day ``watched_value`` of every other ``watched`` currency.

    The fan-out per row is bounded by the size of the watchlist.
    """
    days = checkpoint(days)
    entry = struct(
        col("currency").alias("watched"), col(value_col).alias("watched_value")
    )
    watchlist_by_date = (
        days.filter(col("currency").isin(list(watchlist)))
        .groupBy("date")
        .agg(collect_list(entry).alias("partners"))
    )
    return (
        join_lookup(days, watchlist_by_date, ["date"], "inner")
        .select(*days.columns, inline("partners"))
        .filter(col("watched") != col("currency"))
    )
