"""Data profiling for the store: counts, latest rows, data quality defects and distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_distinct,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_entries,
    max_by,
    percentile_approx,
    rank,
    sort_array,
    struct,
    substring_index,
    unix_micros,
    when,
)

from ratelab import defaults
from ratelab.functions.numbers import is_finite
from ratelab.functions.times import utc_day
from ratelab.operators.ordering import get_top_n
from ratelab.operators.versions import get_latest_versions, recency_key

CURRENCY_CODE_PATTERN = r"\A[A-Z]{3,5}\z"

# 2**14 registers give a standard error of 0.8% in about 8 KB.
SKETCH_BITS = 14

# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000


def tallies(observations_df: DataFrame) -> DataFrame:
    """Return the row count and latest timestamp per date and currency, including null keys."""
    return observations_df.groupBy("date", "currency").agg(
        count("*").alias("n_rows"), F.max("timestamp").alias("newest_timestamp")
    )


def totals(daily_counts_df: DataFrame) -> DataFrame:
    """Return one row with exact counts of rows, dates and currencies; null counts as a value."""
    return daily_counts_df.agg(
        coalesce(F.sum("n_rows"), lit(0)).alias("total_records"),
        count_distinct(struct("date")).alias("unique_dates"),
        count_distinct(struct("currency")).alias("unique_currencies"),
    )


def aggregate_daily_totals(daily_counts_df: DataFrame) -> DataFrame:
    """Aggregate the counts by date. The input may have several rows per date and currency."""
    return daily_counts_df.groupBy("date").agg(
        F.sum("n_rows").alias("total_records"),
        count_distinct(struct("currency")).alias("unique_currencies"),
        F.max("newest_timestamp").alias("newest_timestamp"),
    )


def newest(observations_df: DataFrame, n: int = defaults.LATEST_ROWS) -> DataFrame:
    """Return the ``n`` latest rows overall, with their rank in ``place``."""
    projected_df = observations_df.select("currency", "rate", "timestamp", "seq")
    return get_top_n(
        projected_df, [desc_nulls_last("timestamp"), desc("seq"), asc("currency")], n
    )


def find_latest_dates(
    daily_counts_df: DataFrame, currencies: Sequence[str], n: int = defaults.LATEST_ROWS
) -> list[str | None]:
    """Find the dates containing the ``n`` latest rows and the latest row of each of ``currencies``.

    A row's date can differ from the day of its timestamp, so dates are ranked by latest timestamp.
    """
    # Rank each row in the global group (null), and in its currency's group if it was requested.
    currency_group = when(col("currency").isin(list(currencies)), col("currency"))
    ranking_groups = array_distinct(array(lit(None), currency_group))
    recency_window = Window.partitionBy("contest").orderBy(
        desc_nulls_last("newest_timestamp")
    )
    latest_dates_df = (
        daily_counts_df.withColumn("contest", explode(ranking_groups))
        .groupBy("contest", "date")
        .agg(F.max("newest_timestamp").alias("newest_timestamp"))
        .withColumn("rank", rank().over(recency_window))
        .filter(col("rank") <= when(col("contest").isNull(), n).otherwise(1))
    )
    return list(
        {day for (day,) in latest_dates_df.select(col("date").cast("string")).collect()}
    )


def latest(df: DataFrame, keys: tuple[str, ...] = ("currency",)) -> DataFrame:
    """Return the latest row per key by timestamp, breaking ties by the highest ``seq``.

    Null timestamps are treated as oldest. Also supports streaming DataFrames.
    """
    sort_key = recency_key(untimed_first=True)
    latest_values = (
        max_by(name, sort_key).alias(name) for name in df.columns if name not in keys
    )
    return df.groupBy(*keys).agg(*latest_values).select(*df.columns)


def history(observations_df: DataFrame, currency: str) -> DataFrame:
    """Return all stored rows for one currency."""
    return observations_df.filter(col("currency") == currency).drop("seq")


def build_snapshots(observations_df: DataFrame) -> DataFrame:
    """Build a ``rates`` map for each timestamp, sorted by currency code.

    Rows are deduplicated first, so each map has at most one entry per currency.
    """
    entries = sort_array(collect_list(struct("currency", "rate")))
    return (
        get_latest_versions(observations_df.drop("date"))
        .filter(is_finite(col("rate")))
        .groupBy("timestamp")
        .agg(map_from_entries(entries).alias("rates"))
    )


def count_defects(observations_df: DataFrame) -> DataFrame:
    """Count the rows per date with each defect that would break or distort a forecast."""
    currency = col("currency")
    rate = col("rate")
    timestamp = col("timestamp")
    defect_conditions = {
        "null_currency": currency.isNull(),
        "odd_currency": ~currency.rlike(CURRENCY_CODE_PATTERN),
        "unusable_rate": rate.isNull() | ~is_finite(rate),
        "non_positive_rate": is_finite(rate) & (rate <= 0),
        "null_timestamp": timestamp.isNull(),
        "date_mismatch": col("date") != utc_day(timestamp),
    }
    return observations_df.groupBy("date").agg(
        count("*").alias("n_rows"),
        (count("*") - count_distinct("seq")).alias("repeated_rows"),
        *(
            count_if(condition).alias(name)
            for name, condition in defect_conditions.items()
        ),
    )


def build_daily_sketches(observations_df: DataFrame) -> DataFrame:
    """Compute the row count and HyperLogLog sketches of currencies and timestamps per date."""
    # Add a prefix because the sketch ignores empty strings.
    prefixed_code = concat(lit("="), "currency")
    return (
        observations_df.filter(col("date").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("total_records"),
            hll_sketch_agg(prefixed_code, SKETCH_BITS).alias("currencies"),
            hll_sketch_agg(unix_micros("timestamp"), SKETCH_BITS).alias("timestamps"),
        )
    )


def estimate_period_counts(sketches_df: DataFrame) -> DataFrame:
    """Roll up daily sketches into row counts and distinct estimates by day, month and ``all``."""
    day = col("date").cast("string")
    periods = array(day, substring_index(day, "-", 2), lit("all"))
    return (
        sketches_df.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("total_records").alias("total_records"),
            hll_sketch_estimate(hll_union_agg("currencies")).alias("approx_currencies"),
            hll_sketch_estimate(hll_union_agg("timestamps")).alias("approx_timestamps"),
        )
    )


def approx_percentiles(value_col: str, percentiles: dict[str, float]) -> list[Column]:
    """Return aggregates for the named percentiles of ``value_col``, using one mergeable sketch."""
    sketch = percentile_approx(
        value_col, list(percentiles.values()), PERCENTILE_ACCURACY
    )
    return [sketch[index].alias(name) for index, name in enumerate(percentiles)]


def compute_rate_ranges(observations_df: DataFrame) -> DataFrame:
    """Compute each currency's exact min and max and approximate 1st, 50th and 99th percentiles."""
    return (
        observations_df.filter(col("currency").isNotNull() & is_finite(col("rate")))
        .groupBy("currency")
        .agg(
            count("*").alias("n_obs"),
            F.min("rate").alias("min_rate"),
            *approx_percentiles("rate", {"p01": 0.01, "p50": 0.5, "p99": 0.99}),
            F.max("rate").alias("max_rate"),
        )
    )
