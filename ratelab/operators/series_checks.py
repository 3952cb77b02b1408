"""Detect gaps, stale runs and spikes in each currency's rate series.

The input has one row per currency and timestamp, so a time slice holds a bounded number of rows
per currency. Slices are processed in parallel, and only their boundary rows go through a
per-currency window.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    floor,
    lag,
    lead,
    lit,
    row_number,
    when,
)

from ratelab.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    period_number,
    seconds_between,
)
from ratelab.operators.ordering import get_slice_seconds

SPIKE_FACTOR = 1.1


def gaps(rates: DataFrame, poll_seconds: int = SECONDS_PER_HOUR) -> DataFrame:
    """Find consecutive quotes at least two polling intervals apart, which indicate missed polls.

    Such a gap cannot fit inside a slice two intervals long, so only each slice's first and last
    timestamps are needed.
    """
    min_gap_seconds = 2 * poll_seconds
    currency_window = Window.partitionBy("currency").orderBy("gap_end")
    return (
        rates.groupBy("currency", period_number("timestamp", min_gap_seconds))
        .agg(
            F.min("timestamp").alias("gap_end"), F.max("timestamp").alias("last_quote")
        )
        .select(
            "currency",
            lag("last_quote").over(currency_window).alias("gap_start"),
            "gap_end",
        )
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
        .filter(col("gap_seconds") >= min_gap_seconds)
        .withColumn("missed_polls", floor(col("gap_seconds") / poll_seconds) - 1)
    )


def find_stale_runs(rates: DataFrame, min_seconds: int = SECONDS_PER_DAY) -> DataFrame:
    """Find runs of an unchanged rate that last at least ``min_seconds``.

    Such a run cannot fit inside one slice of that length, so only the first and last run of each
    slice can be part of it.
    """
    boundary_runs = _get_boundary_runs(rates, min_seconds)
    currency_window = Window.partitionBy("currency").orderBy("first_timestamp")
    continues_run = col("opens_slice") & col("rate").eqNullSafe(
        lag("rate").over(currency_window)
    )
    return (
        boundary_runs.withColumn("starts_run", ~continues_run)
        .withColumn("is_last", lead("n_obs").over(currency_window).isNull())
        .withColumn("run", count_if("starts_run").over(currency_window))
        .groupBy("currency", "run", "rate")
        .agg(
            F.min("first_timestamp").alias("first_timestamp"),
            F.max("last_timestamp").alias("last_timestamp"),
            F.sum("n_obs").alias("n_obs"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(seconds_between("first_timestamp", "last_timestamp") >= min_seconds)
        .select(
            "currency", "first_timestamp", "last_timestamp", "n_obs", "rate", "ongoing"
        )
    )


def find_spikes(
    rates: DataFrame, factor: float = SPIKE_FACTOR, slice_seconds: int | None = None
) -> DataFrame:
    """Find rates that are above, or below, both adjacent rates by a ratio exceeding ``factor``."""
    slice_seconds = slice_seconds or get_slice_seconds(rates.sparkSession)
    rate = col("rate")
    prev_rate = col("previous_rate")
    next_rate = col("next_rate")
    direction = when(
        (rate > factor * prev_rate) & (rate > factor * next_rate), "up"
    ).when((factor * rate < prev_rate) & (factor * rate < next_rate), "down")

    def get_adjacent_rates(*partition_cols: Column | str) -> tuple[Column, Column]:
        window = Window.partitionBy("currency", *partition_cols).orderBy("timestamp")
        return lag(rate).over(window), lead(rate).over(window)

    prev_in_slice, next_in_slice = get_adjacent_rates("slice")
    is_boundary = prev_rate.isNull() | next_rate.isNull()
    # Boundary rows share one window partition per currency; known spikes stay in their own slice.
    prev_boundary, next_boundary = get_adjacent_rates(when(~is_boundary, col("slice")))
    return (
        rates.withColumn("slice", period_number("timestamp", slice_seconds))
        .withColumns({"previous_rate": prev_in_slice, "next_rate": next_in_slice})
        .filter(is_boundary | direction.isNotNull())
        .select(
            "currency",
            "timestamp",
            "seq",
            "rate",
            coalesce(prev_rate, prev_boundary).alias("previous_rate"),
            coalesce(next_rate, next_boundary).alias("next_rate"),
        )
        .withColumn("direction", direction)
        .filter(col("direction").isNotNull())
    )


def _get_boundary_runs(rates: DataFrame, slice_seconds: int) -> DataFrame:
    """Return the first and last constant-rate run in each slice, or the one run that fills it.

    Each run is derived from its first and last row in a pass over the sorted rows. Grouping by run
    would keep aggregation state for every rate change, nearly every row in a volatile series.
    """
    slice_window = Window.partitionBy("currency", "slice").orderBy("timestamp")
    rate, position = col("rate"), col("position")
    is_run_start = col("starts")
    is_run_end = col("ends")
    is_slice_end = col("closes_slice")

    def get_start_value(name: str) -> Column:
        return when(is_run_start, col(name)).otherwise(lag(name).over(slice_window))

    return (
        rates.withColumn("slice", period_number("timestamp", slice_seconds))
        .withColumns(
            {
                "position": row_number().over(slice_window),
                "starts": coalesce(rate != lag(rate).over(slice_window), lit(True)),
                "ends": coalesce(rate != lead(rate).over(slice_window), lit(True)),
                "closes_slice": lead("timestamp").over(slice_window).isNull(),
            }
        )
        # Make each run's first and last rows adjacent. Keep single-row runs only at slice edges.
        .filter((is_run_start != is_run_end) | (position == 1) | is_slice_end)
        .withColumns(
            {
                f"first_{name}": get_start_value(name)
                for name in ("timestamp", "position")
            }
        )
        .withColumn("opens_slice", col("first_position") == 1)
        .filter(is_run_end & (col("opens_slice") | is_slice_end))
        .select(
            "currency",
            "rate",
            "first_timestamp",
            col("timestamp").alias("last_timestamp"),
            (position - col("first_position") + 1).alias("n_obs"),
            "opens_slice",
        )
    )
