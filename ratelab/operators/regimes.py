"""Detect change points in a currency's trend, such as a devaluation."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    collect_list,
    count,
    date_from_unix_date,
    inline,
    lit,
    ln,
    pandas_udf,
    regr_slope,
    sort_array,
    struct,
    unix_date,
)

# Penalty per additional segment (in squared log residuals) and minimum closes per segment.
SEGMENT_COST = 0.005
MIN_SEGMENT_CLOSES = 7


def detect_regimes(
    daily_closes: DataFrame,
    segment_cost: float = SEGMENT_COST,
    min_closes: int = MIN_SEGMENT_CLOSES,
) -> DataFrame:
    """Find the minimum-cost piecewise linear segmentation of each currency's log closes.

    The segmentation is exact (optimal partitioning, Jackson et al. 2005). It is computed per
    currency from at most one close per day. A series too short for two segments is not split.
    """
    if min_closes < 2:
        raise ValueError("a segment needs at least two closes")

    # Both helpers are nested so they are serialized with the task and need no install on executors.
    def find_segment_starts(days: np.ndarray, log_rates: np.ndarray) -> np.ndarray:
        n = len(days)
        segment_starts = np.zeros(n, dtype=np.int32)
        if n < 2 * min_closes:
            return segment_starts
        x = days - days.mean()
        y = log_rates - log_rates.mean()
        prefix_sums = np.zeros((5, n + 1))
        np.cumsum([x, y, x * x, x * y, y * y], axis=1, out=prefix_sums[:, 1:])
        cost = np.full(n + 1, np.inf)
        cost[0] = 0.0
        best_start = np.zeros(n + 1, dtype=np.int32)
        # Endpoints less than min_closes apart are independent, so they are solved in one batch.
        for low in range(min_closes, n + 1, min_closes):
            ends = np.arange(low, min(low + min_closes, n + 1))
            size = ends[:, None] - np.arange(low)
            sx, sy, sxx, sxy, syy = (
                prefix_sums[:, ends, None] - prefix_sums[:, None, :low]
            )
            with np.errstate(divide="ignore", invalid="ignore"):
                sse = (
                    syy
                    - sy * sy / size
                    - (sxy - sx * sy / size) ** 2 / (sxx - sx * sx / size)
                )
            total_cost = (
                cost[:low] + np.where(size >= min_closes, sse, np.inf) + segment_cost
            )
            best_start[ends], cost[ends] = total_cost.argmin(axis=1), total_cost.min(
                axis=1
            )
        end = n
        while end > 0:
            segment_starts[best_start[end] : end] = best_start[end]
            end = best_start[end]
        return segment_starts

    @pandas_udf("array<int>")
    def assign_segments(days: pd.Series, log_rates: pd.Series) -> pd.Series:
        return pd.Series(
            [find_segment_starts(*series) for series in zip(days, log_rates)],
            dtype=object,
        )

    close = struct(unix_date("date").alias("day"), ln("close_rate").alias("log"))
    return (
        daily_closes.groupBy("currency")
        .agg(sort_array(collect_list(close)).alias("closes"))
        .withColumn("segment", assign_segments("closes.day", "closes.log"))
        .select("currency", inline(arrays_zip("closes", "segment")))
        .select("currency", "segment", "closes.*")
        .groupBy("currency", "segment")
        .agg(
            date_from_unix_date(F.min("day")).alias("start_date"),
            date_from_unix_date(F.max("day")).alias("end_date"),
            count("*").cast("int").alias("n_closes"),
            coalesce(regr_slope("log", "day"), lit(0.0)).alias("slope"),
        )
        .drop("segment")
    )
