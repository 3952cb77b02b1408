"""Ordered window operations that never process an unbounded group in a single task.

Unbounded groups are range-partitioned by their sort order, which balances partitions regardless of
skew. The window then runs within each partition, and cross-partition state comes from one summary
row per partition. Keys must be non-null, and the sort order must be unique within a key.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
    unix_date,
)

from ratelab import session
from ratelab.functions.times import SECONDS_PER_DAY
from ratelab.workspace import checkpoint

# Up to this many tasks, one day of even the hottest currency fits within one task's share of rows.
MAX_TASKS_FOR_DAILY_SLICES = 256


def get_slice_seconds(spark: SparkSession) -> int:
    """Return the time slice length in seconds: one day, or less as shuffle partitions increase."""
    return max(
        1,
        SECONDS_PER_DAY
        // math.ceil(
            session.get_shuffle_partitions(spark) / MAX_TASKS_FOR_DAILY_SLICES
        ),
    )


def by_day() -> WindowSpec:
    """Return a per-currency window ordered by date, for daily tables. Range frames are in days."""
    return Window.partitionBy("currency").orderBy(unix_date("date"))


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value`` over preceding rows with the same key, or null."""
    partitioned_df = _assign_range_partitions(df, [*keys, *order_cols])
    slice_keys = [*keys, "slice"]
    preceding_window = _preceding_frame(Window.partitionBy(*keys).orderBy("slice"))
    carryover_df = (
        partitioned_df.groupBy(*slice_keys)
        .agg(F.max(value).alias("top"))
        .select(*slice_keys, F.max("top").over(preceding_window).alias("inherited"))
    )
    local_max = F.max(value).over(
        _preceding_frame(Window.partitionBy(*slice_keys).orderBy(*order_cols))
    )
    return (
        partitioned_df.withColumn(output_col, local_max)
        .join(carryover_df, slice_keys)
        .select(*df.columns, greatest(output_col, "inherited").alias(output_col))
    )


def with_neighbours(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add the 1-based ``position`` within each key, and the ``previous`` and ``next`` rows."""
    partitioned_df = _assign_range_partitions(df, [*keys, *order_cols])
    slice_keys = [*keys, "slice"]
    row_struct = struct(
        *order_cols, *(name for name in df.columns if name not in {*keys, *order_cols})
    )
    cross_slice_window = Window.partitionBy(*keys).orderBy("slice")
    boundaries_df = (
        partitioned_df.groupBy(*slice_keys)
        .agg(
            count("*").alias("n_rows"),
            F.min(row_struct).alias("head"),
            F.max(row_struct).alias("tail"),
        )
        .select(
            *slice_keys,
            coalesce(
                F.sum("n_rows").over(_preceding_frame(cross_slice_window)), lit(0)
            ).alias("n_before"),
            lag("tail").over(cross_slice_window).alias("before"),
            lead("head").over(cross_slice_window).alias("after"),
        )
    )
    slice_window = Window.partitionBy(*slice_keys).orderBy(*order_cols)
    return (
        partitioned_df.withColumns(
            {
                "position": row_number().over(slice_window),
                "previous": lag(row_struct).over(slice_window),
                "next": lead(row_struct).over(slice_window),
            }
        )
        .join(boundaries_df, slice_keys)
        .select(
            *df.columns,
            (col("n_before") + col("position")).alias("position"),
            coalesce("previous", "before").alias("previous"),
            coalesce("next", "after").alias("next"),
        )
    )


def get_top_n(df: DataFrame, order_cols: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_cols``, with their 1-based rank in ``place``.

    Each task keeps only its local top ``n``, so the ranking window sees at most ``n`` rows.
    """
    top_df = df.orderBy(*order_cols).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_cols)).alias("place"), *df.columns
    )


def _assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add the range partition ID as ``slice``. Checkpointing keeps the sampled bounds stable."""
    return checkpoint(
        df.repartitionByRange(*order_cols).withColumn("slice", spark_partition_id())
    )


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
