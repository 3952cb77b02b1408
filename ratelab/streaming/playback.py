"""Replay stored tables through a streaming job to backfill or rebuild its outputs."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ratelab.sources import files, landing


def split_into_batches(df: DataFrame, n_batches: int) -> list[DataFrame]:
    """Split a table by ``seq`` range into ``n_batches`` disjoint batches of roughly equal size."""
    quantiles = [i / n_batches for i in range(1, n_batches)]
    boundaries = df.agg(percentile_approx("seq", quantiles, 100)).first()[0] or [
        0
    ] * len(quantiles)
    batches = []
    for lower, upper in zip([None, *boundaries], [*boundaries, None]):
        remaining_df = df if lower is None else df.filter(col("seq") > lower)
        batches.append(
            remaining_df if upper is None else remaining_df.filter(col("seq") <= upper)
        )
    return batches


def replay_tables(
    start_query: Callable[..., StreamingQuery], landing_root: str, *tables: DataFrame
) -> None:
    """Write each table to the landing zone in three batches and run ``start_query(*streams)``.

    The query processes the first two as separate micro-batches and stops. It is then restarted
    from its checkpoint to process the third.
    """
    spark = tables[0].sparkSession
    landing_dirs = [f"{landing_root}/{i}" for i in range(len(tables))]
    batches_by_table = [split_into_batches(table, 3) for table in tables]
    for batch_slice in (slice(0, 2), slice(2, 3)):
        streams = []
        for table, landing_dir, batches in zip(tables, landing_dirs, batches_by_table):
            for batch_df in batches[batch_slice]:
                files.write(batch_df, landing_dir, "append")
            n_files = len(landing.read(spark, landing_dir, table.schema).inputFiles())
            files_per_batch = math.ceil(n_files / 2) if batch_slice.start == 0 else None
            streams.append(
                landing.stream(
                    spark, landing_dir, table.schema, files_per_batch=files_per_batch
                )
            )
        start_query(*streams).awaitTermination()
