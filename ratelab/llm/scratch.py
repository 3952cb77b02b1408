"""Intermediate tables stored in the shared checkpoint directory so they survive executor loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, octet_length

from ratelab import session, workspace
from ratelab.sources import files

# Upstream shuffle files are never read again once a table is written, so they can be cleaned up.
SAVE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# Tens of megabytes for the narrow numeric tables passed to ``broadcast_if_small``.
MAX_BROADCAST_ROWS = 500_000

# Target bytes of input text per shuffle task.
TASK_BYTES = 32 << 20


def count_text_bytes(documents: DataFrame) -> int:
    return documents.agg(F.sum(octet_length("text").cast("long"))).first()[0] or 0


def estimate_task_count(spark: SparkSession, n_bytes: int) -> int:
    """Return a task count that bounds task size, at least the session's shuffle partition count."""
    return max(session.get_shuffle_partitions(spark), n_bytes // TASK_BYTES + 1)


def materialize(df: DataFrame, label: str, is_bulky: bool = False) -> DataFrame:
    """Write the DataFrame to a new Parquet table and read it back, so it is computed only once.

    Set ``is_bulky`` for corpus-sized tables, where slower but stronger compression pays off.
    """
    spark = df.sparkSession
    path = workspace.new_scratch_path(spark, label)
    with session.defaults(spark, SAVE_SETTINGS):
        codec = "zstd" if is_bulky else "snappy"
        files.build_parquet_writer(df, "errorifexists").parquet(path, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def materialize_and_count(
    df: DataFrame, label: str, sum_col: Column | None = None, is_bulky: bool = False
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with its row count, or the sum of ``sum_col`` if given."""
    materialized_df = materialize(df, label, is_bulky)
    total = count("*") if sum_col is None else F.sum(sum_col.cast("long"))
    return materialized_df, materialized_df.agg(total).first()[0] or 0


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint if ``n_rows`` is at most ``MAX_BROADCAST_ROWS``.

    ``n_rows`` is an upper bound on the row count of ``df``, whose rows are assumed to be narrow.
    """
    return broadcast(df) if n_rows <= MAX_BROADCAST_ROWS else df


def skew_aware_join(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, allowing Spark to split hot keys.

    Spark splits a skewed join only if both sides come directly from a shuffle. The extra join key
    prevents it from reusing the aggregate's partitioning.
    """
    extra_key = {"spread": F.hash(*keys)}
    joined_df = df.withColumns(extra_key).join(
        agg_df.withColumns(extra_key), [*keys, "spread"], how
    )
    return joined_df.drop("spread")
