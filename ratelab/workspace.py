"""Checkpoint and cache intermediate results in a way that tolerates executor loss."""

import contextlib
import math
import tempfile
import uuid
from collections.abc import Iterator
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ratelab import session

CHECKPOINT_DIR_CONF_KEY = "spark.checkpoint.dir"

# Without this, an hourly batch would be cached with as many partitions as a full-store shuffle.
CACHE_SETTINGS = {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"}

# About a million quotes as Parquet. Sorting or hashing them takes ten times as much memory.
BYTES_PER_TASK = 16 * 1024 * 1024

# Shuffle blocks grow quadratically with task count, so only the session config can exceed this.
MAX_TASKS = 4096


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's configured checkpoint directory.

    Fall back to a temporary directory only on a local master, where every executor can access it.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_CONF_KEY, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF_KEY} to a folder that every executor can reach"
        )
    checkpoint_dir = Path(tempfile.mkdtemp(prefix="ratelab-")).as_uri()
    sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage, for results that are read several times."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_checkpoint_dir(rows.sparkSession))
    return rows.checkpoint()


def checkpoint_with_scaled_parallelism(rows: DataFrame, input_bytes: int) -> DataFrame:
    """Checkpoint a small result whose plan sorts or hashes all of a large input.

    The scan and the shuffles get more tasks as the input grows, instead of larger ones. Spark
    reads these settings only at execution time, so they cannot be attached to a lazy DataFrame.
    """
    spark = rows.sparkSession
    n_partitions = max(
        session.get_shuffle_partitions(spark),
        min(math.ceil(input_bytes / BYTES_PER_TASK), MAX_TASKS),
    )
    settings = {
        "spark.sql.files.minPartitionNum": n_partitions,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": n_partitions,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": BYTES_PER_TASK,
    }
    with session.defaults(spark, settings):
        return checkpoint(rows)


@contextlib.contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lineage is kept, so lost partitions are recomputed."""
    with session.defaults(rows.sparkSession, CACHE_SETTINGS):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
