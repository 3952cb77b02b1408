"""Helpers for using a caller-owned Spark session without permanently changing its configuration."""

import collections
import contextlib
import threading
import weakref
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Per-session reference counts for the settings applied by active ``defaults`` contexts.
_conf_holders = weakref.WeakKeyDictionary()
_lock = threading.Lock()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextlib.contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str | int]) -> Iterator[None]:
    """Temporarily apply the settings that are not already set on the session.

    Contexts may overlap across threads. A setting is unset when the last context using it exits.
    """
    with _lock:
        ref_counts = _conf_holders.setdefault(spark, collections.Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            if not ref_counts[key]:
                spark.conf.set(key, settings[key])
            ref_counts[key] += 1
    try:
        yield
    finally:
        with _lock:
            for key in managed_keys:
                ref_counts[key] -= 1
                if not ref_counts[key]:
                    spark.conf.unset(key)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently so that a small one does not leave the cluster idle.

    Returns their results in order. If one fails, the others finish before its error is raised.
    """
    inherit_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [pool.submit(inherit_job_group(action)) for action in actions]
    return [future.result() for future in futures]
