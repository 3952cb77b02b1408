"""Test that the library uses the caller's SparkSession and restores its state afterwards."""

import threading

import pytest

from ratelab import session
from ratelab.sources import files, store
from tests.building import at, observations

TIMESTAMP_TYPE_CONF_KEY = "spark.sql.parquet.outputTimestampType"


def test_write_and_read_leave_session_config_unchanged(spark, tmp_path):
    conf_before = spark.conf.getAll
    store.append(observations(spark, [("EUR", 0.9, at(), 1)]), f"{tmp_path}/store")
    assert store.read(spark, f"{tmp_path}/store").count() == 1
    assert spark.conf.getAll == conf_before


def test_caller_config_overrides_default(spark):
    caller_session = spark.newSession()
    caller_session.conf.set(TIMESTAMP_TYPE_CONF_KEY, "TIMESTAMP_MILLIS")
    with session.defaults(caller_session, files.WRITE_SETTINGS):
        assert caller_session.conf.get(TIMESTAMP_TYPE_CONF_KEY) == "TIMESTAMP_MILLIS"
    assert caller_session.conf.get(TIMESTAMP_TYPE_CONF_KEY) == "TIMESTAMP_MILLIS"


def test_actions_run_concurrently_and_inherit_job_group(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(2, timeout=30)

    def run_action(n):
        start_barrier.wait()
        return spark.range(n).count(), sc.getLocalProperty("spark.jobGroup.id")

    sc.setLocalProperty("spark.jobGroup.id", "hourly")
    try:
        results = session.run_concurrently(
            spark, lambda: run_action(3), lambda: run_action(5)
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert results == [(3, "hourly"), (5, "hourly")]


def test_failure_is_raised_only_after_other_actions_complete(spark):
    failure_event, results = threading.Event(), []

    def fail():
        failure_event.set()
        raise OSError("stopped")

    def count_after_failure():
        failure_event.wait(30)
        results.append(spark.range(4).count())

    with pytest.raises(OSError, match="stopped"):
        session.run_concurrently(spark, fail, count_after_failure)
    assert results == [4]


def test_default_persists_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session.defaults(spark, files.WRITE_SETTINGS) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get(TIMESTAMP_TYPE_CONF_KEY) == "TIMESTAMP_MICROS"
    assert spark.conf.get(TIMESTAMP_TYPE_CONF_KEY, None) is None
