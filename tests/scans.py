"""Helpers for measuring Spark input records, shuffle records, task counts and memory usage."""

import contextlib
import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

JOB_GROUP = "spark.jobGroup.id"


def count_input_records(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count input records (file rows and cached batches) across all stages the action runs."""
    return _sum_stage_metric(spark, action, "inputRecords")


def count_shuffle_records(spark: SparkSession, action: Callable[[], object]) -> int:
    return _sum_stage_metric(spark, action, "shuffleWriteRecords")


def count_completed_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    return _sum_stage_metric(spark, action, "numCompleteTasks")


def measure_peak_memory(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return peak execution memory (sorts and hash tables) in bytes, summed across tasks."""
    return _sum_stage_metric(spark, action, "peakExecutionMemory")


def _sum_stage_metric(
    spark: SparkSession, action: Callable[[], object], metric: str
) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty(JOB_GROUP, job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty(JOB_GROUP, None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    total = 0
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        # Long sessions evict skipped stages immediately. They read no data, so ignore them.
        with contextlib.suppress(Py4JJavaError):
            total += getattr(status_store.lastStageAttempt(stage_id), metric)()
    return total
