"""Validation metrics for a batch of responses, collected with ``observe`` to avoid a separate job.

``accepted``         accepted deliveries, including duplicates
``partly_accepted``  accepted responses with at least one rejected entry
one per reason       responses rejected for that reason

Like the quarantine, all metrics except ``accepted`` count each response once, regardless of task
retries or duplicate deliveries within the batch. They use theta sketches, so they are exact up to
``MAX_EXACT_COUNT`` per batch and accurate to within 1-2% above that.
"""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    theta_sketch_agg,
    theta_sketch_estimate,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from ratelab.operators.payloads import REJECTION_REASONS

# The name listeners use to look up these metrics in streaming query progress.
OBSERVATION_NAME = "responses"

SKETCH_BITS = 14
MAX_EXACT_COUNT = 2**SKETCH_BITS


def observe_outcomes(
    validated_df: DataFrame, observation: Observation | str = OBSERVATION_NAME
) -> DataFrame:
    """Count the outcomes of ``payloads.validate_responses`` whenever its result is evaluated."""
    reason = col("reason")
    return validated_df.observe(
        observation,
        count_if(reason.isNull()).alias("accepted"),
        _estimate_response_count(reason.isNull() & col("body").isNotNull()).alias(
            "partly_accepted"
        ),
        *(
            _estimate_response_count(reason == name).alias(name)
            for name in REJECTION_REASONS
        ),
    )


def collect_batch_outcomes(validated_df: DataFrame) -> dict[str, int]:
    """Materialize the validated responses, populating their cache, and return outcome counts."""
    observation = Observation()
    observe_outcomes(validated_df, observation).write.format("noop").mode(
        "append"
    ).save()
    return observation.get


def collect_stream_outcomes(query: StreamingQuery) -> dict[int, dict[str, int]]:
    """Return the outcome counts of a stream's recent micro-batches, keyed by batch ID."""
    updates = (
        progress
        for progress in query.recentProgress
        if OBSERVATION_NAME in progress.observedMetrics
    )
    return {
        progress.batchId: progress.observedMetrics[OBSERVATION_NAME].asDict()
        for progress in updates
    }


def has_rejects(outcomes: dict[str, int]) -> bool:
    return any(count for name, count in outcomes.items() if name != "accepted")


def reconcile_with_quarantine(
    batch_outcomes: Iterable[dict[str, int]], quarantine_df: DataFrame
) -> DataFrame:
    """Compare reported and quarantined response counts for each rejection ``outcome``.

    ``n_reported`` exceeds ``n_quarantined`` by the responses redelivered in a later batch.
    """
    totals = sum(map(Counter, batch_outcomes), Counter())
    outcome = when(col("currency").isNull(), col("reason")).otherwise("partly_accepted")
    outcomes_df = quarantine_df.select("seq", outcome.alias("outcome")).distinct()
    count_structs = (
        struct(
            lit(name).alias("outcome"),
            lit(totals[name]).cast("long").alias("n_reported"),
            count_if(col("outcome") == name).alias("n_quarantined"),
        )
        for name in ("partly_accepted", *REJECTION_REASONS)
    )
    return outcomes_df.agg(array(*count_structs).alias("rows")).select(inline("rows"))


def _estimate_response_count(condition: Column) -> Column:
    sketch = theta_sketch_agg(when(condition, col("seq")), SKETCH_BITS)
    return theta_sketch_estimate(sketch)
