"""Deduplication and change detection for observations, keyed by currency and timestamp."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    max_by,
    unix_micros,
    when,
)

from ratelab import schemas
from ratelab.functions.numbers import is_finite_positive
from ratelab.functions.times import utc_day
from ratelab.operators.joins import LookupTable, join_lookup
from ratelab.operators.ordering import with_neighbours
from ratelab.workspace import checkpoint

KEY_COLUMNS = ("currency", "timestamp")


def recency_key(untimed_first: bool = False) -> Column:
    """Return a numeric sort key that orders rows by ``timestamp``, then ``seq``.

    A struct key would also work, but forces a sort aggregate instead of a hash aggregate. A null
    timestamp gives a null key, or with ``untimed_first`` a key below that of any timestamped row.
    """
    micros = unix_micros("timestamp")
    if untimed_first:
        micros = coalesce(micros, lit(-(2**62)))
    return micros.cast("decimal(19,0)") * lit(Decimal(2**64)) + col("seq")


def get_latest_versions(df: DataFrame, keys: Sequence[str] = KEY_COLUMNS) -> DataFrame:
    """Return the row with the highest ``seq`` per key, dropping rows with a null key column.

    This is a hash aggregate, so duplicates and superseded rows are combined before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in {*keys, "seq"}]
    return (
        df.filter(_has_key(keys))
        .groupBy(*keys)
        .agg(
            F.max("seq").alias("seq"),
            *(max_by(name, "seq").alias(name) for name in value_cols),
        )
        .select(*df.columns)
    )


def get_effective_rates(observations: DataFrame) -> DataFrame:
    """Return the latest version of each key, if its rate is finite and positive.

    The filter deliberately runs after deduplication: an invalid correction retracts the old rate.
    """
    return get_latest_versions(observations.drop("date")).filter(
        is_finite_positive(col("rate"))
    )


def deduplicate_observations(
    observations: DataFrame, within_dates: bool = False
) -> DataFrame:
    """Deduplicate for compaction: keep the latest version per key and distinct null-key rows.

    With ``within_dates``, a row is superseded only by a later version with the same ``date``.
    """
    value_cols = ("seq", "rate", "date")
    fallback_keys = [
        when(~_has_key(KEY_COLUMNS), col(name)).alias(f"own_{name}")
        for name in value_cols
    ]
    date_keys = [col("date").alias("scope")] if within_dates else []
    return (
        observations.groupBy(*KEY_COLUMNS, *fallback_keys, *date_keys)
        .agg(*(max_by(name, "seq").alias(name) for name in value_cols))
        .select(*schemas.OBSERVATION_COLUMNS)
    )


def join_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Left-join incoming rows, one per key, to the stored ``old_rate`` and ``old_seq``.

    ``incoming`` should be checkpointed or cached. If its keys are few enough to broadcast, as in
    an hourly batch, unmatched stored rows are dropped at the scan and never shuffled.
    """
    incoming_keys = LookupTable(incoming.select(*KEY_COLUMNS), KEY_COLUMNS)
    if incoming_keys.is_small:
        stored = incoming_keys.attach(stored, "semi")
    latest_stored = get_latest_versions(stored.select(*KEY_COLUMNS, "rate", "seq"))
    existing = latest_stored.withColumnsRenamed({"rate": "old_rate", "seq": "old_seq"})
    return incoming.join(existing, list(KEY_COLUMNS), "left")


def detect_changes(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch's latest versions that change the store; ``replaces`` flags the updates.

    On equal ``seq`` the batch takes precedence, unless its rate equals the stored one. Both sides
    go through one hash aggregate, so a single shuffle deduplicates and compares them.
    """
    existing = stored.select(
        *KEY_COLUMNS, col("rate").alias("old_rate"), col("seq").alias("old_seq")
    )
    grouped = batch.unionByName(existing, allowMissingColumns=True).groupBy(
        *KEY_COLUMNS
    )
    latest = grouped.agg(
        *(F.max(name).alias(name) for name in ("seq", "old_seq")),
        *(max_by(name, "seq").alias(name) for name in ("rate", "date")),
        max_by("old_rate", "old_seq").alias("old_rate"),
    )
    seq, old_seq = col("seq"), col("old_seq")
    rate_changed = ~col("rate").eqNullSafe(col("old_rate"))
    is_new = seq.isNotNull() & old_seq.isNull()
    return latest.filter(
        is_new | (seq > old_seq) | ((seq == old_seq) & rate_changed)
    ).select(*schemas.OBSERVATION_COLUMNS, old_seq.isNotNull().alias("replaces"))


def classify_merge_actions(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the action a merge would take for each incoming key, without writing anything."""
    action = (
        when(col("old_seq").isNull(), "insert")
        .when(col("old_seq") > col("seq"), "outdated")
        .when(col("old_rate") == col("rate"), "unchanged")
        .otherwise("update")
    )
    incoming = checkpoint(get_latest_versions(incoming))
    day = utc_day("timestamp").alias("day")
    # The number of distinct days is bounded, so they can be broadcast to filter the stored rows.
    batch_days = broadcast(incoming.select(day).distinct())
    return join_stored(
        incoming, stored.select("*", day).join(batch_days, "day", "semi")
    ).select(
        *KEY_COLUMNS,
        action.alias("action"),
        "old_rate",
        col("rate").alias("new_rate"),
        "old_seq",
        col("seq").alias("new_seq"),
    )


def get_correction_history(observations: DataFrame) -> DataFrame:
    """Return every version of each key that was written more than once, numbered oldest first.

    Few keys have multiple versions, so rows are filtered to those keys before sorting.
    """
    keyed_rows = observations.select("seq", *KEY_COLUMNS, "rate").filter(
        _has_key(KEY_COLUMNS)
    )
    updated_keys = (
        keyed_rows.groupBy(*KEY_COLUMNS)
        .agg((F.min("seq") < F.max("seq")).alias("rewritten"))
        .filter("rewritten")
    )
    versions = join_lookup(
        keyed_rows, updated_keys.select(*KEY_COLUMNS), KEY_COLUMNS, "semi"
    ).distinct()
    return with_neighbours(versions, KEY_COLUMNS, ["seq"]).select(
        "seq",
        *KEY_COLUMNS,
        col("position").cast("int").alias("version"),
        "rate",
        col("previous.rate").alias("previous_rate"),
        col("next.seq").alias("replaced_by"),
    )


def _has_key(keys: Sequence[str]) -> Column:
    all_not_null = lit(True)
    for name in keys:
        all_not_null &= col(name).isNotNull()
    return all_not_null
