"""Skew-aware joins for data in which one currency holds a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_first,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    last,
    lit,
    max_by,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from ratelab import session
from ratelab.functions.times import period_number
from ratelab.operators.ordering import get_slice_seconds
from ratelab.workspace import checkpoint

BROADCAST_THRESHOLD_KEY = "spark.ratelab.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024

# A key is hot if it exceeds this fraction of the rows, so there are at most 1,000 hot keys.
HOT_KEY_FRACTION = 0.001

# Salted keys are hash-partitioned, so several salts per task are needed to balance the load.
SALTS_PER_TASK = 4

# Maximum number of probe rows per currency and time slice that an as-of join sorts together.
PROBES_PER_SALT = 50_000

SLICE_KEYS = ["currency", "slice"]
AS_OF_COLUMNS = ("rate_timestamp", "rate")


class LookupTable:
    """A table with one row per key that chooses a skew-safe join strategy based on its size.

    Currency cardinality is unbounded, so the table is broadcast only if its estimated size is
    within ``spark.ratelab.broadcastBytes``. Otherwise it uses a shuffle join with hot keys salted.
    The table is read more than once, so it should be checkpointed or cached.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table, self.keys = table, list(keys)
        self.n_bytes = table.agg(F.sum(estimate_row_bytes(table))).first()[0] or 0

    @property
    def is_empty(self) -> bool:
        return self.n_bytes == 0

    @property
    def is_small(self) -> bool:
        return can_broadcast(self.table.sparkSession, self.n_bytes)

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small. Sufficient for joins without skew."""
        return broadcast(self.table) if self.is_small else self.table

    def attach(
        self, df: DataFrame, how: str = "left", key_sample_df: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` with the table; ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

        Hot key detection scans ``df``, or ``key_sample_df`` if provided: a DataFrame with a
        similar key distribution that is cheaper to compute.
        """
        if self.is_small:
            return df.join(self.hinted, self.keys, how)

        key_hash = xxhash64(*self.keys)
        key_hashes_df = (df if key_sample_df is None else key_sample_df).select(
            key_hash.alias("key")
        )
        is_hot = key_hash.isin(
            key_hashes_df.freqItems(["key"], HOT_KEY_FRACTION).first()[0]
        )
        n_salts = SALTS_PER_TASK * session.get_shuffle_partitions(df.sparkSession)
        # Salting by input partition also spreads duplicate rows and is stable across task retries.
        salt = when(is_hot, pmod(spark_partition_id(), lit(n_salts))).otherwise(0)
        all_salts = sequence(lit(0), when(is_hot, n_salts - 1).otherwise(0))
        replicated_df = self.table.withColumn("salt", explode(all_salts))
        return (
            df.withColumn("salt", salt)
            .join(replicated_df, [*self.keys, "salt"], how)
            .drop("salt")
        )


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an expression that estimates the size of each row in bytes."""
    return _estimate_value_bytes(struct(*df.columns), df.schema)


def can_broadcast(spark: SparkSession, n_bytes: int) -> bool:
    return n_bytes <= int(
        spark.conf.get(BROADCAST_THRESHOLD_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_sample_df: DataFrame | None = None,
) -> DataFrame:
    """Checkpoint ``lookup_df`` (one row per key) and join it to ``df``; see ``LookupTable``."""
    return LookupTable(checkpoint(lookup_df), keys).attach(df, how, key_sample_df)


def join_as_of(
    probes_df: DataFrame,
    rates_df: DataFrame,
    time_col: str,
    slice_seconds: int | None = None,
    probes_per_salt: int = PROBES_PER_SALT,
) -> DataFrame:
    """Add the currency's ``rate`` and ``rate_timestamp`` as of ``time_col`` to each probe row.

    The match is the latest rate at or before the probe time, regardless of age, or null if none
    exists. ``rates_df`` must have one non-null rate per currency and timestamp. Probes with a null
    currency or time are dropped.

    Probes and rates are sorted together per currency and time slice. The rate carried forward
    from earlier slices is computed from one summary row per slice. Skewed slices are salted:
    their probes are split across the salts and their rates are replicated to every salt.
    """
    slice_seconds = slice_seconds or get_slice_seconds(rates_df.sparkSession)

    def with_time_slice(df: DataFrame) -> DataFrame:
        # Keep the slice non-nullable. Otherwise downstream branches get different null filters,
        # which prevents Spark from reusing their upstream shuffles.
        df = df.filter(col("currency").isNotNull() & col(time_col).isNotNull())
        return df.withColumn(
            "slice", coalesce(period_number(time_col, slice_seconds), lit(0))
        )

    rate_events_df = rates_df.select(
        "currency",
        col("timestamp").alias(time_col),
        col("timestamp").alias("rate_timestamp"),
        "rate",
    )
    timeline_df = with_time_slice(
        probes_df.unionByName(rate_events_df, allowMissingColumns=True)
    )

    is_probe = col("rate_timestamp").isNull()
    n_salts = coalesce("n_salts", lit(1))
    # Including the partition ID spreads duplicate probes and is stable across task retries.
    probe_salt = array(pmod(F.hash(time_col, spark_partition_id()), n_salts))
    salts = when(is_probe, probe_salt).otherwise(sequence(lit(0), n_salts - 1))
    running_window = (
        Window.partitionBy(*SLICE_KEYS, "salt")
        .orderBy(asc_nulls_first(time_col), is_probe)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        timeline_df.unionByName(
            _get_slice_opening_rates(timeline_df), allowMissingColumns=True
        )
        .join(
            _find_skewed_slices(with_time_slice(probes_df), probes_per_salt),
            SLICE_KEYS,
            "left",
        )
        .withColumn("salt", explode(salts))
        .withColumns(
            {
                f"seen_{name}": last(name, True).over(running_window)
                for name in AS_OF_COLUMNS
            }
        )
        .filter(is_probe)
        .select(
            *probes_df.columns,
            *(col(f"seen_{name}").alias(name) for name in AS_OF_COLUMNS),
        )
    )


def _get_slice_opening_rates(timeline_df: DataFrame) -> DataFrame:
    """Return the opening rate of each slice with probes. These rows have no time, so sort first."""
    preceding_window = (
        Window.partitionBy("currency")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_probes = bool_or(col("rate_timestamp").isNull()).alias("has_probes")
    return (
        timeline_df.groupBy(*SLICE_KEYS)
        .agg(
            has_probes,
            *(max_by(name, "rate_timestamp").alias(name) for name in AS_OF_COLUMNS),
        )
        .withColumns(
            {name: last(name, True).over(preceding_window) for name in AS_OF_COLUMNS}
        )
        .filter(col("has_probes") & col("rate_timestamp").isNotNull())
        .drop("has_probes")
    )


def _find_skewed_slices(probes_df: DataFrame, probes_per_salt: int) -> DataFrame:
    """Return ``n_salts`` for the slices that need more than one salt, with a broadcast hint.

    The result is limited to a few slices per task to bound the broadcast size. Any remaining slice
    holds only a fraction of one task's load and still joins correctly without salting.
    """
    max_slices = SALTS_PER_TASK * session.get_shuffle_partitions(probes_df.sparkSession)
    n_salts = ceil(count("*") / probes_per_salt).cast("int").alias("n_salts")
    skewed_df = probes_df.groupBy(*SLICE_KEYS).agg(n_salts).filter(col("n_salts") > 1)
    return broadcast(skewed_df.orderBy(desc("n_salts"), *SLICE_KEYS).limit(max_slices))


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Return an expression that estimates the size of a value in bytes."""
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            lit(8),
        )
    if isinstance(data_type, ArrayType):
        total = aggregate(
            value,
            lit(8),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return coalesce(total, lit(8))
    if isinstance(data_type, StringType):
        return coalesce(octet_length(value), lit(0)) + 8
    return lit(8)
