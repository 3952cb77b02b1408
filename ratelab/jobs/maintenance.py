"""Store maintenance jobs.

Jobs that process the whole store leave it unchanged and write to a new directory. An interrupted
job therefore loses no data and is safe to rerun. Switch readers to the new directory once the job
completes.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ratelab import defaults, schemas
from ratelab.functions.times import local_day
from ratelab.operators import profile, versions
from ratelab.session import run_concurrently
from ratelab.sources import files, snapshots, store


def compact(spark: SparkSession, store_root: str, target_root: str) -> None:
    """Compact an append-only store into a few files per day, without duplicate or superseded rows.

    Each day's time slices are recomputed, or created if the store has none. Within a slice, files
    are sorted by currency and time, so a read of one currency can skip most of each file.
    """
    observations = store.read(spark, store_root)
    store.create(
        versions.deduplicate_observations(observations),
        target_root,
        like=observations,
        order=versions.KEY_COLUMNS,
    )
    store.register_metadata(spark, target_root, **store.declared(spark, store_root))


def compact_days(
    spark: SparkSession, store_root: str, days: Collection[store.Day]
) -> None:
    """Compact the given date partitions in place, e.g. to combine yesterday's hourly files.

    No other partition is read, so a superseded row is kept if its replacement has a different date.
    """
    store.prepare_write_layout(spark, store_root)
    deduplicated = versions.deduplicate_observations(
        store.read(spark, store_root, days), within_dates=True
    )
    store.rewrite_date_partitions(deduplicated, store_root)


def refile(
    spark: SparkSession,
    store_root: str,
    target_root: str,
    zone: str = defaults.TIME_ZONE,
) -> None:
    """Repartition an append-only store so that it supports upserts.

    An upsert looks for an existing row in the date partition of its timestamp. The latest version
    of each key is therefore partitioned by its date in ``zone``, regardless of the date assigned by
    the host that wrote it. Rows without a key are dropped.
    """
    observations = store.read(spark, store_root).drop("date")
    local_date = local_day("timestamp", zone)
    latest = versions.get_latest_versions(observations).withColumn("date", local_date)
    store.create(latest, target_root, like=observations.withColumn("date", local_date))
    store.register_metadata(
        spark, target_root, **store.declared(spark, store_root) | {"zone": zone}
    )


def migrate(spark: SparkSession, snapshots_root: str, target_root: str) -> int:
    """Copy a legacy snapshot store into one date-partitioned table and return its row count."""
    snapshot_rows = snapshots.read(spark, snapshots_root)
    files.create_partitions(snapshot_rows, target_root, "date")
    n_expected, n_written = run_concurrently(
        spark, snapshot_rows.count, read_migrated(spark, target_root).count
    )
    if n_written != n_expected:
        raise RuntimeError(
            f"{target_root} holds {n_written} rows, but the snapshots hold {n_expected}"
        )
    return n_written


def read_migrated(spark: SparkSession, root: str) -> DataFrame:
    """Read a migrated store, including each row's source ``snapshot`` directory."""
    return files.read_table(spark, root, schemas.MIGRATED_OBSERVATION)


def write_daily_sketches(
    spark: SparkSession,
    store_root: str,
    sketches_root: str,
    days: Collection[store.Day] | None = None,
) -> None:
    """Write a summary sketch for each given day (all by default), overwriting any existing one."""
    sketches = profile.build_daily_sketches(store.read(spark, store_root, days))
    files.replace_partitions(sketches, sketches_root, "date")


def estimate_period_profiles(spark: SparkSession, sketches_root: str) -> DataFrame:
    """Estimate daily, monthly and overall profiles from sketches, without reading the store."""
    return profile.estimate_period_counts(
        files.read_table(spark, sketches_root, schemas.DAY_SKETCH)
    )
