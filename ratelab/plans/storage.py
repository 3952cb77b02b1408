"""Queries that upsert into, compact and export the store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    map_keys,
    map_values,
    size,
)

from ratelab.jobs import ingest, maintenance
from ratelab.operators import profile, records, versions
from ratelab.sources import store, tables
from ratelab.workspace import new_scratch_path


def upsert_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the pending quote records and return the store, partitioned by UTC date."""
    scratch_dir = new_scratch_path(spark, "upsert")
    maintenance.refile(
        spark, tables.path(data_dir, "observations"), f"{scratch_dir}/store"
    )
    batch = tables.read(spark, data_dir, "quote_records")
    ingest.ingest_records(batch, f"{scratch_dir}/store", f"{scratch_dir}/rejects")
    return store.read(spark, f"{scratch_dir}/store")


def upsert_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the upsert and return the merge action for each pending quote."""
    batch = records.get_valid_observations(
        tables.read(spark, data_dir, "quote_records")
    ).drop("date")
    return versions.classify_merge_actions(
        batch, tables.read(spark, data_dir, "observations")
    )


def append_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the pending quote records and return daily row counts before and after."""
    scratch_dir = new_scratch_path(spark, "append")
    observations = tables.read(spark, data_dir, "observations")
    store.append(observations, f"{scratch_dir}/store")
    batch = tables.read(spark, data_dir, "quote_records")
    ingest.append_records(batch, f"{scratch_dir}/store", f"{scratch_dir}/rejects")
    summary_after = (
        store.read(spark, f"{scratch_dir}/store")
        .groupBy("date")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("currency").alias("n_currencies"),
            F.max("seq").alias("max_seq"),
        )
    )
    return _join_previous_counts(summary_after, observations)


def compact_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the appended store and return daily row counts before and after."""
    scratch_dir = new_scratch_path(spark, "compact")
    observations = tables.read(spark, data_dir, "observations")
    store.append(observations, f"{scratch_dir}/appended")
    maintenance.compact(spark, f"{scratch_dir}/appended", f"{scratch_dir}/compacted")
    summary_after = (
        store.read(spark, f"{scratch_dir}/compacted")
        .groupBy("date")
        .agg(
            count("*").alias("rows_after"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )
    return _join_previous_counts(summary_after, observations)


def daily_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per day in the appended store using only Parquet footers."""
    scratch_dir = new_scratch_path(spark, "store")
    store.append(tables.read(spark, data_dir, "observations"), scratch_dir)
    return store.count_by_day(spark, scratch_dir)


def currency_history(
    spark: SparkSession, data_dir: str, currency: str = "IDR"
) -> DataFrame:
    """Return all stored rows for one currency, including duplicates and invalid rows."""
    return profile.history(
        store.read(spark, tables.path(data_dir, "observations")), currency
    )


def snapshot_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per quote timestamp, with its rate map split into key and value arrays."""
    return profile.build_snapshots(tables.read(spark, data_dir, "observations")).select(
        "timestamp",
        size("rates").alias("n_currencies"),
        map_keys("rates").alias("codes"),
        map_values("rates").alias("rates"),
    )


def correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the audit trail of every quote that was written more than once."""
    return versions.get_correction_history(tables.read(spark, data_dir, "observations"))


def _join_previous_counts(
    summary_after: DataFrame, observations: DataFrame
) -> DataFrame:
    """Add ``rows_before`` to a daily summary with a null-safe full outer join on date."""
    counts_before = observations.groupBy(col("date").alias("day")).agg(
        count("*").alias("rows_before")
    )
    return (
        counts_before.join(summary_after, col("day").eqNullSafe(col("date")), "full")
        .select(
            coalesce("date", "day").alias("date"),
            "rows_before",
            *summary_after.columns[1:],
        )
        .fillna(0, ["rows_before", "rows_after"])
    )
