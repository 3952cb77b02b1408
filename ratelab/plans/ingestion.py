"""Queries that ingest raw responses and quote records into the store as typed observations."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    octet_length,
)

from ratelab import defaults, schemas
from ratelab.functions.times import snapshot_label
from ratelab.jobs import cycle, ingest, recover
from ratelab.operators import payloads, records
from ratelab.operators.payloads import CONVERSIONS_FEED, RATES_FEED
from ratelab.plans import inputs
from ratelab.sources import quarantine, raw_zone, store, tables
from ratelab.streaming.playback import split_into_batches
from ratelab.workspace import new_scratch_path


def ingest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the hourly ingest with default settings and return the stored USD to IDR rates."""
    scratch_dir = new_scratch_path(spark, "ingest")
    responses = inputs.responses(spark, data_dir)
    ingest.ingest_responses(responses, f"{scratch_dir}/store", f"{scratch_dir}/rejects")
    return store.read(spark, f"{scratch_dir}/store")


def ingest_all_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert every currency quoted against USD in two batches and return the store."""
    scratch_dir = new_scratch_path(spark, "ingest")
    responses = inputs.responses(spark, data_dir)
    for batch in split_into_batches(responses, 2):
        ingest.ingest_responses(
            batch, f"{scratch_dir}/store", f"{scratch_dir}/rejects", symbols=None
        )
    return store.read(spark, f"{scratch_dir}/store")


def ingest_forecast_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one full cycle from raw responses and return a summary row per stored currency."""
    paths = cycle.CyclePaths(new_scratch_path(spark, "cycle"))
    conversions = tables.read(spark, data_dir, "conversion_payloads")
    cycle.run(inputs.responses(spark, data_dir), conversions, paths)
    return cycle.build_summary(conversions, paths)


def quarantine_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return responses the hourly ingest rejects, with the first failure reason."""
    scratch_dir = new_scratch_path(spark, "rejects")
    responses = payloads.filter_by_base(inputs.responses(spark, data_dir))
    validated = payloads.validate_responses(responses, RATES_FEED, defaults.SYMBOLS)
    quarantine.add_responses(payloads.get_rejects(validated), scratch_dir)
    return quarantine.read_responses(spark, scratch_dir).select(
        "seq", "fetched_at", "status_code", "body", "reason"
    )


def recover_quarantined_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the store for all currencies after quarantine recovery, flagging recovered rows."""
    scratch_dir = _ingest_and_recover(spark, data_dir)
    return recover.read_with_recovered_flag(
        spark, f"{scratch_dir}/store", f"{scratch_dir}/ledger"
    )


def recovery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count responses and entries, by repair type if recovered and by failure reason if not."""
    attempts = quarantine.read_attempts(
        spark, f"{_ingest_and_recover(spark, data_dir)}/ledger"
    )
    return attempts.groupBy("reason", "repairs").agg(
        count_distinct("seq").alias("n_responses"), count("currency").alias("n_entries")
    )


def append_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the second provider's quotes in two batches and summarize them by day and currency."""
    scratch_dir = new_scratch_path(spark, "conversions")
    for batch in split_into_batches(
        tables.read(spark, data_dir, "conversion_payloads"), 2
    ):
        ingest.load_conversions(
            batch,
            f"{scratch_dir}/raw",
            f"{scratch_dir}/processed",
            f"{scratch_dir}/rejects",
        )
    return (
        store.read(spark, f"{scratch_dir}/processed")
        .groupBy("date", "currency")
        .agg(
            count("*").alias("n_rows"),
            F.min("rate").alias("min_rate"),
            F.max("rate").alias("max_rate"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def archive_raw_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive both feeds and summarize the raw zone by provider and fetch date."""
    scratch_dir = new_scratch_path(spark, "raw")
    rates = tables.read(spark, data_dir, "rate_payloads")
    raw_zone.archive(
        rates.unionByName(tables.read(spark, data_dir, "conversion_payloads")),
        scratch_dir,
    )
    return (
        raw_zone.read(spark, scratch_dir)
        .groupBy("provider", "fetch_date")
        .agg(
            count("*").alias("n_rows"),
            count_distinct("seq").alias("n_payloads"),
            count_if(col("body").isNull()).alias("n_null_bodies"),
            coalesce(F.sum(octet_length("body")), lit(0)).alias("body_bytes"),
            F.min("seq").alias("min_seq"),
            F.max("seq").alias("max_seq"),
        )
    )


def replay_raw_zone(
    spark: SparkSession,
    data_dir: str,
    first_day: datetime.date = datetime.date(2024, 2, 1),
    last_day: datetime.date = datetime.date(2024, 2, 29),
) -> DataFrame:
    """Rebuild a date range of the store from the raw zone alone, including late-arriving data."""
    scratch_dir = new_scratch_path(spark, "replay")
    raw_zone.archive(
        tables.read(spark, data_dir, "rate_payloads"), f"{scratch_dir}/raw"
    )
    ingest.replay(
        spark, f"{scratch_dir}/raw", f"{scratch_dir}/store", first_day, last_day
    )
    return store.read(spark, f"{scratch_dir}/store")


def decode_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the rates feed into one row per response and currency; invalid values become null."""
    responses = inputs.responses(spark, data_dir, once_each=True)
    return payloads.explode_entries(responses, RATES_FEED).drop("fetched_at")


def decode_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse conversions into one row per response and currency; invalid values become null."""
    responses = inputs.conversions(spark, data_dir, once_each=True)
    return payloads.explode_entries(responses, CONVERSIONS_FEED).drop("timestamp")


def rebase_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebase the second provider's non-USD responses to rates per US dollar."""
    responses = tables.read(spark, data_dir, "conversion_payloads")
    return payloads.rebase(responses, CONVERSIONS_FEED).withColumnRenamed(
        "rate", "usd_rate"
    )


def type_quote_records(
    spark: SparkSession, data_dir: str, timezone: str = "Asia/Jakarta"
) -> DataFrame:
    """Cast all quote records to observations in ``timezone`` and add their snapshot labels."""
    observations = records.cast_to_observations(
        tables.read(spark, data_dir, "quote_records"), timezone
    )
    label = snapshot_label("timestamp", timezone).alias("snapshot_label")
    return observations.select("seq", *schemas.SNAPSHOT_COLUMNS, label)


def preview_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows of the pending batch, as they would be written."""
    return records.preview(
        records.get_valid_observations(tables.read(spark, data_dir, "quote_records"))
    )


def preview_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first rows that the hourly ingest would produce from the landed responses."""
    return ingest.preview_responses(tables.read(spark, data_dir, "rate_payloads"))


def _ingest_and_recover(spark: SparkSession, data_dir: str) -> str:
    scratch_dir = new_scratch_path(spark, "recovery")
    store_root = f"{scratch_dir}/store"
    rejects_root = f"{scratch_dir}/rejects"
    responses = inputs.responses(spark, data_dir)
    ingest.ingest_responses(responses, store_root, rejects_root, symbols=None)
    recover.recover_quotes(
        spark, rejects_root, store_root, f"{scratch_dir}/ledger", symbols=None
    )
    return scratch_dir
