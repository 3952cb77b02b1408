"""Queries that replay a table through a streaming job and return the job's output."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_add
from pyspark.sql.streaming import StreamingQuery

from ratelab import defaults, schemas
from ratelab.functions import lines
from ratelab.operators import outcomes
from ratelab.sources import files, keyed, latest, quarantine, runs, store, tables
from ratelab.streaming import live_tables, loops, playback
from ratelab.workspace import new_scratch_path


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming ingest on all of the first provider's currencies and return the store."""
    scratch_dir = _run_streaming_job(
        spark, data_dir, loops.keep_ingesting, ["rate_payloads"], ["store", "rejects"]
    )
    return store.read(spark, f"{scratch_dir}/store")


def stream_ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rejections in the streaming ingest's progress metrics with its quarantine."""
    queries = []

    def start_ingest(*args: object, checkpoint: str) -> StreamingQuery:
        queries.append(loops.keep_ingesting(*args, checkpoint=checkpoint))
        return queries[-1]

    scratch_dir = _run_streaming_job(
        spark, data_dir, start_ingest, ["rate_payloads"], ["store", "rejects"]
    )
    batch_outcomes = (
        batch
        for query in queries
        for batch in outcomes.collect_stream_outcomes(query).values()
    )
    return outcomes.reconcile_with_quarantine(
        batch_outcomes, quarantine.read_responses(spark, f"{scratch_dir}/rejects")
    )


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming forecast and summarize its daily runs by run date and currency."""
    outputs = ["store", "rejects", "runs"]
    scratch_dir = _run_streaming_job(
        spark, data_dir, loops.keep_forecasting, ["quote_records"], outputs
    )
    return runs.summarise(runs.read(spark, f"{scratch_dir}/runs"))


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of each currency's latest quote."""
    scratch_dir = _run_streaming_job(
        spark, data_dir, live_tables.keep_latest_rates, ["quote_records"], ["latest"]
    )
    return latest.read(spark, f"{scratch_dir}/latest")


def stream_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of trend models fitted to each currency's full history."""
    scratch_dir = _run_streaming_job(
        spark, data_dir, live_tables.keep_trend_models, ["observations"], ["models"]
    )
    return (
        keyed.get_trend_table(spark, f"{scratch_dir}/models")
        .read()
        .select(
            "currency",
            "n_obs",
            "first_date",
            "last_date",
            lines.reported_slope().alias("slope"),
            lines.predict_rate(date_add("last_date", defaults.HORIZON_DAYS)).alias(
                "day_30_rate"
            ),
        )
    )


def stream_hourly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of hourly bars, revised by late quotes and corrections."""
    outputs = ["store", "rejects", "bars"]
    scratch_dir = _run_streaming_job(
        spark, data_dir, live_tables.keep_hourly_bars, ["quote_records"], outputs
    )
    return files.read_table(spark, f"{scratch_dir}/bars", schemas.HOURLY_BAR).drop(
        "date"
    )


def stream_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live table of both providers' hourly rates for the watchlist currencies."""
    feeds = ["rate_payloads", "conversion_payloads"]
    scratch_dir = _run_streaming_job(
        spark, data_dir, live_tables.keep_provider_gaps, feeds, ["gaps"]
    )
    return keyed.get_provider_gap_table(spark, f"{scratch_dir}/gaps").read()


def stream_store_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the live data profile of each stored day."""
    outputs = ["tallies", "profile"]
    scratch_dir = _run_streaming_job(
        spark, data_dir, live_tables.keep_day_profiles, ["observations"], outputs
    )
    return files.read_table(spark, f"{scratch_dir}/profile", schemas.DAY_PROFILE)


def _run_streaming_job(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    table_names: Sequence[str],
    outputs: Sequence[str],
) -> str:
    """Run ``job`` on the named tables and return the parent directory of its outputs."""
    scratch_dir = new_scratch_path(spark, "stream")
    output_paths = [f"{scratch_dir}/{name}" for name in outputs]

    def start_query(*streams: DataFrame) -> StreamingQuery:
        return job(*streams, *output_paths, checkpoint=f"{scratch_dir}/checkpoint")

    source_dfs = (tables.read(spark, data_dir, name) for name in table_names)
    playback.replay_tables(start_query, f"{scratch_dir}/landing", *source_dfs)
    return scratch_dir
