"""Tables maintained incrementally from a stream.

Tables with one row per currency are bucketed by currency, and those that also grow over time are
partitioned by date. A micro-batch rewrites only the buckets or partitions that it affects.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lit
from pyspark.sql.streaming import StreamingQuery

from ratelab import defaults, schemas
from ratelab.functions.times import utc_day, utc_hour
from ratelab.jobs import ingest
from ratelab.operators import daily, profile, reconcile, records, trend
from ratelab.sources import files, keyed, latest, slices, store
from ratelab.streaming import batches


def keep_latest_rates(
    quote_records: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    n_parts: int = latest.NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain the latest valid quote per currency; read it with ``sources.latest.read``.

    The aggregation emits only the currencies in each batch, and only the buckets in which one of
    them has changed are rewritten.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        latest.update(updates_df, output, n_parts)

    latest_df = profile.latest(
        records.get_valid_observations(quote_records).drop("date")
    )
    return batches.start(
        latest_df, upsert_batch, checkpoint, every, output_mode="update"
    )


def keep_trend_models(
    observations: DataFrame,
    output: str,
    checkpoint: str,
    every: str | None = None,
    n_parts: int = keyed.NUM_BUCKETS,
) -> StreamingQuery:
    """Maintain a full-history linear trend per currency; read it with ``jobs.forecast.read_models``.

    The state holds a few moments per currency, and a batch rewrites only its currencies' buckets.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        table = keyed.get_trend_table(updates_df.sparkSession, output)
        table.update(updates_df, table.hashed_folder(n_parts))

    models_df = trend.fit(trend.usable(observations))
    return batches.start(
        models_df, upsert_batch, checkpoint, every, output_mode="update"
    )


def keep_provider_gaps(
    responses: DataFrame,
    conversions: DataFrame,
    output: str,
    checkpoint: str,
    watchlist: Sequence[str] = defaults.WATCHLIST,
    base: str = defaults.BASE_CURRENCY,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain both providers' hourly closing rates and their difference for watchlist currencies.

    A batch rewrites only the date partitions in which an hour changes, however late its responses
    arrive. Read the table through ``sources.keyed.get_provider_gap_table``.
    """

    def upsert_batch(updates_df: DataFrame, _: int) -> None:
        keyed.get_provider_gap_table(updates_df.sparkSession, output).update(
            updates_df, utc_day("hour_start")
        )

    hour = utc_hour("timestamp").alias("hour_start")
    gaps_df = reconcile.compute_provider_closes(
        responses, conversions, hour, watchlist, base
    ).withColumn("difference", F.abs(col("rate_a") - col("rate_b")))
    return batches.start(gaps_df, upsert_batch, checkpoint, every, output_mode="update")


def keep_hourly_bars(
    quote_records: DataFrame,
    store_root: str,
    rejects_root: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Recompute hourly bars from the store, since a superseded high or low cannot be retracted.

    A batch recomputes the affected hours and keeps the other existing bars for those dates. The
    first batch of a run may replay one that was interrupted during a partition overwrite, so it
    ignores existing bars and recomputes its dates in full.
    """
    may_be_replayed = True

    def process_batch(batch_df: DataFrame, _: int) -> None:
        nonlocal may_be_replayed
        spark = batch_df.sparkSession
        if dates := set(ingest.ingest_records(batch_df, store_root, rejects_root)):
            existing_dates = (
                [] if may_be_replayed else files.partition_values(spark, output, "date")
            )
            bars_df = _build_hourly_bars(
                store.read(spark, store_root, dates.difference(existing_dates))
            )
            if updated_dates := dates.intersection(existing_dates):
                bars_df = bars_df.unionByName(
                    _recompute_hourly_bars(batch_df, updated_dates, store_root, output)
                )
            files.replace_partitions(bars_df, output, "date")
        may_be_replayed = False

    return batches.start(quote_records, process_batch, checkpoint, every)


def keep_day_profiles(
    observations: DataFrame,
    tallies_root: str,
    output: str,
    checkpoint: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the row count, exact distinct currency count and latest timestamp per stored date.

    Each batch is pre-aggregated by date and currency, and the affected dates are rolled up from
    their stored partial counts. Counts carry their batch ID, so replayed batches are deduplicated.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if dates := files.get_distinct_dates(batch_df):
            counts_df = profile.tallies(batch_df).withColumn(
                "batch", lit(batch_id).cast("bigint")
            )
            files.append_partitions(counts_df, tallies_root, "date")
            spark = batch_df.sparkSession
            stored_df = files.read_partitions(
                spark, tallies_root, schemas.DAILY_CURRENCY_COUNT, "date", dates
            )
            files.replace_partitions(
                profile.aggregate_daily_totals(stored_df.distinct()), output, "date"
            )

    return batches.start(observations, process_batch, checkpoint, every)


def _build_hourly_bars(rates_df: DataFrame) -> DataFrame:
    bars_df = daily.bars(rates_df, utc_hour("timestamp").alias("hour_start"))
    return bars_df.drop("mean_rate").withColumn("date", utc_day("hour_start"))


def _recompute_hourly_bars(
    batch_df: DataFrame, dates: Collection[str], store_root: str, output: str
) -> DataFrame:
    """Return all bars for existing date partitions, rereading and recomputing only the batch's hours."""
    spark = batch_df.sparkSession
    hour = utc_hour("timestamp").alias("hour_start")
    # Safe to broadcast: at most 24 rows per day.
    affected_hours_df = broadcast(
        records.get_valid_observations(batch_df).select(hour).distinct()
    )
    minute_stats = slices.collect_minute_stats(
        records.get_valid_observations(batch_df).filter(store.build_date_filter(dates))
    )
    rates_df = store.read_time_ranges(
        spark, store_root, slices.expand_to_hours(minute_stats)
    ).select("*", hour)
    recomputed_df = _build_hourly_bars(
        rates_df.join(affected_hours_df, "hour_start", "semi").drop("hour_start")
    )
    existing_df = files.read_partitions(
        spark, output, schemas.HOURLY_BAR, "date", dates
    )
    return recomputed_df.unionByName(
        existing_df.join(affected_hours_df, "hour_start", "anti")
    )
