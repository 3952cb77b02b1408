"""Streaming versions of the ingest and forecast jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ratelab import defaults
from ratelab.jobs import forecast, ingest
from ratelab.operators import outcomes, payloads, trend
from ratelab.sources import store
from ratelab.streaming import batches


def keep_ingesting(
    responses: DataFrame,
    store_root: str,
    rejects_root: str,
    checkpoint: str,
    base: str = defaults.BASE_CURRENCY,
    symbols: Sequence[str] | None = None,
    zone: str = defaults.TIME_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert the first provider's responses into the store as they arrive.

    The store is the only state. Streaming deduplication is unsuitable: it keeps the first row per
    key rather than the highest ``seq``. Each batch's progress reports its ``operators.outcomes``.
    """

    def process_batch(batch_df: DataFrame, _: int) -> None:
        ingest.ingest_screened(batch_df, store_root, rejects_root, zone)

    store.register_metadata(responses.sparkSession, store_root, base=base, zone=zone)
    validated_df = payloads.validate_responses(
        payloads.filter_by_base(responses, base), payloads.RATES_FEED, symbols
    )
    return batches.start(
        outcomes.observe_outcomes(validated_df), process_batch, checkpoint, every
    )


def keep_forecasting(
    quote_records: DataFrame,
    store_root: str,
    rejects_root: str,
    runs_root: str,
    checkpoint: str,
    horizon: int = defaults.HORIZON_DAYS,
    zone: str = defaults.TIME_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Ingest quotes as they arrive and refresh the daily forecast for each affected date.

    Batch cost scales with the affected time slices; the other slices reuse their stored totals.
    """
    trend.validate_horizon(horizon)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        dates = ingest.ingest_records(batch_df, store_root, rejects_root, zone)
        forecast.refresh_daily_forecasts(
            batch_df.sparkSession, store_root, runs_root, dates, horizon
        )

    return batches.start(quote_records, process_batch, checkpoint, every)
