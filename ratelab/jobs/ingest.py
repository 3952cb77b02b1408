"""Jobs that ingest quotes into a store."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit

from ratelab import defaults
from ratelab.functions.times import local_day
from ratelab.operators import outcomes, payloads, records, versions
from ratelab.operators.payloads import CONVERSIONS_FEED, RATES_FEED
from ratelab.session import run_concurrently
from ratelab.sources import files, quarantine, raw_zone, store
from ratelab.workspace import cached

log = logging.getLogger(__name__)

# Responses to parse per requested preview row before falling back to a full scan.
MAX_PREVIEW_ATTEMPTS = 16


def ingest_responses(
    responses: DataFrame,
    store_root: str,
    rejects_root: str,
    base: str = defaults.BASE_CURRENCY,
    symbols: Sequence[str] | None = defaults.SYMBOLS,
    zone: str = defaults.TIME_ZONE,
) -> list[str]:
    """Upsert the primary provider's responses into the store and quarantine invalid ones.

    ``symbols=None`` stores every quoted currency. The job is idempotent. Returns the dates of the
    accepted quotes.
    """
    store.register_metadata(responses.sparkSession, store_root, base=base, zone=zone)
    validated = payloads.validate_responses(
        payloads.filter_by_base(responses, base), RATES_FEED, symbols
    )
    return ingest_screened(validated, store_root, rejects_root, zone)


def ingest_screened(
    validated: DataFrame,
    store_root: str,
    rejects_root: str,
    zone: str = defaults.TIME_ZONE,
) -> list[str]:
    """Like ``ingest_responses``, but takes the output of ``payloads.validate_responses``."""
    store.register_metadata(validated.sparkSession, store_root, zone=zone)
    with cached(validated):
        # This also populates the cache, so the bodies are parsed once for both writers.
        counts = outcomes.collect_batch_outcomes(validated)
        log.info("responses for %s: %s", store_root, counts)
        writes = [lambda: store.upsert(payloads.accepted(validated, zone), store_root)]
        if outcomes.has_rejects(counts):
            writes += [
                lambda: quarantine.add_responses(
                    payloads.get_rejects(validated), rejects_root
                )
            ]
        return run_concurrently(validated.sparkSession, *writes)[0]


def preview_responses(
    responses: DataFrame,
    base: str = defaults.BASE_CURRENCY,
    symbols: Sequence[str] | None = defaults.SYMBOLS,
    zone: str = defaults.TIME_ZONE,
    n: int = defaults.PREVIEW_ROWS,
) -> DataFrame:
    """Return the first ``n`` rows that ``ingest_responses`` would accept, in arrival order.

    Nothing is written. Duplicate responses count once, and rows that a later response would
    overwrite are included. Only the earliest bodies are parsed, unless they yield too few rows.
    """

    def build_preview(candidates: DataFrame) -> DataFrame:
        quotes = payloads.accepted(
            payloads.validate_responses(candidates, RATES_FEED, symbols), zone
        )
        return records.preview(quotes.distinct(), n)

    base_responses = payloads.filter_by_base(responses, base)
    earliest = (
        base_responses.select("seq").orderBy("seq").limit(n * MAX_PREVIEW_ATTEMPTS)
    )
    n_candidates, max_seq = earliest.agg(count("*"), F.max("seq")).first()
    if n_candidates == n * MAX_PREVIEW_ATTEMPTS:
        preview = build_preview(base_responses.filter(col("seq") <= lit(max_seq)))
        if preview.count() == n:
            return preview
    return build_preview(base_responses)


def ingest_records(
    quote_records: DataFrame,
    store_root: str,
    rejects_root: str,
    zone: str = defaults.TIME_ZONE,
) -> list[str]:
    """Upsert extracted quotes, quarantine invalid ones, and return the affected dates."""
    store.register_metadata(quote_records.sparkSession, store_root, zone=zone)
    days, _ = run_concurrently(
        quote_records.sparkSession,
        lambda: store.upsert(
            records.get_valid_observations(quote_records, zone), store_root
        ),
        lambda: quarantine.add_records(
            records.get_invalid_records(quote_records), rejects_root
        ),
    )
    return days


def append_records(
    quote_records: DataFrame,
    store_root: str,
    rejects_root: str,
    zone: str = defaults.TIME_ZONE,
) -> None:
    """Append extracted quotes without deduplication, which is cheaper than an upsert."""
    store.register_metadata(quote_records.sparkSession, store_root, zone=zone)
    # Write sequentially: nothing may be appended if the quarantine write fails.
    quarantine.add_records(records.get_invalid_records(quote_records), rejects_root)
    store.append(records.get_valid_observations(quote_records, zone), store_root)


def load_conversions(
    responses: DataFrame,
    raw_root: str,
    processed_root: str,
    rejects_root: str,
    base: str = defaults.BASE_CURRENCY,
) -> None:
    """Archive the secondary provider's responses and append their quotes to a processed zone.

    Existing data is never overwritten, and responses processed by an earlier load are skipped.
    Like a store, the zone holds a single base currency and rejects any other.
    """
    store.register_metadata(
        responses.sparkSession, processed_root, base=base, zone="UTC"
    )
    deduplicated = payloads.deduplicate_responses(
        payloads.filter_by_base(responses, base)
    )
    validated = payloads.validate_responses(deduplicated, CONVERSIONS_FEED)
    raw_zone.archive(responses, raw_root)
    with cached(validated):
        unprocessed = _filter_unprocessed(
            validated.withColumn("date", local_day("timestamp")), processed_root
        )
        # Rebalance before exploding, so a response is never split across files.
        quotes = payloads.accepted(files.rebalance(unprocessed, "date"))
        run_concurrently(
            responses.sparkSession,
            lambda: store.append(quotes, processed_root, is_balanced=True),
            lambda: quarantine.add_responses(
                payloads.get_rejects(validated), rejects_root
            ),
        )


def replay(
    spark: SparkSession,
    raw_root: str,
    store_root: str,
    first_day: datetime.date,
    last_day: datetime.date,
    base: str = defaults.BASE_CURRENCY,
    symbols: Sequence[str] | None = None,
    zone: str = defaults.TIME_ZONE,
) -> None:
    """Rebuild the store's partitions for ``first_day`` through ``last_day`` from the raw zone.

    A response can be fetched any time after its quote, so all fetch dates are scanned. Timestamps
    are parsed first, and rates are parsed only for the responses in range.
    """
    if last_day < first_day:
        raise ValueError(
            f"the range of days ends on {last_day}, before it starts on {first_day}"
        )
    store.register_metadata(spark, store_root, base=base, zone=zone)
    archived = raw_zone.read(spark, raw_root).filter(
        col("provider") == RATES_FEED.provider
    )
    in_range = payloads.outline(
        payloads.filter_by_base(archived, base), RATES_FEED
    ).filter(col("good") & local_day("timestamp", zone).between(first_day, last_day))
    rebuilt = payloads.accepted(
        payloads.validate_responses(in_range, RATES_FEED, symbols), zone
    )
    store.overwrite_date_partitions(versions.get_latest_versions(rebuilt), store_root)


def _filter_unprocessed(responses: DataFrame, processed_root: str) -> DataFrame:
    """Drop responses already in the processed zone, scanning only their dates and ``seq`` range."""
    aggregates = F.min("seq"), F.max("seq"), collect_set(col("date").cast("string"))
    min_seq, max_seq, days = responses.agg(*aggregates).first()
    processed = store.read(responses.sparkSession, processed_root, days)
    processed_seqs = (
        processed.filter(col("seq").between(min_seq, max_seq)).select("seq").distinct()
    )
    return responses.join(processed_seqs, "seq", "anti")
