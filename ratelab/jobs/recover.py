"""Recover quotes from quarantined responses."""

import datetime
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ratelab import defaults, schemas
from ratelab.functions.times import local_day
from ratelab.operators import payloads, repairs
from ratelab.sources import quarantine, store
from ratelab.workspace import checkpoint

log = logging.getLogger(__name__)


def recover_quotes(
    spark: SparkSession,
    rejects_root: str,
    store_root: str,
    ledger_root: str,
    base: str = defaults.BASE_CURRENCY,
    symbols: Sequence[str] | None = defaults.SYMBOLS,
    zone: str = defaults.TIME_ZONE,
    since: datetime.date | None = None,
) -> dict[str, int]:
    """Upsert the quotes that ``operators.repairs`` can repair, and return counts by reason.

    The quarantine is the only input and is not modified. ``since`` limits it to responses fetched
    on or after that UTC date. A repaired quote keeps its ``seq``, so it never overwrites a later
    write. The ledger records each entry's repairs, or why it could not be repaired. It is written
    last, so every entry marked as recovered has already been upserted. The job is idempotent.
    """
    store.register_metadata(spark, store_root, base=base, zone=zone)
    rejects = payloads.filter_by_base(
        quarantine.read_responses(spark, rejects_root), base
    )
    rejects = rejects.filter(col("provider") == payloads.RATES_FEED.provider)
    if since is not None:
        start = lit(f"{since} 00:00:00Z").cast("timestamp")
        rejects = rejects.filter(col("fetched_at") >= start)
    attempts = checkpoint(repairs.attempt(rejects, symbols))
    recovered = attempts.filter(col("reason") == repairs.RECOVERED)
    store.upsert(recovered.withColumn("date", local_day("timestamp", zone)), store_root)
    quarantine.add_attempts(attempts, ledger_root)
    counts = dict(attempts.groupBy("reason").count().collect())
    log.info("recovery from %s: %s", rejects_root, counts)
    return counts


def read_with_recovered_flag(
    spark: SparkSession, store_root: str, ledger_root: str
) -> DataFrame:
    """Read the store with a ``recovered`` column that flags repaired rows."""
    ledger = quarantine.read_attempts(spark, ledger_root)
    repaired = ledger.filter(col("reason") == repairs.RECOVERED)
    return (
        store.read(spark, store_root)
        .join(repaired.select("seq", "currency", "reason"), ["seq", "currency"], "left")
        .select(
            *schemas.OBSERVATION_COLUMNS, col("reason").isNotNull().alias("recovered")
        )
    )
