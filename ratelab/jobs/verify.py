"""Profile a store and reconcile it with the secondary provider."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from ratelab import defaults
from ratelab.operators import payloads, profile, reconcile
from ratelab.operators.payloads import CONVERSIONS_FEED
from ratelab.session import run_concurrently
from ratelab.sources import files, store
from ratelab.workspace import checkpoint


class VerificationReport(NamedTuple):
    """Verification results, with one small DataFrame per section."""

    provider: DataFrame
    profile: DataFrame
    newest: DataFrame
    coverage: DataFrame
    comparison: DataFrame

    def save(self, root: str) -> None:
        """Write each section to a table of the same name under ``root``."""
        sections = self._asdict().items()
        writes = (
            partial(files.replace_table, df, f"{root}/{name}") for name, df in sections
        )
        run_concurrently(self.profile.sparkSession, *writes)


def verify(
    conversions: DataFrame,
    store_root: str,
    watchlist: Sequence[str] = defaults.WATCHLIST,
    base: str = defaults.BASE_CURRENCY,
) -> VerificationReport:
    """Compare the store with the latest valid response in ``conversions``.

    The ``provider`` section lists that response, plus the latest poll if it failed. A missing store
    is treated as empty, so every watchlist currency is reported as not comparable. The store is
    scanned once for summary statistics, which identify the few dates that hold the latest rows.
    """
    spark = conversions.sparkSession
    store.validate_metadata(spark, store_root, base=base)
    observations = store.read(spark, store_root)
    responses = payloads.filter_by_base(conversions, base)
    stats, valid_response, latest_poll = run_concurrently(
        spark,
        lambda: checkpoint(profile.tallies(observations)),
        lambda: checkpoint(
            payloads.get_latest_valid_response(responses, CONVERSIONS_FEED)
        ),
        lambda: payloads.get_latest_poll(responses),
    )
    recent = observations.filter(
        store.build_date_filter(profile.find_latest_dates(stats, watchlist))
    )
    quotes = payloads.explode_entries(valid_response, CONVERSIONS_FEED)
    return VerificationReport(
        provider=_get_poll_statuses(latest_poll, valid_response),
        profile=profile.totals(stats),
        newest=profile.newest(recent),
        coverage=reconcile.coverage(quotes, stats),
        comparison=reconcile.compare_watchlist(quotes, recent, watchlist),
    )


def _get_poll_statuses(latest_poll: DataFrame, used_response: DataFrame) -> DataFrame:
    latest, used = (
        payloads.count_quotes(df, CONVERSIONS_FEED)
        for df in (latest_poll, used_response)
    )
    statuses = latest.withColumn("is_used", lit(False)).unionAll(
        used.select("*", lit(True))
    )
    return statuses.groupBy(latest.columns).agg(F.max("is_used").alias("is_used"))
