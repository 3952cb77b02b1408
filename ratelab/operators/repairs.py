"""Repair quotes that were rejected only because of formatting errors.

Only three unambiguous errors are repaired:

``milliseconds``   a 13-digit epoch, which is truncated to seconds
``iso_time``       a timestamp in the exact format ``2024-03-05T17:04:09Z``
``decimal_comma``  a rate such as ``"12,5"``; not ``"12,500"``, which may use a thousands separator
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    floor,
    inline,
    inline_outer,
    lit,
    map_values,
    map_zip_with,
    struct,
    translate,
    unix_seconds,
    when,
)

from ratelab.functions.bodies import decode_body, written_values
from ratelab.functions.numbers import finite_or_null
from ratelab.functions.times import from_epoch
from ratelab.operators import payloads
from ratelab.operators.payloads import RATES_FEED

RECOVERED = "recovered"

# Quarantine reasons that mean a response has no requested entry to repair.
UNRECOVERABLE_REASONS = ("malformed_json", "missing_rates", "missing_symbol")

ISO_TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-5][0-9]Z\z"
DECIMAL_COMMA_PATTERN = r"\A[0-9]++,(?![0-9]{3}\z)[0-9]++\z"


def attempt(quarantined: DataFrame, symbols: Sequence[str] | None = None) -> DataFrame:
    """Try to repair the first provider's quarantined responses and entries.

    An entry that now has a ``rate`` and a ``timestamp`` gets the ``reason`` ``recovered`` and
    lists the ``repairs`` applied. Otherwise ``reason`` gives the remaining error in the entry or,
    if ``currency`` is null, in the whole response. Entries accepted at ingestion and entries not
    in ``symbols`` are omitted.
    """
    is_unrecoverable = col("reason").isin(*UNRECOVERABLE_REASONS)
    responses = quarantined.filter(~is_unrecoverable & col("body").isNotNull()).select(
        "seq", "body"
    )
    for parser in (decode_body, written_values):
        responses = payloads.with_parsed_body(responses, parser, RATES_FEED)

    timestamped = responses.select(
        "*", inline(array(_repair_timestamp(col("epoch"), col("time_text"))))
    )
    entries = timestamped.select(
        "seq", "timestamp", "repair", inline_outer(_rejected_entries(symbols))
    )

    has_decimal_comma = col("rate").isNull() & col("text").rlike(DECIMAL_COMMA_PATTERN)
    repaired_rate = finite_or_null(
        when(has_decimal_comma, translate("text", ",", ".").try_cast("double"))
    )
    rate = coalesce("rate", repaired_rate)
    reason = (
        when(col("timestamp").isNull(), "missing_timestamp")
        .when(col("currency").isNull(), "missing_symbol")
        .when(rate.isNull(), "bad_rate")
        .otherwise(RECOVERED)
    )
    repairs = concat_ws(",", "repair", when(repaired_rate.isNotNull(), "decimal_comma"))
    repair_results = entries.select(
        "seq",
        "currency",
        rate.alias("rate"),
        "timestamp",
        when(reason == RECOVERED, repairs).alias("repairs"),
        reason.alias("reason"),
    )
    unrecoverable = quarantined.filter(is_unrecoverable).select("seq", "reason")
    return repair_results.unionByName(unrecoverable, allowMissingColumns=True)


def _repair_timestamp(epoch: Column, text: Column) -> Column:
    """Return a struct of the ``timestamp`` and the ``repair`` applied to it, if any."""
    iso_seconds = unix_seconds(
        when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))
    )
    truncated_seconds = when(epoch.between(10**12, 10**13 - 1), floor(epoch / 1000))
    seconds_by_repair = {
        None: epoch,
        "milliseconds": truncated_seconds,
        "iso_time": iso_seconds,
    }

    def build_candidate(repair: str | None, seconds: Column) -> Column:
        repair_label = lit(repair).cast("string").alias("repair")
        timestamp = from_epoch(seconds)
        return when(
            timestamp.isNotNull(), struct(timestamp.alias("timestamp"), repair_label)
        )

    return coalesce(
        *(
            build_candidate(repair, seconds)
            for repair, seconds in seconds_by_repair.items()
        )
    )


def _rejected_entries(symbols: Sequence[str] | None) -> Column:
    """Return all requested entries if the timestamp was repaired, otherwise those without a rate.

    The result is null if the timestamp is null.
    """

    def was_rejected(entry: Column) -> Column:
        is_requested = (
            lit(True) if symbols is None else entry["currency"].isin(list(symbols))
        )
        return is_requested & (col("repair").isNotNull() | entry["rate"].isNull())

    def build_entry(code: Column, rate: Column, text: Column) -> Column:
        return struct(code.alias("currency"), rate.alias("rate"), text.alias("text"))

    entries = map_values(map_zip_with("rates", "rate_texts", build_entry))
    return when(col("timestamp").isNotNull(), F.filter(entries, was_rejected))
