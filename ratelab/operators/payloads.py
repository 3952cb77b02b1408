"""Parse raw provider responses into typed quotes.

The HTTP status is ignored because providers return errors with 200 and valid bodies without it.
"""

import functools
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    coalesce,
    col,
    desc,
    exists,
    explode,
    inline,
    lit,
    map_filter,
    map_keys,
    map_values,
    posexplode,
    size,
    try_element_at,
    when,
)

from ratelab import defaults, schemas
from ratelab.functions.bodies import decode_body, outline_body
from ratelab.functions.times import from_epoch, local_day
from ratelab.operators.joins import LookupTable
from ratelab.workspace import checkpoint


@dataclass(frozen=True)
class Feed:
    """A provider's body format: the JSON member with the rates, and whether it has a timestamp."""

    provider: str
    member: str
    timed: bool

    def quote_time(self) -> Column:
        return from_epoch(col("epoch")) if self.timed else col("fetched_at")


RATES_FEED = Feed(provider="a", member="rates", timed=True)
CONVERSIONS_FEED = Feed(provider="b", member="conversion_rates", timed=False)

# Reasons for rejecting a response, in the order they are checked.
REJECTION_REASONS = (
    "malformed_json",
    "missing_rates",
    "missing_symbol",
    "missing_timestamp",
    "bad_rate",
)

# Number of recent responses to check before falling back to a full scan.
RECENT_RESPONSES = 256


def deduplicate_responses(payloads_df: DataFrame) -> DataFrame:
    """Return one row per response, dropping duplicates caused by redelivery.

    Duplicates are identified by ``seq`` alone. If the duplicate keys are few enough to broadcast,
    only the bodies of duplicated responses are shuffled.
    """
    if not payloads_df.isStreaming:
        duplicate_keys_df = (
            payloads_df.groupBy("seq").count().filter("count > 1").select("seq")
        )
        duplicate_lookup = LookupTable(checkpoint(duplicate_keys_df), ["seq"])
        if duplicate_lookup.is_small:
            deduplicated_df = duplicate_lookup.attach(
                payloads_df, "semi"
            ).dropDuplicates(["seq"])
            unique_df = duplicate_lookup.attach(payloads_df, "anti")
            return unique_df.unionByName(deduplicated_df).select(payloads_df.columns)
    return payloads_df.dropDuplicates(["seq"])


def filter_by_base(
    payloads_df: DataFrame, base: str = defaults.BASE_CURRENCY
) -> DataFrame:
    return payloads_df.filter(col("base") == base)


def decode(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Add ``well_formed``, the quote ``timestamp`` and the ``rates`` map, null where invalid."""
    decoded_df = with_parsed_body(payloads_df, decode_body, feed)
    return decoded_df.withColumn("timestamp", feed.quote_time()).drop("epoch")


def outline(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Add the quote ``timestamp`` and the ``good`` validity flag without parsing the rates."""
    parsed_df = with_parsed_body(payloads_df, outline_body, feed)
    return (
        parsed_df.withColumn("timestamp", feed.quote_time())
        .withColumn("good", col("has_rates") & col("timestamp").isNotNull())
        .drop("epoch", "has_rates")
    )


def explode_entries(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Return one row per response and currency code. Invalid rates and timestamps are null."""
    return decode(payloads_df, feed).select(
        "seq", "base", "fetched_at", "timestamp", _explode_rates()
    )


def quotes(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the entries with a non-null rate and timestamp."""
    return explode_entries(payloads_df, feed).filter(
        col("rate").isNotNull() & col("timestamp").isNotNull()
    )


def validate_responses(
    payloads_df: DataFrame, feed: Feed, symbols: Sequence[str] | None = None
) -> DataFrame:
    """Decode responses, filter their rates to ``symbols`` and add the rejection ``reason``.

    If ``symbols`` is None, all codes are kept. Otherwise a response needs a valid rate for at least
    one symbol. The body is retained only for fully or partly rejected responses.
    """
    decoded_df = decode(payloads_df, feed)
    rates = col("rates")
    reason = when(~col("well_formed"), "malformed_json").when(
        rates.isNull(), "missing_rates"
    )
    is_timestamp_missing = col("timestamp").isNull()
    if symbols is None:
        reason = reason.when(is_timestamp_missing, "missing_timestamp")
    else:
        filtered_rates = map_filter(rates, lambda code, _: code.isin(list(symbols)))
        decoded_df = decoded_df.withColumn("rates", filtered_rates)
        reason = (
            reason.when(size(rates) == 0, "missing_symbol")
            .when(is_timestamp_missing, "missing_timestamp")
            .when(array_max(map_values(rates)).isNull(), "bad_rate")
        )
    has_invalid_entry = exists(map_values(rates), lambda rate: rate.isNull())
    return (
        decoded_df.withColumn("reason", reason)
        .withColumn(
            "body", when(col("reason").isNotNull() | has_invalid_entry, col("body"))
        )
        .drop("well_formed")
    )


def accepted(validated_df: DataFrame, time_zone: str = defaults.TIME_ZONE) -> DataFrame:
    """Return the observations from accepted responses, with ``date`` derived in ``time_zone``."""
    return (
        validated_df.filter(col("reason").isNull())
        .select(
            "seq",
            "timestamp",
            local_day("timestamp", time_zone).alias("date"),
            _explode_rates(),
        )
        .filter(col("rate").isNotNull())
        .select(*schemas.OBSERVATION_COLUMNS)
    )


def get_rejects(validated_df: DataFrame) -> DataFrame:
    """Return one row per rejected response and one per rejected entry of an accepted response.

    Each body is retained only on the first row for its response.
    """
    invalid_codes = map_keys(map_filter("rates", lambda _, rate: rate.isNull()))
    null_placeholder = array(lit(None).cast("string"))
    codes = when(col("reason").isNull(), invalid_codes).otherwise(null_placeholder)
    rejects_df = validated_df.filter(
        col("reason").isNotNull() | col("body").isNotNull()
    ).select(
        *schemas.ENVELOPE_COLUMNS,
        posexplode(codes).alias("place", "currency"),
        coalesce("reason", lit("bad_rate")).alias("reason"),
    )
    return rejects_df.withColumn("body", when(col("place") == 0, col("body"))).drop(
        "place"
    )


def count_quotes(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Return each response's status, number of currency codes and number of valid rates."""
    rate_values = map_values("rates")
    counts_df = decode(payloads_df, feed).select(
        "seq",
        "fetched_at",
        "status_code",
        array_size(rate_values).alias("quote_count"),
        array_size(array_compact(rate_values)).alias("usable_count"),
    )
    return counts_df.distinct()


def get_latest_poll(payloads_df: DataFrame) -> DataFrame:
    """Return the latest response by arrival order, valid or not, as at most one envelope row."""
    latest_seq = payloads_df.agg(F.max("seq")).first()[0]
    return payloads_df.filter(col("seq") == lit(latest_seq)).limit(1)


def get_latest_valid_response(payloads_df: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest valid response by arrival order, as at most one envelope row."""
    latest_seq = get_latest_valid_seq(payloads_df, feed)
    return (
        payloads_df.limit(0)
        if latest_seq is None
        else payloads_df.filter(col("seq") == latest_seq).limit(1)
    )


def get_latest_valid_seq(payloads_df: DataFrame, feed: Feed) -> int | None:
    """Return the ``seq`` of the latest valid response, or None if there is none.

    Bodies make up most of the table, so only the most recent are parsed unless all are invalid.
    """
    recent_df = payloads_df.select("seq").orderBy(desc("seq")).limit(RECENT_RESPONSES)
    min_recent_seq = recent_df.agg(F.min("seq")).first()[0]
    for candidates_df in (
        payloads_df.filter(col("seq") >= lit(min_recent_seq)),
        payloads_df,
    ):
        latest_seq = (
            outline(candidates_df, feed).filter("good").agg(F.max("seq")).first()[0]
        )
        if latest_seq is not None:
            return latest_seq
    return None


def rebase(
    payloads_df: DataFrame, feed: Feed, base: str = defaults.BASE_CURRENCY
) -> DataFrame:
    """Convert responses quoted against other base currencies to rates per unit of ``base``.

    Each response is converted using its own rate for ``base``, so no join is needed.
    """
    return (
        decode(deduplicate_responses(payloads_df.filter(col("base") != base)), feed)
        .withColumn("base_rate", try_element_at("rates", lit(base)))
        .filter(col("base_rate") > 0)
        .select("seq", "base", "fetched_at", "base_rate", _explode_rates())
        .filter(col("rate") > 0)
        .withColumn("rate", col("rate") / col("base_rate"))
        .drop("base_rate")
    )


def with_parsed_body(
    df: DataFrame, read: Callable[[Column, str], Column], feed: Feed
) -> DataFrame:
    """Parse each body with ``read``, a parser from ``bodies``, and add its fields as columns.

    Using a generator stops Spark from inlining the expression into downstream filters, which
    would reparse every body for each reference.
    """
    return df.select("*", inline(array(_build_parse_expr(read, feed.member))))


@functools.cache
def _build_parse_expr(read: Callable[[Column, str], Column], member: str) -> Column:
    """Build the parse expression. Cached because each one takes thousands of JVM calls to build."""
    return read(col("body"), member)


def _explode_rates() -> Column:
    return explode("rates").alias("currency", "rate")
