"""Reconcile the store with the primary provider's responses and check its internal consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    regexp_replace,
    translate,
    upper,
    when,
)

from ratelab import defaults
from ratelab.functions.numbers import is_finite_positive
from ratelab.functions.times import SECONDS_PER_HOUR, seconds_between, utc_day
from ratelab.operators import versions
from ratelab.operators.joins import join_as_of, join_lookup
from ratelab.operators.profile import CURRENCY_CODE_PATTERN
from ratelab.workspace import checkpoint

# Some keyboards produce full-width letters, which are at a fixed code point offset from ASCII.
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
FULL_WIDTH_LETTERS = "".join(chr(ord(letter) + 0xFEE0) for letter in LETTERS)

# A rate within this relative tolerance of a currency's same-day close is attributed to it.
AGREEMENT_TOLERANCE = 0.05


def check_completeness(quotes: DataFrame, observations: DataFrame) -> DataFrame:
    """Count, per UTC day, the provider's final quotes that are missing or mismatched in the store.

    Days with missing quotes should be replayed from the raw zone.
    """
    latest = checkpoint(
        versions.get_latest_versions(
            quotes.select(*versions.KEY_COLUMNS, "rate", "seq")
        )
    )
    is_stored = col("old_seq").isNotNull()
    is_mismatch = ~col("old_rate").eqNullSafe(col("rate"))
    return (
        versions.join_stored(latest, observations)
        .groupBy(utc_day("timestamp").alias("date"))
        .agg(
            count("*").alias("n_quotes"),
            count_if(~is_stored).alias("n_missing"),
            count_if(is_stored & is_mismatch).alias("n_different"),
        )
    )


def compute_cross_base_deviations(
    quotes: DataFrame,
    rates: DataFrame,
    base: str = defaults.BASE_CURRENCY,
    max_age_seconds: int = SECONDS_PER_HOUR,
) -> DataFrame:
    """Compute, per currency pair, how far quotes in other bases deviate from implied cross rates.

    The stored rates are against ``base``, whose own rate is 1. A quote is checked only if both
    legs of its cross rate were at most ``max_age_seconds`` old.
    """
    key_cols = ("base", *versions.KEY_COLUMNS)
    other_base_quotes = quotes.filter(col("base") != base).select(
        *key_cols, "rate", "seq"
    )
    direct = checkpoint(
        versions.get_latest_versions(other_base_quotes, key_cols).filter(
            col("rate") > 0
        )
    )
    leg_keys = direct.select(
        explode(array("base", "currency")).alias("currency"), "timestamp"
    )
    legs = checkpoint(
        join_as_of(leg_keys.distinct(), rates, "timestamp")
        .filter(seconds_between("rate_timestamp", "timestamp") <= max_age_seconds)
        .select("currency", "timestamp", "rate")
    )

    quote_leg = when(col("currency") == base, 1.0).otherwise(col("own_leg"))
    deviation = F.abs(col("rate") / (quote_leg / col("base_leg")) - 1)
    return (
        direct.join(
            legs.withColumnRenamed("rate", "own_leg"), ["currency", "timestamp"], "left"
        )
        .join(legs.toDF("base", "timestamp", "base_leg"), ["base", "timestamp"], "left")
        .groupBy("base", "currency")
        .agg(
            count("*").alias("n_quotes"),
            count(deviation).alias("n_checked"),
            avg(deviation).alias("mean_gap"),
            F.max(deviation).alias("max_gap"),
        )
    )


def find_malformed_codes(observations: DataFrame, daily_closes: DataFrame) -> DataFrame:
    """Find malformed currency codes in the store and suggest the intended code for each.

    ``n_compared`` counts rows with a same-day close for the suggested code, and ``n_agreeing``
    those within tolerance of it. This only reports evidence for a correction; no code is changed.
    """
    malformed = observations.filter(
        ~col("currency").rlike(CURRENCY_CODE_PATTERN)
    ).select(
        "currency",
        "rate",
        _normalize_code(col("currency")).alias("meant"),
        utc_day("timestamp").alias("date"),
    )
    reference_closes = daily_closes.withColumnRenamed("currency", "meant")
    deviation = when(
        is_finite_positive(col("rate")), F.abs(col("rate") / col("close_rate") - 1)
    )
    return (
        join_lookup(malformed, reference_closes, ["meant", "date"])
        .groupBy("currency", "meant")
        .agg(
            count("*").alias("n_rows"),
            count(deviation).alias("n_compared"),
            count_if(deviation <= AGREEMENT_TOLERANCE).alias("n_agreeing"),
        )
    )


def _normalize_code(code: Column) -> Column:
    """Convert to ASCII uppercase and strip whitespace and any ``base/`` prefix; null if invalid."""
    uppercased = translate(upper(code), FULL_WIDTH_LETTERS, LETTERS)
    normalized = regexp_replace(uppercased, r"\A[A-Z]{3}/|[ \t\r\n\xA0]", "")
    return when(normalized.rlike(CURRENCY_CODE_PATTERN), normalized)
