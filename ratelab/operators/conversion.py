"""Currency conversion and implied rates for currencies that are only quoted indirectly."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from ratelab import defaults
from ratelab.functions.numbers import finite_or_null
from ratelab.functions.times import SECONDS_PER_DAY, seconds_between
from ratelab.operators import profile
from ratelab.operators.joins import LookupTable, join_as_of
from ratelab.workspace import checkpoint


def convert_amounts(requests: DataFrame, rates: DataFrame) -> DataFrame:
    """Convert each amount at the rate effective at request time, or to null if there is none."""
    deduped = requests.select(
        "request_id", "currency", "requested_at", "usd_amount"
    ).distinct()
    incomplete = deduped.filter(col("currency").isNull() | col("requested_at").isNull())
    return (
        join_as_of(deduped, rates, "requested_at")
        .unionByName(incomplete, allowMissingColumns=True)
        .withColumn("converted_amount", col("usd_amount") * col("rate"))
    )


def summarize_rate_freshness(
    converted: DataFrame, stale_seconds: int = SECONDS_PER_DAY
) -> DataFrame:
    """Summarize, per currency, the ``convert_amounts`` requests with a missing or stale rate.

    ``exposed_usd`` sums the absolute amounts of those requests, so refunds count like payments. It
    shows which currencies would benefit from more frequent polling.
    """
    age = seconds_between("rate_timestamp", "requested_at")
    is_missing = col("rate").isNull()
    is_stale = age > stale_seconds
    exposure = when(is_missing | is_stale, F.abs(finite_or_null(col("usd_amount"))))
    return (
        converted.filter(col("currency").isNotNull() & col("requested_at").isNotNull())
        .groupBy("currency")
        .agg(
            count("*").alias("n_requests"),
            count_if(is_missing).alias("n_unanswered"),
            count_if(is_stale).alias("n_stale"),
            F.max(age).alias("max_age_seconds"),
            coalesce(F.sum(exposure), lit(0.0)).alias("exposed_usd"),
        )
    )


def derive_implied_rates(
    quotes: DataFrame, root: str = defaults.BASE_CURRENCY
) -> DataFrame:
    """Derive a ``rate`` against ``root`` for every currency reachable through a chain of quotes.

    The latest positive quote for each (base, currency) pair is a directed edge. The search is
    breadth-first, so ``hops`` is the shortest path length; ties go to the ``via`` code that sorts
    first. Visited currencies are skipped, which also guarantees termination on cycles.
    """
    valid_quotes = quotes.filter(col("base").isNotNull() & (col("rate") > 0))
    latest_quotes = profile.latest(
        valid_quotes.select("base", "currency", "timestamp", "seq", "rate"),
        ("base", "currency"),
    )
    edges = checkpoint(
        latest_quotes.select(
            col("base").alias("currency"),
            col("currency").alias("target"),
            col("rate").alias("link_rate"),
        )
    )

    level = quotes.sparkSession.range(1, numPartitions=1).select(
        lit(root).alias("currency"),
        lit(None).cast("string").alias("via"),
        lit(1.0).alias("rate"),
    )
    levels = []
    while not (frontier := LookupTable(checkpoint(level), ["currency"])).is_empty:
        levels.append(frontier.table.withColumn("hops", lit(len(levels))))
        step = struct(
            col("currency").alias("via"), (col("rate") * col("link_rate")).alias("rate")
        )
        level = (
            frontier.attach(edges, "inner")
            .groupBy("target")
            .agg(F.min(step).alias("step"))
            .select(col("target").alias("currency"), "step.*")
            .join(
                reduce(DataFrame.unionByName, levels).select("currency"),
                "currency",
                "anti",
            )
        )
    return reduce(DataFrame.unionByName, levels).select(
        "currency", "hops", "via", "rate"
    )
