"""Collocation mining: find phrases whose words co-occur far more often than expected by chance.

All statistics come from one stripes table. Its entries are the candidates, its totals give the
subphrase and overall word counts, and its maxima identify phrases subsumed by a longer phrase.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    call_function,
    col,
    concat_ws,
    desc,
    explode,
    expr,
    lit,
    map_values,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
)

from ratelab import session
from ratelab.llm import scratch, stripes

SCORE_SCALE = 1000
PHRASE_KEYS = ["lang", "phrase"]


def mine(
    documents: DataFrame,
    min_count: int = 100,
    max_words: int = 5,
    subsumed_percent: int = 100,
) -> DataFrame:
    """Score phrases of 2 to ``max_words`` words seen at least ``min_count`` times in a ``lang``.

    Texts are split into segments on line breaks and ``.,;:!?``, then tokenized on spaces and tabs;
    A to Z are lowercased. ``a`` is the count of ``phrase`` within segments, including overlaps, and
    ``n`` is the total word count. ``l`` and ``r`` count the left and right parts at the split with
    the lowest ``score``, the leftmost on a tie. A phrase is dropped if a longer candidate contains
    it and accounts for at least ``subsumed_percent`` of its occurrences.

    A null language maps to ``und``. Null and empty texts have no words, and long texts are never
    truncated. Duplicate rows are all counted. Columns other than ``lang`` and ``text`` are
    ignored, and empty input returns no rows.
    """
    if min_count < 1 or max_words < 2:
        raise ValueError("a phrase has at least two words and one occurrence")
    stripe_counts = stripes.count(documents, max_words, min_count)
    summary = stripe_counts.groupBy("lang", col("prefix").alias("phrase")).agg(
        F.sum("total").alias("total"),
        F.max(array_max(map_values("next"))).alias("longer"),
    )
    summary = scratch.materialize(summary, "prefixes")
    candidates = (
        stripe_counts.filter("n_words > 0")
        .select("*", explode("next").alias("word", "a"))
        .withColumn("phrase", concat_ws(" ", "prefix", "word"))
        .select(*PHRASE_KEYS, "a", col("n_words").alias("n_cuts"))
    )
    return _score_candidates(
        _drop_subsumed(candidates, summary, subsumed_percent), summary
    )


def top(phrases: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` phrases per language, with a ``rank`` by score, count and byte order.

    Phrases are ranked within hash buckets first, so no single task sorts all of a large language.
    """

    def top_n_per_group(df: DataFrame, *keys: Column | str) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(desc("score"), desc("a"), "phrase")
        ranked = df.withColumn("rank", row_number().over(window).cast("long"))
        return ranked.filter(col("rank") <= n)

    bucket = pmod(
        xxhash64("phrase"), lit(session.get_shuffle_partitions(phrases.sparkSession))
    )
    other_cols = phrases.drop("lang", "rank").columns
    return top_n_per_group(top_n_per_group(phrases, "lang", bucket), "lang").select(
        "lang", "rank", *other_cols
    )


def score(
    joint_count: Column, n_words: Column, left_count: Column, right_count: Column
) -> Column:
    """Compute the lift (observed / expected co-occurrences) in thousandths, rounded down."""
    joint_count, left_count = (
        count.cast("decimal(19,0)") for count in (joint_count, left_count)
    )
    return call_function(
        "div", joint_count * n_words * SCORE_SCALE, left_count * right_count
    )


def _drop_subsumed(
    candidates: DataFrame, summary: DataFrame, percent: int
) -> DataFrame:
    """Drop candidates contained in a longer phrase with at least ``percent`` of their count.

    Checking one-word extensions on either side is enough, as no longer one can be more frequent.
    """
    suffix = expr("substring_index(phrase, ' ', -n_cuts)")
    max_extension_counts = (
        candidates.select("lang", suffix.alias("phrase"), col("a").alias("longer"))
        .unionByName(summary.drop("total").dropna())
        .groupBy(PHRASE_KEYS)
        .agg(F.max("longer").alias("longer"))
    )
    is_subsumed = 100 * col("longer") >= percent * col("a")
    joined = candidates.join(max_extension_counts, PHRASE_KEYS, "left")
    return joined.filter(~is_subsumed.eqNullSafe(True)).drop("longer")


def _score_candidates(candidates: DataFrame, summary: DataFrame) -> DataFrame:
    """Score each candidate by its lowest-scoring split.

    A single join looks up both parts of every split, and the empty prefix for ``n``.
    """
    parts = expr(
        "stack(3, 'l', substring_index(phrase, ' ', cut),"
        " 'r', substring_index(phrase, ' ', cut - n_cuts - 1), 'n', '') AS (role, part)"
    )
    splits = candidates.withColumn("cut", explode(sequence(lit(1), "n_cuts")))
    split_parts = splits.select(*PHRASE_KEYS, "a", "cut", parts)
    totals = summary.select("lang", col("phrase").alias("part"), "total")
    counts = (
        F.max(when(col("role") == role, col("total"))).alias(role) for role in "lrn"
    )
    return (
        scratch.skew_aware_join(split_parts, totals, ["lang", "part"])
        .groupBy(*PHRASE_KEYS, "a", "cut")
        .agg(*counts)
        .withColumn("score", score(*map(col, "anlr")))
        .groupBy(*PHRASE_KEYS, "a")
        .agg(F.min(struct("score", "cut", "l", "r", "n")).alias("weakest"))
        .select(
            *PHRASE_KEYS, "a", "weakest.l", "weakest.r", "weakest.n", "weakest.score"
        )
    )
