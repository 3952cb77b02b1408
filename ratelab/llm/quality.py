"""Quality rules as a ledger, on built-in functions alone.

``ledger`` reads each text once and records its measurements and one bit per rule that it fails. A
policy is a mask over those bits. So changing the policy, or asking what each rule contributes,
reads one integer a document and no text.

A word is a run of anything but ASCII white space, and a line is what lies between line feeds.
"""

import functools
import operator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_and,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    split,
    struct,
    when,
)

# What is counted by a pattern. In Java, \s is exactly the ASCII white space.
PATTERNS = {
    "n_symbols": r"[#*$%&|<>]",
    "n_letterless_words": r"(?<!\S)[^\s\p{L}]++(?!\S)",
    "n_shouted_words": r"\p{Lu}{2}\S*+",
    "n_placeholders": r"�|\{\{|[Ll]orem [Ii]psum",
}
BULLET_LINE = r"^\s*+[-*•·‣◦] "
ELLIPSIS_LINE = r"(?:\.\.\.|…)\s*+$"

# A three-word window's key is its hash in the high bits and its place in the low ones, so a sort of
# plain integers brings equal windows together. Neighbours that hash alike are then compared.
WINDOW_KEYS_SQL = """sort_array(transform(
    slice(words, 1, greatest(size(words) - 2, 0)),
    (word, i) -> xxhash64(word, words[i + 1], words[i + 2]) & ~place_mask | i))"""
SAME_WINDOW_SQL = """(key ^ get(keys, {other})) & ~place_mask = 0
    AND slice(words, int(key & place_mask) + 1, 3)
      = slice(words, int(get(keys, {other}) & place_mask) + 1, 3)"""
REPEAT_STARTS_SQL = f"""sort_array(transform(
    filter(keys, (key, i) ->
        {SAME_WINDOW_SQL.format(other="i - 1")} OR {SAME_WINDOW_SQL.format(other="i + 1")}),
    key -> key & place_mask))"""
WORDS_COVERED_SQL = """aggregate(
    transform(starts, (start, i) -> least(3, get(starts, i + 1) - start)),
    0L, (n, more) -> n + more)"""


@dataclass(frozen=True)
class Rule:
    """A document fails if the SQL condition on its measurements holds."""

    name: str
    fails_if: str


# A rule's bit is its place here. Ledgers outlive releases, so rules are only ever added at the end.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 10 * n_words"),
    Rule("letterless_words", "100 * n_letterless_words > 30 * n_words"),
    Rule("shouting", "100 * n_shouted_words > 40 * n_words"),
    Rule("repeated_lines", "100 * dup_line_chars > 40 * n_chars"),
    Rule("odd_word_length", "word_chars < 2 * n_words OR word_chars > 15 * n_words"),
    Rule("bullet_lines", "n_lines >= 5 AND 100 * n_bullet_lines > 90 * n_lines"),
    Rule("ellipsis_lines", "n_lines >= 5 AND 100 * n_ellipsis_lines > 30 * n_lines"),
    Rule("placeholders", "100 * n_placeholders > n_words"),
    Rule("some_repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("too_long", "n_words > 100000"),
)
RULE_BITS = {rule.name: 1 << place for place, rule in enumerate(RULES)}


@dataclass(frozen=True)
class Policy:
    """The rules that reject a document. A published version never changes."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return functools.reduce(
            operator.or_, (RULE_BITS[name] for name in self.rules), 0
        )

    def keeps(self) -> Column:
        """Whether a ledger row passes."""
        return col("failures").bitwiseAND(self.mask) == 0


BASE_POLICY = Policy(1, ("too_short", "repeated_windows"))
STANDARD_POLICY = Policy(
    2,
    BASE_POLICY.rules
    + ("symbols", "letterless_words", "shouting", "repeated_lines", "odd_word_length")
    + ("bullet_lines", "ellipsis_lines", "placeholders"),
)
STRICT_POLICY = Policy(3, (*STANDARD_POLICY.rules, "some_repeated_lines", "too_long"))


def ledger(documents: DataFrame) -> DataFrame:
    """One row per input row: ``doc_id``, the measurements and the bitmask ``failures``.

    A null text measures as an empty one: all zeros, and too short. Texts of any length are read
    whole. Repeated rows and null ids are kept as they are, and other columns are ignored.
    """
    return _entries(documents, col("doc_id")).withColumnRenamed("row", "doc_id")


def accepted(documents: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """The rows that the policy keeps, with all their columns, in one pass without a shuffle."""
    return _entries(documents, struct("*")).filter(policy.keeps()).select("row.*")


def compute_rule_ablation(
    entries: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """What each rule does to a ledger under a policy. An empty ledger gives no rows.

    ``n_failed`` documents fail the rule. ``n_decided`` of them, with ``words_decided`` words, fail
    no other rule of the policy: dropping the rule would win them back, or adding it lose them.
    ``always_with`` masks the other rules that all its failures share, which make it redundant, and
    ``ever_with`` those that any of them shares.
    """
    rules = array(
        *(
            struct(lit(name).alias("rule"), lit(bit).cast("long").alias("bit"))
            for name, bit in RULE_BITS.items()
        )
    )
    patterns = entries.groupBy("failures").agg(
        F.count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    failed = col("failures").bitwiseAND(col("bit")) != 0
    others = col("failures").bitwiseAND(bitwise_not("bit"))
    decided = failed & (others.bitwiseAND(policy.mask) == 0)
    return (
        patterns.select("*", inline(rules))
        .groupBy(
            "rule", "bit", (col("bit").bitwiseAND(policy.mask) != 0).alias("in_policy")
        )
        .agg(
            F.sum(when(failed, col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(when(decided, col("n_docs")).otherwise(0)).alias("n_decided"),
            F.sum(when(decided, col("n_words")).otherwise(0)).alias("words_decided"),
            bit_and(when(failed, others)).alias("always_with"),
            bit_or(when(failed, others)).alias("ever_with"),
        )
    )


def _entries(documents: DataFrame, row: Column) -> DataFrame:
    """The ledger, with ``row`` to tell whose each entry is."""
    text = col("text")
    words = col("words")
    lines = col("lines")
    distinct_lines = array_distinct(lines)
    counts = {
        "n_chars": length(text),
        "n_words": size(words),
        "word_chars": _total_length(words),
        "n_repeat_words": expr(WORDS_COVERED_SQL),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(distinct_lines),
        "dup_line_chars": _total_length(lines) - _total_length(distinct_lines),
        "n_bullet_lines": size(F.filter(lines, lambda line: line.rlike(BULLET_LINE))),
        "n_ellipsis_lines": size(
            F.filter(lines, lambda line: line.rlike(ELLIPSIS_LINE))
        ),
    } | {name: regexp_count(text, lit(pattern)) for name, pattern in PATTERNS.items()}
    measurements = struct(
        *(count.cast("long").alias(name) for name, count in counts.items())
    )
    bits = (
        when(expr(rule.fails_if), RULE_BITS[rule.name]).otherwise(0) for rule in RULES
    )
    return (
        documents.select(row.alias("row"), coalesce(text, lit("")).alias("text"))
        .withColumn("words", regexp_extract_all(text, lit(r"\S+"), 0))
        .withColumn(
            "lines", F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn("place_mask", expr("shiftleft(1L, length(bin(size(words)))) - 1"))
        .withColumn("keys", expr(WINDOW_KEYS_SQL))
        .withColumn("starts", expr(REPEAT_STARTS_SQL))
        # No filter is pushed below a generator, where it would measure the text a second time.
        .select("row", inline(array(measurements)))
        .withColumn(
            "failures", functools.reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long")
        )
    )


def _total_length(strings: Column) -> Column:
    return length(array_join(strings, ""))
