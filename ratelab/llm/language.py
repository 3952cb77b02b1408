"""Language identification that combines a page's text, declared language and URL.

The posterior of a language is proportional to the product of three terms:

- the likelihood of the text, under a naive Bayes model of its byte n-grams;
- the likelihood of the declared language, estimated from declaration accuracy in the corpus;
- a prior from the host's other texts, hierarchically smoothed towards the domain, the top-level
  domain (TLD) and the whole corpus, so that a host with few texts backs off to its parent levels.

The text likelihood dominates for long texts, while short or empty texts rely on the other terms.
All unsupported languages share one extra class, ``und``, which has its own likelihood and prior.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_max,
    array_min,
    array_position,
    array_repeat,
    coalesce,
    col,
    concat,
    desc,
    exp,
    greatest,
    lit,
    log,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    size,
    struct,
    transform,
    trim,
    when,
    zip_with,
)

from ratelab.llm import batches, examples, scratch

UNDETERMINED = "und"
NGRAM_BYTES = 4
NGRAM_HASH_BITS = 18

# ASCII digits and symbols are language-neutral, so they are mapped to spaces.
LETTER_BYTE_TABLE = np.array(
    [n if n > 127 or chr(n).isalpha() else ord(" ") for n in range(256)], np.uint8
)

# Probability mass spread uniformly over all n-grams, for known and unknown languages.
NOVEL_PROB_IF_KNOWN = 0.01
NOVEL_PROB_IF_UNKNOWN = 0.8

# Weight of the parent level's prior, as a pseudo-count of texts.
SMOOTHING = 5.0

# Prior probability that a declared language is correct, before updating from the corpus.
DECLARATION_ACCURACY = 0.9

# Space-separated TLDs associated with each language.
TLDS_BY_LANGUAGE = {
    "de": "at de",
    "en": "au gov nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr",
    "it": "it",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

NON_CONTENT_PATTERN = (
    r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav|footer|aside)\b.*?(?:</\1\s*>|\z)"
)
MARKUP_PATTERN = r"<[^<>]*+>|&#?\w{1,32};"
DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?\blang\s*=\s*["']?([a-z]{2,3})\b""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\bcontent\s*=\s*["']?([a-z]{2,3})\b""",
)
HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:]+)"
DOMAIN_PATTERN = r"([^.]+\.(?:(?:ac|co|com|gov|net|org)\.[a-z]{2}|[^.]+))$"


class NgramModel:
    """Log likelihoods of hashed byte n-grams for each of the ``languages``, followed by ``und``.

    The ``und`` class is mostly a uniform distribution, mixed with the mean of the known languages.
    """

    def __init__(self, texts: list[str], labels: list[str]):
        self.languages = sorted(set(labels) - {UNDETERMINED})
        self.classes = [*self.languages, UNDETERMINED]
        self._table = np.zeros((len(self.classes), 1 << NGRAM_HASH_BITS), np.float32)
        for row, language in zip(self._table[:-1], self.languages, strict=True):
            language_texts = [
                text
                for text, label in zip(texts, labels, strict=True)
                if label == language
            ]
            counts = np.bincount(
                _hash_ngrams(pa.array(language_texts, pa.string()))[0],
                minlength=len(row),
            )
            row[:] = counts / max(1, counts.sum())
            self._table[-1] += row / len(self.languages)
        for row, language in zip(self._table, self.classes, strict=True):
            novel_prob = (
                NOVEL_PROB_IF_UNKNOWN
                if language == UNDETERMINED
                else NOVEL_PROB_IF_KNOWN
            )
            # Adjacent n-grams overlap, so divide by their length to avoid overcounting evidence.
            row[:] = (
                np.log((1 - novel_prob) * row + novel_prob / len(row)) / NGRAM_BYTES
            )
        self._table -= self._table.max(axis=0)

    def log_likelihoods(self, texts: pa.Array) -> pa.Array:
        ngrams, offsets = _hash_ngrams(texts)
        class_scores = [
            batches.reduce_segments(np.add, row.take(ngrams), offsets, 0)
            for row in self._table
        ]
        flat_scores = np.array(class_scores, float).T.ravel()
        return batches.to_list_array(
            flat_scores, np.arange(len(texts) + 1) * len(self.classes)
        )

    def suffixes(self, language: str) -> list[str]:
        """Return the TLDs associated with one of the ``classes``."""
        codes = (
            TLDS_BY_LANGUAGE.keys() - self.languages
            if language == UNDETERMINED
            else {language}
        )
        return sorted(
            suffix
            for code in codes
            for suffix in TLDS_BY_LANGUAGE.get(code, "").split()
        )


def fit(
    documents: DataFrame,
    max_per_language: int = 500,
    max_chars: int = 10_000,
    max_languages: int = 100,
) -> NgramModel:
    """Fit a model on at most ``max_per_language`` texts per ``lang``, each up to ``max_chars`` long.

    Only the ``max_languages`` most common languages are modelled, at 1 MB each; the rest are unknown.
    """
    labels = documents.select("doc_id", col("lang").alias("label"))
    counts = labels.filter(col("label") != UNDETERMINED).groupBy("label").count()
    top_languages = [
        row.label for row in counts.orderBy(desc("count"), "label").take(max_languages)
    ]
    labels = labels.filter(col("label").isin(top_languages))
    return NgramModel(*examples.sample(documents, labels, max_per_language, max_chars))


def parse_pages(pages: DataFrame) -> DataFrame:
    """Add each page's visible ``text``, ``declared`` language and ``host``.

    Existing columns with these names are replaced. Each page is parsed independently and in full,
    so duplicate rows and all other columns are preserved. Empty input produces empty output.
    """
    html = col("html")
    declared = (
        nullif(regexp_extract(html, pattern, 1), lit(""))
        for pattern in DECLARATION_PATTERNS
    )
    return pages.withColumns(
        {
            "text": regexp_replace(
                regexp_replace(html, NON_CONTENT_PATTERN, " "), MARKUP_PATTERN, " "
            ),
            "declared": lower(coalesce(*declared)),
            "host": nullif(
                regexp_extract(lower(trim("url")), HOST_PATTERN, 1), lit("")
            ),
        }
    )


def identify_languages(
    df: DataFrame, model: NgramModel, keep_cols: list[str]
) -> DataFrame:
    """Return ``keep_cols`` plus ``language``, ``confidence`` and the text-only ``text_language``.

    The input must have ``text``, ``declared`` and ``host`` columns; nulls contribute no evidence.
    Texts are scored in full, and ``text_language`` is null for a text without letters. Ties are
    broken alphabetically by code, with ``und`` last. Duplicate rows are all counted and preserved.

    An unsupported language is labelled ``und`` unless the declaration and the TLD agree on its code.
    In that case, the confidence is still the posterior of the ``und`` class. A model with no
    languages returns ``und`` with confidence 0. Empty input produces empty output.
    """
    output_cols = {"language", "confidence", "text_language"}
    passthrough = struct(
        *(name for name in keep_cols if name not in output_cols)
    ).alias("kept")
    if not model.languages:
        return df.select(passthrough).select(
            "kept.*",
            lit(UNDETERMINED).alias("language"),
            lit(0.0).alias("confidence"),
            lit(None).cast("string").alias("text_language"),
        )
    evidence = scratch.materialize(_score_texts(df, model, passthrough), "evidence")
    languages = lit(model.classes)
    output_labels = array_append(
        lit(model.languages), coalesce("other_name", lit(UNDETERMINED))
    )
    context_scores = zip_with(
        "prior", _declaration_likelihoods(evidence, model), lambda a, b: log(a * b)
    )
    return (
        _with_prior(evidence, model)
        .withColumn("fused", zip_with("text", context_scores, lambda a, b: a + b))
        .withColumn("posterior", _softmax(col("fused")))
        .select(
            "kept.*",
            output_labels[_argmax("posterior")].alias("language"),
            array_max("posterior").alias("confidence"),
            when(array_max("votes") > 0, languages[_argmax("text")]).alias(
                "text_language"
            ),
        )
    )


def _hash_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hashes of the space-padded texts and each text's offset into them."""
    data, offsets = batches.to_byte_buffer(
        pc.binary_join_element_wise("", pc.utf8_lower(texts), "", " ")
    )
    data = LETTER_BYTE_TABLE.take(data)
    # Collapse runs of whitespace, such as those left by stripping markup.
    keep_mask = np.ones(len(data), bool)
    keep_mask[1:] = (data[1:] > ord(" ")) | (data[:-1] > ord(" "))
    keep_mask[offsets[:-1]] = True
    offsets = batches.sizes_to_offsets(
        np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int64)
    )
    data = np.concatenate([data[keep_mask], np.zeros(NGRAM_BYTES, np.uint8)])

    ngram_counts = np.maximum(np.diff(offsets) - (NGRAM_BYTES - 1), 0)
    windows = np.ndarray(len(data) - NGRAM_BYTES, "<u4", data, strides=1)
    is_within_text = np.ones(len(windows), bool)
    is_within_text[
        batches.spans(offsets[:-1] + ngram_counts, np.diff(offsets) - ngram_counts)
    ] = False
    hashes = windows[is_within_text] * np.uint32(0x9E3779B1) >> np.uint32(
        32 - NGRAM_HASH_BITS
    )
    return hashes.astype(np.intp), batches.sizes_to_offsets(ngram_counts)


def _score_texts(df: DataFrame, model: NgramModel, passthrough: Column) -> DataFrame:
    """Compute each row's text log likelihoods and ``votes``, its text-only posterior."""
    log_likelihoods = batches.apply_text_udf(
        df.sparkSession, model.log_likelihoods, "array<double>", col("text")
    )
    host = coalesce(regexp_replace("host", r"^www\.|\.$", ""), lit(""))
    is_informative = array_min("text") < 0
    zero_votes = lit([0.0] * len(model.classes))
    declared = col("declared")
    suffix = regexp_extract(host, r"\.([^.]+)$", 1)
    declared_class = when(declared.isin(model.languages), declared)
    unsupported = sorted(TLDS_BY_LANGUAGE.keys() - model.languages)
    language_tlds = [
        f"{code}.{tld}"
        for code in unsupported
        for tld in TLDS_BY_LANGUAGE[code].split()
    ]
    return df.select(
        passthrough,
        log_likelihoods.alias("text"),
        declared_class.when(declared != "", UNDETERMINED).alias("declared"),
        when(concat(declared, lit("."), suffix).isin(language_tlds), declared).alias(
            "other_name"
        ),
        host.alias("host"),
        regexp_extract(host, DOMAIN_PATTERN, 1).alias("domain"),
        suffix.alias("suffix"),
    ).withColumn(
        "votes", when(is_informative, _softmax(col("text"))).otherwise(zero_votes)
    )


def _declaration_likelihoods(evidence: DataFrame, model: NgramModel) -> Column:
    """Return P(declared language | class) for each row. Collects at most one row per class."""
    n = len(model.classes)
    counts = SMOOTHING * np.where(
        np.eye(n), DECLARATION_ACCURACY, (1 - DECLARATION_ACCURACY) / (n - 1)
    )
    declared_df = evidence.dropna(subset="declared")
    for declared, votes in _sum_votes_by(declared_df, model, "declared").collect():
        counts[model.classes.index(declared)] += votes
    likelihoods = (counts / counts.sum(axis=0)).tolist()
    cases = (
        when(col("declared") == language, lit(row))
        for language, row in zip(model.classes, likelihoods, strict=True)
    )
    return coalesce(*cases, lit([1.0] * n))


def _with_prior(evidence: DataFrame, model: NgramModel) -> DataFrame:
    """Add a hierarchical ``prior``, excluding each row's own votes to avoid counting its text twice."""
    levels = ["suffix", "domain", "host"]
    host_votes = scratch.materialize(_sum_votes_by(evidence, model, *levels), "hosts")
    corpus_votes = _sum_votes_by(host_votes, model).first()["votes"]
    totals = host_votes.withColumnRenamed("votes", "host_votes")
    for level in levels[:-1]:
        level_votes = _sum_votes_by(host_votes, model, level).withColumnRenamed(
            "votes", f"{level}_votes"
        )
        totals = scratch.skew_aware_join(totals, level_votes, [level])
    df = scratch.skew_aware_join(evidence, totals.drop(*levels[:-1]), ["host"])

    def smooth_prior(votes: Column, parent_prior: Column, is_known: Column) -> Column:
        other_votes = zip_with(
            votes, "votes", lambda total, own: greatest(total - own, lit(0.0))
        )
        smoothed = zip_with(
            other_votes, parent_prior, lambda count, prob: count + SMOOTHING * prob
        )
        return when(is_known, _normalise_weights(smoothed)).otherwise(parent_prior)

    uniform = lit([1 / len(model.classes)] * len(model.classes))
    df = df.withColumn("prior", smooth_prior(lit(corpus_votes), uniform, lit(True)))
    tld_weights = _build_class_array(
        model,
        lambda k: col("suffix").isin(model.suffixes(model.classes[k])).cast("double")
        + col("prior")[k] / SMOOTHING,
    )
    df = df.withColumn("prior", _normalise_weights(tld_weights))
    for level in levels:
        prior = smooth_prior(col(f"{level}_votes"), col("prior"), col(level) != "")
        df = df.withColumn("prior", prior)
    return df


def _sum_votes_by(df: DataFrame, model: NgramModel, *keys: str) -> DataFrame:
    sums = _build_class_array(
        model, lambda k: coalesce(F.sum(col("votes")[k]), lit(0.0))
    )
    return df.groupBy(*keys).agg(sums.alias("votes"))


def _build_class_array(
    model: NgramModel, column_for_class: Callable[[int], Column]
) -> Column:
    return array(*map(column_for_class, range(len(model.classes))))


def _normalise_weights(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        total = aggregate(values, lit(0.0), lambda acc, weight: acc + weight)
        return zip_with(
            values,
            array_repeat(total, size(values)),
            lambda weight, divisor: weight / divisor,
        )

    return transform(array(weights), divide_by_sum)[0]


def _softmax(logits: Column) -> Column:
    max_logits = array_repeat(array_max(logits), size(logits))
    return _normalise_weights(
        zip_with(logits, max_logits, lambda x, x_max: exp(x - x_max))
    )


def _argmax(col_name: str) -> Column:
    return (array_position(col_name, array_max(col_name)) - 1).cast("int")
