"""Test collocations against brute-force n-gram counts in plain Python. All texts are synthetic."""

import collections
import random
import re

import duckdb
import pytest
from pyspark.sql.functions import array, col, lit

from ratelab.llm import collocations, queries, queries_sql, scratch, stripes
from tests.comparing import assert_same_table
from tests.llm import corpus

TEXT_FRAGMENTS = [
    "a",
    "A",
    "b",
    "c",
    "É",
    "é",
    "\x00",
    "￿",
    "🙂",
    "x\xa0y",
    ",",
    "b.",
    "\n",
    "c\tc",
]
TEXT_FRAGMENTS += ["one Two three four five six", "New York", "two three", "\x0b", "?!"]


def make_multilingual_documents(spark, rows):
    languages = array(lit("en"), lit("en"), lit(None), lit("und"), lit(""))
    return corpus.documents(spark, rows).withColumn(
        "lang", languages[col("doc_id") % 5]
    )


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(90))))
        for n in range(60)
    ]
    return (
        make_multilingual_documents(spark, rows + corpus.EDGE_CASE_ROWS)
        .repartition(3)
        .cache()
    )


def count_ngrams(documents, max_words):
    counts = collections.defaultdict(collections.Counter)
    for lang, text in documents.select("lang", "text").collect():
        lang_counts = counts["und" if lang is None else lang]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = tuple(re.findall(r"[^ \t]+", segment))
            for start in range(len(words)):
                ends = range(start, min(start + max_words, len(words)) + 1)
                lang_counts.update(words[start:end] for end in ends)
    return counts


def brute_force_collocations(
    documents, min_count, max_words, subsumption_percent, top_n
):
    for lang, freq in count_ngrams(documents, max_words).items():
        candidates = {
            words: count
            for words, count in freq.items()
            if len(words) > 1 and count >= min_count
        }
        subsumed = {
            ngram[start:end]
            for ngram, count in candidates.items()
            for start in range(len(ngram))
            for end in range(start + 2, len(ngram) + 1)
            if end - start < len(ngram)
            and 100 * count >= subsumption_percent * freq[ngram[start:end]]
        }
        scored = []
        for words in candidates.keys() - subsumed:
            splits = [(freq[words[:k]], freq[words[k:]]) for k in range(1, len(words))]
            scores = [
                1000 * freq[words] * freq[()] // (left * right)
                for left, right in splits
            ]
            weakest_split = splits[scores.index(min(scores))]
            scored.append(
                (" ".join(words), freq[words], *weakest_split, freq[()], min(scores))
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        yield from ((lang, rank, *row) for rank, row in enumerate(scored[:top_n], 1))


@pytest.mark.parametrize("settings", [(3, 5, 100, 2000), (2, 3, 60, 25)])
def test_collocations_match_brute_force(documents, settings):
    actual_df = collocations.top(
        collocations.mine(documents, *settings[:3]), settings[3]
    )
    expected = list(brute_force_collocations(documents, *settings))
    assert len(expected) > 70
    assert corpus.sort_rows(actual_df.collect()) == corpus.sort_rows(expected)


def test_counts_are_exact_with_split_stripes_multistage_shuffle_and_saturated_filter(
    documents, monkeypatch
):
    monkeypatch.setattr(stripes, "FAN_OUT", 3)
    monkeypatch.setattr(
        stripes, "BUCKET_TEXT_BYTES", scratch.count_text_bytes(documents) // 14
    )
    assert stripes._strides(14) == [6, 3, 1]
    monkeypatch.setattr(stripes, "MAX_FILTER_WORDS", 1)
    rows = stripes.count(
        documents, max_words=3, min_count=4, band_occurrences=20
    ).collect()
    totals = collections.Counter()
    extensions = collections.Counter()
    for row in rows:
        prefix = tuple(row.prefix.split(" ")[: row.n_words])
        totals[row.lang, prefix] += row.total
        extensions.update(
            {(row.lang, (*prefix, word)): n for word, n in row.next.items()}
        )
    counts = count_ngrams(documents, 3).items()
    frequent = {
        (lang, words): n for lang, freq in counts for words, n in freq.items() if n >= 4
    }
    assert totals == {key: n for key, n in frequent.items() if len(key[1]) < 3}
    assert extensions == {key: n for key, n in frequent.items() if key[1]}
    assert sum((row.lang, row.prefix) == ("en", "a") for row in rows) > 1


def test_scores_are_exact_beyond_64_bits(spark):
    count = 3 * 10**12 + 1
    total = 10**14 + 7
    left = 3 * 10**12 + 2
    right = 10**13 + 1
    actual = (
        spark.range(1)
        .select(collocations.score(*map(lit, (count, total, left, right))))
        .first()
    )
    assert actual == (1000 * count * total // (left * right),)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, " .\n")]])
def test_input_without_words_returns_no_collocations(spark, rows):
    assert (
        collocations.top(
            collocations.mine(make_multilingual_documents(spark, rows)), 5
        ).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium_data):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{medium_data}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(queries_sql.TOP_COLLOCATIONS).to_arrow_table()
    assert expected.num_rows
    assert_same_table(queries.top_collocations(spark, medium_data), expected)
