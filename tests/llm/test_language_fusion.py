"""Tests for evidence fusion against a reference implementation and on unseen languages."""

import numpy as np
import pyarrow as pa
import pytest

from ratelab.llm import language, queries
from tests.llm import corpus

SCHEMA = "n int, text string, declared string, host string"

# These texts and all hostnames below are synthetic.
TRAINING_TEXTS = {
    "de": "der hund und die katze sind nicht hier",
    "en": "the dog and the cat are not here",
}
ITALIAN = (
    "Oggi gli uccelli cinguettano nella piazza, perché ogni ragazzo gioca con gli amici. "
    * 3
)
RUSSIAN = "Сегодня на площади поют птицы, а дети играют со своими друзьями. " * 3


@pytest.fixture(scope="module")
def model():
    return language.NgramModel(list(TRAINING_TEXTS.values()), list(TRAINING_TEXTS))


def identified(spark, rows, model):
    df = spark.createDataFrame([(n, *row) for n, row in enumerate(rows)], SCHEMA)
    return sorted(language.identify_languages(df, model, ["n"]).collect())


def normalize_weights(weights):
    return weights / weights.sum()


def reference_posteriors(rows, model):
    """Yield each row's posterior distribution, using a leave-one-out prior."""
    log_probs = model.log_likelihoods(
        pa.array([text or "" for text, _, _ in rows])
    ).to_pylist()
    votes = [
        normalize_weights(np.exp(scores)) * (min(scores) < 0) for scores in log_probs
    ]
    declared = [{"de": 0, "en": 1, None: None}.get(lang, 2) for _, lang, _ in rows]
    hosts = [host.split(".") if host else [] for *_, host in rows]
    confusion = 5 * np.where(np.eye(3), 0.9, 0.05)
    for declared_class, vote in zip(declared, votes):
        if declared_class is not None:
            confusion[declared_class] += vote
    for i, host in enumerate(hosts):
        other_indices = [j for j in range(len(rows)) if j != i]
        prior = normalize_weights(sum(votes[j] for j in other_indices) + 5 / 3)
        prior = normalize_weights(
            prior / 5 + [host[-1:] == [suffix] for suffix in ("de", "uk", "it")]
        )
        for depth in range(1, len(host) + 1):
            domain_votes = [
                votes[j] for j in other_indices if hosts[j][-depth:] == host[-depth:]
            ]
            prior = normalize_weights(sum(domain_votes) + 5 * prior)
        declared_likelihood = (
            1 if declared[i] is None else confusion[declared[i]] / confusion.sum(axis=0)
        )
        yield normalize_weights(np.exp(log_probs[i]) * declared_likelihood * prior)


def test_fusion_matches_reference_implementation(spark, model):
    rng = np.random.default_rng(0)
    texts = [None, "", "12 + 3", "der hund", "the cat", "die dog", "hier", "птицы поют"]
    hosts = [
        None,
        "a.one.de",
        "b.one.de",
        "a.two.de",
        "a.one.uk",
        "a.one.it",
        "a.one.org",
    ]
    choices = (texts, [None, "de", "en", "fi"], hosts)
    rows = [
        tuple(values[rng.integers(len(values))] for values in choices)
        for _ in range(80)
    ]
    expected = np.array(list(reference_posteriors(rows, model)))
    actual = identified(spark, rows, model)
    assert [row.language for row in actual] == [
        model.classes[k] for k in expected.argmax(axis=1)
    ]
    assert [row.confidence for row in actual] == pytest.approx(expected.max(axis=1))


def test_tie_resolves_to_first_language_code(spark, model):
    [row] = identified(spark, [(None, None, None)], model)
    assert (row.language, row.confidence) == ("de", pytest.approx(1 / 3))


def test_unseen_language_requires_matching_declared_language_and_tld(
    spark, medium_data
):
    rows = [
        (ITALIAN, "it", "esempio.it"),
        (RUSSIAN, "ru", "primer.ru"),
        (ITALIAN, None, "example.com"),
        (RUSSIAN, "en", "example.com"),
        (RUSSIAN, "it", "primer.ru"),
    ]
    actual = identified(
        spark, rows, language.fit(queries.read(spark, medium_data, "documents"))
    )
    assert [row.language for row in actual] == ["it", "ru", "und", "und", "und"]
    assert {row.text_language for row in actual} == {"und"}


def test_fit_uses_only_most_frequent_languages(spark, no_documents):
    langs = ["fr", "fr", "und", "und", "und", "es", "de", None]
    rows = [
        (n, " ".join(corpus.generate_words(n, 5)), lang) for n, lang in enumerate(langs)
    ]
    documents_df = spark.createDataFrame(rows, f"{corpus.COLUMNS}, lang string")
    assert language.fit(documents_df, max_languages=2).languages == ["de", "fr"]
    assert language.fit(no_documents.withColumnRenamed("key", "lang")).languages == []
