"""Test the toxicity and language classifiers against brute-force references and held-out data."""

import collections
import itertools
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from ratelab.llm import examples, language, queries, string_kernel, toxicity
from tests.llm import corpus

# Synthetic test data: benign sentences, with an insult inserted into every third one.
INSULTS = ["idiot", "moron", "stupid", "worthless"]
LOOKALIKES = ["idiom", "morning", "study"]
SENTENCES = [
    " ".join(
        corpus.generate_words(n, 6)
        + [INSULTS[n % 4]] * (n % 3 == 0)
        + LOOKALIKES[n % 5 :]
    )
    for n in range(300)
]


@pytest.fixture(scope="module")
def toxicity_model():
    return toxicity.fit_toxicity_model(SENTENCES, np.arange(300) % 3 == 0)


@pytest.fixture(scope="module")
def language_model(spark, medium_data):
    return language.fit(
        queries.read(spark, medium_data, "documents").where("doc_id % 5 != 0")
    )


def subsequences(word):
    padded = f"^{word}$"
    weights = collections.Counter()
    for a, b, c in itertools.combinations(range(len(padded)), 3):
        if c - a - 2 <= string_kernel.MAX_SKIPPED:
            weights[padded[a], padded[b], padded[c]] += string_kernel.DECAY ** (
                c - a - 2
            )
    norm = math.hypot(*weights.values())
    return collections.Counter(
        {feature: weight / norm for feature, weight in weights.items()}
    )


def test_kernel_matches_definition():
    words = ["a", "idiot", "idxiot", "ididid", "aaaaaaa", "größe", "grosse"]
    vectors = list(map(subsequences, words))
    expected = [
        [sum(x[f] * y[f] for f in x) ** string_kernel.DEGREE for y in vectors]
        for x in vectors
    ]
    actual = string_kernel.LandmarkKernel(words).kernel(words, np.eye(len(words)))
    np.testing.assert_allclose(actual, expected, atol=1e-6)


def reference_kernel(left_words, right_words):
    rows, columns = (
        list(map(subsequences, words)) for words in (left_words, right_words)
    )
    dot_products = [[sum(x[f] * y[f] for f in x) for y in columns] for x in rows]
    return np.array(dot_products) ** string_kernel.DEGREE


def test_svm_matches_dual_solution_on_nystroem_kernel():
    benign = sorted({*LOOKALIKES, *corpus.generate_words(0, 20)})
    svm = toxicity._fit_word_svm(INSULTS, benign, n_landmarks=12, n_shown=len(benign))
    obfuscated = [
        f"{word[:i]}x{word[i:]}" for word in INSULTS for i in range(1, len(word))
    ]
    words = INSULTS + obfuscated + benign
    landmarks = svm.landmarks.words
    labels = np.array([-1 if word in benign else 1 for word in words])
    cross_kernel = reference_kernel(words, landmarks)
    gram = (
        cross_kernel
        @ np.linalg.pinv(reference_kernel(landmarks, landmarks))
        @ cross_kernel.T
        + 1
    )

    alphas = np.zeros(len(words))
    for i in list(range(len(words))) * 5000:
        gradient = (
            labels[i] * gram[i] @ (alphas * labels) - 1 + alphas[i] / toxicity.PENALTY
        )
        alphas[i] = max(0, alphas[i] - gradient / (gram[i, i] + 1 / toxicity.PENALTY))
    np.testing.assert_allclose(
        svm.margins(pa.array(words)), gram @ (alphas * labels), atol=1e-3
    )


def test_toxicity_scores_match_per_word_reference(toxicity_model):
    svm, expected = toxicity_model.machine, []
    for words in map(str.split, SENTENCES[:12]):
        margins = reference_kernel(words, svm.landmarks.words) @ svm.weights + svm.bias
        n_suspect = sum(min(max(margin + 0.5, 0), 1) for margin in margins)
        length_feature = min(n_suspect, 1) * math.log1p(len(words))
        features = [min(max(*margins, -1), 1), math.log1p(n_suspect), length_feature, 1]
        expected.append(1 / (1 + math.exp(-toxicity_model.line @ features)))
    np.testing.assert_allclose(
        toxicity_model.score(pa.array(SENTENCES[:12])), expected, atol=1e-3
    )


def test_flags_obfuscated_insults_but_not_lookalikes(toxicity_model):
    toxic = [
        "IDIOT!",
        "i.d.i.o.t",
        "i d i o t",
        "1d10t",
        "idiiot",
        "mo-ron",
        "stuzpid",
        "you,moron",
    ]
    benign = [
        "idiom",
        "good morning",
        "a study",
        "",
        " ".join(corpus.generate_words(0, 5000)),
    ]
    texts = [f"kalo {text} mine" for text in toxic] + [f"{benign[-1]} moron", *benign]
    flagged = toxicity_model.score(pa.array(texts)).to_numpy() >= 0.5
    assert flagged.tolist() == [True] * (len(toxic) + 1) + [False] * len(benign)


def test_toxicity_handles_edge_cases_and_empty_input(
    odd_documents, no_documents, toxicity_model
):
    scores = [
        row.score for row in toxicity.score(odd_documents, toxicity_model).collect()
    ]
    assert len(scores) == len(corpus.EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for score in scores
    )
    assert (
        toxicity.accepted(odd_documents, toxicity_model).columns
        == odd_documents.columns
    )
    assert toxicity.score(no_documents, toxicity_model).collect() == []


def test_fit_on_long_texts_returns_usable_model_or_raises(spark):
    documents_df = corpus.documents(spark, list(enumerate(SENTENCES)))
    labels_df = documents_df.selectExpr("doc_id", "int(doc_id % 3 = 0) AS toxic")
    model = toxicity.fit(documents_df, labels_df, max_chars=10)
    assert (
        model.score(pa.array(["kalo idiot", "kalo"])).to_numpy() >= 0.5
    ).tolist() == [1, 0]
    with pytest.raises(ValueError, match="too long for the sample"):
        toxicity.fit(documents_df, labels_df, per_label=2, max_chars=10)


@pytest.mark.parametrize(
    "labels, is_toxic", [([], False), ([False], False), ([True, True], True)]
)
def test_model_is_constant_without_both_classes(labels, is_toxic):
    model = toxicity.fit_toxicity_model(
        ["some text"] * len(labels), np.array(labels, bool)
    )
    assert (model.score(pa.array(["", "idiot"])).to_numpy() >= 0.5).tolist() == [
        is_toxic
    ] * 2


def test_sample_is_bounded_and_skips_unusable_examples(spark):
    rows = [
        (1, None),
        (2, "both"),
        (3, "both"),
        (4, "x" * 99),
        (5, "fine"),
        (None, "no id"),
    ]
    rows += [(n, f"text {n}") for n in range(10, 40)]
    labels = [(1, 0), (2, 0), (3, 1), (4, 0), (5, 1), (5, 1), (None, 1), (10, None)]
    labels += [(n, 2) for n in range(11, 40)]
    labels_df = spark.createDataFrame(labels, "doc_id long, label int")
    texts, sampled_labels = examples.sample(
        corpus.documents(spark, rows), labels_df, 5, max_chars=20
    )
    assert texts[0] == "fine" and sampled_labels == [1, 2, 2, 2, 2, 2]


def test_held_out_toxicity_accuracy_and_recall(spark, medium_data):
    scored_df = queries.toxicity_scores(spark, medium_data).where("held_out")
    predictions = scored_df.join(
        queries.read(spark, medium_data, "labels"), "doc_id"
    ).toPandas()
    assert (predictions.predicted == predictions.toxic).mean() > 0.95
    assert predictions.query("toxic == 1").predicted.mean() > 0.75


def test_held_out_language_accuracy(spark, medium_data, language_model):
    held_out_df = queries.read(spark, medium_data, "documents").where("doc_id % 5 = 0")
    input_df = held_out_df.withColumns(
        {"host": col("source"), "declared": lit(None).cast("string")}
    )
    predictions = language.identify_languages(
        input_df, language_model, ["lang"]
    ).toPandas()
    assert (
        len(predictions) == 200
        and (predictions.language == predictions.lang).mean() > 0.97
    )


def test_falls_back_to_markup_and_url_only_when_text_is_inconclusive(
    spark, medium_data, language_model
):
    documents_df = queries.read(spark, medium_data, "documents").where(
        "n_chars BETWEEN 500 AND 900"
    )
    text_by_lang = dict(documents_df.groupBy("lang").agg(F.min("text")).collect())
    cases = [
        ("fr", "http://a.example.com/", f'<html lang="de"><p>{text_by_lang["fr"]}</p>'),
        (
            "de",
            "http://b.example.org/",
            '<HTML LANG="de-AT"><script>the of and to the</script>',
        ),
        ("es", "https://user@SHOP.example.es:8080/x", None),
        ("fr", "https://www.blog.site.net/empty", "<html></html>"),
        ("fr", "https://new.site.net/", ""),
        ("en", None, None),
    ]
    cases += [("fr", "https://blog.site.net/", text_by_lang["fr"])] * 10
    cases += [("de", "https://other.org/", f'<html lang="de">{text_by_lang["de"]}')] * 5
    cases += [("en", f"https://host{n}.net/", text_by_lang["en"]) for n in range(30)]
    pages_df = spark.createDataFrame(cases, "expected string, url string, html string")
    parsed_df = language.parse_pages(
        pages_df.withColumns({"text": lit(1), "prior": lit(1)})
    )
    actual = language.identify_languages(
        parsed_df, language_model, ["expected", "prior"]
    ).collect()
    assert (
        len(actual) == len(cases)
        and [row for row in actual if row.language != row.expected] == []
    )
    assert sum(row.text_language is None for row in actual) == 5


def test_language_id_handles_edge_cases_and_empty_input(
    odd_documents, no_documents, language_model
):
    def identify(documents_df, model):
        input_df = documents_df.withColumns(
            {"host": col("key"), "declared": lit("tlh")}
        )
        return language.identify_languages(input_df, model, ["doc_id"]).collect()

    actual = identify(odd_documents, language_model)
    assert len(actual) == len(corpus.EDGE_CASE_ROWS) and all(
        0 < row.confidence <= 1 for row in actual
    )
    assert identify(no_documents, language_model) == []
    assert {
        row.language for row in identify(odd_documents, language.NgramModel([], []))
    } == {"und"}
