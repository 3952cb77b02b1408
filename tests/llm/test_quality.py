"""Tests for quality metrics against SQL, policies against labels, ablations against brute force."""

import duckdb
import pytest

from ratelab.llm import quality, queries, queries_sql
from tests.llm import corpus

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]
CLEAN_TEXT = " ".join(corpus.generate_words(1, 80))


@pytest.fixture(scope="module")
def medium_ledger(spark, medium_data):
    return queries.quality_ledger(spark, medium_data).toArrow()


def run_reference_sql(table):
    with duckdb.connect() as conn:
        conn.register("documents", table)
        return corpus.sort_rows(conn.sql(queries_sql.BASE_QUALITY).fetchall())


def test_metrics_match_reference_sql_on_edge_case_rows(odd_documents):
    ledger_df = quality.ledger(odd_documents)
    assert corpus.has_no_python_udfs(ledger_df)
    actual = ledger_df.select(*BASE_COLUMNS, ~quality.BASE_POLICY.keeps()).collect()
    assert corpus.sort_rows(actual) == run_reference_sql(
        odd_documents.select("doc_id", "text").toArrow()
    )


def test_metrics_match_reference_sql_on_sample_documents(
    spark, medium_data, medium_ledger
):
    actual = zip(
        *medium_ledger.select([*BASE_COLUMNS, "base_failed"]).to_pydict().values(),
        strict=True,
    )
    assert corpus.sort_rows(actual) == run_reference_sql(
        queries.read(spark, medium_data, "documents").toArrow()
    )


def test_standard_policy_agrees_with_labels(spark, medium_data, medium_ledger):
    labels_pdf = queries.read(spark, medium_data, "labels").toPandas()
    joined_pdf = medium_ledger.to_pandas().query("not base_failed").merge(labels_pdf)
    assert joined_pdf.query("quality == 1").kept.mean() > 0.99
    assert joined_pdf.query("quality == 0").kept.mean() < 0.1


def test_each_rule_violation_sets_only_its_failure_bit(spark):
    words = CLEAN_TEXT.split()
    violations = {
        "too_short": "few words",
        "symbols": "## ".join(words),
        "letterless_words": " 42 ".join(words),
        "shouting": CLEAN_TEXT.upper(),
        "odd_word_length": " ".join(word * 5 for word in words),
        "bullet_lines": "\n".join(
            "• " + " ".join(words[i : i + 8]) for i in range(0, 80, 8)
        ),
        "ellipsis_lines": "...\n".join(words),
        "placeholders": f"Lorem ipsum {CLEAN_TEXT}",
    }
    df = corpus.documents(spark, list(enumerate([CLEAN_TEXT, *violations.values()])))
    actual = corpus.sort_rows(quality.ledger(df).select("doc_id", "failures").collect())
    assert [failures for _, failures in actual] == [
        0,
        *(quality.RULE_BITS[name] for name in violations),
    ]
    accepted_df = quality.accepted(df)
    assert accepted_df.columns == df.columns and [
        row.doc_id for row in accepted_df.collect()
    ] == [0]


def test_ablation_reports_marginal_effect_of_each_rule(spark):
    short, symbols, long = (
        quality.RULE_BITS[name] for name in ("too_short", "symbols", "too_long")
    )
    masks = [0, short, short, short | symbols, long, long | symbols]
    ledger_df = spark.createDataFrame(
        [(mask, 10) for mask in masks], "failures long, n_words long"
    )
    actual = {
        row.rule: tuple(row)[2:]
        for row in quality.compute_rule_ablation(ledger_df).collect()
    }
    assert actual["too_short"] == (True, 3, 2, 20, 0, symbols)
    assert actual["symbols"] == (True, 2, 1, 10, 0, short | long)
    assert actual["too_long"] == (False, 2, 1, 10, 0, symbols)
    assert actual["shouting"] == (True, 0, 0, 0, None, None)


def test_ablation_matches_leave_one_out_reruns(medium_ledger):
    def get_accepted_ids(excluded_rule):
        names = set(quality.STANDARD_POLICY.rules) - {excluded_rule}
        failure_sql = " OR ".join(
            f"({rule.fails_if})" for rule in quality.RULES if rule.name in names
        )
        return set(
            duckdb.from_arrow(medium_ledger).filter(f"NOT ({failure_sql})").df().doc_id
        )

    ledger_pdf = medium_ledger.to_pandas()
    accepted_ids = get_accepted_ids(None)
    assert set(ledger_pdf[ledger_pdf.kept].doc_id) == accepted_ids and set(
        ledger_pdf.policy_version
    ) == {2}
    assert ledger_pdf.deciding_rule.nunique() > 1
    for name in quality.STANDARD_POLICY.rules:
        rejected_pdf = ledger_pdf[ledger_pdf.deciding_rule == name]
        assert set(rejected_pdf.doc_id) == get_accepted_ids(name) - accepted_ids
        assert (rejected_pdf.n_decided == len(rejected_pdf)).all()


def test_empty_input_returns_empty_ablation(no_documents):
    assert quality.compute_rule_ablation(quality.ledger(no_documents)).collect() == []
