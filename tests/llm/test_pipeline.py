"""End-to-end tests for the five pipeline stages on injected and edge-case documents."""

import numpy as np
import pytest
from pyspark.sql.functions import inline, length
from tokenizers import Tokenizer

import corpus_pipeline
from ratelab.llm import queries, tokens
from tests.llm import corpus

WORDS = corpus.generate_words(100, 120)

# Synthetic test data, including the toxic terms and the email address.
INJECTED_ROWS = [
    (100, " ".join(WORDS)),
    (101, " ".join(WORDS)),
    (102, " ".join([*WORDS[:60], "edited", *WORDS[61:]])),
    (103, " ".join(corpus.generate_words(103, 120)).upper()),
    (104, " ".join([*corpus.generate_words(104, 120), "idiot", "moron"])),
    (105, " ".join([*corpus.generate_words(105, 120), "jo.81@mail7.example.com"])),
]


@pytest.fixture(scope="module")
def planted(spark):
    df = corpus.documents(spark, [*corpus.EDGE_CASE_ROWS, *INJECTED_ROWS])
    return df.withColumn("n_chars", length("text").cast("long"))


def packed_ids(sequences_df):
    return corpus.sort_rows(
        (
            part.doc_id,
            part.piece,
            np.frombuffer(ids, "<u4", part.length, 4 * part.offset).tolist(),
        )
        for ids, pieces in sequences_df.select("ids", "pieces").collect()
        for part in pieces
    )


def reference_token_ids(documents_df):
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path(queries.WORD_VOCABULARY))
    pieces = []
    for doc_id, text in documents_df.select("doc_id", "text").collect():
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        pieces += [
            (doc_id, i // 2048, ids[i : i + 2048]) for i in range(0, len(ids), 2048)
        ]
    return corpus.sort_rows(pieces)


def test_each_stage_produces_expected_output(
    spark, planted, medium_data, tmp_path, caplog
):
    df, doc_ids_by_stage = planted, {}
    for name, stage in corpus_pipeline.STAGES:
        assert df.dtypes == planted.dtypes
        stage(spark, df, medium_data).write.parquet(f"{tmp_path}/{name}")
        df = spark.read.parquet(f"{tmp_path}/{name}")
        flat_df = df.select(inline("pieces")) if name == "packing" else df
        doc_ids_by_stage[name] = sorted(
            {row.doc_id for row in flat_df.select("doc_id").collect()}
        )
    assert doc_ids_by_stage == {
        "quality": [7, 100, 101, 102, 104, 105],
        "toxicity": [7, 100, 101, 102, 105],
        "near_duplicates": [7, 100, 105],
        "personal_data": [7, 100, 105],
        "packing": [7, 100, 105],
    }
    masked_row = (
        spark.read.parquet(f"{tmp_path}/personal_data").filter("doc_id = 105").first()
    )
    assert "jo.81" not in masked_row.text and masked_row.n_chars == len(masked_row.text)
    assert "public key" in caplog.text
    assert packed_ids(df) == reference_token_ids(
        spark.read.parquet(f"{tmp_path}/personal_data")
    )


def test_downstream_stages_handle_edge_case_rows(spark, odd_documents, medium_data):
    rows = corpus.sort_rows(odd_documents.collect())
    non_toxic_df = corpus_pipeline.drop_toxic(spark, odd_documents, medium_data)
    assert corpus.sort_rows(non_toxic_df.collect()) == rows
    deduped_df = corpus_pipeline.drop_near_duplicates(spark, odd_documents, medium_data)
    assert corpus.sort_rows(deduped_df.collect()) == corpus.sort_rows(set(rows))
    sequences_df = corpus_pipeline.pack_sequences(spark, odd_documents, medium_data)
    assert packed_ids(sequences_df) == reference_token_ids(odd_documents)


def test_pii_stage_leaves_edge_case_rows_unchanged(spark, odd_documents, medium_data):
    result_df = corpus_pipeline.replace_personal_data(spark, odd_documents, medium_data)
    assert corpus.sort_rows(result_df.collect()) == corpus.sort_rows(
        odd_documents.collect()
    )


def test_empty_input_returns_no_sequences(spark, medium_data, tmp_path):
    for table in ("documents", "labels"):
        queries.read(spark, medium_data, table).limit(0).write.parquet(
            f"{tmp_path}/{table}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
