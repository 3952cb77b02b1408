"""Tests for tokenization, sequence packing and token files, using reference tokenizer libraries."""

import collections
import hashlib
import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from ratelab.llm import (
    batches,
    packing,
    pieces,
    queries,
    range_coder,
    token_files,
    tokens,
)
from tests.llm import corpus

WORD_VOCABULARY_PATH = tokens.vocabulary_path(queries.WORD_VOCABULARY)
PIECE_MODEL_PATH = tokens.vocabulary_path(queries.PIECE_MODEL)

TEXTS = st.lists(st.text(" \n\r▁abteJ.;!#0é́ßÈ×İ世🙂'<>/s") | st.text(), max_size=4)


@pytest.fixture(scope="module")
def piece_library():
    return sentencepiece.SentencePieceProcessor(model_file=PIECE_MODEL_PATH)


@pytest.fixture(scope="module")
def piece_model():
    return pieces.PieceModel(PIECE_MODEL_PATH)


@pytest.fixture(scope="module")
def word_ids():
    tokenizer = Tokenizer.from_file(WORD_VOCABULARY_PATH)
    return lambda text, eos_id: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]


@pytest.fixture(scope="module")
def word_encoder():
    return tokens.Encoder(WORD_VOCABULARY_PATH, 0)


def unpacked(ids):
    return np.frombuffer(ids, "<u4").tolist()


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_encode_matches_sentencepiece(piece_model, piece_library, texts):
    actual = piece_model.encode(pa.array(texts, pa.string()), add_end=False)
    assert actual.to_pylist() == [piece_library.encode(text) for text in texts]


def test_merge_ties_in_repeated_spaces_match_sentencepiece(piece_model, piece_library):
    texts = [" " * n + suffix for n in range(70) for suffix in ("", "the", "\r\r\r")]
    assert piece_model.encode(
        pa.array(texts), False
    ).to_pylist() == piece_library.encode(texts)


@settings(deadline=None, database=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(0, 31_999), max_size=8))
def test_decode_matches_sentencepiece(piece_model, piece_library, ids):
    actual = piece_model.decode(pa.array([ids, None, [None]], pa.list_(pa.int32())))
    assert actual.to_pylist() == [piece_library.decode(ids), "", ""]


def test_piece_round_trip_handles_edge_cases(
    spark, odd_documents, piece_library, tmp_path
):
    odd_documents.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for doc_id, text in corpus.EDGE_CASE_ROWS:
        ids = piece_library.encode(text or "", add_eos=True)
        hash_inputs = (" ".join(map(str, ids)), piece_library.decode(ids))
        expected.append(
            (
                doc_id,
                len(ids),
                *(hashlib.sha256(x.encode()).hexdigest() for x in hash_inputs),
            )
        )
    actual = queries.piece_round_trip(spark, str(tmp_path)).collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


@settings(deadline=None, database=None)
@given(texts=TEXTS)
def test_per_word_encoding_matches_full_text_encoding(word_encoder, word_ids, texts):
    actual = word_encoder.packed_ids(pa.array(texts, pa.string())).to_pylist()
    assert list(map(unpacked, actual)) == [word_ids(text, 0) for text in texts]


def test_whitespace_preserving_tokenizer_encodes_full_text():
    path = tokens.vocabulary_path("byte_bpe_50k.json")
    text = "two  words\n"
    ids, _ = tokens.Encoder(path, 7).ids(pa.array([text]))
    assert ids.tolist() == [*Tokenizer.from_file(path).encode(text).ids, 7]


def test_word_cache_handles_hash_collisions(monkeypatch):
    monkeypatch.setattr(batches, "SLOT_BITS", 4)
    cache = batches.WordCache(lambda words: words)
    words = pa.array(
        [stem * n + suffix for stem in "xy" for n in range(30) for suffix in "ab"]
    )
    assert cache(words) == cache(words) == words


def test_word_cache_resets_when_full():
    cache = batches.WordCache(
        lambda words: pa.array([len(x) for x in words.to_pylist()], "int8"), 8
    )
    similar_words = ["x" * n for n in range(1, 30)] + ["a\x00"]
    for words in (["a", "bb", "a"], ["ccc", "a"], [], similar_words):
        assert cache(pa.array(words, pa.string())).to_pylist() == list(map(len, words))


def test_edge_case_documents_are_chunked_packed_and_assembled(odd_documents, word_ids):
    packed_df = packing.pack(packing.cut(odd_documents, WORD_VOCABULARY_PATH))
    actual = []
    for sequence in packing.assemble_sequences(packed_df).collect():
        ids, end = unpacked(sequence.ids), 0
        for chunk in sequence.pieces:
            assert chunk.offset == end
            end += chunk.length
            actual.append((chunk.doc_id, chunk.piece, ids[chunk.offset : end]))
        assert end == len(ids) == sequence.length <= 2048
    expected = [
        (doc_id, start // 2048, ids[start : start + 2048])
        for doc_id, ids in (
            (doc_id, word_ids(text, 0)) for doc_id, text in corpus.EDGE_CASE_ROWS
        )
        for start in range(0, len(ids), 2048)
    ]
    assert corpus.sort_rows(actual) == corpus.sort_rows(expected)


def test_multilevel_packing_is_near_optimal(spark):
    rng = random.Random(1)
    lengths = [min(100, 1 + int(rng.expovariate(1 / 25))) for _ in range(3000)]
    df = spark.createDataFrame(
        [(length, "x", "y") for length in lengths],
        "length int, row string, offset string",
    )
    packed_rows = packing.pack(df, capacity=100, group_pieces=200, fan_in=4).collect()
    assert sorted(row.length for row in packed_rows) == sorted(lengths)
    sequence_lengths = collections.Counter()
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 100
        and len(sequence_lengths) <= 1.01 * sum(lengths) / 100
    )


def test_underfilled_sequence_stays_open_regardless_of_chunk_count(spark):
    unit_length_df = spark.range(1000).selectExpr("1 AS length")
    packed_rows = packing.pack(
        unit_length_df, capacity=1000, group_pieces=50, fan_in=5
    ).collect()
    assert len({row.sequence_id for row in packed_rows}) == 1
    assert sorted(row.offset for row in packed_rows) == list(range(1000))


@settings(deadline=None, database=None)
@given(sizes=st.lists(st.integers(1, 20), min_size=1, max_size=40))
def test_best_fit_matches_linear_search_reference(sizes):
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in bin_loads if load + size <= 20), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    bin_ids, _ = packing.best_fit_decreasing(np.array(sizes), 20)
    assert sorted(filter(None, np.bincount(bin_ids, sizes))) == sorted(bin_loads)


def test_best_fit_selects_tightest_bin():
    bin_ids, offsets = packing.best_fit_decreasing(np.array([2, 6, 7, 3, 2]), 10)
    assert (bin_ids.tolist(), offsets.tolist()) == ([1, 1, 2, 2, 1], [6, 0, 0, 7, 8])


@pytest.mark.parametrize("length", [None, 2049])
def test_pack_raises_on_invalid_chunk_length(spark, length):
    with pytest.raises(PythonException, match="must be from 1 to 2048"):
        packing.pack(
            spark.range(1).select(lit(length).cast("int").alias("length"))
        ).collect()


@pytest.mark.parametrize("length", [0, 1, 511, 512, 513, 40_000])
@pytest.mark.parametrize("n_ids", [1, 3, 49_408, 200_000])
def test_range_coder_round_trips(length, n_ids):
    ids = np.random.default_rng(length).zipf(1.2, length) * 7919 % n_ids
    assert range_coder.decode(range_coder.encode(ids, n_ids)).tolist() == ids.tolist()


def test_higher_order_contexts_compress_better_than_order_0():
    # Each ID alternates between two successors, so predicting the next needs an order-2 context.
    cycle = np.random.default_rng(0).permutation(np.tile(np.arange(1021), 2))
    ids = np.tile(cycle, 100)
    assert 8 * len(range_coder.encode(ids, 1024)) / len(ids) < 2


def test_range_coder_approaches_entropy_with_many_successors_per_id():
    rng = np.random.default_rng(0)
    successors = rng.integers(500, size=(500, 16)).tolist()
    ids = [0]
    for choice in rng.integers(16, size=300_000).tolist():
        ids.append(successors[ids[-1]][choice])
    block = range_coder.encode(np.array(ids), 500)
    assert range_coder.decode(block).tolist() == ids
    assert 8 * len(block) / len(ids) < 4 + 0.6


def test_range_coder_compresses_sample_documents_better_than_zstd(medium_data):
    texts = pq.read_table(f"{medium_data}/documents.parquet")["text"].combine_chunks()
    encoder = tokens.Encoder(WORD_VOCABULARY_PATH, 2)
    ids, _ = encoder.ids(texts.fill_null(""))
    zstd_compressed = pa.Codec("zstd", 9).compress(ids.astype("<u2").tobytes())
    assert len(range_coder.encode(ids, encoder.n_ids)) < 0.9 * len(zstd_compressed)


def test_range_coder_round_trips_with_lookup_collisions_at_max_vocab_size():
    rng = np.random.default_rng(0)
    n_ids = 1 << range_coder.ID_BITS
    phrases = np.append(
        rng.integers(n_ids, size=(40_000, 4)), [[0, 0, n_ids - 1, 0]], axis=0
    )
    ids = phrases[-rng.zipf(1.1, 150_000) % len(phrases)].ravel()
    assert np.array_equal(range_coder.decode(range_coder.encode(ids, n_ids)), ids)


def test_range_coder_rescales_counts_to_avoid_overflow(monkeypatch):
    monkeypatch.setattr(range_coder, "FIELD_MASK", (1 << 18) - 1)
    ids = np.random.default_rng(0).choice(3, 1_000_000, p=[0.01, 0.98, 0.01])
    assert np.array_equal(range_coder.decode(range_coder.encode(ids, 3)), ids)


def test_blocks_span_arrow_batches_and_meet_minimum_size(
    spark, word_ids, tmp_path, setting
):
    text = "the same few words"
    documents_df = corpus.documents(spark, [(doc_id, text) for doc_id in range(45)])
    with (
        setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3"),
        setting("spark.sql.adaptive.coalescePartitions.initialPartitionNum", "1"),
    ):
        token_files.write(
            documents_df,
            str(tmp_path),
            WORD_VOCABULARY_PATH,
            2,
            10 * len(word_ids(text, 2)),
        )
    blocks = spark.read.parquet(f"{tmp_path}/blocks").orderBy("start_in_part").collect()
    assert [block.doc_ids for block in blocks] == [
        list(range(*bounds)) for bounds in [(0, 10), (10, 20), (20, 30), (30, 45)]
    ]


def test_decode_raises_on_corrupt_block():
    block = range_coder.encode(np.arange(1000), 1000)
    # Deliberately corrupted blocks: empty, truncated and with one bit flipped.
    for corrupt_block in (
        b"",
        block[:-1],
        block[:40] + bytes([block[40] ^ 1]) + block[41:],
    ):
        with pytest.raises(range_coder.CorruptBlockError):
            range_coder.decode(corrupt_block)


def test_token_files_store_documents_in_order(
    spark, odd_documents, word_ids, tmp_path, many_partitions
):
    token_files.write(
        odd_documents, str(tmp_path), WORD_VOCABULARY_PATH, end_id=2, block_ids=20
    )
    actual = sorted(
        token_files.read(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    start = 0
    for row, (doc_id, text) in zip(
        actual, corpus.sort_rows(corpus.EDGE_CASE_ROWS), strict=True
    ):
        ids = word_ids(text, 2)
        assert (row.doc_id, row.start, row.n_tokens, unpacked(row.ids)) == (
            doc_id,
            start,
            len(ids),
            ids,
        )
        start += len(ids)


def test_empty_tables(spark, no_documents, tmp_path):
    token_files.write(no_documents, str(tmp_path), WORD_VOCABULARY_PATH, end_id=2)
    assert token_files.read(spark, str(tmp_path)).collect() == []
    assert packing.pack(queries.tokenize_into_pieces(no_documents)).collect() == []
    assert (
        pieces.decode(
            pieces.encode(no_documents, PIECE_MODEL_PATH), PIECE_MODEL_PATH
        ).collect()
        == []
    )
