"""Tests for suffix-array substring deduplication against brute force. All texts are synthetic."""

import hashlib
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, xxhash64

from ratelab.llm import anchors, batches, burrows_wheeler, queries, repeats
from tests.llm import corpus

SHORT_TEXTS = st.lists(st.sampled_from(b"\x00ab\xff"), max_size=80).map(bytes)


def brute_force_repeats(texts, min_length):
    """Yield the duplicate spans and remaining bytes of each text. Texts must be in corpus order."""
    seen = set()
    for text in texts:
        data, removed = (text or "").encode(), set()
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                removed.update(range(start, start + min_length))
            seen.add(data[start : start + min_length])
        starts = sorted(pos for pos in removed if pos - 1 not in removed)
        ends = sorted(pos + 1 for pos in removed if pos + 1 not in removed)
        remaining = bytes(byte for pos, byte in enumerate(data) if pos not in removed)
        yield list(zip(starts, ends, strict=True)), remaining


def check(documents_df, min_length, **options):
    result_df = repeats.remove(documents_df, min_length, **options)
    rows = result_df.orderBy(
        asc_nulls_last("doc_id"), xxhash64("doc_id", "text")
    ).collect()
    distinct = list(dict.fromkeys((row.doc_id, row.text) for row in rows))
    expected = dict(
        zip(distinct, brute_force_repeats([text for _, text in distinct], min_length))
    )
    assert result_df.columns == [*documents_df.columns, "spans", "kept"]
    assert corpus.sort_rows(row[:-2] for row in rows) == corpus.sort_rows(
        documents_df.collect()
    )
    for row in rows:
        assert (list(map(tuple, row.spans)), row.kept) == expected[
            row.doc_id, row.text
        ], row.doc_id
    return {row.doc_id: row for row in rows}


@settings(max_examples=300, deadline=None, database=None)
@given(data=SHORT_TEXTS, limit=st.integers(1, 40))
def test_suffix_and_lcp_arrays_are_correct_up_to_limit(data, limit):
    symbols = np.array([*(byte + 1 for byte in data), 0], np.uint16)
    suffixes = burrows_wheeler.build_suffix_array(symbols, limit)
    prefixes = [data[start:][:limit] for start in suffixes]
    assert sorted(suffixes) == list(range(len(symbols))) and prefixes == sorted(
        prefixes
    )
    expected = [
        0,
        *(len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])),
    ]
    assert (
        burrows_wheeler.build_lcp_array(symbols[suffixes - 1], limit).tolist()
        == expected
    )


@pytest.mark.parametrize(
    ("window", "anchor_length"), [(1, 1), (9, 3), (14, 14), (100, 32)]
)
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(
    window, anchor_length
):
    long_text = bytes(random.Random(1).choices(b"ab", k=anchors.SEGMENT_SIZE + 500))
    texts = [long_text, b"", b"a", b"-" * 2000, long_text[77:], b"ab" * 300]
    offsets = batches.sizes_to_offsets(np.array([len(text) for text in texts]))
    runs = anchors.runs(
        np.frombuffer(b"".join(texts), np.uint8), offsets, window, anchor_length
    )
    covered, anchor_by_window = [], {}
    for text_idx, start, end, anchor, _ in zip(*runs, strict=True):
        assert end - start <= anchors.RUN_WINDOWS + window
        for pos in range(start, end):
            covered.append((text_idx, pos))
            assert (
                anchor_by_window.setdefault(texts[text_idx][pos : pos + window], anchor)
                == anchor
            )
    assert covered == [
        (i, pos)
        for i, text in enumerate(texts)
        for pos in range(len(text) - window + 1)
    ]


def test_handles_edge_case_rows(odd_documents, many_partitions):
    rows = check(odd_documents.repartition(3), repeats.MIN_LENGTH)
    assert (rows[1].kept, rows[8].kept) == (b"", b"x")


@pytest.mark.parametrize("length", [1, 7])
def test_removes_short_repeats_with_duplicate_and_null_ids(spark, length):
    rng = random.Random(length)
    ids = [*range(-3, 25), 4, 4, None, None]
    rows = [
        (doc_id, "".join(rng.choices("abé", k=rng.randrange(60)))) for doc_id in ids
    ]
    check(corpus.documents(spark, rows + rows[:3]).repartition(4), length)


def test_repeats_require_min_length_and_never_span_document_boundaries(spark):
    first, second = (" ".join(corpus.generate_words(seed, 60)) for seed in (1, 2))
    texts = [
        first,
        f"#{first[:99]}#",
        f"%{first[:100]}%",
        second[:60],
        second[60:120],
        second[:120],
        first,
    ]
    rows = check(
        corpus.documents(spark, list(enumerate(texts))[::-1]), repeats.MIN_LENGTH
    )
    assert [doc_id for doc_id, row in rows.items() if row.spans] == [2, 6]
    assert rows[2].kept == b"%%"


def test_passage_shared_by_all_texts_is_split_across_blocks(
    spark, nothing_broadcast, monkeypatch
):
    passage = " ".join(corpus.generate_words(0, 20))
    max_sizes = []
    original_fn = repeats._first_windows

    def spy_first_windows(fragments, *args):
        sizes_df = fragments.groupBy("anchor").agg(
            F.sum(F.length("bytes")).alias("size")
        )
        max_sizes.append(sizes_df.agg(F.max("size")).first()[0])
        return original_fn(fragments, *args)

    monkeypatch.setattr(repeats, "_first_windows", spy_first_windows)
    rows = [
        (
            n,
            " ".join(
                [*corpus.generate_words(n, 9), passage, *corpus.generate_words(-n, 9)]
            ),
        )
        for n in range(99)
    ]
    check(corpus.documents(spark, rows), repeats.MIN_LENGTH, block_bytes=600)
    assert max_sizes[0] <= 600


def test_handles_empty_input_and_rejects_invalid_options(no_documents):
    assert check(no_documents, repeats.MIN_LENGTH) == {}
    for options in ({"min_length": 0}, {"block_bytes": 99}, {"block_bytes": 1 << 30}):
        with pytest.raises(ValueError):
            repeats.remove(no_documents, **options)


def test_query_matches_brute_force_on_sample_documents(spark, small_data):
    rows = queries.read(spark, small_data, "documents").orderBy("doc_id").collect()
    expected = []
    for row, (spans, remaining) in zip(
        rows, brute_force_repeats([row.text for row in rows], 100)
    ):
        size = len((row.text or "").encode())
        digest = hashlib.sha256(remaining).hexdigest()
        expected.append((row.doc_id, size, size - len(remaining), len(spans), digest))
    assert any(n_removed for _, _, n_removed, *_ in expected)
    assert (
        corpus.sort_rows(queries.removed_repeats(spark, small_data).collect())
        == expected
    )
