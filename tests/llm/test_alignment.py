"""Test token alignment against a byte-level reference that runs both tokenizers on full synthetic texts."""

import collections
import hashlib
import random
import struct

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratelab.llm import alignment, queries, tokens
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *" \n\t\r.,;'\"(-1aZé世🙂",
    "  ",
    "\n\n",
    "'s",
    "'ll",
    "the",
    "\x00",
    "\x1c",
    "\x85",
    "\xa0",
]
TEXT_FRAGMENTS += [
    " ",
    " ",
    "　",
    "—",
    "</s>",
    "<|endoftext|>",
    "<0x0A>",
    ");\r",
    "Ġ",
    "я",
]


@pytest.fixture(scope="module")
def paths():
    return [
        tokens.vocabulary_path(name)
        for name in (queries.BYTE_VOCABULARY, queries.PIECE_MODEL)
    ]


@pytest.fixture(scope="module")
def aligner(paths):
    return alignment.Aligner(*paths)


@pytest.fixture(scope="module")
def by_brute_force(paths):
    tokenizer = Tokenizer.from_file(paths[0])
    processor = SentencePieceProcessor(paths[1])
    tokenizer.encode_special_tokens = True

    def count_piece_bytes(piece_id):
        piece = processor.id_to_piece(piece_id).replace("▁", " ")
        return 1 if processor.is_byte(piece_id) else len(piece.encode())

    def align(text):
        """Return both tokenizers' IDs, the links as index pairs, and the serialized groups."""
        if not text or processor.decode(processor.encode(text)) != text:
            return [], [], [], ""
        a, b = tokenizer.encode(f" {text}", add_special_tokens=False), processor.encode(
            text
        )
        byte_to_a = [index for index, token in enumerate(a.tokens) for _ in token]
        byte_to_b = [
            index
            for index, piece_id in enumerate(b)
            for _ in range(count_piece_bytes(piece_id))
        ]
        a, links, groups = (
            a.ids,
            sorted(set(zip(byte_to_a, byte_to_b, strict=True))),
            [],
        )
        for i, j in links:
            if not groups or (i not in groups[-1][0] and j not in groups[-1][1]):
                groups.append(({}, {}))
            groups[-1][0][i], groups[-1][1][j] = str(a[i]), str(b[j])
        serialized = (
            "|".join(",".join(side.values()) for side in group) for group in groups
        )
        return a, b, links, ";".join(serialized)

    return align


def add_alignment_counts(rows, reference_align):
    aligned = [(doc_id, *reference_align(text)) for doc_id, text in rows]
    pairs = [[(a[i], b[j]) for i, j in links] for _, a, b, links, _ in aligned]
    counts = collections.Counter(pair for doc_pairs in pairs for pair in set(doc_pairs))
    max_counts = {a: n for (a, _), n in reversed(counts.most_common())}
    return [
        (
            doc_id,
            len(a),
            len(b),
            groups.count("|"),
            len(links),
            sum(counts[pair] == max_counts[pair[0]] for pair in doc_pairs),
            sum(counts[pair] for pair in doc_pairs),
            groups and hashlib.sha256(groups.encode()).hexdigest(),
        )
        for (doc_id, a, b, links, groups), doc_pairs in zip(aligned, pairs, strict=True)
    ]


def test_links_and_groups_match_full_text_alignment(paths, by_brute_force, monkeypatch):
    monkeypatch.setattr(alignment, "ALIGN_TOKENS", 500)
    aligner = alignment.Aligner(*paths)
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(6000)
    ]
    texts += [text or "" for _, text in corpus.EDGE_CASE_ROWS]
    for batch_texts in (texts, texts[:300], [""], ["a▁b"]):
        batch = pa.record_batch(
            {"doc_id": range(len(batch_texts)), "text": batch_texts}
        )
        actual = pa.Table.from_batches(aligner.align_batch(batch)).to_pylist()
        for text, row in zip(batch_texts, actual, strict=True):
            a, b, links, groups = by_brute_force(text)
            assert (row["groups"], row["n_groups"]) == (
                groups,
                groups.count("|"),
            ), repr(text)
            assert list(struct.iter_unpack("<II", row["links"])) == links
            pairs = [
                (a_id, b_id)
                for b_id, a_id in struct.iter_unpack("<HH", row["id_pairs"])
            ]
            assert pairs == sorted((a[i], b[j]) for i, j in links)


def test_query_matches_brute_force_on_edge_cases(
    spark, odd_documents, by_brute_force, tmp_path
):
    odd_documents.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    actual = queries.token_alignments(spark, str(tmp_path)).collect()
    assert corpus.sort_rows(actual) == corpus.sort_rows(
        add_alignment_counts(corpus.EDGE_CASE_ROWS, by_brute_force)
    )


def test_support_includes_rare_pairs_beyond_broadcast_limit(
    spark, aligner, by_brute_force
):
    rows = [(n % 30, " ".join(corpus.generate_words(n, n))) for n in range(40)]
    aligned_df = aligner.align(corpus.documents(spark, rows)).cache()
    counts_df = aligner.count_pairs(aligned_df).cache()
    actual_df = aligner.with_support(aligned_df, counts_df, broadcast_pairs=60).drop(
        "groups", "links"
    )
    expected = [row[:-1] for row in add_alignment_counts(rows, by_brute_force)]
    assert counts_df.count() > 60
    assert corpus.sort_rows(actual_df.collect()) == corpus.sort_rows(expected)


def test_handles_empty_input_and_invalid_utf8(spark, aligner, no_documents, tmp_path):
    no_documents.write.parquet(f"{tmp_path}/documents.parquet")
    assert queries.token_alignments(spark, str(tmp_path)).collect() == []
    # Deliberately corrupted for the test.
    invalid_df = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert aligner.align(invalid_df).select("n_a", "n_b", "groups").collect() == [
        (0, 0, "")
    ]


def test_rejects_non_byte_level_tokenizer(paths):
    with pytest.raises(ValueError, match="byte-level"):
        alignment.Aligner(tokens.vocabulary_path(queries.WORD_VOCABULARY), paths[1])
