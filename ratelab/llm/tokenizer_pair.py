"""Tokenize the same texts with both a byte-level BPE tokenizer and a SentencePiece model.

Texts are split into segments, mostly words, at boundaries that neither tokenizer can merge across.
Each distinct segment is encoded once and cached.
"""

import functools
import itertools
import json
import os
import string
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratelab.llm import batches, tokens

CACHE_BYTES = 24 << 20
SPACE, NEWLINE = b" \n"

# UTF-8 lead bytes of control characters and Unicode whitespace.
WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

# Bytes that map to themselves in byte-level vocabularies. The rest map to code points from U+0100.
VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

MAY_BE_BLANK, IS_LETTER, IS_MARK = (
    np.isin(np.arange(256), list(members))
    for members in (
        WHITESPACE_LEAD_BYTES,
        string.ascii_letters.encode(),
        string.punctuation.encode(),
    )
)


class Tokens(NamedTuple):
    """Flattened token IDs for a batch of texts, with token sizes in bytes and per-text offsets."""

    ids: np.ndarray
    sizes: np.ndarray
    offsets: np.ndarray


class TokenizerPair:
    """Encode texts with both tokenizers, adding a leading space and no special tokens.

    The tokenizer files are read at construction time, so executors do not need copies of them.
    """

    def __init__(self, byte_bpe_path: str, sentencepiece_path: str):
        self._definition = Path(byte_bpe_path).read_text(encoding="utf-8")
        self._model = Path(sentencepiece_path).read_bytes()
        tokenizer, processor = self._load()
        self._spellings = _byte_level_vocabulary(tokenizer), _piece_vocabulary(
            processor
        )
        self._sizes = [
            pc.binary_length(vocabulary).to_numpy() for vocabulary in self._spellings
        ]
        self.n_ids = max(map(len, self._spellings))
        self._in_a_piece = np.zeros((256, 256), bool)
        for piece in self._spellings[1].to_pylist():
            self._in_a_piece[list(piece[:-1]), list(piece[1:])] = True
        self._require_local_rules(processor)
        self._of_segments = batches.WordCache(self._encode, CACHE_BYTES)

    def tokens(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return both tokenizations. Texts that are empty or fail either round trip have no tokens."""
        is_empty = pc.equal(texts, "")
        data, text_starts = batches.to_byte_buffer(
            pc.binary_join_element_wise("", texts, pc.if_else(is_empty, "", " "))
        )
        boundaries = self._edges(data, text_starts)
        encoded = self._of_segments.of_spans(data, boundaries[:-1], np.diff(boundaries))
        segment_offsets = np.searchsorted(boundaries, text_starts)
        if encoded.null_count:
            is_valid_segment = encoded.is_valid().to_numpy(zero_copy_only=False)
            is_valid_text = batches.reduce_segments(
                np.logical_and, is_valid_segment, segment_offsets, True
            )
            n_segments = np.diff(segment_offsets)
            encoded = encoded.filter(np.repeat(is_valid_text, n_segments))
            segment_offsets = batches.sizes_to_offsets(n_segments * is_valid_text)

        def extract_tokens(tokenizer_index: int) -> Tokens:
            ids, token_offsets = batches.flatten_lists(encoded.field(tokenizer_index))
            ids = ids.to_numpy()
            return Tokens(
                ids,
                self._sizes[tokenizer_index].take(ids),
                token_offsets[segment_offsets],
            )

        return extract_tokens(0), extract_tokens(1)

    def _edges(self, data: np.ndarray, text_starts: np.ndarray) -> np.ndarray:
        """Find boundaries where the byte-level regex always splits and no SentencePiece token spans.

        These occur between a letter and punctuation, before the last space or newline of a
        whitespace run, and after such a newline.
        """
        candidates = np.flatnonzero(data[1:-1] < ord("A")) + 1
        prev_bytes = data[candidates - 1]
        curr_bytes = data[candidates]
        next_bytes = data[candidates + 1]
        ends_whitespace = (
            (curr_bytes == SPACE) | (curr_bytes == NEWLINE)
        ) & ~MAY_BE_BLANK.take(next_bytes)
        is_split = ends_whitespace | (
            IS_LETTER.take(prev_bytes) & IS_MARK.take(curr_bytes)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[candidates] = is_split & ~self._in_a_piece[prev_bytes, curr_bytes]
        is_boundary[candidates[ends_whitespace & (curr_bytes == NEWLINE)] + 1] = True
        is_boundary[text_starts] = True
        return np.flatnonzero(is_boundary)

    def _encode(self, segments: pa.Array) -> pa.Array:
        """Return each segment's token IDs from both tokenizers, or null if either fails to round-trip."""
        tokenizer, processor = self._libraries
        bpe_chunks, sentencepiece_chunks = [], []
        for batch_slice in batches.runs(
            pc.binary_length(segments).to_numpy(), tokens.ENCODE_BYTES
        ):
            strings = segments[batch_slice].to_pylist()
            encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
            bpe_chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], tokens.TOKEN_IDS_TYPE
                )
            )
            # SentencePiece prepends a space. Insert a newline to keep it from merging with the segment.
            encodings = processor.encode(
                [f"\n{segment}" for segment in strings], num_threads=1
            )
            sentencepiece_chunks.append(
                pa.array([ids[2:] for ids in encodings], tokens.TOKEN_IDS_TYPE)
            )
        ids_by_tokenizer = [
            pa.concat_arrays(chunks) for chunks in (bpe_chunks, sentencepiece_chunks)
        ]
        mismatches = [
            pc.not_equal(_decode_ids(ids, vocabulary), segments.cast(pa.binary()))
            for ids, vocabulary in zip(ids_by_tokenizer, self._spellings, strict=True)
        ]
        return pa.StructArray.from_arrays(
            ids_by_tokenizer, ["a", "b"], mask=pc.or_(*mismatches)
        )

    def _load(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.encode_special_tokens = True
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer, SentencePieceProcessor(model_proto=self._model)

    @functools.cached_property
    def _libraries(self) -> tuple[Tokenizer, SentencePieceProcessor]:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return self._load()

    def _require_local_rules(self, processor: SentencePieceProcessor) -> None:
        config = json.loads(self._definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        is_standard = pre_tokenizer.get("use_regex", True) and not pre_tokenizer.get(
            "add_prefix_space"
        )
        only_special = all(token["special"] for token in config["added_tokens"])
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or config["normalizer"]
            or not is_standard
        ):
            raise ValueError(
                "the first tokenizer must be byte-level, with the standard pattern"
            )
        if not only_special:
            raise ValueError(
                "the first tokenizer may have no added tokens but special ones"
            )
        probe = self._spellings[1].take(processor.encode("\n  ﬁ ")).to_pylist()
        merges_newlines = (
            self._in_a_piece[NEWLINE].any() or self._in_a_piece[:, NEWLINE].any()
        )
        if b"".join(probe) != " \n  ﬁ ".encode() or merges_newlines:
            raise ValueError(
                "the model must add a space, normalize nothing and join no line break"
            )


def _decode_ids(ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    flat_ids, offsets = batches.flatten_lists(ids)
    return pc.binary_join(
        batches.to_list_array(vocabulary.take(flat_ids), offsets), b""
    )


def _byte_level_vocabulary(tokenizer: Tokenizer) -> pa.Array:
    remapped_bytes = (byte for byte in range(256) if byte not in VISIBLE_BYTES)
    unicode_to_byte = dict(zip(itertools.count(0x100), remapped_bytes))
    special_tokens = tokenizer.get_added_tokens_decoder()
    token_ids = range(tokenizer.get_vocab_size())
    entries = (
        "" if token_id in special_tokens else tokenizer.id_to_token(token_id)
        for token_id in token_ids
    )
    return pa.array(
        [entry.translate(unicode_to_byte).encode("latin-1") for entry in entries]
    )


def _piece_vocabulary(processor: SentencePieceProcessor) -> pa.Array:
    def decode_piece(token_id: int) -> bytes:
        piece = processor.id_to_piece(token_id)
        if processor.is_byte(token_id):
            return bytes([int(piece[1:-1], 16)])
        return piece.replace("▁", " ").encode()

    return pa.array(
        [decode_piece(token_id) for token_id in range(processor.get_piece_size())]
    )
