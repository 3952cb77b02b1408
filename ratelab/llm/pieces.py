"""SentencePiece encoding and decoding for BPE models, using dynamic programming over prefixes.

A sequence of pieces is a valid encoding if and only if every adjacent pair is the encoding of its
own text. Each prefix of a text therefore has a unique last piece: of the pieces that end there,
found by an Aho-Corasick automaton, the one compatible with the preceding piece. A forward pass
records the last piece of each prefix, and backtracking through that table yields the ids.

The ``sentencepiece`` library is only used to read the model file. Results match its output.
"""

import codecs
import functools
import re
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from ratelab.llm import batches

SPACE_MARKER = "▁"
PAIR_CACHE_SIZE = 1 << 19

# Used to check that a model applies no normalization and adds one leading space.
PROBE_TEXT = " Ａ  ﬁne é test\t1 "

codecs.register_error("replace_byte", lambda error: ("�", error.start + 1))


def encode(documents: DataFrame, model_path: str, add_end: bool = True) -> DataFrame:
    """Encode each ``text`` in full into an ``ids`` column, replacing any existing one.

    A null text is treated as empty and yields no ids except the end id. Rows are encoded
    independently, so duplicates and all other columns are preserved. Empty input produces empty output.
    """
    encode_batch = functools.partial(PieceModel(model_path).encode, add_end=add_end)
    ids = batches.apply_text_udf(
        documents.sparkSession, encode_batch, "array<int>", col("text")
    )
    return documents.withColumn("ids", ids)


def decode(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``decoded`` column, replacing any existing one.

    Null ids are skipped, and a null list is treated as empty. An out-of-vocabulary id raises an
    error. All rows and other columns are preserved, and empty input produces empty output.
    """
    model = batches.broadcast_model(encoded_df.sparkSession, PieceModel(model_path))

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        chunks = batches.runs(
            pc.list_value_length(ids).fill_null(0).to_numpy(), 1 << 21
        )
        return pa.concat_arrays([model.value.decode(ids[chunk]) for chunk in chunks])

    return encoded_df.withColumn("decoded", decode_batch(col("ids").cast("array<int>")))


class PieceModel:
    """A BPE model with byte fallback and no normalization. Other models raise ``ValueError``."""

    def __init__(self, path: str):
        processor = sentencepiece.SentencePieceProcessor(model_file=path)
        self._end_id = processor.eos_id()
        self._ids: dict[str, int] = {}
        self._scores: dict[str, float] = {}
        self._byte_ids: dict[int, int] = {}
        self._surfaces: list[bytes] = []
        for piece_id in range(processor.get_piece_size()):
            piece = processor.id_to_piece(piece_id)
            if processor.is_byte(piece_id):
                self._byte_ids[int(piece[1:-1], 16)] = piece_id
                self._surfaces.append(bytes.fromhex(piece[3:-1]))
            elif processor.is_control(piece_id) or processor.is_unknown(piece_id):
                self._surfaces.append(processor.decode([piece_id]).encode())
            else:
                piece = piece.replace(SPACE_MARKER, " ")
                self._ids[piece], self._scores[piece] = piece_id, processor.get_score(
                    piece_id
                )
                self._surfaces.append(piece.encode())

        if (
            len(self._byte_ids) < 256
            or processor.normalize(PROBE_TEXT)
            != f" {PROBE_TEXT}".replace(" ", SPACE_MARKER)
            or any(re.search("[^ ] ", piece) for piece in self._ids)
            or any(character not in self._ids for character in set("".join(self._ids)))
            or list(map(self._ids.get, self._merge(" between")))
            != processor.encode("between")
        ):
            raise ValueError(
                f"{path} is not a BPE model with byte fallback and no normalization"
            )
        self._of_words = batches.WordCache(self._encode_words)

    def encode(self, texts: pa.Array, add_end: bool) -> pa.ListArray:
        """Encode texts. Pieces never cross word boundaries, so each distinct word is encoded once."""
        unescaped = pc.replace_substring(texts, SPACE_MARKER, " ")
        padded = pc.if_else(
            pc.equal(unescaped, ""), "", pc.binary_join_element_wise("", unescaped, " ")
        )
        data, text_starts = batches.to_byte_buffer(padded)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[text_starts] = True
        boundaries = np.flatnonzero(is_boundary)

        ids, word_offsets = batches.flatten_lists(
            self._of_words.of_spans(data, boundaries[:-1], np.diff(boundaries))
        )
        offsets = word_offsets[np.searchsorted(boundaries, text_starts)]
        if add_end:
            ids = np.insert(ids.to_numpy(), offsets[1:], self._end_id)
            offsets = offsets + np.arange(len(offsets))
        return batches.to_list_array(ids, offsets)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        offsets = batches.sizes_to_offsets(
            pc.list_value_length(id_lists).fill_null(0).to_numpy()
        )
        if ids.null_count:
            offsets = batches.sizes_to_offsets(
                ids.is_valid().to_numpy(zero_copy_only=False)
            )[offsets]
            ids = ids.drop_null()
        data, piece_starts = batches.to_byte_buffer(self._surface_array.take(ids))
        ids, data = ids.to_numpy(), data.tobytes()

        texts = []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            while start < end and not self._surfaces[ids[start]]:
                start += 1
            # Strip the leading space added by the encoder.
            has_leading_space = start < end and self._is_word_start[ids[start]]
            text = data[piece_starts[start] + has_leading_space : piece_starts[end]]
            texts.append(text.decode("utf-8", "replace_byte"))
        return pa.array(texts, pa.string())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        encoded = (self._encode_word(word) for word in words.to_pylist())
        return pa.array(encoded, pa.list_(pa.int32()), size=len(words))

    def _encode_word(self, word: str) -> list[int]:
        # Last piece of each prefix, indexed by length. None marks a character that needs byte fallback.
        last_pieces: list[str | None] = [None] * (len(word) + 1)
        is_compatible = self._compatible
        for end, piece in self._automaton.iter(word):
            if last_pieces[end + 1] is None:
                prev_piece = last_pieces[end + 1 - len(piece)]
                if prev_piece is None or is_compatible(prev_piece, piece):
                    last_pieces[end + 1] = piece

        ids, end = [], len(word)
        while end:
            if (piece := last_pieces[end]) is None:
                ids += [self._byte_ids[byte] for byte in word[end - 1].encode()[::-1]]
                end -= 1
            else:
                ids.append(self._ids[piece])
                end -= len(piece)
        return ids[::-1]

    def _merge(self, text: str) -> list[str]:
        """Apply reference BPE to a short text: repeatedly merge the best pair, leftmost on ties."""
        symbols = list(text)
        while True:
            pairs = enumerate(map(str.__add__, symbols, symbols[1:]))
            candidates = [
                (-self._scores[pair], idx)
                for idx, pair in pairs
                if pair in self._scores
            ]
            if not candidates:
                return symbols
            idx = min(candidates)[1]
            symbols[idx : idx + 2] = [symbols[idx] + symbols[idx + 1]]

    @functools.cached_property
    def _compatible(self) -> Callable[[str, str], bool]:
        @functools.lru_cache(PAIR_CACHE_SIZE)
        def is_compatible(left: str, right: str) -> bool:
            pair_text = left + right
            return pair_text not in self._reachable and self._merge(pair_text) == [
                left,
                right,
            ]

        return is_compatible

    @functools.cached_property
    def _reachable(self) -> frozenset[str]:
        """The pieces that encode to themselves. Only these can appear in an encoding."""
        return frozenset(piece for piece in self._ids if self._merge(piece) == [piece])

    @functools.cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for piece in self._reachable:
            automaton.add_word(piece, piece)
        automaton.make_automaton()
        return automaton

    @functools.cached_property
    def _surface_array(self) -> pa.Array:
        return pa.array(self._surfaces, pa.binary())

    @functools.cached_property
    def _is_word_start(self) -> list[bool]:
        word_start_ids = {
            piece_id for piece, piece_id in self._ids.items() if piece.startswith(" ")
        }
        return [piece_id in word_start_ids for piece_id in range(len(self._surfaces))]
