"""Token ids from a vocabulary file of the ``tokenizers`` library."""

import functools
import operator
import os
import string
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ratelab.llm import batches

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Latin letters, and the punctuation that terminates a word.
LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
PUNCTUATION = '.,;:!?"()#$%&*'

# Per-word encoding is assumed safe if this text yields the same ids word by word as it does whole.
PROBE_TEXT = (
    f" It's  two\twords,\r\nor 12 . {LETTERS} {' x'.join(PUNCTUATION)}x more...\x0b\x0c"
)

# Input bytes per encode call. Bounded because Encoding objects are far larger than their ids.
ENCODE_BYTES = 16 << 10

TOKEN_IDS_TYPE = pa.list_(pa.int32())


def vocabulary_path(name: str) -> str:
    """Return the path of a vocabulary file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ[TOKENIZER_DIR_ENV_VAR], name)


class Encoder:
    """Encodes texts as token ids without special tokens, appending ``end_id`` to each text.

    The tokenizer file is read at construction, so executors do not need a copy. If the tokenizer
    encodes words independently, each distinct word is encoded once, and words made only of
    ``LETTERS`` go directly to the tokenizer's model. Otherwise, texts are encoded whole.
    """

    def __init__(self, path: str, end_id: int):
        self._definition = Path(path).read_text(encoding="utf-8")
        self._end_id = end_id
        tokenizer = Tokenizer.from_str(self._definition)
        self.n_ids = max(tokenizer.get_vocab_size(), end_id + 1)
        self._spelling = _spelling(tokenizer)
        self._of_words = batches.WordCache(self._encode_words)

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and each text's offset into them."""
        if self._spelling:
            data, starts, lengths, word_offsets = _pretokenize(texts)
            ids, id_offsets = batches.flatten_lists(
                self._of_words.of_spans(data, starts, lengths)
            )
            offsets = id_offsets[word_offsets]
        else:
            ids, offsets = batches.flatten_lists(self._encode(texts))
        terminated_ids = np.insert(ids.to_numpy(), offsets[1:], self._end_id)
        return terminated_ids, offsets + np.arange(len(offsets))

    def packed_ids(self, texts: pa.Array) -> pa.Array:
        """Return each text's ids packed as little-endian unsigned 32-bit integers."""
        ids, offsets = self.ids(texts)
        return batches.to_binary_array(ids.astype("<u4"), offsets)

    @functools.cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism by default, since Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        return Tokenizer.from_str(self._definition)

    def _encode(self, strings: pa.Array) -> pa.Array:
        encode = functools.partial(
            self._tokenizer.encode_batch_fast, add_special_tokens=False
        )
        chunks = batches.runs(pc.binary_length(strings).to_numpy(), ENCODE_BYTES)
        encoded = (encode(strings[chunk].to_pylist()) for chunk in chunks)
        return pa.concat_arrays(
            [pa.array([enc.ids for enc in batch], TOKEN_IDS_TYPE) for batch in encoded]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_alpha = pc.match_substring_regex(words, f"^[{LETTERS}]+$")
        normalized = (
            " ".join(words.filter(is_alpha).to_pylist())
            .translate(self._spelling)
            .split()
        )
        ids = []
        offsets = [0]
        get_id = operator.attrgetter("id")
        for word_tokens in map(self._tokenizer.model.tokenize, normalized):
            ids += map(get_id, word_tokens)
            offsets.append(len(ids))
        alpha_ids = batches.to_list_array(np.array(ids, np.int32), np.array(offsets))
        is_non_alpha = pc.invert(is_alpha)
        combined_ids = pa.concat_arrays(
            [alpha_ids, self._encode(words.filter(is_non_alpha))]
        )
        return combined_ids.take(pc.sort_indices(pc.sort_indices(is_non_alpha)))


def _pretokenize(
    texts: pa.Array,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the byte buffer, word starts, word lengths and the index of each text's first word.

    Punctuation after an ASCII letter starts a new word, which greatly reduces word cardinality.
    """
    data, text_starts = batches.to_byte_buffer(
        pc.binary_join_element_wise(texts, "", " ")
    )
    is_space = batches.is_white_space(data)
    candidates = np.flatnonzero((data < ord("A")) & ~is_space)
    punct_positions = candidates[np.isin(data[candidates], list(PUNCTUATION.encode()))]
    split_positions = punct_positions[
        (data[punct_positions - 1] | 32) - np.uint8(ord("a")) < 26
    ]

    is_boundary = np.diff(is_space, prepend=True)
    is_boundary[split_positions] = True
    boundaries = np.flatnonzero(is_boundary)
    start_idx = np.flatnonzero(~is_space[boundaries])
    starts = boundaries[start_idx]
    return (
        data,
        starts,
        boundaries[start_idx + 1] - starts,
        np.searchsorted(starts, text_starts),
    )


def _spelling(tokenizer: Tokenizer) -> dict[int, str] | None:
    """Map each letter to its model input form, or return None if per-word encoding is unsafe."""
    added = [token.content for token in tokenizer.get_added_tokens_decoder().values()]
    if any(
        token.isalpha() or set(token) & set(PUNCTUATION + string.whitespace)
        for token in added
    ):
        return None
    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return None

    def normalize_letter(letter: str) -> str:
        parts = tokenizer.pre_tokenizer.pre_tokenize_str(
            tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(part for part, _ in parts)

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    char_map = {ord(letter): normalize_letter(letter) for letter in LETTERS}
    data, starts, lengths, _ = _pretokenize(pa.array([PROBE_TEXT]))
    words = (
        data[start:][:n].tobytes().decode()
        for start, n in zip(starts, lengths, strict=True)
    )
    model_ids = [
        token.id for token in tokenizer.model.tokenize(LETTERS.translate(char_map))
    ]
    probe_matches = encode(PROBE_TEXT) == [
        token_id for word in words for token_id in encode(word)
    ]
    return char_map if probe_matches and encode(LETTERS) == model_ids else None
