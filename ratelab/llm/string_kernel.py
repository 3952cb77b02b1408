"""The gap-weighted subsequence kernel of Lodhi et al. between words.

Each word is wrapped in boundary markers and represented by its three-character subsequences. A
subsequence may skip up to two characters, and its weight decays with each one skipped. As a result,
``idiot`` is similar to ``idxiot``.
"""

from collections.abc import Iterator

import numpy as np

from ratelab.llm import batches

DECAY = 0.7
MAX_SKIPPED = 2
FEATURE_BITS = 22

# The normalised kernel is raised to this power to down-weight chance overlaps.
DEGREE = 2

# Characters per batch, which limits the features held in memory at once.
BATCH_CHARS = 20_000

SKIPS = [(a, b) for a in range(MAX_SKIPPED + 1) for b in range(MAX_SKIPPED + 1 - a)]
HASH_MULTIPLIERS = np.array([0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35], np.uint32)


def features(
    words: list[str],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of L2-normalised sparse feature vectors. Words must not be empty.

    Each batch holds its indices into ``words``, followed by the row within the batch, the
    subsequence hash and the weight of each nonzero entry.
    """
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 2
    starts = batches.sizes_to_offsets(lengths)
    delimited = "\x02" + "\x03\x02".join(words) + "\x03"
    code_points = np.frombuffer(delimited.encode("utf-32-le"), np.uint32)
    for length in np.unique(lengths).tolist():
        same_length = np.flatnonzero(lengths == length)
        batch_size = max(1, BATCH_CHARS // length)
        for batch_start in range(0, len(same_length), batch_size):
            word_indices = same_length[batch_start : batch_start + batch_size]
            yield word_indices, *_entries(
                code_points[starts[word_indices, None] + np.arange(length)]
            )


def _entries(code_points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    first, second, third = (code_points * factor for factor in HASH_MULTIPLIERS)
    columns = []
    for a, b in SKIPS:
        if (n := code_points.shape[1] - 2 - a - b) > 0:
            code = (first[:, :n] ^ second[:, 1 + a :][:, :n] >> 3) + third[
                :, 2 + a + b :
            ]
            code = (code ^ code >> 15) * HASH_MULTIPLIERS[0] >> (32 - FEATURE_BITS)
            columns.append(code << 2 | (a + b))
    packed = np.sort(np.hstack(columns), axis=1)
    codes = packed >> 2
    is_first = np.ones(packed.shape, bool)
    is_first[:, 1:] = codes[:, 1:] != codes[:, :-1]
    run_starts = np.flatnonzero(is_first)
    weights = np.add.reduceat(
        (DECAY ** np.arange(4)).take(packed.ravel() & 3), run_starts
    )
    rows = run_starts // packed.shape[1]
    return (
        rows,
        codes.take(run_starts),
        weights / np.sqrt(np.bincount(rows, weights**2))[rows],
    )


class LandmarkKernel:
    """Evaluate the kernel against a small, fixed set of landmark words using an inverted index."""

    def __init__(self, words: list[str]):
        self.words = words
        entries = [
            (word_indices[rows], *rest) for word_indices, rows, *rest in features(words)
        ]
        landmark_ids, codes, weights = map(np.concatenate, zip(*entries, strict=True))
        order = np.argsort(codes, kind="stable")
        self._owners = landmark_ids[order]
        self._weights = weights[order]
        self._codes, counts = np.unique(codes, return_counts=True)
        self._starts = batches.sizes_to_offsets(counts)
        self._counts = counts
        self._places = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_places": None}

    def kernel(self, words: list[str], projection: np.ndarray) -> np.ndarray:
        """Return the word-by-landmark kernel matrix multiplied by a ``projection`` vector or matrix."""
        if self._places is None:
            self._places = np.full(1 << FEATURE_BITS, -1, np.int32)
            self._places[self._codes] = np.arange(len(self._codes))
        result = np.zeros((len(words), *projection.shape[1:]), np.float32)
        for word_indices, rows, codes, weights in features(words):
            feature_indices = self._places.take(codes)
            matched = np.flatnonzero(feature_indices >= 0)
            counts = self._counts[feature_indices[matched]]
            postings = batches.spans(self._starts[feature_indices[matched]], counts)
            flat_indices = (
                np.repeat(rows[matched] * len(self.words), counts)
                + self._owners[postings]
            )
            products = np.repeat(weights[matched], counts) * self._weights[postings]
            dot_products = np.bincount(
                flat_indices, products, len(word_indices) * len(self.words)
            )
            result[word_indices] = (
                dot_products.reshape(len(word_indices), -1) ** DEGREE @ projection
            )
        return result
