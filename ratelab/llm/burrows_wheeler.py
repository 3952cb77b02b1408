"""LCP array construction for one block, using its Burrows-Wheeler transform (BWT).

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array based
on the Burrows-Wheeler transform" (2013). LCP values are found in increasing order, so the search
can stop early at a length limit: any value still unresolved is at least that limit.
"""

import numpy as np

from ratelab.llm import batches

# Two ranks and a position must fit into one 64-bit sort key.
MAX_BLOCK_BYTES = (1 << 21) - 2


def find_first_occurrences(
    data: np.ndarray, start_mask: np.ndarray, length: int
) -> np.ndarray:
    """Mark the first position in ``start_mask`` of each distinct substring of ``length`` bytes."""
    alphabet = np.cumsum(np.bincount(data, minlength=256) > 0, dtype=np.uint16)
    symbols = np.pad(alphabet.take(data), (0, 1))
    suffixes = build_suffix_array(symbols, length)
    lcp = build_lcp_array(symbols[suffixes - 1], length)
    valid_starts = np.where(np.append(start_mask, False)[suffixes], suffixes, len(data))
    is_first = np.zeros(len(symbols), bool)
    is_first[np.minimum.reduceat(valid_starts, np.flatnonzero(lcp < length))] = True
    return is_first[:-1]


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols.

    Uses prefix doubling, where each pass sorts only the suffixes that are still tied. Only the
    last symbol may be 0.
    """
    n = len(symbols)
    if n > MAX_BLOCK_BYTES + 1:
        raise ValueError(f"a block may hold at most {MAX_BLOCK_BYTES} bytes")
    bits = n.bit_length()
    symbol_bits = max(1, int(symbols.max()).bit_length())
    prefix_length = (63 - bits) // symbol_bits
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(n, np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys |= padded[offset : offset + n]

    suffixes = np.empty(n, np.int64)
    ranks = np.empty(n, np.int32)
    rows = tied = np.arange(n)
    while True:
        keys <<= bits
        keys |= tied
        keys.sort()
        suffixes[rows] = tied = keys & (1 << bits) - 1
        keys >>= bits
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        ranks[tied] = keys = np.maximum.accumulate(rows * is_boundary[:-1])
        still_tied = np.flatnonzero(~(is_boundary[:-1] & is_boundary[1:]))
        if prefix_length >= depth or not len(still_tied):
            return suffixes
        rows = rows[still_tied]
        tied = tied[still_tied]
        keys = keys[still_tied]
        keys <<= bits
        keys |= ranks[prefix_length:][tied]
        prefix_length *= 2


def build_lcp_array(bwt: np.ndarray, limit: int) -> np.ndarray:
    """Compute the LCP length of each sorted suffix and its predecessor, capped at ``limit``.

    Suffixes that share a prefix form an interval of rows. Each pass extends the current prefixes
    backward by every symbol that precedes them. A new interval that ends where no shorter prefix's
    interval did sets the LCP value after its last row. Only those intervals are extended further.
    """
    n, extend = len(bwt), BackwardExtension(bwt)
    lcp = np.full(n + 1, limit, np.min_scalar_type(limit))
    lcp[[0, n]] = 0
    starts, ends = np.array([[0], [n - 1]])
    for length in range(limit):
        starts, ends = extend(starts, ends)
        (unresolved,) = (lcp[1:][ends] == limit).nonzero()
        if not len(unresolved):
            break
        starts = starts[unresolved]
        ends = ends[unresolved]
        lcp[1:][ends] = length
    return lcp[:n]


class BackwardExtension:
    """Maps the suffix array intervals of strings to those of their one-symbol left extensions."""

    def __init__(self, bwt: np.ndarray):
        n = len(bwt)
        by_symbol = np.argsort(bwt, kind="stable")
        boundaries = np.flatnonzero(np.diff(bwt[by_symbol]))
        # For each row: its LF mapping, and the previous and next rows with the same symbol.
        self._longer, self._above, self._below = np.empty((3, n), np.int32)
        self._longer[by_symbol] = np.arange(n, dtype=np.int32)
        self._above[by_symbol[1:]], self._below[by_symbol[:-1]] = (
            by_symbol[:-1],
            by_symbol[1:],
        )
        self._above[by_symbol[np.append(boundaries + 1, 0)]] = -1
        self._below[by_symbol[np.append(boundaries, -1)]] = n
        self._run = np.cumsum(bwt != np.roll(bwt, 1), dtype=np.int32)

    def __call__(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend intervals given by inclusive start and end rows. They must be disjoint."""
        # Within a repeat, most intervals lie in a single BWT run and can be mapped as a whole.
        is_uniform = self._run[starts] == self._run[ends]
        (uniform,), (mixed,) = is_uniform.nonzero(), (~is_uniform).nonzero()
        mixed_starts = starts[mixed].astype(np.int32)
        mixed_ends = ends[mixed].astype(np.int32)
        sizes = mixed_ends - mixed_starts + 1
        rows = batches.spans(mixed_starts, sizes)
        first_rows = rows.compress(self._above[rows] < mixed_starts.repeat(sizes))
        last_rows = rows.compress(self._below[rows] > mixed_ends.repeat(sizes))
        # The new intervals are also disjoint, so their starts and ends align after sorting.
        return self._moved(starts[uniform], first_rows), self._moved(
            ends[uniform], last_rows
        )

    def _moved(self, paired: np.ndarray, unpaired: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [self._longer[paired], np.sort(self._longer[unpaired])], dtype=int
        )
