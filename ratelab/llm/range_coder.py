"""Range coder for a block of token ids, using an adaptive mixture of three context models.

Order 0 counts unigrams, order 1 counts bigrams, and order 2 predicts the id that has most often
followed the previous two in recent input. An id's frequency is the sum of the three contributions.
Order 0 is weighted by the probability of an unseen successor in the context. Order 2 is weighted by
how far past predictions of the same confidence exceeded the hit rate expected by the lower orders.

The block is split into lanes that advance in lockstep, so each step is a few vectorized operations.
Each lane has its own range coder. All lanes share one model, which is reset for every block.

Layout (little-endian): the header, each lane's word count (16 bits), the lanes' 32-bit words, and a
CRC-32 of all preceding bytes. The header holds a CRC-32 of the ids, which the decoder also checks.
"""

import struct
import zlib

import numpy as np

MAGIC = b"TRC3"
HEADER = struct.Struct(
    "<4sIII"
)  # magic, vocabulary size, number of ids, checksum of the ids
CHECKSUM = struct.Struct("<I")

LANE_IDS = 512
ORDER_2_BITS = 18
ID_BITS = 18
ID_MASK = (1 << ID_BITS) - 1
CONFIDENCE_BITS = 2
MAX_CONFIDENCE = (1 << CONFIDENCE_BITS) - 1

# Order-0 frequency budget: the amount per vocabulary id, and the minimum total.
ORDER_0_PER_ID = 4
MIN_ORDER_0_TOTAL = 1 << 16

# A lookup table entry packs a context and an interval's start and frequency into 64 bits.
FIELD_BITS = (64 - ID_BITS) // 2
FIELD_MASK = (1 << FIELD_BITS) - 1

# Steps after which the counts are refreshed. Refreshes get less frequent as the counts converge.
REFRESH_STEPS = frozenset({4, 12, 28, 56, 128})

# Sampling interval, in steps, for learning the order-2 weights.
WEIGHING_STRIDE = 4

# Minimum size of the bigram hash table: slots per pair, and total slots as a power of two.
SLOTS_PER_PAIR = 2
MIN_SLOT_BITS = ID_BITS
GOLDEN_RATIO = 0x9E3779B1

# Number of recent hits and misses per lane used to weight its next prediction.
HISTORY_BITS = 4

# Number of fractional bits in fixed-point probabilities and odds.
SHARE_BITS = 10

# Skip order 2 below these odds, where the gain is too small to justify the extra lookup.
MIN_ODDS = 1 << SHARE_BITS - 2

# Keeps every total frequency below the coder's minimum range width.
MAX_ORDER_2_WEIGHT = 1 << 29

WORD = np.uint64(32)
WORD_MASK = np.uint64(2**32 - 1)
FULL_RANGE = np.uint64(2**64 - 1)


class CorruptBlockError(ValueError):
    """Raised when the bytes are not a valid block produced by ``encode``."""


def encode(ids: np.ndarray, vocab_size: int) -> bytes:
    """Encode ids in ``[0, vocab_size)`` as one block. The last lane is padded with zeros."""
    if vocab_size > 1 << ID_BITS or not np.all((ids >= 0) & (ids < vocab_size)):
        raise ValueError(f"the ids must lie in a vocabulary of at most {1 << ID_BITS}")
    n_lanes, n_steps = _lane_shape(len(ids))
    steps = np.pad(ids, (0, n_lanes * n_steps - len(ids))).reshape(n_lanes, n_steps).T
    model = _MixtureModel(vocab_size, n_lanes)
    low, carry = np.zeros((2, n_lanes), np.uint64)
    width = np.full(n_lanes, FULL_RANGE)
    emitted = []

    def emit_words(lanes: np.ndarray) -> None:
        lane_low = low[lanes]
        emitted.append((lanes, (lane_low >> WORD) | (carry[lanes] << WORD)))
        low[lanes] = lane_low << WORD
        width[lanes] <<= WORD
        carry[lanes] = 0

    for step_ids in np.ascontiguousarray(steps, np.int32):
        unit = width // model.predict()
        start, frequency = model.interval_and_learn(step_ids)
        increment = unit * start
        low += increment
        carry += low < increment
        np.multiply(unit, frequency, out=width)
        emit_words(np.flatnonzero(width <= WORD_MASK))
    # Each final interval contains a value whose low word is zero, so that word can be omitted.
    low += WORD_MASK
    carry += low < WORD_MASK
    emit_words(np.arange(n_lanes))

    lanes, words = map(np.concatenate, zip(*emitted, strict=True))
    n_words = np.bincount(lanes, minlength=n_lanes)
    stream = words[np.argsort(lanes.astype(np.min_scalar_type(n_lanes)), kind="stable")]
    while len(overflow_idx := np.flatnonzero(stream > WORD_MASK)):
        stream[overflow_idx] &= WORD_MASK
        stream[overflow_idx - 1] += np.uint64(1)
    header = HEADER.pack(MAGIC, vocab_size, len(ids), _checksum(ids))
    block = header + n_words.astype("<u2").tobytes() + stream.astype("<u4").tobytes()
    return block + CHECKSUM.pack(zlib.crc32(block))


def decode(block: bytes) -> np.ndarray:
    """Decode a block into token ids. Raises ``CorruptBlockError`` if either checksum fails."""
    body = block[: -CHECKSUM.size]
    trailer = block[-CHECKSUM.size :]
    if not body.startswith(MAGIC) or CHECKSUM.pack(zlib.crc32(body)) != trailer:
        raise CorruptBlockError("the block's bytes fail their checksum")
    _, vocab_size, length, checksum = HEADER.unpack_from(body)
    n_lanes, n_steps = _lane_shape(length)
    n_words = np.frombuffer(body, "<u2", n_lanes, HEADER.size).astype(np.int64)
    stream = np.frombuffer(body[HEADER.size + 2 * n_lanes :], "<u4").astype(np.uint64)
    stream = np.insert(stream, np.cumsum(n_words), 0)
    n_words = n_words + 1

    model = _MixtureModel(vocab_size, n_lanes)
    cursor = np.cumsum(n_words) - n_words + 2
    code = (stream[cursor - 2] << WORD) | stream[cursor - 1]
    width = np.full(n_lanes, FULL_RANGE)
    steps = np.empty((n_steps, n_lanes), np.int32)
    for step_ids in steps:
        unit = width // model.predict()
        step_ids[:] = model.find((code // unit).view(np.int64))
        start, frequency = model.interval_and_learn(step_ids)
        code -= unit * start
        width = unit * frequency
        lanes = np.flatnonzero(width <= WORD_MASK)
        code[lanes] = (code[lanes] << WORD) | stream[cursor[lanes]]
        width[lanes] <<= WORD
        cursor[lanes] += 1

    ids = steps.T.ravel()[:length].astype("<u4")
    if _checksum(ids) != checksum:
        raise CorruptBlockError("the block's ids fail their checksum")
    return ids


def _lane_shape(length: int) -> tuple[int, int]:
    n_lanes = -(-length // LANE_IDS)
    return n_lanes, -(-length // max(n_lanes, 1))


def _checksum(ids: np.ndarray) -> int:
    return zlib.crc32(np.ascontiguousarray(ids, "<u4"))


class _Predictor:
    """Majority-vote predictor. Each context's candidate id is replaced when its count hits zero."""

    def __init__(self, n_contexts: int):
        self._entries = np.zeros(n_contexts, np.int32)

    def predict(self, contexts: np.ndarray) -> None:
        self._contexts, self._held = contexts, self._entries.take(contexts, mode="clip")
        self.ids, self.confidence = (
            self._held >> CONFIDENCE_BITS,
            self._held & MAX_CONFIDENCE,
        )

    def learn(self, ids: np.ndarray, hit: np.ndarray) -> None:
        """Update the candidates and vote counts. If lanes share a context, the last write wins."""
        votes = hit.view(np.int8) * 2 - 1
        counts = np.minimum(self.confidence + votes, MAX_CONFIDENCE)
        updated = self._held - self.confidence + counts
        replacement = (ids << CONFIDENCE_BITS) + 1
        self._entries[self._contexts] = replacement + (updated - replacement) * (
            counts > 0
        )


class _FrequencyTables:
    """Order-0 and order-1 frequency tables as of the last ``refresh``.

    A context's range starts with the order-0 intervals of all ids. Its known successors are coded
    in the intervals that follow, each combining the bigram count with its order-0 share. On a hash
    collision only the most frequent pair is stored; the others fall back to order 0.
    """

    def __init__(self, vocab_size: int):
        self._n_ids = vocab_size
        self._id_counts = np.zeros(vocab_size, np.int64)
        # Seed with one pair so that no table is ever empty.
        self._pairs = np.zeros(1, np.int64)
        self._pair_counts = np.ones(1, np.int64)
        self._lay_out()

    def totals(self, contexts: np.ndarray) -> np.ndarray:
        return self._totals.take(contexts, mode="clip")

    def intervals(
        self, contexts: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each id's interval start and frequency in its context. Most need one lookup."""
        entries = self._entries.take(self._slots(contexts, ids), mode="clip")
        unknown = np.flatnonzero((entries & ID_MASK != contexts) | (entries == 0))
        entries[unknown] = self._order_0.take(ids.take(unknown), mode="clip")
        return (
            entries >> ID_BITS + FIELD_BITS & FIELD_MASK,
            entries >> ID_BITS & FIELD_MASK,
        )

    def find(self, contexts: np.ndarray, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets."""
        if self._id_at is None:
            ids = np.concatenate([np.arange(self._n_ids), self._successors])
            self._id_at = np.repeat(
                ids.astype(np.min_scalar_type(self._n_ids)), self._units
            )
        order_1_offsets = targets - self._order_0_total
        base_offsets, scales = _unpack_pairs(self._rulers.take(contexts, mode="clip"))
        shift = base_offsets + _truncating_divide(order_1_offsets, scales) - targets
        return self._id_at.take(targets + shift * (order_1_offsets >= 0), mode="clip")

    def refresh(self, contexts: np.ndarray, ids: np.ndarray) -> None:
        self._id_counts += np.bincount(ids, minlength=self._n_ids)
        # For most vocabularies the pair keys fit in 32 bits, which sort twice as fast.
        pair_keys = (contexts * self._n_ids + ids).astype(
            np.min_scalar_type(self._n_ids**2 - 1)
        )
        unique_keys, counts = np.unique(pair_keys, return_counts=True)
        contexts, ids = np.divmod(unique_keys.astype(np.int64), self._n_ids)
        pairs = contexts << ID_BITS | ids
        positions = np.searchsorted(self._pairs, pairs)
        is_new = self._pairs.take(positions, mode="clip") != pairs
        self._pair_counts[positions[~is_new]] += counts[~is_new]
        self._pairs = np.insert(self._pairs, positions[is_new], pairs[is_new])
        self._pair_counts = np.insert(
            self._pair_counts, positions[is_new], counts[is_new]
        )
        self._lay_out()

    def _lay_out(self) -> None:
        budget = max(MIN_ORDER_0_TOTAL, ORDER_0_PER_ID * self._n_ids) - self._n_ids
        order_0 = 1 + self._id_counts * budget // max(1, self._id_counts.sum())
        self._order_0_total = total = int(order_0.sum())
        self._order_0 = _entries(_sizes_to_offsets(order_0)[:-1], order_0)

        self._slot_bits = max(
            MIN_SLOT_BITS, (SLOTS_PER_PAIR * len(self._pairs)).bit_length()
        )
        contexts = self._pairs >> ID_BITS
        ids = self._pairs & ID_MASK
        self._entries, slots = np.zeros(1 << self._slot_bits, np.int64), self._slots(
            contexts, ids
        )
        priorities = self._pair_counts << ID_BITS | contexts
        np.maximum.at(self._entries, slots, priorities)
        is_known = self._entries.take(slots) == priorities

        # Estimate the probability of an unseen successor from singletons, as in Good-Turing.
        pair_escapes = self._pair_counts * (~is_known | (self._pair_counts == 1))
        escapes = 1 + np.bincount(contexts, pair_escapes, self._n_ids).astype(np.int64)
        known = np.flatnonzero(is_known)
        contexts = contexts.take(known)
        ids = ids.take(known)
        freqs = (
            self._pair_counts.take(known)
            + escapes.take(contexts) * order_0.take(ids) // total
        )
        # Rescale, since a context's counts could overflow an entry's fields in a very large block.
        freqs = 1 + (freqs - 1) // (1 + 2 * int(freqs.sum()) // FIELD_MASK)
        cum_freqs = _sizes_to_offsets(freqs)
        bounds = cum_freqs.take(
            _sizes_to_offsets(np.bincount(contexts, minlength=self._n_ids))
        )
        sizes = np.diff(bounds)
        max_scales = _truncating_divide(FIELD_MASK - total, np.maximum(sizes, 1))
        scales = np.maximum(
            np.minimum(_truncating_divide(total, escapes), max_scales), 1
        )
        self._totals, self._rulers = total + sizes * scales, _pack_pairs(
            total + bounds[:-1], scales
        )

        scales = scales.take(contexts)
        starts = total + (cum_freqs[:-1] - bounds.take(contexts)) * scales
        self._entries[slots.take(known)] = _entries(starts, freqs * scales) | contexts
        self._units, self._successors, self._id_at = (
            np.concatenate([order_0, freqs]),
            ids,
            None,
        )

    def _slots(self, contexts: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """Hash pairs to table slots.

        Successors of the same context never collide, so an entry's context identifies its pair.
        """
        stride = GOLDEN_RATIO >> 32 - self._slot_bits | 1
        return contexts * stride + ids & (1 << self._slot_bits) - 1


class _MixtureModel:
    """Context-mixing model shared by all lanes. Exact arithmetic keeps decoding portable."""

    def __init__(self, vocab_size: int, n_lanes: int):
        self._lower = _FrequencyTables(vocab_size)
        self._order_2 = _Predictor(1 << ORDER_2_BITS)
        self._last, self._before_last = np.zeros((2, n_lanes), np.int64)
        self._history = np.zeros(n_lanes, np.int32)
        # Per state: order-2 hits in excess of what the lower orders expected, misses, and odds.
        self._surplus, self._misses, self._odds = np.zeros(
            (3, (MAX_CONFIDENCE + 1) << HISTORY_BITS), np.int64
        )
        self._n_steps, self._seen, self._trials = 0, [self._last], []

    def predict(self) -> np.ndarray:
        """Look up each lane's contexts and return the total frequency for coding its next id."""
        order_2 = self._order_2
        order_2.predict(
            (self._before_last * 40503 + self._last) & (1 << ORDER_2_BITS) - 1
        )
        totals = self._lower.totals(self._last)
        self._state = self._history << CONFIDENCE_BITS | order_2.confidence
        odds = self._odds.take(self._state, mode="clip")
        # Lanes where order 2 contributes to the mixture.
        self._mixing = lanes = np.flatnonzero(odds >= MIN_ODDS)
        self._predicted_start = self._lower.intervals(
            self._last[lanes], order_2.ids[lanes]
        )[0]
        self._weight = np.minimum(
            totals[lanes] * odds[lanes] >> SHARE_BITS, MAX_ORDER_2_WEIGHT
        )
        totals[lanes] += self._weight
        return totals.view(np.uint64)

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the ids whose intervals contain the targets.

        The order-2 weight occupies the start of the predicted id's interval.
        """
        mixed_targets = targets[self._mixing]
        shift = np.minimum(
            np.maximum(mixed_targets - self._predicted_start, 0), self._weight
        )
        targets[self._mixing] = mixed_targets - shift
        return self._lower.find(self._last, targets)

    def interval_and_learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the interval start and frequency of each lane's id, and update the model."""
        next_ids = ids.astype(np.int64)
        hit = self._order_2.ids == ids
        lanes = self._mixing
        start, frequency = self._lower.intervals(self._last, next_ids)
        base_start = start[lanes]
        start[lanes] = base_start + self._weight * (self._predicted_start < base_start)
        frequency[lanes] += self._weight * (self._predicted_start == base_start)

        if self._n_steps < max(REFRESH_STEPS):
            self._seen.append(next_ids)
            if (self._n_steps + 1) % WEIGHING_STRIDE == 0:
                self._trials.append((self._last, self._order_2.ids, self._state, hit))
        self._order_2.learn(ids, hit)
        self._history = (self._history << 1 | hit) & (1 << HISTORY_BITS) - 1
        self._before_last, self._last = self._last, next_ids
        self._n_steps += 1
        if self._n_steps in REFRESH_STEPS:
            self._refresh()
        return start.view(np.uint64), frequency.view(np.uint64)

    def _refresh(self) -> None:
        """Update the order-2 odds and frequency tables with the ids seen since the last refresh."""
        contexts, predicted, states, hits = map(
            np.concatenate, zip(*self._trials, strict=True)
        )
        n_states = len(self._misses)
        scale = np.int64(1 << SHARE_BITS)
        _, freqs = self._lower.intervals(contexts, predicted)
        excess_hits = hits * scale - _truncating_divide(
            freqs * scale, self._lower.totals(contexts)
        )
        self._surplus += np.bincount(states, excess_hits, n_states).astype(np.int64)
        self._misses += np.bincount(states, ~hits, n_states).astype(np.int64)
        self._odds = np.clip(
            self._surplus // (self._misses + 1), 0, 1 << 2 * SHARE_BITS
        )

        seen_ids = np.stack(self._seen)
        self._lower.refresh(seen_ids[:-1].ravel(), seen_ids[1:].ravel())
        self._seen, self._trials = [self._last], []


def _entries(starts: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    return (starts << FIELD_BITS | frequencies) << ID_BITS


def _sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes)])


def _truncating_divide(dividends: np.ndarray | int, divisors: np.ndarray) -> np.ndarray:
    """Divide and truncate towards zero. Double precision is faster, and exact below 2**53."""
    return (dividends / divisors).astype(np.int64)


def _pack_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Pack two 32-bit integers into each entry so that one lookup fetches both."""
    return np.column_stack([first, second]).astype(np.int32).view(np.int64).ravel()


def _unpack_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    interleaved = pairs.view(np.int32)
    return interleaved[::2].copy(), interleaved[1::2].copy()
