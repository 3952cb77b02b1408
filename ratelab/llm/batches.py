"""Shared utilities for Python UDF operators: size-bounded Arrow batches and per-word caching."""

import os
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

# Bytes of text a task processes at once. Its working arrays use about ten times as much memory.
CHUNK_BYTES = 8 << 20

# Word cache: a 64 MB hash table, probed in batches small enough to fit in the CPU cache.
SLOT_BITS = 21
KEY_BYTES = 23
LOOKUP_WORDS = 8192

LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ensure_importable_on_workers(spark: SparkSession) -> None:
    """Add this library to the workers' ``PYTHONPATH`` in local mode. Clusters use ``--py-files``."""
    sc = spark.sparkContext
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in sc.environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if sc.master.partition("[")[0] == "local" and root not in paths:
        sc.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Workers reuse it and its caches across tasks."""
    ensure_importable_on_workers(spark)
    return spark.sparkContext.broadcast(model)


def apply_text_udf(
    spark: SparkSession,
    work: Callable[[pa.Array], pa.Array],
    returns: str,
    text: Column,
) -> Column:
    """Apply ``work`` as an Arrow UDF to chunks of whole texts, passing nulls as empty strings."""
    broadcast_func = broadcast_model(spark, work)

    @arrow_udf(returns)
    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [broadcast_func.value(texts[chunk]) for chunk in iter_chunk_slices(texts)]
        )

    return apply(sanitize_text(text))


def sanitize_text(text: Column) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with the replacement character."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_chunk_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of about ``CHUNK_BYTES`` without splitting a text; empty input yields one."""
    return runs(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def rebatch_by_bytes(
    record_batches: Iterator[pa.RecordBatch], column: str, limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes of ``column``, which must be non-null."""
    for batch in record_batches:
        for chunk in runs(pc.binary_length(batch[column]).to_numpy(), limit):
            yield batch[chunk]


def runs(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices of items whose start offsets fall in the same bucket of width ``limit``."""
    buckets = sizes_to_offsets(sizes)[:-1] // limit
    boundaries = [0, *(np.flatnonzero(np.diff(buckets)) + 1).tolist(), len(sizes)]
    return map(slice, boundaries, boundaries[1:])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the prefix sums of ``sizes``: each item's start offset, followed by the total."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the given ranges."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def ranges_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a boolean mask of the given ranges, which must be sorted and non-overlapping."""
    boundaries = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [size]])
    return np.repeat(np.arange(len(boundaries) - 1) % 2 == 1, np.diff(boundaries))


def flatten_lists(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened items and the offsets of each list."""
    return lists.flatten(), sizes_to_offsets(pc.list_value_length(lists).to_numpy())


def to_list_array(items: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of each segment of ``values``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(byte_offsets) - 1, buffers)


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and the offsets of each string."""
    strings = strings.cast(pa.binary())
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset :][
        : len(strings) + 1
    ]
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets.astype(np.int64) - offsets[0]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words and the offsets of each text."""
    words, offsets = flatten_lists(pc.ascii_split_whitespace(texts))
    is_word = pc.binary_length(words).to_numpy() > 0
    if is_word.all():
        return words, offsets
    return words.filter(is_word), sizes_to_offsets(is_word)[offsets]


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray, fill_value: float
) -> np.ndarray:
    """Reduce each segment of ``values``, using ``fill_value`` for empty segments."""
    result = np.full((len(offsets) - 1, *values.shape[1:]), fill_value, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    if is_nonempty.any():
        result[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return result


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, "<u8", padded, strides=1)


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values. The mapping is bijective, so it adds no collisions."""
    mixed = values * MULTIPLIER
    mixed ^= mixed >> np.uint64(32)
    return mixed


class WordCache:
    """Memoizes ``compute`` for each distinct word and clears the cache when it is full.

    The table is direct-mapped and keyed by the word's bytes, so there are no false hits. A word is
    recomputed if it is too long for a key or was evicted by a hash collision.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], max_bytes: int = 48 << 20
    ):
        self._compute = compute
        self._max_bytes = max_bytes
        self._table = self._results = None

    def __call__(self, words: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffer(words)
        return self.of_spans(data, offsets[:-1], np.diff(offsets))

    def of_spans(
        self, data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> pa.Array:
        """Return the results for words given as spans of UTF-8 ``data``. No span may be empty."""
        if self._table is None or self._results.nbytes > self._max_bytes:
            self._table = np.zeros((1 << SLOT_BITS, 4), np.uint64)
            self._results = self._compute(pa.array([], pa.string()))
        byte_windows = sliding_uint64(data)
        result_indices = np.empty(len(starts), np.int64)
        for chunk_start in range(0, len(starts), LOOKUP_WORDS):
            chunk = slice(chunk_start, chunk_start + LOOKUP_WORDS)
            keys, slots = _compute_cache_keys(
                byte_windows, starts[chunk], lengths[chunk]
            )
            cached = self._table.take(slots, axis=0).T
            mismatch = (
                (cached[0] ^ keys[0]) | (cached[1] ^ keys[1]) | (cached[2] ^ keys[2])
            )
            result_indices[chunk] = np.where(mismatch, -1, cached[3].view(np.int64))

        misses = np.flatnonzero(result_indices < 0)
        starts, lengths = starts[misses], lengths[misses]
        words = to_binary_array(
            data[spans(starts, lengths)], sizes_to_offsets(lengths)
        ).view(pa.string())
        encoded = pc.dictionary_encode(words)
        result_indices[misses] = len(self._results) + encoded.indices.to_numpy()
        self._results = pa.concat_arrays(
            [self._results, self._compute(encoded.dictionary)]
        )

        # Write each entry as one 32-byte value, so words that collide on a slot never mix fields.
        cacheable = np.flatnonzero(lengths <= KEY_BYTES)
        keys, slots = _compute_cache_keys(
            byte_windows, starts[cacheable], lengths[cacheable]
        )
        entries = np.column_stack(
            [*keys, result_indices[misses[cacheable]].view(np.uint64)]
        )
        self._table.view("V32").ravel()[slots] = entries.view("V32").ravel()
        return self._results.take(result_indices)


def _compute_cache_keys(
    byte_windows: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's key (its prefix and length packed into three uint64s) and table slot."""
    keys = np.zeros((3, len(starts)), np.uint64)
    keys[0] = byte_windows[starts] & LOW_BYTES.take(lengths, mode="clip")
    keys[2] = np.minimum(lengths, KEY_BYTES + 1) << 56
    long_words = np.flatnonzero(lengths > 8)
    for row, offset in ((1, 8), (2, 16)):
        remaining = np.minimum(lengths[long_words], KEY_BYTES) - offset
        keys[row, long_words] |= byte_windows[
            starts[long_words] + offset
        ] & LOW_BYTES.take(remaining, mode="clip")
        long_words = long_words[remaining > 8]
    hashes = (keys[0] * MULTIPLIER ^ keys[1]) * MULTIPLIER ^ keys[2]
    hashes = (hashes ^ hashes >> np.uint64(32)) * MULTIPLIER
    return keys, (hashes >> np.uint64(64 - SLOT_BITS)).view(np.int64)


def is_white_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | (data - np.uint8(ord("\t")) <= ord("\r") - ord("\t"))
