"""Count frequent phrases with the stripes pattern: each prefix maps to counts of its next words.

The corpus is scanned once per prefix length. An n-gram can be frequent only if both of its
(n-1)-grams are, so each pass uses the previous pass's frequent phrases for Apriori pruning. Each
task aggregates its texts into stripes, which are then merged element-wise. Phrases are always
compared by their bytes; hashes are used only for pruning and partitioning.

Stripes are shuffled as compressed packets, and a sender emits at most ``FAN_OUT`` packets at once.
With more buckets than that, the shuffle takes several stages and stripes are merged at each one.
"""

import functools
import itertools
import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    expr,
    inline,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    shiftright,
    size,
    spark_partition_id,
)

from ratelab.llm import batches, scratch

# Segment delimiters, which phrases cannot span, and the remaining word separators.
PIECE_ENDS = ".,;:!?\n\x0b\x0c\r"
SPACES = " \t"
PIECE_END, SPACE = b". "
PLAIN = bytes.maketrans(
    (string.ascii_uppercase + PIECE_ENDS + SPACES).encode(),
    (string.ascii_lowercase + "." * len(PIECE_ENDS) + " " * len(SPACES)).encode(),
)

# The plan's Bloom filter is capped at 32 MB. A saturated filter prunes less but has no false negatives.
MAX_FILTER_WORDS = 1 << 22
FILTER_SHIFTS = (0, 6, 12)
FILTER_WORD_SHIFT = 18

# Hot prefixes are salted, with one extra bucket per this many occurrences. The plan lists the hottest.
BAND_OCCURRENCES = 50_000
MAX_HOT_PREFIXES = 1 << 20

# Input text bytes per bucket of stripes, and the number of entries a bucket buffers before merging.
BUCKET_TEXT_BYTES = 4 << 20
PENDING_ENTRIES = 1 << 20
FAN_OUT = 256

# A packet targets the range of buckets that starts at ``group`` and spans the current stage's stride.
PACKET = "group int, numbers binary, strings binary"
MERGED = (
    "lang binary, prefix binary, total long, next map<binary, long>, hashes array<long>"
)


def count(
    documents: DataFrame,
    max_words: int,
    min_count: int,
    band_occurrences: int = BAND_OCCURRENCES,
) -> DataFrame:
    """Return stripes for the empty prefix and each frequent prefix shorter than ``max_words`` words.

    Each row has ``lang``, ``prefix``, ``n_words``, ``total`` occurrences, and a ``next`` map of the
    words that extend the prefix to a phrase with at least ``min_count`` occurrences. A hot prefix's
    stripe is split across several rows, each with a subset of the words and a partial total.
    """
    spark = documents.sparkSession
    n_bytes = scratch.count_text_bytes(documents)
    n_tasks = scratch.estimate_task_count(spark, n_bytes)
    n_buckets = max(n_bytes // BUCKET_TEXT_BYTES, FAN_OUT)
    texts = documents.where(col("text").isNotNull()).select(
        coalesce("lang", lit("und")).cast("binary").alias("lang"),
        col("text").cast("binary"),
    )
    # Phrases of a given length have fewer occurrences than the corpus has bytes, so few can be hot.
    hot_threshold = max(band_occurrences, n_bytes // MAX_HOT_PREFIXES)
    pass_results, plan = [], PrefixPlan(0, n_buckets)
    for n_words in range(max_words):
        merged, n_frequent = scratch.materialize_and_count(
            _run_pass(texts, plan, min_count, n_tasks), "stripes", size("next")
        )
        pass_results.append(merged.withColumn("n_words", lit(n_words)))
        if not n_frequent or n_words + 1 == max_words:
            break
        plan = PrefixPlan(n_words + 1, n_buckets)
        plan.learn(merged, n_frequent, hot_threshold, band_occurrences)
    next_words = map_keys("next").cast("array<string>")
    return functools.reduce(DataFrame.unionByName, pass_results).select(
        col("lang").cast("string"),
        col("prefix").cast("string"),
        "n_words",
        "total",
        map_from_arrays(next_words, map_values("next")).alias("next"),
    )


class PrefixPlan:
    """A Bloom filter of frequent prefixes and the bucket counts of hot prefixes for one pass."""

    def __init__(self, n_words: int, n_buckets: int):
        self.n_words, self.n_buckets = n_words, n_buckets
        self._filter = self._hot = self._n_bands = None

    def learn(
        self,
        previous_stripes: DataFrame,
        n_frequent: int,
        hot_threshold: int,
        band_occurrences: int,
    ) -> None:
        """Build the Bloom filter and hot prefix index from the previous pass's frequent extensions."""
        frequent = previous_stripes.select(
            inline(arrays_zip("hashes", map_values("next").alias("n")))
        )
        self._filter = np.zeros(
            min(1 << n_frequent.bit_length(), MAX_FILTER_WORDS), np.uint64
        )
        filter_index = shiftright("hashes", FILTER_WORD_SHIFT).bitwiseAND(
            len(self._filter) - 1
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int((hashes >> {shift}) & 63))" for shift in FILTER_SHIFTS
        )
        filter_words = (
            frequent.groupBy(filter_index.cast("int"))
            .agg(expr(f"bit_or({mask_sql})"))
            .toArrow()
        )
        self._filter[filter_words[0].to_numpy()] = (
            filter_words[1].to_numpy().view(np.uint64)
        )

        hot_prefixes = (
            frequent.where(col("n") > hot_threshold)
            .groupBy("hashes")
            .agg(F.sum("n"))
            .toArrow()
        )
        self._hot = pd.Index(hot_prefixes[0].to_numpy().view(np.uint64))
        self._n_bands = np.append(
            hot_prefixes[1].to_numpy() // band_occurrences + 1, 1
        ).astype(np.uint64)

    def may_be_frequent(self, hashes: np.ndarray) -> np.ndarray:
        indices = (hashes >> FILTER_WORD_SHIFT).view(np.int64) & len(self._filter) - 1
        filter_words = self._filter[indices]
        matches = np.ones(len(hashes), np.uint64)
        for shift in FILTER_SHIFTS:
            matches &= filter_words >> (hashes >> shift & 63)
        return matches.astype(bool)

    def n_bands(self, hashes: np.ndarray) -> np.ndarray:
        """Return how many buckets each prefix is salted across. The empty prefix uses all buckets."""
        if not self.n_words:
            return np.full(len(hashes), 2**63, np.uint64)
        return self._n_bands[self._hot.get_indexer(hashes)]


class EncodedWords(NamedTuple):
    """Dictionary-encoded words and their languages. ``numbers`` indexes into ``spellings``."""

    numbers: np.ndarray
    spellings: pa.Array
    lang_numbers: np.ndarray
    langs: pa.Array
    goes_on: np.ndarray


class Stripes(NamedTuple):
    """Columnar stripes, each with a language, a prefix and a hash of the two.

    Entries are ordered by stripe and hold a stripe index, a count and an index into ``spellings``.
    The empty word counts occurrences where the segment ends or the next word cannot form a frequent
    phrase, so a stripe's counts sum to its prefix's total.
    """

    langs: pa.Array
    prefixes: pa.Array
    hashes: np.ndarray | None
    owners: np.ndarray
    counts: np.ndarray
    words: np.ndarray
    spellings: pa.Array


def _run_pass(
    texts: DataFrame, plan: PrefixPlan, min_count: int, n_tasks: int
) -> DataFrame:
    plan_bc = batches.broadcast_model(texts.sparkSession, plan)
    strides = _strides(plan.n_buckets)

    def count_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.rebatch_by_bytes(record_batches, "text"):
            yield _build_packets(
                _build_stripes(_encode_words(chunk), plan_bc.value),
                plan_bc.value,
                strides[0],
            )

    def group_packets(packets: DataFrame) -> GroupedData:
        return packets.repartitionById(n_tasks, "group").groupBy("group")

    def relay_packets(packets: DataFrame, stride: int) -> DataFrame:
        def merge_and_forward(
            key: tuple[pa.Scalar, ...], record_batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            merged = _merge_packets(record_batches, plan_bc.value)
            yield _build_packets(
                merged, plan_bc.value, stride, lane=key[0].as_py() % stride
            )

        return group_packets(packets).applyInArrow(merge_and_forward, PACKET)

    def finalize_bucket(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _select_frequent_extensions(
            _merge_packets(record_batches, plan_bc.value), plan_bc.value, min_count
        )

    # Until the last stage, salt the group with an offset (lane) within its bucket range to avoid skew.
    salted_group = col("group") + spark_partition_id() % strides[0]
    initial_packets = texts.mapInArrow(count_partition, PACKET).withColumn(
        "group", salted_group
    )
    return group_packets(
        functools.reduce(relay_packets, strides[1:], initial_packets)
    ).applyInArrow(finalize_bucket, MERGED)


def _strides(n_buckets: int) -> list[int]:
    """Return the bucket range width after each shuffle stage. Each divides the previous one."""
    strides = [1]
    min_first_stride = math.ceil(n_buckets / FAN_OUT)
    while strides[-1] < min_first_stride:
        strides.append(
            strides[-1] * min(FAN_OUT, math.ceil(min_first_stride / strides[-1]))
        )
    return strides[::-1]


def _encode_words(batch: pa.RecordBatch) -> EncodedWords:
    terminated, text_starts = batches.to_byte_buffer(
        pc.binary_join_element_wise(batch["text"], b"", b".")
    )
    normalized = terminated.tobytes().translate(PLAIN)
    data = np.frombuffer(normalized, np.uint8)
    is_segment_end = data == PIECE_END
    boundaries = np.flatnonzero(np.diff(is_segment_end | (data == SPACE), prepend=True))
    starts = boundaries[0::2].copy()
    word_bytes = np.frombuffer(normalized.translate(None, b". "), np.uint8)
    words = batches.to_binary_array(
        word_bytes, batches.sizes_to_offsets(boundaries[1::2] - starts)
    )

    is_segment_start = np.zeros(len(starts) + 1, bool)
    is_segment_start[np.searchsorted(starts, np.flatnonzero(is_segment_end))] = True
    lang_ids, langs = _dictionary_encode(batch["lang"])
    word_lang_ids = np.repeat(lang_ids, np.diff(np.searchsorted(starts, text_starts)))
    return EncodedWords(
        *_dictionary_encode(words), word_lang_ids, langs, ~is_segment_start[1:]
    )


def _build_stripes(words: EncodedWords, plan: PrefixPlan) -> Stripes:
    """Build one stripe of next-word counts for each candidate prefix in ``words``."""
    starts, hashes, is_extended = _find_prefix_occurrences(words, plan)
    stripe_ids, stripe_keys = _dictionary_encode(pa.array(words.lang_numbers[starts]))
    for offset in range(plan.n_words):
        stripe_ids, stripe_keys = _dictionary_encode(
            pa.array(_pack_pairs(stripe_ids, words.numbers[offset:][starts]))
        )
    representatives = np.empty(len(stripe_keys), np.int64)
    representatives[stripe_ids] = starts

    next_word_ids = words.numbers.take(starts + plan.n_words, mode="clip")
    next_word_ids = np.where(is_extended, next_word_ids, len(words.spellings))
    entries, counts = np.unique(
        _pack_pairs(stripe_ids, next_word_ids), return_counts=True
    )
    return Stripes(
        langs=words.langs.take(words.lang_numbers[representatives]),
        prefixes=_build_phrases(words, representatives, plan.n_words),
        hashes=hashes[representatives],
        owners=entries >> 32,
        counts=counts,
        words=entries & 0xFFFFFFFF,
        spellings=pa.concat_arrays([words.spellings, pa.array([b""])]),
    )


def _find_prefix_occurrences(
    words: EncodedWords, plan: PrefixPlan
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate prefix positions, the hash at every position, and a mask of extendable candidates."""
    n = len(words.numbers)
    hashes = _hash_values(words.langs).take(words.lang_numbers)
    if not plan.n_words:
        return np.arange(n), hashes, np.ones(n, bool)
    word_hashes = np.pad(
        _hash_values(words.spellings).take(words.numbers), (0, plan.n_words)
    )
    has_next = np.pad(words.goes_on, (0, plan.n_words))
    for offset in range(plan.n_words):
        hashes = _extend_phrase_hashes(hashes, word_hashes[offset : offset + n])
    is_prefix = np.append(plan.may_be_frequent(hashes), False)
    for offset in range(plan.n_words - 1):
        is_prefix[:n] &= has_next[offset : offset + n]
    starts = np.flatnonzero(is_prefix)
    return starts, hashes, has_next[starts] & is_prefix[1:][starts]


def _build_packets(
    stripes: Stripes, plan: PrefixPlan, stride: int, lane: int = 0
) -> pa.RecordBatch:
    """Partition the entries into ranges of ``stride`` buckets and build one packet per non-empty range."""
    routing_keys = stripes.hashes[stripes.owners]
    n_bands = plan.n_bands(stripes.hashes)[stripes.owners]
    hot_entries = np.flatnonzero(n_bands > 1)
    routing_keys[hot_entries] += (
        _hash_values(stripes.spellings.take(stripes.words[hot_entries]))
        % n_bands[hot_entries]
    )
    range_ids = (batches.mix_hashes(routing_keys) % np.uint64(plan.n_buckets)).astype(
        np.int32
    ) // stride

    # A sender's ranges are contiguous, so the low 16 bits distinguish them and are faster to sort.
    order = np.argsort(range_ids.astype(np.uint16), kind="stable")
    range_ids = range_ids[order]
    stripe_ids = stripes.owners[order]
    counts = stripes.counts[order]
    stripe_starts = np.flatnonzero(
        np.diff(_pack_pairs(range_ids, stripe_ids), prepend=-1)
    )
    sizes = np.diff(stripe_starts, append=len(order))
    stripe_ids = stripe_ids[stripe_starts]
    langs = stripes.langs.take(stripe_ids)
    prefixes = stripes.prefixes.take(stripe_ids)
    words = stripes.spellings.take(stripes.words[order])

    packet_starts = np.flatnonzero(np.diff(range_ids[stripe_starts], prepend=-1))
    boundaries = [
        *zip(packet_starts, stripe_starts[packet_starts], strict=True),
        (len(stripe_starts), len(order)),
    ]
    packets = [
        _serialize_packet(
            [langs[a:b], prefixes[a:b], words[i:j]], sizes[a:b], counts[i:j]
        )
        for (a, i), (b, j) in itertools.pairwise(boundaries)
    ]
    columns = [
        pa.array([packet[field] for packet in packets], pa.binary()) for field in (0, 1)
    ]
    groups = range_ids[stripe_starts[packet_starts]] * stride + lane
    return pa.record_batch([groups, *columns], ["group", "numbers", "strings"])


def _serialize_packet(
    strings: list[pa.Array], sizes: np.ndarray, counts: np.ndarray
) -> tuple[bytes, bytes]:
    """Compress the downcast integers, prefixed by their dtype code, and the concatenated strings."""
    data, offsets = batches.to_byte_buffer(pa.concat_arrays(strings))
    numbers = np.concatenate(
        [[len(sizes), len(counts)], sizes, counts, np.diff(offsets)]
    )
    downcast = numbers.astype(np.min_scalar_type(numbers.max()))
    return downcast.dtype.char.encode() + zstandard.compress(
        downcast, 1
    ), zstandard.compress(data, 1)


def _deserialize_packet(numbers: bytes, strings: bytes) -> Stripes:
    values = np.frombuffer(zstandard.decompress(numbers[1:]), chr(numbers[0])).astype(
        np.int64
    )
    n, n_entries = values[:2]
    sizes, counts, lengths = np.split(values[2:], [n, n + n_entries])
    data = np.frombuffer(zstandard.decompress(strings), np.uint8)
    decoded = batches.to_binary_array(data, batches.sizes_to_offsets(lengths))
    stripe_ids = np.repeat(np.arange(n), sizes)
    word_ids = np.arange(n_entries)
    return Stripes(
        decoded[:n],
        decoded[n : 2 * n],
        None,
        stripe_ids,
        counts,
        word_ids,
        decoded[2 * n :],
    )


def _merge_packets(packets: Iterator[pa.RecordBatch], plan: PrefixPlan) -> Stripes:
    """Sum the stripes in a group's packets, merging incrementally to limit memory use."""
    buffered, n_pending = [], 0
    for packet in (packet for batch in packets for packet in batch.to_pylist()):
        buffered.append(_deserialize_packet(packet["numbers"], packet["strings"]))
        n_pending += len(buffered[-1].counts)
        if n_pending > max(PENDING_ENTRIES, len(buffered[0].counts)):
            buffered = [_merge_stripes(buffered)]
            n_pending = 0
    merged = _merge_stripes(buffered)
    indices, langs = _dictionary_encode(merged.langs)
    hashes = _hash_values(langs)[indices]
    if plan.n_words:
        indices, vocabulary = _dictionary_encode(
            pc.split_pattern(merged.prefixes, b" ").flatten()
        )
        hashes_by_position = (
            _hash_values(vocabulary)[indices].reshape(-1, plan.n_words).T
        )
        hashes = functools.reduce(_extend_phrase_hashes, hashes_by_position, hashes)
    return merged._replace(hashes=hashes)


def _merge_stripes(partials: list[Stripes]) -> Stripes:
    """Sum partial stripe counts by language, prefix and next word."""
    langs = pa.concat_arrays([part.langs for part in partials])
    prefixes = pa.concat_arrays([part.prefixes for part in partials])
    merged_ids, stripe_keys = _dictionary_encode(
        pa.array(
            _pack_pairs(_dictionary_encode(langs)[0], _dictionary_encode(prefixes)[0])
        )
    )
    representatives = np.empty(len(stripe_keys), np.int64)
    representatives[merged_ids] = np.arange(len(merged_ids))

    stripe_offsets = batches.sizes_to_offsets([len(part.langs) for part in partials])
    stripe_ids = np.concatenate(
        [part.owners + offset for part, offset in zip(partials, stripe_offsets)]
    )
    word_ids, vocabulary = _dictionary_encode(
        pa.concat_arrays([part.spellings.take(part.words) for part in partials])
    )
    entries = _pack_pairs(merged_ids[stripe_ids], word_ids)
    order = np.argsort(entries)
    run_starts = np.flatnonzero(np.diff(entries[order], prepend=-1))
    counts = np.add.reduceat(
        np.concatenate([part.counts for part in partials])[order], run_starts
    )
    stripe_ids, word_ids = np.divmod(entries[order[run_starts]], 1 << 32)
    langs = langs.take(representatives)
    prefixes = prefixes.take(representatives)
    return Stripes(langs, prefixes, None, stripe_ids, counts, word_ids, vocabulary)


def _select_frequent_extensions(
    stripes: Stripes, plan: PrefixPlan, min_count: int
) -> pa.RecordBatch:
    """Compute each merged stripe's total and select its frequent extensions with their hashes."""
    stripe_ids = np.arange(len(stripes.langs) + 1)
    totals = np.add.reduceat(
        stripes.counts, np.searchsorted(stripes.owners, stripe_ids[:-1])
    )
    is_word = pc.binary_length(stripes.spellings).to_numpy() > 0
    frequent_entries = np.flatnonzero(
        (stripes.counts >= min_count) & is_word[stripes.words]
    )
    offsets = np.searchsorted(stripes.owners[frequent_entries], stripe_ids).astype(
        np.int32
    )
    next_words = stripes.spellings.take(stripes.words[frequent_entries])
    extended_hashes = _extend_phrase_hashes(
        stripes.hashes[stripes.owners[frequent_entries]], _hash_values(next_words)
    )
    columns = {
        "lang": stripes.langs,
        "prefix": stripes.prefixes,
        "total": totals,
        "next": pa.MapArray.from_arrays(
            offsets, next_words, stripes.counts[frequent_entries]
        ),
        "hashes": batches.to_list_array(extended_hashes.view(np.int64), offsets),
    }
    is_salted = plan.n_bands(stripes.hashes) > 1
    return pa.record_batch(columns).filter((totals >= min_count) | is_salted)


def _build_phrases(words: EncodedWords, starts: np.ndarray, n_words: int) -> pa.Array:
    word_ids = words.numbers[np.add.outer(starts, np.arange(n_words)).ravel()]
    word_lists = batches.to_list_array(
        words.spellings.take(word_ids), n_words * np.arange(len(starts) + 1)
    )
    return pc.binary_join(word_lists, b" ")


def _dictionary_encode(values: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return each value's dictionary index and the dictionary of distinct values."""
    encoded = pc.dictionary_encode(values)
    return encoded.indices.to_numpy(), encoded.dictionary


def _pack_pairs(high: np.ndarray, low: np.ndarray) -> np.ndarray:
    return high.astype(np.int64) << 32 | low


def _hash_values(values: pa.Array) -> np.ndarray:
    return pd.util.hash_array(values.to_numpy(zero_copy_only=False), categorize=False)


def _extend_phrase_hashes(
    phrase_hashes: np.ndarray, word_hashes: np.ndarray
) -> np.ndarray:
    return batches.mix_hashes(phrase_hashes + word_hashes)
