"""Build each distinct text's set of word shingles, ordered by ascending document frequency.

Texts are hash-partitioned into groups of bounded size. Each group counts its shingles and sends one
packed message to each hash bucket, which sums the counts of all groups and responds to each message.
This gives corpus-wide counts while shuffling about five bytes per shingle instead of a full row.

When the number of buckets exceeds the fan-out limit, messages pass through relays, which partially
aggregate and repartition them. Responses follow the same route in reverse.
"""

import functools
import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import coalesce, col, lit, md5, pmod, unhex, xxhash64

from ratelab import session
from ratelab.llm import batches, scratch
from ratelab.llm.batches import LOW_BYTES, MULTIPLIER

MESSAGE = "receiver long, sender long, codes binary, counts binary"
ANSWER = "asker long, answerer long, levels binary"
SET = "key binary, size int, n_unique int, commonness double, shared array<long>"

# Only the order of the counts matters, so they are quantized to log-scale levels. A count of 1 is level 0.
LEVELS_PER_DOUBLING = 7

# Words up to this many bytes use vectorized hashing, eight bytes at a time.
SHORT_WORD = 32

# Maximum messages sent per group or relay. One hop handles 32 GB of text; two handle 128 TB.
MAX_FAN_OUT = 4096


class Hop(NamedTuple):
    """One shuffle stage that routes shingle codes towards their buckets.

    Groups, relays and buckets share one ID space. A code's receiver ID takes its digits at place
    value ``stride`` and above from the bucket ID, and its lower digits from the sender ID.
    """

    stride: int

    @property
    def code_type(self) -> type:
        """The dtype of serialized codes. The last hop omits the bucket ID, which equals the receiver."""
        return np.uint32 if self.stride == 1 else np.uint64

    def messages(self, sender: int, codes: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack sorted, distinct codes into one message per receiver, preserving code order."""
        high_digits = (codes >> np.uint64(32)).view(np.int64) // self.stride
        message_starts = np.flatnonzero(np.diff(high_digits, prepend=-1))
        offsets = np.append(message_starts, len(codes))
        return pa.table(
            {
                "receiver": high_digits[message_starts] * self.stride
                + sender % self.stride,
                "sender": np.full(len(message_starts), sender, np.int64),
                "codes": batches.to_binary_array(codes.astype(self.code_type), offsets),
                "counts": batches.to_binary_array(
                    np.minimum(counts, 255).astype(np.uint8), offsets
                ),
            }
        )

    def totals(self, messages: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the distinct codes received, their summed counts, and each entry's index into them."""
        codes = np.frombuffer(_column_bytes(messages, "codes")[0], self.code_type)
        codes, inverse = np.unique(codes, return_inverse=True)
        return (
            codes,
            np.bincount(inverse, _column_bytes(messages, "counts")[0]),
            inverse,
        )


def plan_route(min_groups: int) -> tuple[int, list[Hop]]:
    """Return a group count of at least ``min_groups`` and the fewest hops that connect all groups."""
    n_hops = 1
    while MAX_FAN_OUT**n_hops < min_groups:
        n_hops += 1
    fan_out = next(n for n in range(1, MAX_FAN_OUT + 1) if n**n_hops >= min_groups)
    return fan_out**n_hops, [Hop(fan_out**power) for power in reversed(range(n_hops))]


def text_key() -> Column:
    """Return a 128-bit hash of the ``text`` column, treating null as an empty string."""
    return unhex(md5(coalesce("text", lit(""))))


def build_ordered_sets(
    documents: DataFrame, n_words: int, percent: int, n_bytes: int
) -> DataFrame:
    """Return each distinct text's ``key``, shingle set ``size`` and count of shingles unique to it.

    ``shared`` lists the 64-bit hashes of the remaining shingles, rarest first. It is null if the
    ``n_unique`` shingles fill the prefix, since the text is then less than ``percent`` similar to any
    other. ``n_bytes`` is the total text size, which determines the number of groups.
    """
    spark = documents.sparkSession
    batches.ensure_importable_on_workers(spark)
    n_groups, hops = plan_route(
        max(
            session.get_shuffle_partitions(spark),
            math.ceil(n_bytes / batches.CHUNK_BYTES),
        )
    )
    group_by = functools.partial(
        _repartition_and_group, scratch.estimate_task_count(spark, n_bytes)
    )

    def count_shingles(group_key: tuple, texts: pa.Table) -> pa.Table:
        hashes, _ = hash_shingles(
            _deduplicate_by_key(texts)["text"].combine_chunks(), n_words
        )
        codes, counts = np.unique(_codes(hashes, n_groups), return_counts=True)
        return hops[0].messages(group_key[0].as_py(), codes, counts)

    def compute_levels(messages: pa.Table) -> pa.Table:
        _, counts, inverse = hops[-1].totals(messages)
        levels = np.ceil(LEVELS_PER_DOUBLING * np.log2(counts)).astype(np.uint8)
        return _build_responses(messages, levels[inverse])

    def order_group_shingles(texts: pa.Table, responses: pa.Table) -> pa.Table:
        return _order_shingles(
            _deduplicate_by_key(texts), responses, n_words, n_groups, percent
        )

    texts = (
        documents.select(
            text_key().alias("key"), batches.sanitize_text(col("text")).alias("text")
        )
        .mapInArrow(_deduplicate_partition, "key binary, text string")
        .withColumn("group", pmod(xxhash64("key"), n_groups))
    )
    grouped_texts = group_by(texts, "group")
    messages_by_hop = [
        group_by(grouped_texts.applyInArrow(count_shingles, MESSAGE), "receiver")
    ]
    for inbound_hop, outbound_hop in itertools.pairwise(hops):
        messages_by_hop.append(
            group_by(
                _relay_messages(messages_by_hop[-1], inbound_hop, outbound_hop),
                "receiver",
            )
        )
    responses = group_by(
        messages_by_hop.pop().applyInArrow(compute_levels, ANSWER), "asker"
    )
    for hop in reversed(hops[:-1]):
        responses = group_by(
            _relay_responses(messages_by_hop.pop(), hop, responses), "asker"
        )
    return grouped_texts.cogroup(responses).applyInArrow(order_group_shingles, SET)


def hash_shingles(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of shingle hashes, sorted and deduplicated per text, and the text offsets."""
    word_hashes, word_offsets = _hash_words(texts)
    word_counts = np.diff(word_offsets)
    n_shingles = np.maximum(word_counts - (n_words - 1), word_counts > 0)

    # Zero-pad each text so that texts shorter than one shingle need no special handling.
    padded = np.insert(word_hashes, np.repeat(word_offsets[1:], n_words - 1), 0)
    n_windows = max(0, len(padded) - (n_words - 1))
    windows = padded[:n_windows].copy()
    for step in range(1, n_words):
        windows *= MULTIPLIER
        windows += padded[step : step + n_windows]
    starts = word_offsets[:-1] + (n_words - 1) * np.arange(len(texts))
    hashes = _mix_hashes(windows[batches.spans(starts, n_shingles)])

    offsets = batches.sizes_to_offsets(n_shingles)
    for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        hashes[start:end].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], batches.sizes_to_offsets(is_first[:-1])[offsets]


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    data, text_starts = batches.to_byte_buffer(terminated)
    boundaries = np.flatnonzero(np.diff(batches.is_white_space(data), prepend=True))
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]

    uint64_windows = batches.sliding_uint64(data)
    hashes = _mix_hashes(uint64_windows[starts] & LOW_BYTES[np.minimum(lengths, 8)])
    hashes += lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, SHORT_WORD, 8):
        chunks = (
            uint64_windows[starts[pending] + offset]
            & LOW_BYTES[np.minimum(lengths[pending] - offset, 8)]
        )
        hashes[pending] = _mix_hashes(hashes[pending] * MULTIPLIER ^ chunks)
        pending = pending[lengths[pending] > offset + 8]
    for i in pending.tolist():
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return _mix_hashes(hashes), np.searchsorted(starts, text_starts)


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit avalanche mix in place."""
    for _ in range(2):
        values ^= values >> np.uint64(32)
        values *= MULTIPLIER
    values ^= values >> np.uint64(29)
    return values


def _deduplicate_partition(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the first row for each key in a partition, acting as a map-side combiner."""
    seen: set[bytes] = set()
    for batch in rows:
        is_first = []
        for key in batch["key"].to_pylist():
            is_first.append(key not in seen)
            seen.add(key)
        yield batch.filter(pa.array(is_first, pa.bool_()))


def _deduplicate_by_key(texts: pa.Table) -> pa.Table:
    return texts.take(pc.index_in(texts["key"].unique(), texts["key"]))


def _codes(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Pack the bucket ID with 32 hash bits. Colliding shingles share a count, but no match is lost."""
    bucket = (hashes >> np.uint64(32)) * np.uint64(n_buckets)
    return (bucket & ~LOW_BYTES[4]) | (hashes & LOW_BYTES[4])


def _repartition_and_group(n_tasks: int, rows: DataFrame, key: str) -> GroupedData:
    return rows.repartition(n_tasks, key).groupBy(key)


def _relay_messages(
    grouped_messages: GroupedData, inbound_hop: Hop, outbound_hop: Hop
) -> DataFrame:
    def aggregate_and_forward(relay_key: tuple, messages: pa.Table) -> pa.Table:
        codes, counts, _ = inbound_hop.totals(messages)
        return outbound_hop.messages(relay_key[0].as_py(), codes, counts)

    return grouped_messages.applyInArrow(aggregate_and_forward, MESSAGE)


def _relay_responses(
    grouped_messages: GroupedData, inbound_hop: Hop, grouped_responses: GroupedData
) -> DataFrame:
    def respond_to_senders(messages: pa.Table, responses: pa.Table) -> pa.Table:
        *_, inverse = inbound_hop.totals(messages)
        return _build_responses(messages, _extract_levels(responses)[inverse])

    return grouped_messages.cogroup(grouped_responses).applyInArrow(
        respond_to_senders, ANSWER
    )


def _column_bytes(table: pa.Table, column: str) -> tuple[np.ndarray, np.ndarray]:
    return batches.to_byte_buffer(table[column].combine_chunks())


def _build_responses(messages: pa.Table, levels: np.ndarray) -> pa.Table:
    """Split ``levels``, which must be in entry order, into one response per message."""
    packed_levels = batches.to_binary_array(
        levels, _column_bytes(messages, "counts")[1]
    )
    return pa.table(
        {
            "asker": messages["sender"],
            "answerer": messages["receiver"],
            "levels": packed_levels,
        }
    )


def _extract_levels(responses: pa.Table) -> np.ndarray:
    """Return the frequency level of each code that was sent, in code order."""
    return _column_bytes(responses.sort_by("answerer"), "levels")[0]


def _order_shingles(
    texts: pa.Table, responses: pa.Table, n_words: int, n_buckets: int, percent: int
) -> pa.Table:
    hashes, offsets = hash_shingles(texts["text"].combine_chunks(), n_words)
    _, inverse = np.unique(_codes(hashes, n_buckets), return_inverse=True)
    levels = _extract_levels(responses)[inverse]

    sizes = np.diff(offsets)
    n_unique = batches.reduce_segments(
        np.add, (levels == 0).astype(np.int32), offsets, 0
    )
    shared = [None] * len(sizes)
    mean_levels = np.zeros(len(sizes))
    for i in np.flatnonzero(
        (sizes > 0) & (100 * (sizes - n_unique) >= percent * sizes)
    ):
        text_slice = slice(offsets[i], offsets[i + 1])
        rarest_first = hashes[text_slice][np.argsort(levels[text_slice], kind="stable")]
        shared[i] = rarest_first[n_unique[i] :].view(np.int64)
        mean_levels[i] = levels[text_slice].mean()
    return pa.table(
        {
            "key": texts["key"],
            "size": sizes.astype(np.int32),
            "n_unique": n_unique,
            "commonness": mean_levels,
            "shared": pa.array(shared, pa.list_(pa.int64())),
        }
    )
