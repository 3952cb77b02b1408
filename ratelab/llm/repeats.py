"""Exact substring deduplication using suffix arrays over blocks of the corpus.

A window is a substring of ``min_length`` bytes within one text. It is a duplicate if an identical
window starts earlier in the corpus. The corpus is partitioned so that identical windows always end
up in the same block:

1. Split each text into fragments: runs of windows with the same anchor. A fragment whose anchor
   occurs nowhere else contains no duplicates, so it is dropped before fragments are shuffled.
2. Deduplicate identical fragments, keeping the earliest. If an anchor is still skewed, e.g. at the
   boundary of a passage that many texts share, split its fragments again using longer anchors.
3. Use each block's Burrows-Wheeler transform to find the first occurrence of each window. All
   other windows with a shared anchor are duplicates.

Hashes only determine where bytes are compared, so a collision cannot change the result.
"""

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    length,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from ratelab.llm import anchors, batches, burrows_wheeler, scratch
from ratelab.operators.joins import LookupTable

MIN_LENGTH = 100

# A block's arrays fit in the CPU cache. A group is the set of blocks a task holds at once.
BLOCK_BYTES = 128 << 10
GROUP_BYTES = 1 << 20

# Anchor lengths as percentages of a window. At 100 an anchor has a single distinct fragment.
ANCHOR_PERCENTS = (32, 75, 94, 100)

# The document key is its id plus a hash of its id and text. The hash breaks ties between equal ids.
DOCUMENT = ["doc_id", "key"]
PLACE = [*DOCUMENT, "start"]
LAST_ID = 2**63 - 1

FRAGMENT = "doc_id long, key long, start long, anchor long, bytes binary"
RANGE = "doc_id long, key long, start long, end long"


def remove(
    documents: DataFrame, min_length: int = MIN_LENGTH, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Deduplicate text, adding ``spans`` (maximal removed byte ranges) and ``kept`` (the rest).

    A byte of ``text`` is removed if it is in a substring of ``min_length`` bytes that also starts
    earlier, either under a smaller ``doc_id`` or in the same text. Substrings are matched against
    the original input. A span may end inside a multi-byte character, so ``kept`` is binary.

    Null text is treated as empty, and texts are never truncated. Null ids sort last, and different
    texts with the same id are ordered by hash. Identical rows count as one document and all get
    the same result. Empty input returns no rows. Existing ``spans`` and ``kept`` columns are
    replaced; other columns pass through. The input is read several times, so materialize it first.
    """
    if not 1 <= min_length <= anchors.MAX_WINDOW:
        raise ValueError(f"the minimum length must be from 1 to {anchors.MAX_WINDOW}")
    if not min_length <= block_bytes <= burrows_wheeler.MAX_BLOCK_BYTES // 2:
        raise ValueError(
            "a block must hold at least one window and less than a megabyte"
        )
    spark = documents.sparkSession
    batches.ensure_importable_on_workers(spark)
    n_partitions = scratch.estimate_task_count(
        spark, scratch.count_text_bytes(documents)
    )
    keyed_df = documents.drop("spans", "kept").select(
        coalesce(col("doc_id").cast("long"), lit(LAST_ID)).alias("doc_id"),
        xxhash64("doc_id", "text").alias("key"),
        struct("*").alias("row"),
    )
    text_bytes = coalesce(col("row.text").cast("binary"), lit(b""))

    def join_range_bounds(ranges: DataFrame, how: str) -> DataFrame:
        """Join each document to the sorted start and end offsets of its window ranges."""
        bounds = sort_array(flatten(collect_list(F.array("start", "end")))).alias(
            "edges"
        )
        bounds_df = (
            ranges.repartition(n_partitions, *DOCUMENT).groupBy(DOCUMENT).agg(bounds)
        )
        return keyed_df.repartition(n_partitions, *DOCUMENT).join(
            bounds_df.hint("merge"), DOCUMENT, how
        )

    texts = keyed_df.select(*DOCUMENT, text_bytes.alias("bytes"))
    shared_runs = scratch.materialize(
        _find_shared_runs(texts, min_length, n_partitions), "shared-runs"
    )
    fragments = (
        join_range_bounds(shared_runs, "inner")
        .select(*DOCUMENT, "edges", text_bytes.alias("bytes"))
        .mapInArrow(functools.partial(_extract_fragments, window=min_length), FRAGMENT)
    )
    first_windows = _first_windows(
        *_deduplicate_fragments(fragments, min_length, block_bytes),
        min_length,
        block_bytes,
    )

    # First occurrences lie within the shared runs, so their merged bounds delimit the duplicates.
    annotated_df = join_range_bounds(
        shared_runs.unionByName(scratch.materialize(first_windows, "first-windows")),
        "left",
    )
    result_col = _make_span_remover(min_length)(
        when(col("edges").isNotNull(), text_bytes), "edges"
    )
    return annotated_df.select("row", result_col.alias("cut")).select(
        "row.*", "cut.spans", coalesce("cut.kept", text_bytes).alias("kept")
    )


def _find_shared_runs(texts: DataFrame, window: int, n_partitions: int) -> DataFrame:
    """Return the runs of windows whose anchor occurs more than once in the corpus."""

    def find_anchor_runs(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.rebatch_by_bytes(record_batches, "bytes"):
            runs = anchors.runs(
                *batches.to_byte_buffer(chunk["bytes"]),
                window,
                _anchor_lengths(window)[0],
            )
            _, first_idx, inverse = np.unique(
                runs.anchor, return_index=True, return_inverse=True
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(runs.text) for name in DOCUMENT},
                    "start": runs.start,
                    "end": runs.end,
                    # Only a chunk's first run per anchor has to be matched across chunks.
                    # The rest are already known to be shared, so their shuffle key is salted.
                    "meeting": runs.anchor
                    + (np.arange(len(inverse)) - first_idx[inverse]),
                    "is_shared": np.bincount(inverse, runs.n_occurrences)[inverse] > 1,
                }
            )

    has_duplicate_key = count("*").over(Window.partitionBy("meeting")) > 1
    return (
        texts.mapInArrow(find_anchor_runs, f"{RANGE}, meeting long, is_shared boolean")
        .repartition(n_partitions, "meeting")
        .withColumn("is_shared", col("is_shared") | has_duplicate_key)
        .filter("is_shared")
        .drop("meeting", "is_shared")
        .repartition(n_partitions, *DOCUMENT)
        .distinct()
    )


def _deduplicate_fragments(
    fragments: DataFrame, window: int, block_bytes: int
) -> tuple[DataFrame, int]:
    """Keep the earliest copy of each fragment, splitting skewed anchors until each fits a block.

    Also returns an upper bound on the total size of the fragments in bytes.
    """
    completed_dfs = []
    n_bytes = 0
    size = length("bytes")
    for next_length in [*_anchor_lengths(window)[1:], None]:
        earliest_df = fragments.groupBy("anchor", "bytes").agg(
            F.min(struct(*PLACE)).alias("place")
        )
        deduped_df, deduped_bytes = scratch.materialize_and_count(
            earliest_df.select("place.*", "anchor", "bytes"), "fragments", size
        )
        n_bytes += deduped_bytes
        anchor_sizes = deduped_df.groupBy("anchor").agg(F.sum(size).alias("size"))
        hot_anchors = anchor_sizes.filter(col("size") > block_bytes).select("anchor")
        hot_anchors = LookupTable(
            scratch.materialize(hot_anchors, "crowded-anchors"), ["anchor"]
        )
        if hot_anchors.is_empty or next_length is None:
            break
        completed_dfs.append(hot_anchors.attach(deduped_df, "anti"))
        fragments = hot_anchors.attach(deduped_df, "semi").mapInArrow(
            functools.partial(
                _resplit_fragments, window=window, anchor_length=next_length
            ),
            FRAGMENT,
        )
    return functools.reduce(DataFrame.unionByName, completed_dfs, deduped_df), n_bytes


def _first_windows(
    fragments: DataFrame, n_bytes: int, window: int, block_bytes: int
) -> DataFrame:
    """Return the ranges covering the first occurrence of each distinct window."""

    def search_group(group: pa.Table) -> pa.Table:
        group = group.sort_by("anchor")
        _, anchor_starts = np.unique(group["anchor"].to_numpy(), return_index=True)
        sizes = np.add.reduceat(
            pc.binary_length(group["bytes"]).to_numpy(), anchor_starts
        )
        bounds = np.append(anchor_starts, len(group))
        blocks = (
            group[bounds[r.start] : bounds[r.stop]]
            for r in batches.runs(sizes, block_bytes)
        )
        return pa.concat_tables(_search_block(block, window) for block in blocks)

    return (
        fragments.withColumn("group", pmod("anchor", lit(n_bytes // GROUP_BYTES + 1)))
        .repartition(
            scratch.estimate_task_count(fragments.sparkSession, n_bytes), "group"
        )
        .groupBy("group")
        .applyInArrow(search_group, RANGE)
    )


def _search_block(fragments: pa.Table, window: int) -> pa.Table:
    """Return the ranges of first-occurrence windows in one block.

    Fragments are concatenated in corpus order, so the first occurrence in the block is also the
    first in the corpus.
    """
    fragments = fragments.sort_by([(name, "ascending") for name in PLACE])
    data, offsets = batches.to_byte_buffer(fragments["bytes"].combine_chunks())
    is_window = batches.ranges_to_mask(
        offsets[:-1], offsets[1:] - window + 1, len(data)
    )
    first_pos = np.flatnonzero(
        burrows_wheeler.find_first_occurrences(data, is_window, window)
    )
    row_idx = np.repeat(
        np.arange(len(fragments)), np.diff(np.searchsorted(first_pos, offsets))
    )
    run_starts = np.flatnonzero(np.diff(first_pos + row_idx, prepend=-2) > 1)
    ranges = fragments.select(PLACE).take(row_idx[run_starts])
    starts = (
        ranges["start"].to_numpy()
        + first_pos[run_starts]
        - offsets[row_idx[run_starts]]
    )
    ends = starts + np.diff(run_starts, append=len(first_pos))
    return pa.table(
        {**{name: ranges[name] for name in DOCUMENT}, "start": starts, "end": ends}
    )


def _extract_fragments(
    texts: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield a fragment for each shared run, given texts with their run bounds in ``edges``."""
    for chunk in batches.rebatch_by_bytes(texts, "bytes"):
        data, offsets = batches.to_byte_buffer(chunk["bytes"])
        row_idx, starts, _ = _edges_to_ranges(chunk["edges"])
        runs = anchors.runs(data, offsets, window, _anchor_lengths(window)[0])
        is_shared = np.isin(
            offsets[runs.text] + runs.start, offsets[row_idx] + starts, kind="table"
        )
        source_batch = chunk.append_column(
            "start", pa.array(np.zeros(len(chunk), np.int64))
        )
        yield from _iter_fragment_batches(
            source_batch,
            anchors.AnchorRuns(*(field[is_shared] for field in runs)),
            window,
        )


def _resplit_fragments(
    fragments: Iterator[pa.RecordBatch], window: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.rebatch_by_bytes(fragments, "bytes"):
        runs = anchors.runs(
            *batches.to_byte_buffer(chunk["bytes"]), window, anchor_length
        )
        yield from _iter_fragment_batches(chunk, runs, window)


def _iter_fragment_batches(
    batch: pa.RecordBatch, runs: anchors.AnchorRuns, window: int
) -> Iterator[pa.RecordBatch]:
    """Yield the runs' bytes in small batches, as overlap makes them larger than the source text."""
    data, offsets = batches.to_byte_buffer(batch["bytes"])
    sizes = runs.end - runs.start + window - 1
    for run_slice in batches.runs(sizes, BLOCK_BYTES):
        row_idx, starts = runs.text[run_slice], runs.start[run_slice]
        fragment_data = data[batches.spans(offsets[row_idx] + starts, sizes[run_slice])]
        yield pa.record_batch(
            {
                **{name: batch[name].take(row_idx) for name in DOCUMENT},
                "start": batch["start"].to_numpy()[row_idx] + starts,
                "anchor": runs.anchor[run_slice],
                "bytes": batches.to_binary_array(
                    fragment_data, batches.sizes_to_offsets(sizes[run_slice])
                ),
            }
        )


def _make_span_remover(window: int) -> Callable[..., Column]:
    """Build a UDF that maps a text and its duplicate range bounds to ``spans`` and ``kept``.

    ``kept`` is null if nothing was removed.
    """

    def process_chunk(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        data, offsets = batches.to_byte_buffer(texts)
        row_idx, starts, ends = _edges_to_ranges(bounds)
        ends = ends + window - 1
        is_start = np.ones(len(starts) + 1, bool)
        is_start[1:-1] = (np.diff(row_idx) > 0) | (starts[1:] > ends[:-1])
        row_idx = row_idx[is_start[:-1]]
        starts = starts[is_start[:-1]]
        ends = ends[is_start[1:]]
        span_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        spans = pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        is_removed = batches.ranges_to_mask(
            offsets[row_idx] + starts, offsets[row_idx] + ends, len(data)
        )
        n_removed = batches.sizes_to_offsets(ends - starts)[span_offsets]
        kept_bytes = batches.to_binary_array(data[~is_removed], offsets - n_removed)
        fields = [
            batches.to_list_array(spans, span_offsets),
            pc.if_else(np.diff(n_removed) > 0, kept_bytes, None),
        ]
        return pa.StructArray.from_arrays(fields, ["spans", "kept"])

    @arrow_udf("spans array<struct<start: long, end: long>>, kept binary")
    def remove_spans(texts: pa.Array, bounds: pa.Array) -> pa.Array:
        texts, bounds = texts.fill_null(b""), bounds.fill_null([])
        return pa.concat_arrays(
            [
                process_chunk(texts[s], bounds[s])
                for s in batches.iter_chunk_slices(texts)
            ]
        )

    return remove_spans


def _edges_to_ranges(bounds: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert per-row lists of bounds to row index, start and end arrays, dropping empty ranges."""
    values, offsets = batches.flatten_lists(bounds)
    starts, ends = values.to_numpy().reshape(-1, 2).T
    row_idx = np.repeat(np.arange(len(bounds)), np.diff(offsets) // 2)
    return tuple(array[starts < ends] for array in (row_idx, starts, ends))


def _anchor_lengths(window: int) -> list[int]:
    return sorted({math.ceil(window * percent / 100) for percent in ANCHOR_PERCENTS})
