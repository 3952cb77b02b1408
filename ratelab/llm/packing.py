"""Hierarchical best-fit packing of tokenized documents into fixed-capacity sequences.

Pieces are hash-partitioned into groups of bounded size, each packed with best-fit decreasing.
Nearly full sequences are final. Every other sequence becomes a single item that is repacked at the
next level. Each group leaves at most one sequence half full or less, and these are merged in a tree
until one group remains. Packing shuffles only lengths; pieces are joined to placements at the end.
"""

import bisect
import collections
import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from ratelab.llm import batches, scratch, tokens

MAX_SEQUENCE_LENGTH = 2048
ID_BYTES = 4

# An item's placement at one level. A sequence uses the id of its first item.
PLACEMENT_SCHEMA = "item long, sequence_id long, offset long, fill long, group long"


def cut(
    documents: DataFrame,
    vocabulary: str,
    end_id: int = 0,
    capacity: int = MAX_SEQUENCE_LENGTH,
) -> DataFrame:
    """Tokenize the documents, splitting only those that exceed the capacity.

    Returns ``doc_id``, 0-based ``piece``, ``start`` within the document, ``length`` and ``ids``
    (little-endian unsigned 32-bit integers). A null or empty text yields one piece containing only
    the end id. Duplicate rows and null ids are processed normally, and other columns are ignored.
    Empty input produces empty output.
    """
    encoder = tokens.Encoder(vocabulary, end_id)
    ids = batches.apply_text_udf(
        documents.sparkSession, encoder.packed_ids, "binary", col("text")
    )
    last_token_idx = (length("ids") / ID_BYTES).cast("int") - 1
    starts = sequence(lit(0), last_token_idx, lit(capacity))
    piece_bytes = col("ids").substr(
        col("start") * ID_BYTES + 1, lit(capacity * ID_BYTES)
    )
    return (
        documents.select("doc_id", ids.alias("ids"))
        .select("*", posexplode(starts).alias("piece", "start"))
        .select(
            "doc_id",
            "piece",
            col("start").cast("long"),
            least(lit(capacity), last_token_idx + 1 - col("start"))
            .cast("long")
            .alias("length"),
            piece_bytes.alias("ids"),
        )
    )


def pack(
    pieces: DataFrame,
    capacity: int = MAX_SEQUENCE_LENGTH,
    fill_threshold: float = 0.995,
    group_pieces: int = 20_000,
    fan_in: int = 8,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a 0-based ``offset`` within it, leaving no gaps.

    Every row, including duplicates, is placed once and keeps its columns; existing columns with
    these two names are replaced. A ``length`` that is null or outside [1, capacity] raises an
    error. Ties go to the earlier row, and empty input produces empty output. No task packs much
    more than ``group_pieces`` items at any level.
    """
    if fan_in < 2:
        raise ValueError("at least two groups must meet at each level")
    batches.ensure_importable_on_workers(pieces.sparkSession)
    # Materialize to keep the row ids stable. They spread even identical rows evenly across groups.
    indexed_pieces, n_items = scratch.materialize_and_count(
        pieces.drop("sequence_id", "offset").select(
            struct("*").alias("row"),
            col("length").cast("long"),
            monotonically_increasing_id().alias("item"),
        ),
        "pieces",
        is_bulky=True,
    )

    def pack_group(group: pa.Table) -> pa.Table:
        return _pack_group(group, capacity)

    def hash_to_group(level: int, n_items: int) -> Column:
        return pmod(
            xxhash64("item", lit(level)), max(1, math.ceil(n_items / group_pieces))
        )

    is_open = (col("item") == col("sequence_id")) & (
        col("fill") < fill_threshold * capacity
    )
    items = indexed_pieces.select(
        "item", "length", hash_to_group(0, n_items).alias("group")
    )
    levels = []
    n_branches = math.ceil(n_items / group_pieces)
    while n_branches > 1:
        placements = items.groupBy("group").applyInArrow(pack_group, PLACEMENT_SCHEMA)
        placements, n_items = scratch.materialize_and_count(
            placements, "packed", is_open
        )
        levels.append(placements)
        n_branches = math.ceil(n_branches / fan_in) if n_items > group_pieces else 1
        parent_group = when(2 * col("fill") <= capacity, col("group") % n_branches)
        next_group = parent_group.otherwise(hash_to_group(len(levels), n_items))
        items = placements.filter(is_open).withColumn("group", next_group)
        items = items.select("item", col("fill").alias("length"), "group")
    root_placements = items.groupBy("group").applyInArrow(pack_group, PLACEMENT_SCHEMA)
    final_placements = functools.reduce(
        _resolve_placements, reversed(levels), root_placements
    )
    return indexed_pieces.join(final_placements, "item").select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``length`` and ``pieces``.

    ``packed_pieces`` is the output of ``pack`` for pieces from ``cut``. Duplicate pieces and null
    ids are preserved, extra columns are ignored, and empty input produces empty output.
    """
    sorted_parts = sort_array(
        collect_list(struct("offset", "doc_id", "piece", "length", "ids"))
    )
    concatenated_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    # Materialize the pieces so the packing shuffle can be cleaned up before this one starts.
    return (
        scratch.materialize(packed_pieces, "placed-pieces", is_bulky=True)
        .groupBy("sequence_id")
        .agg(sorted_parts.alias("parts"), F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            concatenated_ids.alias("ids"),
            transform("parts", lambda part: part.dropFields("ids")).alias("pieces"),
        )
    )


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack items longest first, returning each one's bin id (its bin's first item) and offset."""
    bin_ids, offsets = np.empty((2, len(sizes)), np.int64)
    bins_by_free_space: dict[int, list[int]] = collections.defaultdict(list)
    free_spaces: list[int] = []
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist(), strict=True):
        bin_id, free_space = item, capacity
        if (best_fit_idx := bisect.bisect_left(free_spaces, size)) < len(free_spaces):
            free_space = free_spaces[best_fit_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_idx]
        bin_ids[item], offsets[item] = bin_id, capacity - free_space
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
    return bin_ids, offsets


def _pack_group(items: pa.Table, capacity: int) -> pa.Table:
    items = items.sort_by("item")
    lengths = items["length"].to_numpy()
    if not np.all((lengths >= 1) & (lengths <= capacity)):
        raise ValueError(f"the length of a piece must be from 1 to {capacity}")
    bin_ids, offsets = best_fit_decreasing(lengths, capacity)
    return pa.table(
        {
            "item": items["item"],
            "sequence_id": items["item"].take(bin_ids),
            "offset": offsets,
            "fill": np.bincount(bin_ids, lengths).astype(np.int64)[bin_ids],
            "group": items["group"],
        }
    )


def _resolve_placements(above: DataFrame, moves: DataFrame) -> DataFrame:
    """Resolve a level's placements, given the final placements of its open sequences in ``above``."""
    parent_placements = above.select(
        col("item").alias("sequence_id"),
        col("sequence_id").alias("joined"),
        col("offset").alias("shift"),
    )
    return moves.join(parent_placements, "sequence_id", "left").select(
        "item",
        coalesce("joined", "sequence_id").alias("sequence_id"),
        (col("offset") + coalesce("shift", lit(0))).alias("offset"),
    )
