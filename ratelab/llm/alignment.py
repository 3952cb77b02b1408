"""Align the tokens of two tokenizers by byte overlap and count how often each pair occurs.

Within a batch of texts, an as-of join keyed by document matches each token to the other tokenizer's
token that covers its first byte. Two tokens overlap if and only if one covers the other's start, so
joining in both directions finds every link. A link whose tokens end at the same byte ends a group.
"""

import functools
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    try_validate_utf8,
)

from ratelab.llm import batches, scratch
from ratelab.llm.tokenizer_pair import TokenizerPair, Tokens

# Batch sizes: bytes of text for tokenization, and tokens of one side for alignment.
TOKENIZE_BYTES = 2 << 20
ALIGN_TOKENS = 1 << 16

# Maximum number of id pairs to broadcast: about 50 MB, and twice that once indexed.
BROADCAST_PAIRS = 3_000_000

ALIGNED = (
    "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, links binary, "
    "id_pairs binary"
)
PAIR = ["a_id", "b_id"]
SUPPORT = "n_best long, count_sum long, rare array<struct<a_id: int, b_id: int>>"

# Delimiters in ``groups``: within a side, between sides, between groups, and after the last id.
SEPARATORS = (",", "|", ";", "")


class Aligner:
    """Aligns a byte-level BPE tokenizer (side A) with a SentencePiece model (side B)."""

    def __init__(self, byte_bpe_path: str, piece_model_path: str):
        self._tokenizers = TokenizerPair(byte_bpe_path, piece_model_path)
        self.pair_code = PairCodec(self._tokenizers.n_ids)

    def align(self, documents: DataFrame) -> DataFrame:
        """Tokenize and align the documents, returning one row for each.

        The columns are ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and:

        ``groups``    all ids in order, as in ``a1,a2|b1;a3|b2,b3``
        ``links``     the positions of each link's A and B token, as little-endian 32-bit integers
        ``id_pairs``  each link's id pair, sorted and packed by ``pair_code``

        Both tokenizers receive the untruncated text with a leading space, and treat special token
        strings as plain text. A text yields zero counts and empty values if it is null, empty or
        invalid UTF-8, or if either side's tokens do not reproduce it. Duplicate rows and null ids
        are aligned as usual. Other columns are ignored, and empty input produces no rows.
        """
        broadcast_aligner = batches.broadcast_model(documents.sparkSession, self)

        def align_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batches.rebatch_by_bytes(
                record_batches, "text", TOKENIZE_BYTES
            ):
                yield from broadcast_aligner.value.align_batch(chunk)

        text = coalesce(try_validate_utf8("text"), lit("")).alias("text")
        return documents.select(col("doc_id").cast("long"), text).mapInArrow(
            align_partition, ALIGNED
        )

    def count_pairs(self, aligned: DataFrame) -> DataFrame:
        """Compute the document frequency, ``n_documents``, of each linked ``a_id`` and ``b_id``.

        ``is_best`` flags the most frequent pair for each A id, including ties. Every row counts as
        a document, including duplicates. The result size is bounded by the vocabularies.
        """
        codec = self.pair_code

        def count_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for chunk in batches.rebatch_by_bytes(
                record_batches, "id_pairs", 2 * batches.CHUNK_BYTES
            ):
                pairs, offsets = codec.read(chunk["id_pairs"])
                is_first = np.concatenate([[True], pairs[1:] != pairs[:-1], [True]])
                is_first[offsets] = True
                pairs, n = np.unique(
                    pairs.compress(is_first[: len(pairs)]), return_counts=True
                )
                yield pa.record_batch([*codec.ids(pairs), n], [*PAIR, "n"])

        batches.ensure_importable_on_workers(aligned.sparkSession)
        partial_counts = aligned.select("id_pairs").mapInArrow(
            count_partition, "a_id int, b_id int, n long"
        )
        counts = partial_counts.groupBy(PAIR).agg(F.sum("n").alias("n_documents"))
        is_best = F.expr("n_documents = max(n_documents) OVER (PARTITION BY a_id)")
        return counts.withColumn("is_best", is_best)

    def with_support(
        self,
        aligned: DataFrame,
        counts: DataFrame,
        broadcast_pairs: int = BROADCAST_PAIRS,
    ) -> DataFrame:
        """Replace ``id_pairs`` with the support metrics ``n_best`` and ``count_sum``.

        ``n_best`` counts links whose pair is flagged ``is_best``, and ``count_sum`` adds up the
        document frequencies of all links.

        Up to ``broadcast_pairs`` of the most frequent pairs are broadcast for a map-side lookup.
        The remaining links are joined with ``counts``; they are rare, so they create no hot keys.
        Pairs missing from ``counts`` contribute nothing. ``counts`` is read several times, so it
        should be materialized.
        """
        min_count, has_rare = _find_broadcast_threshold(counts, broadcast_pairs)
        is_common = col("n_documents") >= min_count
        summarizer = CommonPairSummarizer(
            counts.where(is_common).toArrow(), self.pair_code
        )
        broadcast_summarizer = batches.broadcast_model(aligned.sparkSession, summarizer)

        @arrow_udf(SUPPORT)
        def compute_support(id_pairs: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    broadcast_summarizer.value(id_pairs[chunk])
                    for chunk in batches.iter_chunk_slices(id_pairs)
                ]
            )

        support = aligned.drop("n_best", "count_sum").select(
            struct("*").dropFields("id_pairs").alias("row"),
            compute_support("id_pairs").alias("found"),
        )
        if not has_rare:
            return support.select("row.*", "found.n_best", "found.count_sum")

        support = scratch.materialize(
            support.withColumn("number", monotonically_increasing_id()), "support"
        )
        rare_links = scratch.skew_aware_join(
            support.select("number", inline("found.rare")), counts, PAIR
        )
        aggregates = {"n_best": count_if("is_best"), "count_sum": F.sum("n_documents")}
        rare_support = rare_links.groupBy("number").agg(
            *(expr.alias(name) for name, expr in aggregates.items())
        )
        totals = (
            (col("found")[name] + coalesce(name, lit(0))).alias(name)
            for name in aggregates
        )
        return support.join(rare_support, "number", "left").select("row.*", *totals)

    def align_batch(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Align one batch of ids and non-null texts. See ``align`` for the output schema."""
        sides = self._tokenizers.tokens(batch["text"])
        for chunk in batches.runs(np.diff(sides[0].offsets) + 1, ALIGN_TOKENS):
            a, b = (_select_text_tokens(side, chunk) for side in sides)
            a_indices, b_indices, group_end_links = _links(a, b)
            link_offsets = np.searchsorted(a_indices, a.offsets)
            n_links = np.diff(link_offsets)
            positions = np.empty((len(a_indices), 2), "<u4")
            positions[:, 0] = a_indices - np.repeat(a.offsets[:-1], n_links)
            positions[:, 1] = b_indices - np.repeat(b.offsets[:-1], n_links)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_a": np.diff(a.offsets),
                    "n_b": np.diff(b.offsets),
                    "n_groups": np.diff(np.searchsorted(group_end_links, link_offsets)),
                    "n_links": n_links,
                    "groups": self._written(
                        a, b, a_indices[group_end_links], b_indices[group_end_links]
                    ),
                    "links": batches.to_binary_array(positions, 2 * link_offsets),
                    "id_pairs": self.pair_code.write(
                        a.ids[a_indices], b.ids[b_indices], link_offsets
                    ),
                }
            )

    def _written(
        self,
        a: Tokens,
        b: Tokens,
        a_last_indices: np.ndarray,
        b_last_indices: np.ndarray,
    ) -> pa.Array:
        """Serialize each text's groups to a string, given each group's last token on both sides."""
        n_ids = self._tokenizers.n_ids
        offsets = a.offsets + b.offsets
        group_ends = a_last_indices + b_last_indices + 2
        b_starts = group_ends - np.diff(b_last_indices, prepend=-1)
        is_b = batches.ranges_to_mask(b_starts, group_ends, offsets[-1])
        item_indices = np.empty(offsets[-1], np.int32)
        item_indices[np.flatnonzero(~is_b)], item_indices[np.flatnonzero(is_b)] = (
            a.ids,
            b.ids,
        )
        item_indices[b_starts - 1] += n_ids
        item_indices[group_ends - 1] += 2 * n_ids
        item_indices[offsets[1:][np.diff(offsets) > 0] - 1] += n_ids
        data, byte_offsets = batches.to_byte_buffer(self._items.take(item_indices))
        return batches.to_binary_array(data, byte_offsets[offsets]).view(pa.string())

    @functools.cached_property
    def _items(self) -> pa.Array:
        """Lookup table of every id as a decimal string, suffixed with each separator."""
        id_strings = pa.array(np.arange(self._tokenizers.n_ids)).cast(pa.string())
        return pa.concat_arrays(
            [pc.binary_join_element_wise(id_strings, "", sep) for sep in SEPARATORS]
        )


class PairCodec:
    """Packs two ids into a little-endian integer (32-bit if they fit), with A in the high bits."""

    def __init__(self, n_ids: int):
        self._bits = (n_ids - 1).bit_length()
        self._type = np.dtype("<u4" if self._bits <= 16 else "<u8")

    def joined(self, a_ids: np.ndarray, b_ids: np.ndarray) -> np.ndarray:
        return a_ids.astype(self._type) << self._bits | b_ids.astype(self._type)

    def ids(self, pairs: np.ndarray) -> list[np.ndarray]:
        return [side.astype(np.int32) for side in np.divmod(pairs, 1 << self._bits)]

    def write(
        self, a_ids: np.ndarray, b_ids: np.ndarray, offsets: np.ndarray
    ) -> pa.Array:
        pairs = self.joined(a_ids, b_ids)
        for text_pairs in np.split(pairs, offsets[1:-1]):
            text_pairs.sort()
        return batches.to_binary_array(pairs, offsets)

    def read(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = batches.to_byte_buffer(packed)
        return data.view(self._type), offsets // self._type.itemsize


class CommonPairSummarizer:
    """Aggregates each text's links against a lookup table of counts and lists unmatched links."""

    def __init__(self, counts: pa.Table, code: PairCodec):
        self._code = code
        self._index = pd.Index(code.joined(*(counts[name].to_numpy() for name in PAIR)))
        # A missing pair gets index -1, which selects these appended defaults.
        self._is_best = np.append(counts["is_best"].to_numpy(), False)
        self._counts = np.append(counts["n_documents"].to_numpy(), 0)

    def __call__(self, id_pairs: pa.Array) -> pa.Array:
        pairs, offsets = self._code.read(id_pairs)
        indices = self._index.get_indexer(pairs)
        sums = [
            batches.reduce_segments(
                np.add, values[indices].astype(np.int64, copy=False), offsets, 0
            )
            for values in (self._is_best, self._counts)
        ]
        misses = np.flatnonzero(indices < 0)
        rare_pairs = pa.StructArray.from_arrays(self._code.ids(pairs[misses]), PAIR)
        rare_by_text = batches.to_list_array(
            rare_pairs, np.searchsorted(misses, offsets)
        )
        return pa.StructArray.from_arrays(
            [*sums, rare_by_text], ["n_best", "count_sum", "rare"]
        )


def _links(a: Tokens, b: Tokens) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the A and B token indices of each link, in order, and the links that end a group."""
    a_byte_offsets, b_byte_offsets = (
        batches.sizes_to_offsets(side.sizes) for side in (a, b)
    )
    a_frame = _to_pandas(a, a_byte_offsets, "a")
    b_frame = _to_pandas(b, b_byte_offsets, "b")
    asof_joins = [
        pd.merge_asof(left, right, on="start", by="document")
        for left, right in ((a_frame, b_frame), (b_frame, a_frame))
    ]
    # At least one token index increases from one link to the next, so their sum is a unique key.
    a_index_by_sum = np.full(len(a.ids) + len(b.ids), -1)
    for matches in asof_joins:
        a_index_by_sum[matches["a"].to_numpy() + matches["b"].to_numpy()] = matches[
            "a"
        ].to_numpy()
    index_sums = np.flatnonzero(a_index_by_sum >= 0)
    a_indices = a_index_by_sum[index_sums]
    b_indices = index_sums - a_indices
    return (
        a_indices,
        b_indices,
        np.flatnonzero(a_byte_offsets[1:][a_indices] == b_byte_offsets[1:][b_indices]),
    )


def _to_pandas(tokens: Tokens, byte_offsets: np.ndarray, name: str) -> pd.DataFrame:
    doc_indices = np.repeat(np.arange(len(tokens.offsets) - 1), np.diff(tokens.offsets))
    columns = {
        "document": doc_indices,
        "start": byte_offsets[:-1],
        name: np.arange(len(tokens.ids)),
    }
    return pd.DataFrame(columns, copy=False)


def _select_text_tokens(tokens: Tokens, texts: slice) -> Tokens:
    offsets = tokens.offsets[texts.start : texts.stop + 1]
    token_slice = slice(offsets[0], offsets[-1])
    return Tokens(
        tokens.ids[token_slice], tokens.sizes[token_slice], offsets - offsets[0]
    )


def _find_broadcast_threshold(counts: DataFrame, max_pairs: int) -> tuple[int, bool]:
    """Return a count threshold met by at most ``max_pairs`` pairs, and whether any are below it."""
    bit_length = length(F.bin("n_documents")).alias("digits")
    for n_bits, n_pairs in sorted(
        counts.groupBy(bit_length).count().collect(), reverse=True
    ):
        if (max_pairs := max_pairs - n_pairs) < 0:
            return 1 << n_bits, True
    return 0, False
