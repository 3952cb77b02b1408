"""Exact Jaccard similarity join on word n-grams, using rarest-first prefix filtering.

With shingles ordered rarest first, two similar texts must share a shingle in their prefixes, so
prefix shingles serve as the join key. The length, positional and suffix filters prune most matches
inside the join, and each remaining candidate pair is verified once against its full sets.

Texts are tokenized on ASCII whitespace, with A to Z lowercased. A text's set is its distinct
shingles, compared by 64-bit hash. A text with fewer words than a shingle has a single shingle of
all its words. A null text, or one without words, has none and matches nothing. Identical texts are
deduplicated before the join, so exact duplicates are never expanded into pairs.
"""

import functools
import operator
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    asc_nulls_last,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    row_number,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from ratelab.llm import batches, components, scratch, shingles

SHINGLE_WORDS = 5
PERCENT = 80

# The suffix filter hashes a suffix's shingles into 64 * PARITY_WORDS buckets, one parity bit each.
PARITY_WORDS = 8
PARITIES = [f"parity_{number}" for number in range(PARITY_WORDS)]
POSTING = "node long, root long, size int, place int, shingle long, " + ", ".join(
    f"{name} long" for name in PARITIES
)

# A shingle with more postings than this is joined in blocks, spread across tasks.
BLOCK_POSTINGS = 1024

# A text in more pairs than this is salted, with its set replicated once per LANE_PAIRS pairs.
LANE_PAIRS = 1024


class JaccardJoin:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent``.

    The constructor eagerly counts the shingles of ``documents``, reading only ``doc_id`` and
    ``text``. Rows with the same id are separate documents, and a null id is never chosen as a
    representative. Long texts are never truncated, and empty input gives empty results.
    """

    def __init__(
        self, documents: DataFrame, n_words: int = SHINGLE_WORDS, percent: int = PERCENT
    ):
        if n_words < 1 or not 0 < percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the similarity must be 1 to 100 percent"
            )
        self._documents = documents
        self._percent = percent
        members = documents.select(
            "doc_id",
            shingles.text_key().alias("key"),
            octet_length("text").alias("bytes"),
        )
        self._members, n_bytes = scratch.materialize_and_count(
            members, "members", col("bytes")
        )
        sets = shingles.build_ordered_sets(documents, n_words, percent, n_bytes)
        self._texts = scratch.materialize(
            sets.withColumn("node", monotonically_increasing_id()), "sets"
        )
        self._sets = self._texts.filter(col("commonness") > 0)

    def pairs(self) -> DataFrame:
        """Return each matching pair of distinct texts: their smallest ids and ``similarity``."""
        edges = self._links
        for end in "ab":
            text_ids = self._named_texts().select(
                col("node").alias(end), col("first_id").alias(f"id_{end}")
            )
            edges = scratch.skew_aware_join(edges, text_ids, [end])
        return edges.select(
            least("id_a", "id_b").alias("doc_a"),
            greatest("id_a", "id_b").alias("doc_b"),
            "similarity",
        )

    def copies(self) -> DataFrame:
        """Map each row's ``doc_id`` to ``text_id``, the id that represents its text in ``pairs``.

        Rows with the same ``text_id`` all match each other. A row without words keeps its own id.
        """
        text_id = when(col("size") > 0, col("first_id")).otherwise(col("doc_id"))
        rows = scratch.skew_aware_join(self._members, self._named_texts(), ["key"])
        return rows.select("doc_id", text_id.alias("text_id"))

    def link_counts(self) -> DataFrame:
        """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches.

        Exact duplicates are counted without being paired. Like ``pairs``, and unlike ``classes``,
        this verifies every match between distinct texts. A row without words has no matches.
        """
        texts = self._named_texts()
        both_directions = array(
            *(
                struct(col(a).alias("node"), col(b).alias("other"))
                for a, b in ("ab", "ba")
            )
        )
        copy_counts = texts.select(col("node").alias("other"), "n_copies")
        near_duplicate_counts = (
            scratch.skew_aware_join(
                self._links.select(inline(both_directions)), copy_counts, ["other"]
            )
            .groupBy("node")
            .agg(F.sum("n_copies").alias("n_near"))
        )
        n_links = when(col("size") > 0, col("n_copies") - 1 + zeroifnull("n_near"))
        counts = texts.join(near_duplicate_counts, "node", "left").select(
            "key", n_links.otherwise(0).alias("n_links")
        )
        return scratch.skew_aware_join(self._members, counts, ["key"]).select(
            "doc_id", "n_links"
        )

    def classes(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

        The ``component_id`` is the smallest id in the row's connected component.
        """
        component_id = when(col("size") > 0, col("component_id")).otherwise(
            col("doc_id")
        )
        return scratch.skew_aware_join(self._members, self._classes, ["key"]).select(
            "doc_id",
            col("size").cast("long").alias("n_shingles"),
            component_id.alias("component_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the smallest id in each component, plus every row without words."""
        canonical_keys = self._classes.filter("key = keeper").select("key")
        rows = self._documents.select(
            struct("*").alias("row"), shingles.text_key().alias("key"), "doc_id", "text"
        )
        has_words = coalesce(col("text").rlike(r"\S"), lit(False))
        # Each task emits only its first copy of a text, so the shuffle has no hot key.
        rank = row_number().over(
            Window.partitionBy("key").orderBy(asc_nulls_last("doc_id"))
        )
        ranked = rows.filter(has_words).select("row", "key", rank.alias("place"))
        canonical_rows = ranked.filter("place = 1").join(
            canonical_keys, "key", "left_semi"
        )
        return canonical_rows.select("row.*").unionAll(
            rows.filter(~has_words).select("row.*")
        )

    @functools.cached_property
    def _links(self) -> DataFrame:
        candidates = self._candidates(self._sets.withColumn("root", col("node")))
        return scratch.materialize(
            self._verified(scratch.materialize(candidates, "candidates")), "links"
        )

    @functools.cached_property
    def _classes(self) -> DataFrame:
        """Map each text to its component's smallest id and ``keeper``, that id's text key."""
        texts = self._with_roots(self._named_texts(), self._roots())
        canonical = F.min(struct(isnull("first_id"), "first_id", "key"))
        component_ids = texts.groupBy("root").agg(
            canonical["first_id"].alias("component_id"),
            canonical["key"].alias("keeper"),
        )
        joined = scratch.skew_aware_join(texts, component_ids, ["root"])
        return scratch.materialize(
            joined.select("key", "size", "component_id", "keeper"), "classes"
        )

    def _roots(self) -> DataFrame:
        """Find connected components without verifying every pair in a large near-duplicate cluster.

        Each text is first verified against one hub. The join then covers all pairs that those
        edges have not already connected, and skips the rest.
        """
        hub_pairs = scratch.materialize(self._hub_pairs(), "tried")
        hub_roots = components.find_connected_components(self._verified(hub_pairs))
        sets = self._with_roots(self._sets, hub_roots)
        unverified = self._candidates(sets).join(hub_pairs, ["a", "b"], "left_anti")
        edges = self._verified(scratch.materialize(unverified, "candidates")).select(
            "a", "b"
        )
        return components.find_connected_components(
            edges.unionAll(hub_roots.select("node", "root"))
        )

    def _hub_pairs(self) -> DataFrame:
        """Pair each text with the top hub of its prefix shingles that passes the length filter.

        A shingle's hub is the text with the highest ``commonness`` among its postings.
        """
        n_postings = _prefix_length(col("size"), self._percent) - col("n_unique")
        sort_key = struct("commonness", "node", "size")
        postings = self._sets.select(
            sort_key.alias("own"),
            explode(F.slice("shared", 1, n_postings)).alias("shingle"),
        )
        hubs = postings.groupBy("shingle").agg(F.max("own").alias("hub"))
        return (
            scratch.skew_aware_join(postings, hubs, ["shingle"])
            .filter(col("own.node") != col("hub.node"))
            .filter(self._lengths_fit(col("own.size"), col("hub.size")))
            .groupBy(col("own.node").alias("node"))
            .agg(F.max("hub")["node"].alias("hub"))
            .select(least("node", "hub").alias("a"), greatest("node", "hub").alias("b"))
            .distinct()
        )

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """Return the distinct pairs with different roots that pass all filters."""
        percent = self._percent

        def explode_postings(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return _build_postings(record_batches, percent)

        projected = sets.select("node", "root", "size", "n_unique", "shared")
        postings = _filter_multi_root_postings(
            scratch.materialize(
                projected.mapInArrow(explode_postings, POSTING), "postings"
            )
        )
        # In the smaller of two matching sets, the first common shingle is in an even shorter prefix.
        position = col("place").cast("long")
        size = col("size").cast("long")
        indexed = postings.filter(position * (100 + percent) <= size * (100 - percent))

        # The root with the most postings of a shingle gets its own bucket, which it never probes.
        buckets = when(col("is_main"), array(lit(False))).otherwise(lit([False, True]))
        block = pmod(xxhash64("node"), col("n_blocks")).cast("int")
        all_blocks = explode(sequence(lit(0), col("n_blocks") - 1))
        posting = struct("node", "root", "size", "place", *PARITIES)
        probes = postings.withColumn("lane", explode(buckets)).select(
            "shingle",
            "lane",
            block.alias("row"),
            all_blocks.alias("column"),
            posting.alias("x"),
        )
        index = indexed.select(
            "shingle",
            col("is_main").alias("lane"),
            all_blocks.alias("row"),
            block.alias("column"),
            posting.alias("y"),
        )
        x, y = col("x"), col("y")
        matches = probes.join(index, ["shingle", "lane", "row", "column"]).filter(
            (x.root != y.root)
            & ((y["size"] < x["size"]) | ((y["size"] == x["size"]) & (y.node < x.node)))
            & self._lengths_fit(x["size"], y["size"])
            & self._rest_can_fit(x, y)
        )
        return matches.select(
            least(x.node, y.node).alias("a"), greatest(x.node, y.node).alias("b")
        ).distinct()

    def _lengths_fit(self, a: Column, b: Column) -> Column:
        return 100 * least(a, b).cast("long") >= self._percent * greatest(a, b).cast(
            "long"
        )

    def _rest_can_fit(self, x: Column, y: Column) -> Column:
        """Apply the positional and suffix filters, which are valid at a pair's first common shingle.

        All earlier shingles differ. The suffixes differ by at least their difference in length,
        and by at least one shingle for each hash bucket whose counts differ in parity.
        """
        scaled_max_diff = (100 - self._percent) * (x["size"].cast("long") + y["size"])
        length_diff = F.abs((x["size"] - x.place) - (y["size"] - y.place))
        parity_diff = functools.reduce(
            operator.add, (bit_count(x[name].bitwiseXOR(y[name])) for name in PARITIES)
        )
        prefix_diff = x.place.cast("long") + y.place
        positional = (100 + self._percent) * (
            prefix_diff + length_diff
        ) <= scaled_max_diff
        return positional & (
            (100 + self._percent) * (prefix_diff + parity_diff) <= scaled_max_diff
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Filter materialized pairs by exact similarity, salting hot keys across several tasks."""
        endpoints = pairs.select(explode(array("a", "b")).alias("node"))
        salt_counts = endpoints.groupBy("node").agg(
            ceil(count("*") / LANE_PAIRS).alias("n_lanes")
        )
        hot_keys, n_hot_keys = scratch.materialize_and_count(
            salt_counts.filter("n_lanes > 1"), "hubs"
        )
        for end in "ab":
            sets = self._sets.select(
                col("node").alias(end), struct("size", "shared").alias(f"set_{end}")
            )
            salts = scratch.broadcast_if_small(
                hot_keys.withColumnRenamed("node", end), n_hot_keys
            )
            pairs = (
                _salted_join(pairs, sets, end, salts)
                if n_hot_keys
                else pairs.join(sets, end)
            )
        intersection_size = F.size(
            array_intersect("set_a.shared", "set_b.shared")
        ).cast("long")
        union_size = col("set_a.size") - col("common") + col("set_b.size")
        return (
            pairs.withColumn("common", intersection_size)
            .filter(100 * col("common") >= self._percent * union_size)
            .select("a", "b", (col("common") / union_size).alias("similarity"))
        )

    def _named_texts(self) -> DataFrame:
        text_ids = self._members.groupBy("key").agg(
            F.min("doc_id").alias("first_id"), count("*").alias("n_copies")
        )
        return self._texts.select("key", "node", "size").join(text_ids, "key")

    @staticmethod
    def _with_roots(texts: DataFrame, roots: DataFrame) -> DataFrame:
        return texts.join(roots, "node", "left").withColumn(
            "root", coalesce("root", "node")
        )


def _prefix_length(size: Column, percent: int) -> Column:
    return floor(size.cast("long") * (100 - percent) / 100).cast("int") + 1


def _salted_join(
    pairs: DataFrame, sets: DataFrame, end: str, hot_keys: DataFrame
) -> DataFrame:
    n_salts = coalesce("n_lanes", lit(1))
    pair_salt = pmod(xxhash64("a", "b"), n_salts)
    all_salts = explode(sequence(lit(0), n_salts - 1))
    pairs, sets = (
        side.join(hot_keys, end, "left").withColumn("lane", salt).drop("n_lanes")
        for side, salt in ((pairs, pair_salt), (sets, all_salts))
    )
    return pairs.join(sets, [end, "lane"]).drop("lane")


def _filter_multi_root_postings(postings: DataFrame) -> DataFrame:
    """Keep postings of shingles shared by multiple roots, adding ``is_main`` and ``n_blocks``."""
    shingle_totals = (
        postings.groupBy("shingle", "root")
        .count()
        .groupBy("shingle")
        .agg(
            count("*").alias("n_roots"),
            F.max(struct("count", "root"))["root"].alias("main"),
            ceil(F.sum("count") / BLOCK_POSTINGS).cast("int").alias("n_blocks"),
        )
        .filter("n_roots > 1")
    )
    multi_root_postings = scratch.skew_aware_join(postings, shingle_totals, ["shingle"])
    return scratch.materialize(
        multi_root_postings.withColumn("is_main", col("root") == col("main")),
        "contested",
    )


def _build_postings(
    sets: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Emit one posting per shared prefix shingle, with the parity bits of the suffix it starts."""
    for batch in sets:
        sizes, n_unique = (
            batch[name].to_numpy().astype(np.int64) for name in ("size", "n_unique")
        )
        for chunk in batches.runs(sizes, 1 << 20):
            shared, offsets = batches.flatten_lists(batch["shared"][chunk])
            shared = shared.to_numpy()
            n_postings = sizes[chunk] * (100 - percent) // 100 + 1 - n_unique[chunk]
            row_idx = np.repeat(np.arange(len(n_postings)), n_postings)
            flat_idx = batches.spans(offsets[:-1], n_postings)

            columns = {
                name: batch[name][chunk].take(row_idx)
                for name in ("node", "root", "size")
            }
            columns["place"] = (
                flat_idx - offsets[row_idx] + n_unique[chunk][row_idx]
            ).astype(np.int32)
            columns["shingle"] = shared[flat_idx]
            bit = np.left_shift(1, shared & 63)
            word = (shared >> 6) % PARITY_WORDS
            for i, name in enumerate(PARITIES):
                prefix_xor = np.concatenate(
                    [[0], np.bitwise_xor.accumulate(bit * (word == i))]
                )
                columns[name] = prefix_xor[offsets[row_idx + 1]] ^ prefix_xor[flat_idx]
            yield pa.record_batch(columns)
