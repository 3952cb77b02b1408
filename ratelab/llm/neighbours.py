"""Approximate nearest neighbours by inner product, using an IVF index with adaptive scans.

Each vector is assigned to the inverted list of its nearest centroid. A query probes its nearest
lists, with the probe count tuned on sample queries to reach the target recall against brute force.
The lists are concatenated and split into shards of bounded size, so a large list spans several.

A search has two passes. The first scans each query's nearest lists, and its k-th best score is the
pruning threshold for the remaining lists in the second. In both passes, a task holds one shard in
memory and streams the queries that probe it in blocks; see ``dimension_scan``.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    asc_nulls_last,
    ceil,
    col,
    count,
    desc,
    exists,
    explode,
    expr,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from ratelab import session
from ratelab.llm import batches, dimension_scan, scratch

PROBES = "struct<lists: binary, shards: array<int>>"
PLANNED = f"vec_id long, embedding array<double>, near {PROBES}, far {PROBES}"
FOUND = "query_id long, vec_id long, score double"

MAX_LISTS = 4096
KMEANS_STEPS = 8
SHARD_VALUES = 1 << 22
BLOCK_QUERIES = 1024
SCAN_ROWS = 256

# Fraction of a query's probed lists scanned in the first pass.
NEAR_SHARE = 1 / 8

# Recall loss allowed for early pruning, as a fraction of the loss allowed for list selection.
RISK_SHARE = 1 / 4

# A hot shard is replicated to one more task for every this many queries per row. This caps the
# relative shuffle overhead of replication at 1 / QUERIES_PER_ROW.
QUERIES_PER_ROW = 4


def usable(vectors: DataFrame) -> DataFrame:
    """Return the ``vec_id`` and double-precision ``embedding`` of valid rows, deduplicated by id.

    Drops null ids and vectors that are null, all zero, or contain a null or non-finite component.
    For duplicate ids, the lexicographically greatest vector is kept. Other columns are ignored.
    """
    vector = col("embedding")
    is_finite = forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return (
        vectors.select(col("vec_id").cast("long"), vector.cast("array<double>"))
        .filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy("vec_id")
        .agg(F.max(vector).alias("embedding"))
    )


class IvfIndex:
    """An inverted file index of all ``usable`` vectors, trained on ``sample_size`` of them.

    Shorter vectors are zero-padded, and query dimensions beyond those of the index are ignored.
    An empty index returns no results. The ``multiplications`` accumulator counts multiplications
    across all scans so far, including re-executed tasks.
    """

    def __init__(self, vectors: DataFrame, sample_size: int = 20_000, seed: int = 0):
        self._spark = vectors.sparkSession
        valid_df = scratch.materialize(usable(vectors), "vectors")
        squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + x * x)
        stats = valid_df.agg(
            count("*"), F.max(F.size("embedding")), F.max(squared_norm)
        )
        n_rows, n_dims, max_squared_norm = stats.first()
        space = dimension_scan.Space.random(
            n_dims or 1, math.sqrt(max_squared_norm or 1), seed
        )
        sample = _sample_by_hash(valid_df, sample_size, seed)[
            "embedding"
        ].combine_chunks()
        n_lists = max(1, min(MAX_LISTS, math.isqrt(n_rows), len(sample)))
        centroids = _fit_kmeans(space.of_rows(_to_matrix(sample, space)), n_lists)
        self._model = model = batches.broadcast_model(self._spark, (space, centroids))

        @arrow_udf("int")
        def assign_list(embeddings: pa.Array) -> pa.Array:
            space, centroids = model.value
            list_ids = _assign_to_centroids(
                space.of_rows(_to_matrix(embeddings, space)), centroids
            )
            return pa.array(list_ids, pa.int32())

        self.rows = scratch.materialize(
            valid_df.withColumn("list", assign_list("embedding")), "index"
        )
        self._sizes = np.zeros(n_lists, np.int64)
        for list_id, size in self.rows.groupBy("list").count().collect():
            self._sizes[list_id] = size
        rows_per_partition = -(-n_rows // session.get_shuffle_partitions(self._spark))
        self._shard_rows = max(
            SCAN_ROWS, min(rows_per_partition, SHARD_VALUES // len(space.rotation))
        )
        self.multiplications = self._spark.sparkContext.accumulator(0)

    def search(
        self,
        queries: DataFrame,
        k: int,
        recall: float = 0.97,
        n_sample_queries: int = 256,
    ) -> DataFrame:
        """Return each query's top ``k`` as ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

        Self-matches are excluded. Each query gets ``k`` rows unless there are fewer candidates.
        Scores are exact inner products of the original vectors, and ties go to the smaller id. The
        probe count is tuned by a brute-force search for ``n_sample_queries`` of the queries.

        A ``recall`` of 1 runs an exact search: every list is probed, and a candidate is pruned only
        if its partial distance alone rules it out.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError(
                "k must be at least 1, and the recall above 0 and at most 1"
            )
        queries = scratch.materialize(usable(queries), "queries")
        model = self._model
        sizes = self._sizes
        rows_per_shard = self._shard_rows
        n_probes, risk = len(sizes), RISK_SHARE * (1 - recall)
        if recall < 1:
            n_probes = self._probes_for(
                _sample_by_hash(queries, n_sample_queries, 1), k, recall
            )

        def plan_probes(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in _blocks(record_batches):
                yield _with_probes(
                    block, *model.value, sizes, n_probes, k, rows_per_shard
                )

        probe_plan = scratch.materialize(
            queries.mapInArrow(plan_probes, PLANNED), "probes"
        )
        first_pass = probe_plan.select(
            "vec_id", "embedding", "near.*", lit(-math.inf).alias("floor")
        )
        near_top_k = scratch.materialize(
            _rank_top_k(self._scanned(first_pass, k, risk), k), "nearest"
        )
        thresholds = near_top_k.filter(col("rank") == k).select(
            col("query_id").alias("vec_id"), col("score").alias("floor")
        )
        # An inner join is safe: a query without a threshold has already scanned every row.
        second_pass = probe_plan.select("vec_id", "embedding", "far.*").join(
            thresholds, "vec_id"
        )
        return _rank_top_k(
            near_top_k.drop("rank").unionByName(self._scanned(second_pass, k, risk)), k
        )

    def _scanned(self, queries: DataFrame, k: int, risk: float) -> DataFrame:
        """Return each query's top ``k`` in each of its ``shards``, pruning below its ``floor``."""
        model = self._model
        multiplications = self.multiplications

        def scan_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for is_query, group in itertools.groupby(
                _split_by_row_type(record_batches), _is_query_batch
            ):
                if not is_query:
                    shard = _Shard(pa.Table.from_batches(group), model.value[0])
                    continue
                for block in _blocks(group):
                    matches, n_multiplications = shard.scan(block, k, risk)
                    multiplications.add(n_multiplications)
                    yield matches

        return self._meetings(queries).mapInArrow(scan_partition, FOUND)

    def _meetings(self, queries: DataFrame) -> DataFrame:
        """Co-partition shards and queries, sorted so each shard's queries directly follow its rows."""
        routed_queries = queries.withColumn("shard", explode("shards")).drop("shards")
        n_copies = ceil(count("*") / (QUERIES_PER_ROW * self._shard_rows))
        replica_counts, total_replicas = scratch.materialize_and_count(
            routed_queries.groupBy("shard").agg(n_copies.alias("n_copies")),
            "loads",
            col("n_copies"),
        )
        replica_counts = scratch.broadcast_if_small(replica_counts, total_replicas)
        list_offsets = batches.sizes_to_offsets(self._sizes)
        list_start, list_size = (
            lit(values)[col("list")] for values in (list_offsets, self._sizes)
        )
        replicated_rows = (
            self.rows.withColumn(
                "place", list_start + pmod(xxhash64("vec_id"), list_size)
            )
            .withColumn("shard", expr(f"int(place div {self._shard_rows})"))
            .join(replica_counts, "shard")
            .withColumn("copy", explode(sequence(lit(0), col("n_copies") - 1)))
        )
        salt = pmod(xxhash64("vec_id"), col("n_copies"))
        salted_queries = routed_queries.join(replica_counts, "shard").withColumn(
            "copy", salt
        )
        n_partitions = max(1, total_replicas)
        partition_id = pmod(
            F.hash("copy").cast("long") + col("shard"), n_partitions
        ).cast("int")
        return (
            replicated_rows.unionByName(salted_queries, allowMissingColumns=True)
            .repartitionById(n_partitions, partition_id)
            .sortWithinPartitions("shard", "copy", asc_nulls_last("list"), "vec_id")
            .select("vec_id", "embedding", "list", "lists", "floor")
        )

    def brute_force(self, queries: pa.Table, k: int) -> DataFrame:
        """Return the exact top ``k``, with each neighbour's ``list``. Queries must fit in memory."""
        space = self._model.value[0]
        query_vectors = _to_matrix(queries["embedding"].combine_chunks(), space)
        query_broadcast = batches.broadcast_model(
            self._spark, (queries["vec_id"].to_numpy(), query_vectors)
        )

        def score_partition(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            query_ids, query_vectors = query_broadcast.value
            for batch in record_batches:
                batch = batch.sort_by("vec_id")
                scores = query_vectors @ _to_matrix(batch["embedding"], space).T
                top_idx = np.argsort(-scores, axis=1, kind="stable")[:, : k + 1]
                query_idx = np.repeat(np.arange(len(top_idx)), top_idx.shape[1])
                row_idx = top_idx.ravel()
                columns = {
                    "query_id": query_ids[query_idx],
                    "vec_id": batch["vec_id"].take(row_idx),
                }
                columns |= {
                    "score": scores[query_idx, row_idx],
                    "list": batch["list"].take(row_idx),
                }
                yield pa.record_batch(columns)

        candidates = self.rows.mapInArrow(score_partition, f"{FOUND}, list int")
        return _rank_top_k(candidates.filter("query_id != vec_id"), k)

    def _probes_for(self, sample_queries: pa.Table, k: int, recall: float) -> int:
        """Return the number of probes needed to reach ``recall`` on the sample queries."""
        sample_queries = sample_queries.sort_by("vec_id")
        ground_truth = self.brute_force(sample_queries, k).toArrow()
        if not len(ground_truth):
            return 1
        space, centroids = self._model.value
        order = _probe_order(
            sample_queries["embedding"].combine_chunks(), space, centroids
        )
        query_idx = np.searchsorted(
            sample_queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        required_probes = (
            np.argsort(order, axis=1)[query_idx, ground_truth["list"].to_numpy()] + 1
        )
        return int(np.quantile(required_probes, recall, method="higher"))


def _sample_by_hash(df: DataFrame, n: int, seed: int) -> pa.Table:
    return df.orderBy(xxhash64(lit(seed), "vec_id"), "vec_id").limit(n).toArrow()


def _rank_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = candidates.withColumn("rank", row_number().over(rank_window)).filter(
        col("rank") <= k
    )
    return ranked.select("query_id", "rank", *candidates.columns[1:])


def _to_matrix(embeddings: pa.Array, space: dimension_scan.Space) -> np.ndarray:
    values, offsets = batches.flatten_lists(embeddings)
    n_dims = len(space.rotation) - 1
    lengths = np.diff(offsets)
    padded = np.zeros((len(lengths), max(n_dims, lengths.max(initial=0))))
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = values.to_numpy()
    return padded[:, :n_dims]


def _assign_to_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    chunks = np.array_split(points, len(points) // BLOCK_QUERIES + 1)
    return np.concatenate(
        [_centroid_distances(chunk, centroids).argmin(axis=1) for chunk in chunks]
    )


def _centroid_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Return squared distances to the centroids, minus each point's squared norm."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def _fit_kmeans(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Run Lloyd's algorithm, initialized from the first points, which are in random order.

    Search correctness does not depend on the quality of the centroids.
    """
    centroids = np.zeros((n_lists, points.shape[1]), np.float32)
    centroids[: len(points)] = points[:n_lists]
    for _ in range(KMEANS_STEPS):
        assignments = _assign_to_centroids(points, centroids)
        counts = np.bincount(assignments, minlength=n_lists)
        sorted_points = points[np.argsort(assignments, kind="stable")]
        sums = batches.reduce_segments(
            np.add, sorted_points, batches.sizes_to_offsets(counts), 0
        )
        centroids[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centroids


def _probe_order(
    queries: pa.Array, space: dimension_scan.Space, centroids: np.ndarray
) -> np.ndarray:
    """Return the list ids for each query, sorted by descending mean inner product."""
    return np.argsort(
        -space.of_queries(_to_matrix(queries, space)) @ centroids.T,
        axis=1,
        kind="stable",
    )


def _with_probes(
    queries: pa.RecordBatch,
    space: dimension_scan.Space,
    centroids: np.ndarray,
    sizes: np.ndarray,
    n_probes: int,
    k: int,
    rows_per_shard: int,
) -> pa.RecordBatch:
    """Add the probes for both passes. ``near`` covers at least ``k`` candidates, if that many exist."""
    order = _probe_order(queries["embedding"], space, centroids)
    probe_rank = np.arange(len(sizes))
    rows_before = np.cumsum(sizes[order], axis=1) - sizes[order]
    is_near = (probe_rank < NEAR_SHARE * n_probes) | (rows_before <= k)
    for col_name, is_selected in (
        ("near", is_near),
        ("far", (probe_rank < n_probes) & ~is_near),
    ):
        is_probed = np.zeros(order.shape, bool)
        np.put_along_axis(is_probed, order, is_selected, axis=1)
        queries = queries.append_column(
            col_name, _encode_probes(is_probed, sizes, rows_per_shard)
        )
    return queries


def _encode_probes(
    is_probed: np.ndarray, sizes: np.ndarray, rows_per_shard: int
) -> pa.StructArray:
    """Encode each query's probed ``lists`` as a bitmap, along with the ``shards`` containing them."""
    query_idx, list_ids = np.nonzero(is_probed & (sizes > 0))
    offsets = batches.sizes_to_offsets(sizes)
    query_bounds = np.arange(len(is_probed) + 1)
    first_shard = offsets[list_ids] // rows_per_shard
    last_shard = (offsets[list_ids + 1] - 1) // rows_per_shard
    n_shards = last_shard - first_shard + 1
    pairs = np.unique(
        np.repeat(query_idx, n_shards) << 32 | batches.spans(first_shard, n_shards)
    )
    shards = batches.to_list_array(
        pairs.astype(np.int32), np.searchsorted(pairs >> 32, query_bounds)
    )
    bitmaps = np.packbits(is_probed, axis=1)
    lists = batches.to_binary_array(bitmaps.ravel(), query_bounds * bitmaps.shape[1])
    return pa.StructArray.from_arrays([lists, shards], ["lists", "shards"])


def _blocks(record_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in record_batches:
        for start in range(0, len(batch), BLOCK_QUERIES):
            yield batch.slice(start, BLOCK_QUERIES)


def _iter_equal_runs(values: np.ndarray) -> Iterator[tuple[int, int]]:
    """Iterate over the (start, end) of each run of equal values. Values must be non-negative."""
    return itertools.pairwise(
        np.flatnonzero(np.diff(values, prepend=-1, append=-1)).tolist()
    )


def _split_by_row_type(
    record_batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Split batches at each boundary between index rows and queries, which have a null ``list``."""
    for batch in record_batches:
        for start, end in _iter_equal_runs(
            batch["list"].is_null().cast(pa.int8()).to_numpy()
        ):
            yield batch[start:end]


def _is_query_batch(batch: pa.RecordBatch) -> bool:
    return not batch["list"][0].is_valid


class _Shard:
    """Index rows sorted by list, rotated once and stored in column blocks."""

    def __init__(self, rows: pa.Table, space: dimension_scan.Space):
        self._space = space
        self._ids = rows["vec_id"].to_numpy()
        self._lists = rows["list"].to_numpy()
        self._vectors = _to_matrix(rows["embedding"].combine_chunks(), space)
        self._blocks = dimension_scan.column_blocks(space.of_rows(self._vectors))

    def scan(
        self, queries: pa.RecordBatch, k: int, risk: float
    ) -> tuple[pa.RecordBatch, int]:
        """Return each query's top ``k`` rows in its probed lists, and the multiplication count."""
        query_ids = queries["vec_id"].to_numpy()
        min_scores = queries["floor"].to_numpy()
        query_vectors = _to_matrix(queries["embedding"], self._space)
        query_blocks = dimension_scan.column_blocks(
            self._space.of_queries(query_vectors)
        )
        scale = dimension_scan.safe_norms(query_vectors) * self._space.max_norm
        bitmaps = batches.to_byte_buffer(queries["lists"])[0].reshape(len(queries), -1)
        is_probed = np.unpackbits(bitmaps, axis=1)

        top_k = dimension_scan.TopK(len(queries), k)
        n_multiplications = 0
        for list_start, list_end in _iter_equal_runs(self._lists):
            active_idx = np.flatnonzero(is_probed[:, self._lists[list_start]])
            if not len(active_idx):
                continue
            active_blocks = [block[active_idx] for block in query_blocks]
            for start in range(list_start, list_end, SCAN_ROWS):
                row_blocks = [
                    block[start : min(list_end, start + SCAN_ROWS)]
                    for block in self._blocks
                ]
                thresholds = (
                    np.maximum(min_scores[active_idx], top_k.scores[active_idx, -1])
                    / scale[active_idx]
                )
                candidates = dimension_scan.find_candidate_pairs(
                    active_blocks, row_blocks, 2 - 2 * thresholds, risk
                )
                query_idx = active_idx[candidates.query]
                row_idx = start + candidates.row
                is_not_self = query_ids[query_idx] != self._ids[row_idx]
                query_idx = query_idx[is_not_self]
                row_idx = row_idx[is_not_self]
                n_multiplications += (
                    candidates.n_multiplications
                    + len(query_idx) * query_vectors.shape[1]
                )
                for chunk in batches.runs(
                    np.full(len(query_idx), query_vectors.shape[1]), SHARD_VALUES
                ):
                    scores = (
                        query_vectors[query_idx[chunk]] * self._vectors[row_idx[chunk]]
                    ).sum(axis=1)
                    top_k.add(query_idx[chunk], self._ids[row_idx[chunk]], scores)

        query_idx, rank_idx = np.nonzero(top_k.scores > -np.inf)
        matches = {
            "vec_id": top_k.ids[query_idx, rank_idx],
            "score": top_k.scores[query_idx, rank_idx],
        }
        return (
            pa.record_batch({"query_id": query_ids[query_idx]} | matches),
            n_multiplications,
        )
