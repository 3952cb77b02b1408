"""Tests for nearest-neighbour search against brute-force results."""

import math

import numpy as np
import pyarrow as pa
import pytest

from ratelab.llm import dimension_scan, neighbours, queries
from tests.llm import corpus

SCHEMA = "vec_id long, embedding array<double>, list string"


def assert_recall(result_df, vectors, query_ids, k):
    result_df = result_df.toPandas().sort_values(["query_id", "rank"])
    assert set(result_df.query_id) == set(query_ids)
    hits = 0
    for query_id, group in result_df.groupby("query_id"):
        scores = {
            vec_id: vectors[query_id] @ vec
            for vec_id, vec in vectors.items()
            if vec_id != query_id
        }
        assert group["rank"].tolist() == list(range(1, k + 1))
        assert group.score.tolist() == pytest.approx(
            [scores[vec_id] for vec_id in group.vec_id], abs=1e-12
        )
        hits += len(
            set(sorted(scores, key=lambda vec_id: -scores[vec_id])[:k])
            & set(group.vec_id)
        )
    assert hits / (k * len(query_ids)) >= 0.9


def test_recall_on_sample_embeddings(spark, medium_data):
    rows = queries.read(spark, medium_data, "embeddings").collect()
    vectors = {row.vec_id: np.array(row.embedding) for row in rows}
    query_ids = [vec_id for vec_id in vectors if vec_id % 20 == 0]
    assert_recall(
        queries.nearest_neighbours(spark, medium_data), vectors, query_ids, 20
    )


def test_recall_across_shards_with_varying_norms_and_skew(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD_VALUES", 1)
    monkeypatch.setattr(neighbours, "BLOCK_QUERIES", 16)
    rng = np.random.default_rng(0)
    points = rng.normal(size=(12, 48))[rng.integers(12, size=1200)]
    points += rng.normal(size=(1200, 48))
    points *= rng.uniform(0.2, 3, (1200, 1))
    points[::3] = points[0]
    df = spark.createDataFrame(
        [(n, point.tolist(), "") for n, point in enumerate(points)], SCHEMA
    )
    result_df = neighbours.IvfIndex(df, sample_size=400).search(
        df.where("vec_id % 20 = 0"), 5
    )
    assert_recall(result_df, dict(enumerate(points)), range(0, 1200, 20), 5)


def test_search_handles_invalid_vectors_ties_and_too_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0]),
        (4, [-1.0, 5.0]),
    ]
    rows += [(None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    df = spark.createDataFrame([(*row, None) for row in rows], SCHEMA)
    result_df = neighbours.IvfIndex(df).search(
        df.where("vec_id = 1 OR vec_id >= 10"), 20
    )
    assert corpus.sort_rows(result_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_empty_index_returns_no_neighbours(spark):
    df = spark.createDataFrame([], SCHEMA)
    assert neighbours.IvfIndex(df).search(df, 3).collect() == []


def test_distant_vectors_are_pruned_before_last_block():
    rng = np.random.default_rng(0)
    query = rng.normal(size=(1, 64))
    vectors = rng.normal(size=(50, 64))
    vectors[7] = query + 0.01
    index_blocks = dimension_scan.column_blocks(vectors)
    # Truncate the last block so that reading any row past index 7 raises an error.
    index_blocks[-1] = index_blocks[-1][:8]
    query_blocks = dimension_scan.column_blocks(query)
    pairs = dimension_scan.find_candidate_pairs(
        query_blocks, index_blocks, np.array([1.0]), risk=0.01
    )
    assert pairs.row.tolist() == [7]
    assert pairs.n_multiplications == 50 * 16 + 48


def make_vectors_df(spark, points):
    columns = {
        "vec_id": np.arange(len(points)),
        "embedding": list(points.astype(float)),
    }
    return spark.createDataFrame(pa.table(columns))


def make_clustered_points(n_points, n_clusters):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(n_clusters, 128))[
        rng.integers(n_clusters, size=n_points)
    ]
    return centres + 0.5 * rng.normal(size=centres.shape)


def test_pairs_are_pruned_early_when_every_vector_is_near_some_query():
    points = make_clustered_points(600, 20).astype(np.float32)
    distances = ((points[:300, None] - points[300:]) ** 2).sum(axis=2)
    thresholds = np.sort(distances, axis=1)[:, 4] * 1.001
    query_blocks, index_blocks = map(
        dimension_scan.column_blocks, (points[:300], points[300:])
    )
    pairs = dimension_scan.find_candidate_pairs(
        query_blocks, index_blocks, thresholds, risk=0.01
    )
    assert (
        distances[pairs.query, pairs.row] <= thresholds[pairs.query]
    ).sum() >= 0.99 * 300 * 5
    assert pairs.n_multiplications < 0.25 * distances.size * 128


def test_batch_search_uses_fewer_multiplications_than_brute_force(spark):
    points = make_clustered_points(4000, 40)
    df = make_vectors_df(spark, points)
    index = neighbours.IvfIndex(df)
    result_df = index.search(df.where("vec_id % 20 = 0"), 10)
    assert_recall(result_df, dict(enumerate(points)), range(0, 4000, 20), 10)
    assert 0 < index.multiplications.value < 0.2 * 200 * points.size


def test_exact_search_matches_numpy_with_ties_and_hot_shards(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "QUERIES_PER_ROW", 1)
    points = np.random.default_rng(2).integers(-2, 3, (600, 40))
    points[::3] = points[0]
    scores = (points @ points.T).astype(float)
    np.fill_diagonal(scores, -np.inf)
    expected = [
        (query_id, rank, vec_id, scores[query_id, vec_id])
        for query_id, top_k in enumerate(
            np.argsort(-scores, axis=1, kind="stable")[:, :7]
        )
        for rank, vec_id in enumerate(top_k, 1)
    ]
    df = make_vectors_df(spark, points)
    assert (
        corpus.sort_rows(neighbours.IvfIndex(df).search(df, 7, recall=1).collect())
        == expected
    )


@pytest.mark.parametrize("seen", [16, 32, 48])
def test_critical_share_exceedance_rate_matches_risk(seen):
    squares = np.random.default_rng(seen).normal(size=(50_000, 64)) ** 2
    shares = squares[:, :seen].sum(axis=1) / squares.sum(axis=1)
    exceeded = shares > dimension_scan.critical_share(seen, 64, 0.01)
    assert exceeded.mean() == pytest.approx(0.01, abs=0.002)
