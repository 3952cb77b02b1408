"""Tests for the seeded shuffle: completeness, shard balance, reproducibility and randomness."""

import collections

import numpy as np
from pyspark.sql.functions import col, create_map, greatest, lit, xxhash64

from ratelab.llm import sharding
from tests.llm import corpus


def collect_shard_assignments(shuffled_df):
    return corpus.sort_rows(shuffled_df.select("shard", "slot", "doc_id").collect())


def assert_balanced_and_contiguous(assignments, n_shards):
    counts = collections.Counter(shard for shard, _, _ in assignments)
    sizes = [counts[shard] for shard in range(n_shards)]
    assert sum(sizes) == len(assignments) and max(sizes) - min(sizes) <= 1
    assert [assignment[:2] for assignment in assignments] == [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]


def test_write_preserves_edge_case_rows_and_columns(odd_documents, tmp_path):
    df = odd_documents.withColumn("tags", create_map(lit("k"), col("doc_id")))
    shuffled_df = sharding.shuffle(df, 16, sharding.text_size())
    assert corpus.has_no_python_udfs(shuffled_df)
    written_df = sharding.write(shuffled_df, f"{tmp_path}/shards")
    assert set(written_df.columns) == {*df.columns, "slot"}
    assert corpus.sort_rows(
        written_df.select("doc_id", "text").collect()
    ) == corpus.sort_rows(corpus.EDGE_CASE_ROWS)
    assert_balanced_and_contiguous(collect_shard_assignments(written_df), 16)


def test_order_is_random_and_depends_on_seed_not_input_partitioning(spark):
    df = spark.range(2000).select(col("id").alias("doc_id"), lit("same").alias("text"))
    baseline, repartitioned, reseeded = (
        collect_shard_assignments(
            sharding.shuffle(input_df, 3, sharding.text_size(), seed, bucket_bytes=8000)
        )
        for input_df, seed in [(df, 1), (df.repartition(5), 1), (df, 2)]
    )
    assert baseline == repartitioned != reseeded
    assert_balanced_and_contiguous(baseline, 3)
    assert (
        abs(np.corrcoef(range(2000), [doc_id for *_, doc_id in baseline])[0, 1]) < 0.1
    )


def test_order_matches_reference_hash_bucketing_and_fisher_yates_shuffle(spark):
    seed, n_rows, n_shards = 7, 100, 3
    df = spark.range(n_rows).select(
        col("id").alias("doc_id"), lit("same").alias("text")
    )
    hashed_rows = sorted(
        df.select(xxhash64(lit(seed), "doc_id", "text"), "doc_id").collect()
    )
    expected_order = []
    for bucket_id in range(n_shards):
        bucket = [
            doc_id
            for row_hash, doc_id in hashed_rows
            if row_hash % n_shards == bucket_id
        ]
        # Use the same RNG as Spark, passing its 64-bit seed as two 32-bit halves.
        seed_halves = spark.sparkContext._gateway.new_array(spark._jvm.int, 2)
        seed_halves[1] = seed + bucket_id
        rng = spark._jvm.org.apache.commons.math3.random.MersenneTwister(seed_halves)
        for i in range(len(bucket)):
            j = rng.nextInt(i + 1)
            bucket[i], bucket[j] = bucket[j], bucket[i]
        expected_order += bucket
    assignments = collect_shard_assignments(
        sharding.shuffle(df, n_shards, sharding.text_size(), seed)
    )
    assert [doc_id for *_, doc_id in assignments] == expected_order
    assert_balanced_and_contiguous(assignments, n_shards)


def test_heavily_duplicated_row_is_distributed_across_all_shards(spark):
    df = spark.range(5000).select(
        greatest("id", lit(2500)).alias("doc_id"), lit("same").alias("text")
    )
    assignments = collect_shard_assignments(
        sharding.shuffle(df, 4, sharding.text_size(), bucket_bytes=20_000)
    )
    assert_balanced_and_contiguous(assignments, 4)
    dup_counts = collections.Counter(
        shard for shard, _, doc_id in assignments if doc_id == 2500
    )
    assert (
        dup_counts.total() == 2501
        and min(dup_counts[shard] for shard in range(4)) > 500
    )


def test_empty_input_writes_empty_shards(no_documents, tmp_path):
    shuffled_df = sharding.shuffle(no_documents, 4, sharding.text_size())
    assert sharding.write(shuffled_df, f"{tmp_path}/shards").collect() == []
