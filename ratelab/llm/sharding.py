"""Seeded global shuffle of a table into shards, using only built-in Spark functions.

This is a two-pass external shuffle. A seeded hash distributes the records evenly across buckets
that fit in memory. Each bucket then goes through a Fisher-Yates shuffle, and the concatenated
buckets are split into shards whose row counts differ by at most one.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    posexplode,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from ratelab.llm import scratch
from ratelab.sources import files

BUCKET_BYTES = 32 << 20
RECORD_OVERHEAD = 16

# Duplicate records share a hash, so salt them if they exceed this fraction of a bucket.
COPIES_FRACTION = 1 / 8
COPIES_PER_ROW = 1024


def text_size(text_col: str = "text") -> Column:
    """Return a document's size in UTF-8 bytes (0 if null) plus a fixed per-record overhead."""
    return (coalesce(octet_length(text_col), lit(0)) + RECORD_OVERHEAD).cast("long")


def shuffle(
    df: DataFrame,
    n_shards: int,
    size: Column,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Shuffle the records, adding a zero-based ``shard`` and a contiguous, zero-based ``slot``.

    ``slot`` is the position within the shard, and ``size`` is a record's size in bytes. The order
    depends on the records, the seed and the bucket size, but not on the input partitioning, so a
    retried task writes the same rows.

    All rows are preserved, including those with nulls. Duplicates are distributed like other rows.
    A record larger than the bucket size makes its bucket oversized. With fewer rows than shards,
    some shards are empty. Input columns named ``shard`` or ``slot`` are replaced.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    df = df.drop("shard", "slot")
    hashed_df = df.select(
        struct("*").alias("record"),
        size.alias("size"),
        _hash_record(df, seed).alias("mark"),
    )
    hash_stats = scratch.materialize(
        hashed_df.groupBy("mark").agg(
            count("*").alias("copies"), F.sum("size").alias("bytes")
        ),
        "marks",
    )
    is_hot = (col("copies") > 1) & (col("bytes") > bucket_bytes * COPIES_FRACTION)
    n_rows, n_bytes, n_hot = hash_stats.agg(
        F.sum("copies"), F.sum("bytes"), count_if(is_hot)
    ).first()
    n_buckets = max(n_shards, math.ceil((n_bytes or 0) / bucket_bytes))

    if n_hot:
        hot_keys = scratch.broadcast_if_small(
            hash_stats.filter(is_hot).select("mark"), n_hot
        )
        hot_counts = (
            hashed_df.join(hot_keys, "mark", "left_semi")
            .groupBy("record", "mark")
            .count()
        )
        hashed_df = hashed_df.join(hot_keys, "mark", "left_anti").select(
            "record", "mark"
        )
        hashed_df = hashed_df.unionByName(_expand_duplicates(hot_counts))
    bucketed_df = hashed_df.select(
        "record", "mark", pmod("mark", n_buckets).cast("int").alias("bucket")
    )
    bucket_offsets = scratch.broadcast_if_small(
        _compute_bucket_offsets(bucketed_df), n_buckets
    )

    # Spark seeds its Fisher-Yates shuffle per partition, so pin each bucket to its own partition.
    shuffled_df = (
        bucketed_df.repartitionById(n_buckets, "bucket")
        .sortWithinPartitions("bucket", "mark")
        .groupBy("bucket")
        .agg(collect_list("record").alias("records"))
        .select("bucket", F.shuffle("records", seed).alias("records"))
        .join(bucket_offsets, "bucket")
        .select("start", posexplode("records").alias("place", "record"))
        .select("record", (col("start") + col("place")).alias("position"))
    )
    total_rows = n_rows or 1
    shard_expr = f"(position * {n_shards} div {total_rows})"
    shard_start_expr = f"({shard_expr} * {total_rows} + {n_shards - 1}) div {n_shards}"
    return shuffled_df.select(
        "record.*",
        expr(shard_expr).cast("int").alias("shard"),
        expr(f"position - {shard_start_expr}").alias("slot"),
    )


def write(shuffled_df: DataFrame, path: str) -> DataFrame:
    """Write the output of ``shuffle`` to a new table partitioned by shard, and read it back."""
    files.write(shuffled_df.sortWithinPartitions("shard", "slot"), path, by="shard")
    return files.read(shuffled_df.sparkSession, shuffled_df.schema, path)


def _hash_record(df: DataFrame, seed: int) -> Column:
    """Return a seeded hash of the whole record, via JSON if it has maps, which Spark can't hash."""
    record = struct("*")
    has_maps = "map<" in df.schema.simpleString()
    return xxhash64(lit(seed), to_json(record) if has_maps else record)


def _expand_duplicates(record_counts: DataFrame) -> DataFrame:
    """Explode record counts back into rows across many tasks, giving each copy a salted hash."""
    chunk_starts = sequence(lit(0).cast("long"), col("count") - 1, lit(COPIES_PER_ROW))
    chunk_end = least(col("first") + COPIES_PER_ROW, col("count")) - 1
    return (
        record_counts.select("*", explode(chunk_starts).alias("first"))
        .repartition("mark", "first")
        .select("record", "mark", explode(sequence("first", chunk_end)).alias("copy"))
        .select("record", xxhash64("mark", "copy").alias("mark"))
    )


def _compute_bucket_offsets(bucketed_df: DataFrame) -> DataFrame:
    """Return the number of records before each bucket, with one row per second-pass task."""
    running_total = F.sum("count").over(Window.orderBy("bucket"))
    bucket_counts = bucketed_df.groupBy("bucket").count()
    return scratch.materialize(
        bucket_counts.select("bucket", (running_total - col("count")).alias("start")),
        "starts",
    )
