"""Read and write token IDs as compressed, checksummed files sorted by ``doc_id``.

A dataset consists of two Parquet tables. ``blocks`` has one row per ``range_coder`` block, with the
IDs and lengths of its documents; each block can be decoded independently. ``parts`` is written last
and stores the global token offset of each range partition. Spark commits both tables, so a dataset
can be stored on any file system and task retries do not create duplicates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, lit, spark_partition_id, xxhash64

from ratelab.llm import batches, range_coder, scratch, tokens
from ratelab.sources import files

BLOCK_SCHEMA = (
    "part int, start_in_part long, doc_ids array<long>, lengths array<int>, code binary"
)
PART_SCHEMA = "part int, part_start long"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

IDS_PER_BLOCK = 1 << 22

# Bytes of text per tokenization batch. The batch's arrays use about ten times as much memory.
TOKENIZE_BYTES = 1 << 20

# Encoded blocks are large and incompressible, so store them uncompressed and read only a few at a time.
WRITE_OPTIONS = {
    "compression": "uncompressed",
    "parquet.block.size": 16 << 20,
    "parquet.enable.dictionary": "false",
    "parquet.page.size.row.check.min": 1,
}


def write(
    documents: DataFrame,
    root: str,
    vocabulary: str,
    end_id: int,
    block_ids: int = IDS_PER_BLOCK,
) -> None:
    """Tokenize the documents, append ``end_id`` to each, and write them as a new dataset.

    A null or empty text produces only ``end_id``. Documents are never split, so a very long one
    produces a larger block. Null ``doc_id`` values sort first. Rows with duplicate IDs are all kept,
    ordered by text hash. Other columns are ignored, and empty input produces a valid, empty dataset.
    """
    spark = documents.sparkSession
    encoder_bc = batches.broadcast_model(spark, tokens.Encoder(vocabulary, end_id))

    def encode_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_partition(rows, encoder_bc.value, block_ids)

    sort_columns = ["doc_id", "tie"]
    text = batches.sanitize_text(col("text"))
    blocks = (
        documents.select(col("doc_id").cast("long"), text.alias("text"))
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select(spark_partition_id().alias("part"), "doc_id", "text")
        .mapInArrow(encode_blocks, BLOCK_SCHEMA)
    )
    files.build_parquet_writer(blocks, "errorifexists").options(
        **WRITE_OPTIONS
    ).parquet(f"{root}/blocks")

    # One row per task that wrote blocks.
    n_tokens = aggregate(
        "lengths", lit(0).cast("long"), lambda acc, length: acc + length
    )
    part_sizes = (
        files.read(spark, BLOCK_SCHEMA, f"{root}/blocks")
        .groupBy("part")
        .agg(F.sum(n_tokens).alias("n"))
    )
    part_start = F.sum("n").over(Window.orderBy("part")) - col("n")
    files.write(
        part_sizes.select("part", part_start.alias("part_start")), f"{root}/parts"
    )


def read(spark: SparkSession, root: str) -> DataFrame:
    """Return each document's global token offset (``start``), ``n_tokens`` and ``ids``.

    Token IDs are little-endian unsigned 32-bit integers. The read fails if a block is corrupt or
    the dataset was only partially written.
    """
    batches.ensure_importable_on_workers(spark)
    parts = files.read(spark, PART_SCHEMA, f"{root}/parts")
    blocks = files.read(spark, BLOCK_SCHEMA, f"{root}/blocks").join(
        scratch.broadcast_if_small(parts, parts.count()), "part"
    )
    start = col("part_start") + col("start_in_part")
    blocks_with_offsets = blocks.select(
        start.alias("start"), "doc_ids", "lengths", "code"
    )
    return blocks_with_offsets.mapInArrow(_decode_blocks, DOCUMENT_SCHEMA)


def _encode_partition(
    rows: Iterator[pa.RecordBatch], encoder: tokens.Encoder, block_ids: int
) -> Iterator[pa.RecordBatch]:
    start = 0
    for block in _group_into_blocks(_tokenize_batches(rows, encoder), block_ids):
        ids, offsets = batches.flatten_lists(block["ids"])
        block_bounds = np.array([0, len(block)])
        yield pa.record_batch(
            {
                "part": block["part"][:1],
                "start_in_part": pa.array([start], pa.int64()),
                "doc_ids": batches.to_list_array(block["doc_id"], block_bounds),
                "lengths": batches.to_list_array(
                    np.diff(offsets).astype(np.int32), block_bounds
                ),
                "code": pa.array(
                    [range_coder.encode(ids.to_numpy(), encoder.n_ids)], pa.binary()
                ),
            }
        )
        start += len(ids)


def _tokenize_batches(
    rows: Iterator[pa.RecordBatch], encoder: tokens.Encoder
) -> Iterator[pa.RecordBatch]:
    for chunk in batches.rebatch_by_bytes(rows, "text", TOKENIZE_BYTES):
        ids = batches.to_list_array(*encoder.ids(chunk["text"]))
        yield chunk.drop_columns("text").append_column("ids", ids)


def _group_into_blocks(
    documents: Iterator[pa.RecordBatch], block_ids: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch documents into blocks of about ``block_ids`` tokens, merging any remainder into the last.

    Small blocks are avoided because each block spends time and bits learning its own model.
    """
    buffered, n_buffered_tokens = [], 0
    for batch in documents:
        buffered.append(batch)
        n_buffered_tokens += len(batch["ids"].flatten())
        while n_buffered_tokens >= 2 * block_ids:
            rows = pa.concat_batches(buffered)
            end_offsets = np.cumsum(rows["ids"].value_lengths().to_numpy())
            last_row = np.searchsorted(end_offsets, block_ids)
            yield rows[: last_row + 1]
            buffered = [rows[last_row + 1 :]]
            n_buffered_tokens = n_buffered_tokens - end_offsets[last_row]
    if n_buffered_tokens:
        yield pa.concat_batches(buffered)


def _decode_blocks(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rows:
        for start, doc_ids, lengths, encoded in zip(*batch.columns, strict=True):
            ids = range_coder.decode(encoded.as_py())
            offsets = batches.sizes_to_offsets(lengths.values.to_numpy())
            if offsets[-1] != len(ids):
                raise range_coder.CorruptBlockError(
                    "the documents' lengths do not add up to the block"
                )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.values,
                    "start": start.as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": batches.to_binary_array(ids, offsets),
                }
            )
