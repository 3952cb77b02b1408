"""Landing directories, where pollers write responses or quote records as Parquet or JSON Lines.

An unreadable file fails the job. Only the response bodies inside a file may be malformed.
"""

from pyspark.sql import DataFrame, SparkSession

from ratelab import schemas
from ratelab.operators import payloads

FORMATS = ("parquet", "json")
STRICT_READ_OPTIONS = {
    "mode": "FAILFAST",
    "ignoreCorruptFiles": "false",
    "timeZone": "UTC",
}


def read(
    spark: SparkSession,
    path: str,
    schema: str = schemas.ENVELOPE,
    file_format: str = "parquet",
) -> DataFrame:
    """Read all files currently in the landing directory."""
    return (
        spark.read.format(file_format)
        .schema(schema)
        .options(**STRICT_READ_OPTIONS)
        .load(path)
    )


def read_responses(
    spark: SparkSession,
    path: str,
    file_format: str = "parquet",
    once_each: bool = False,
) -> DataFrame:
    """Read responses for parsing, deduplicating them if ``once_each`` is set.

    Bodies are small on disk but slow to parse, so input with few partitions is repartitioned across
    all cores. Deduplication reuses that shuffle. Input with enough partitions is not repartitioned.
    """
    responses = read(spark, path, file_format=file_format)
    parallelism = spark.sparkContext.defaultParallelism
    if responses.rdd.getNumPartitions() >= parallelism:
        return payloads.deduplicate_responses(responses) if once_each else responses
    if once_each:
        return responses.repartition(parallelism, "seq").dropDuplicates(["seq"])
    return responses.repartition(parallelism)


def stream(
    spark: SparkSession,
    path: str,
    schema: str = schemas.ENVELOPE,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive, regardless of file age, so late files are never dropped."""
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(**STRICT_READ_OPTIONS)
    )
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", "36500d").load(path)
