"""Schema validation and row counts from Parquet footers, without a data scan."""

import contextlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, input_file_name, lit
from pyspark.sql.types import StructField, StructType

from ratelab import session
from ratelab.sources import files

# Target number of footers per task. Up to this many are read on the driver, without a Spark job.
FILES_PER_TASK = 256

# A sentinel SQL literal for each data type, outside the range of any real value.
OUT_OF_RANGE = {
    "string": r"'\U0010FFFF\U0010FFFF missing'",
    "double": "-1.7976931348623001E308D",
    "timestamp": "TIMESTAMP '+294246-01-02 03:04:05.060708Z'",
    "date": "DATE '+294246-01-02'",
}

# Only the DataSource V2 Parquet reader can push a count down to the footers.
COUNT_SETTINGS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Fail if any input file is missing a column, which an explicit schema would fill with nulls.

    Footers are read with Arrow, falling back to a Spark query if Arrow cannot open the files.
    """
    addresses = df.inputFiles()
    if not addresses:
        return
    if _arrow_can_read(addresses[0]):
        mismatch = _find_first_missing_column(df.sparkSession, addresses, columns)
    else:
        mismatch = find_missing_columns(
            df.sparkSession, addresses, df.select(*columns).schema
        ).first()
    if mismatch:
        raise ValueError(
            f"{mismatch['file']} lacks the columns {', '.join(mismatch['missing'])}"
        )


def find_missing_columns(
    spark: SparkSession, paths: Sequence[str], schema: StructType
) -> DataFrame:
    """Return the ``file`` and ``missing`` column for each row of the files that lack a column.

    Each column is read with a sentinel default and filtered on that sentinel. If the column exists,
    footer statistics let Spark skip its row groups. Only row groups without usable statistics,
    such as those containing NaN, are scanned, and only for that column.
    """
    sentinels = {
        field.name: OUT_OF_RANGE[field.dataType.simpleString()] for field in schema
    }
    fields_with_defaults = [
        StructField(
            field.name,
            field.dataType,
            metadata={"EXISTS_DEFAULT": sentinels[field.name]},
        )
        for field in schema
    ]
    df = files.read(spark, StructType(fields_with_defaults), *paths)
    mismatches_df = files.empty_table(spark, "file string, missing array<string>")
    for name, sentinel in sentinels.items():
        missing_df = df.filter(f"{name} = {sentinel}")
        mismatches_df = mismatches_df.unionAll(
            missing_df.select(input_file_name(), array(lit(name)))
        )
    return mismatches_df


def create_count_pushdown_session(spark: SparkSession) -> SparkSession:
    """Create a session with the caller's settings and pushdown of unfiltered Parquet counts.

    The settings must be in effect whenever the result is evaluated, so they cannot be temporary.
    """
    count_session = spark.newSession()
    inherited_settings = count_session.conf.getAll
    for key, value in (spark.conf.getAll | COUNT_SETTINGS).items():
        if inherited_settings.get(key) != value:
            # Application-wide settings cannot be set on a session, and are shared anyway.
            with contextlib.suppress(AnalysisException):
                count_session.conf.set(key, value)
    return count_session


def _arrow_can_read(uri: str) -> bool:
    try:
        pq.read_metadata(uri)
    except (OSError, pa.ArrowException):
        return False
    return True


def _find_first_missing_column(
    spark: SparkSession, addresses: list[str], columns: Sequence[str]
) -> dict | None:
    # This closure is serialized by value for the executors, so it must not reference this library.
    def check_footers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for uri in (uri for batch in batches for uri in batch["file"].to_pylist()):
            try:
                file_columns = {name.lower() for name in pq.read_schema(uri).names}
            except pa.ArrowInvalid:
                # Not a valid Parquet file; Spark will report it at read time.
                continue
            if missing := [name for name in columns if name not in file_columns]:
                yield pa.record_batch({"file": [uri], "missing": [missing]})
                return

    uri_table = pa.table({"file": addresses})
    if len(addresses) <= FILES_PER_TASK:
        return next(
            (batch.to_pylist()[0] for batch in check_footers(uri_table.to_batches())),
            None,
        )
    num_partitions = min(
        session.get_shuffle_partitions(spark), len(addresses) // FILES_PER_TASK + 1
    )
    uris_df = spark.createDataFrame(uri_table).repartition(num_partitions, "file")
    mismatches = uris_df.mapInArrow(
        check_footers, "file string, missing array<string>"
    ).collect()
    return mismatches[0].asDict() if mismatches else None
