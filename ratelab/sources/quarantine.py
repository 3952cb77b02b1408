"""Quarantine tables for rejected input, partitioned by reason."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from ratelab import schemas
from ratelab.sources import files

RESPONSE_KEY = ("provider", "seq", "currency")


def add_responses(rejects: DataFrame, root: str) -> None:
    """Quarantine rejected responses and entries; see ``payloads.get_rejects``."""
    _append_if_absent(rejects, root, schemas.REJECT, RESPONSE_KEY)


def read_responses(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, schemas.REJECT)


def add_records(rejects: DataFrame, root: str) -> None:
    """Quarantine invalid quote records; see ``records.get_invalid_records``."""
    _append_if_absent(rejects, root, schemas.REJECTED_RECORD, ("seq",))


def read_records(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, schemas.REJECTED_RECORD)


def add_attempts(attempts: DataFrame, root: str) -> None:
    """Append recovery outcomes to the attempts table; see ``repairs.attempt``."""
    _append_if_absent(attempts, root, schemas.ATTEMPT, ("seq", "currency"))


def read_attempts(spark: SparkSession, root: str) -> DataFrame:
    return files.read_table(spark, root, schemas.ATTEMPT)


def _append_if_absent(
    rejects: DataFrame, root: str, schema: str, key_columns: Sequence[str]
) -> None:
    """Append only rows with new keys, so duplicates, reruns and replayed batches add nothing."""
    spark = rejects.sparkSession
    new_rows = rejects.dropDuplicates(list(key_columns))
    if files.Location(spark, root).has_data():
        min_seq, max_seq = rejects.agg(F.min("seq"), F.max("seq")).first()
        if min_seq is None:
            return
        existing = files.read_table(spark, root, schema).filter(
            col("seq").between(min_seq, max_seq)
        )
        new_rows = new_rows.join(
            existing, [new_rows[c].eqNullSafe(existing[c]) for c in key_columns], "anti"
        )
    # The reason column has low cardinality, so the file count stays small without a second shuffle.
    files.write(new_rows, root, "append", "reason")
