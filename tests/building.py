"""Test helpers for building small DataFrames and inspecting results and output directories."""

import datetime
import json
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ratelab import schemas

BASE_TIMESTAMP = datetime.datetime(2024, 1, 1, tzinfo=datetime.timezone.utc)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", tz="UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(days: float = 0, hours: float = 0, seconds: float = 0) -> datetime.datetime:
    """Return the UTC timestamp at the given offset from the start of 2024."""
    return BASE_TIMESTAMP + datetime.timedelta(days=days, hours=hours, seconds=seconds)


def day(offset: int) -> datetime.date:
    return at(offset).date()


def epoch(days: float = 0, hours: float = 0) -> int:
    return int(at(days, hours).timestamp())


def make_arrow_table(rows, schema: str) -> pa.Table:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table(
        {
            name: pa.array(values, ARROW_TYPES[dtype])
            for (name, dtype), values in zip(fields, columns)
        }
    )


def make_df(spark: SparkSession, rows, schema: str) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def observations(spark: SparkSession, rows) -> DataFrame:
    """Build observations from (currency, rate, timestamp, seq) tuples, adding the UTC date."""
    dated_rows = [
        (currency, rate, ts, ts and ts.date(), seq) for currency, rate, ts, seq in rows
    ]
    return make_df(spark, dated_rows, schemas.OBSERVATION)


def make_series_df(spark: SparkSession, series: dict) -> DataFrame:
    """Build observations with unique timestamps from {currency: [(day offset, rate), ...]}."""
    points = [
        (currency, offset, rate)
        for currency, pairs in series.items()
        for offset, rate in pairs
    ]
    rows = [
        (currency, float(rate), at(offset, seconds=i), i)
        for i, (currency, offset, rate) in enumerate(points)
    ]
    return observations(spark, rows)


def closes(spark: SparkSession, series: dict) -> DataFrame:
    """Build daily closing rates from {currency: [(day offset, close), ...]}."""
    rows = [
        (currency, day(offset), float(rate))
        for currency, pairs in series.items()
        for offset, rate in pairs
    ]
    return make_df(spark, rows, "currency string, date date, close_rate double")


def make_envelope(
    seq, body, fetched_at=None, base="USD", provider="a", status=200
) -> tuple:
    """Build a raw response row, serializing the body as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    return seq, provider, fetched_at or at(seconds=seq), base, status, text


def responses(spark: SparkSession, envelopes) -> DataFrame:
    return make_df(spark, envelopes, schemas.ENVELOPE)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first and timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_file_mtimes(root) -> dict[str, int]:
    """Map each Parquet file under ``root`` to its modification time."""
    paths = Path(root).rglob("part-*.parquet")
    return {str(path.relative_to(root)): path.stat().st_mtime_ns for path in paths}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
