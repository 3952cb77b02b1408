"""Time slices: sub-partitions of a store's dates, such as ``date=2024-03-05/from_minute=540``.

A slice holds a day's rows from its start minute (UTC) up to the start of the next slice. Each day
begins as one slice and is split as it grows, so a low-volume day is one file and a correction on a
high-volume day rewrites only about ``spark.ratelab.sliceRows`` rows. A minute is never split.
Slice boundaries are recorded only in the directory names.

A split never removes a partition name, because the earlier part keeps it. Spark's own overwrite
therefore replaces all obsolete files, and nothing else deletes files.
"""

import bisect
import collections
import functools
import hashlib
import math
from collections.abc import Collection, Iterable, Mapping
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    to_date,
    unix_date,
    unix_micros,
)

from ratelab.functions.times import period_number
from ratelab.operators.joins import LookupTable
from ratelab.sources import files
from ratelab.sources.files import Location

SLICE_COLUMN = "from_minute"
MINUTES_PER_DAY = 1_440
MICROS_PER_MINUTE = 60_000_000

# The epoch day used to represent a null date.
NULL_DATE_SENTINEL = -(2**31)

SLICE_ROWS_CONF_KEY = "spark.ratelab.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000

# Approximate minimum size of a stored row. Slices that are small by this estimate are not counted.
BYTES_PER_ROW = 8

# Maximum number of time ranges in a scan filter.
MAX_RANGES = 32


class Slice(NamedTuple):
    day: str | None
    from_minute: int


class MinuteStats(NamedTuple):
    """Row statistics for one minute of a date. Timestamps are in epoch microseconds."""

    day: str | None
    minute: int
    n_rows: int
    earliest: int | None
    latest: int | None
    n_bytes: int = 0


def collect_minute_stats(
    df: DataFrame, row_bytes: Column | int = 0
) -> list[MinuteStats]:
    """Collect statistics per date and minute. The result size is bounded by the date range."""
    micros = unix_micros("timestamp")
    stats = (
        df.groupBy("date", _minute_of_day())
        .agg(count("*"), F.min(micros), F.max(micros), F.sum(lit(row_bytes)))
        .withColumn("date", col("date").cast("string"))
    )
    return list(
        map(MinuteStats, *(column.to_pylist() for column in stats.toArrow().columns))
    )


def expand_to_hours(minutes: Iterable[MinuteStats]) -> list[MinuteStats]:
    """Expand the minutes to whole UTC hours, with each entry spanning its full minute."""
    hours = {(m.day, m.earliest // MICROS_PER_MINUTE // 60) for m in minutes}
    return [
        MinuteStats(
            day,
            n % MINUTES_PER_DAY,
            0,
            n * MICROS_PER_MINUTE,
            (n + 1) * MICROS_PER_MINUTE - 1,
        )
        for day, hour in hours
        for n in range(60 * hour, 60 * (hour + 1))
    ]


def build_time_filter(minutes: Iterable[MinuteStats]) -> Column:
    """Build a pushdown filter that covers at least the time ranges of the given minutes."""
    spans = np.array(
        sorted((m.earliest, m.latest) for m in minutes if m.earliest is not None)
    )
    if not len(spans):
        return lit(False)
    starts = spans[:, 0]
    ends = np.maximum.accumulate(spans[:, 1])
    widest_gaps = np.sort(np.argsort(ends[:-1] - starts[1:])[: MAX_RANGES - 1])
    ranges = zip(starts[[0, *(widest_gaps + 1)]], ends[[*widest_gaps, -1]], strict=True)
    template = "timestamp BETWEEN timestamp_micros({}) AND timestamp_micros({})"
    return expr(" OR ".join(template.format(*bounds) for bounds in ranges))


@dataclass(frozen=True)
class Layout:
    """Slice boundaries for a subset of a store's days.

    A store partitioned only by date keeps that layout and is treated as having one slice per day.
    """

    store: Location
    is_sliced: bool
    starts: Mapping[str | None, list[int]]

    @classmethod
    def listed(
        cls, spark: SparkSession, root: str, days: Iterable[str | None] = ()
    ) -> "Layout":
        """Discover the layout by listing only the partition directories of the given days."""
        store = Location(spark, root)
        sample_file = store.first_file()
        is_sliced = (
            sample_file is None
            or f"/{SLICE_COLUMN}=" in sample_file.path[len(store.path) :]
        )
        starts = {}
        for day in days:
            day_dir = store / files.partition_name("date", day)
            if is_sliced:
                names = day_dir.names(f"{SLICE_COLUMN}=*")
                starts[day] = sorted(int(name.partition("=")[2]) for name in names)
            else:
                starts[day] = [0] if day_dir.exists() else []
        return cls(store, is_sliced, starts)

    @property
    def columns(self) -> tuple[str, ...]:
        return ("date", SLICE_COLUMN) if self.is_sliced else ("date",)

    def slices(self, days: Iterable[str | None] | None = None) -> set[Slice]:
        selected_days = self.starts if days is None else days
        return {
            Slice(day, start) for day in selected_days for start in self.starts[day]
        }

    def slice_of(self, stats: MinuteStats) -> Slice:
        starts = self.starts[stats.day]
        index = bisect.bisect_right(starts, stats.minute)
        return Slice(stats.day, starts[index - 1] if index else 0)

    def day_folder(self, day: str | None) -> Location:
        return self.store / files.partition_name("date", day)

    def folder(self, time_slice: Slice) -> Location:
        day_dir = self.day_folder(time_slice.day)
        return (
            day_dir / f"{SLICE_COLUMN}={time_slice.from_minute}"
            if self.is_sliced
            else day_dir
        )

    def stamp(self, time_slices: Iterable[Slice]) -> str:
        """Fingerprint the slices by file name, since files are immutable and names never reused."""
        names = sorted(
            name for s in time_slices for name in self.folder(s).names("[^_.]*")
        )
        return hashlib.sha256("/".join(names).encode()).hexdigest()[:32]

    def label(self, df: DataFrame) -> DataFrame:
        """Add each row's slice as ``from_minute``. All rows must belong to the layout's days."""
        ranges = [
            {"day": day, "start": start, "end": end}
            for day, starts in self.starts.items()
            for start, end in zip(starts, [*starts[1:], MINUTES_PER_DAY])
            if start
        ]
        if not ranges:
            return df.withColumn(SLICE_COLUMN, lit(0))
        minutes_df = df.sparkSession.createDataFrame(
            pa.Table.from_pylist(ranges), "day string, start int, end int"
        ).select(
            "day", "start", explode(sequence("start", col("end") - 1)).alias("minute")
        )
        lookup = minutes_df.select(
            _encode_date_minute(to_date("day"), col("minute")).alias("at"), "start"
        )
        keyed = df.withColumn("at", _encode_date_minute(col("date"), _minute_of_day()))
        joined = LookupTable(lookup, ["at"]).attach(keyed)
        return joined.withColumn(SLICE_COLUMN, coalesce("start", lit(0))).drop(
            "at", "start"
        )

    def may_overflow(self, partition_dir: Location, n_added: int) -> bool:
        """Estimate from file sizes whether adding rows could push a day or slice over the limit."""
        n_stored = (
            partition_dir.n_bytes() // BYTES_PER_ROW if partition_dir.exists() else 0
        )
        return self.is_sliced and n_stored + n_added > self.limit

    def cut_for(
        self, to_write: Iterable[MinuteStats], retained: Iterable[MinuteStats] = ()
    ) -> "Layout":
        """Return a layout that splits any slice that ``to_write`` would push over the row limit.

        ``retained`` rows are not rewritten and cannot change slice, so splits only come after them.
        """
        if not self.is_sliced:
            return self
        counts = collections.defaultdict(collections.Counter)
        last_retained = {}
        for minute in to_write:
            counts[self.slice_of(minute)][minute.minute] += minute.n_rows
        for minute in retained:
            time_slice = self.slice_of(minute)
            counts[time_slice][minute.minute] += minute.n_rows
            last_retained[time_slice] = max(
                last_retained.get(time_slice, 0), minute.minute
            )

        starts = {day: list(day_starts) for day, day_starts in self.starts.items()}
        limit = self.limit
        for time_slice, by_minute in counts.items():
            # Split evenly to leave headroom, so the next late row does not trigger another split.
            n_rows = 0
            n_parts = math.ceil(by_minute.total() / limit)
            target_rows = by_minute.total() / n_parts if n_parts > 1 else math.inf
            for minute, minute_rows in sorted(by_minute.items()):
                is_full = n_rows >= target_rows or n_rows + minute_rows > limit
                if n_rows and is_full and minute > last_retained.get(time_slice, 0):
                    bisect.insort(starts[time_slice.day], minute)
                    n_rows = 0
                n_rows += minute_rows
        return replace(self, starts=starts)

    @functools.cached_property
    def limit(self) -> int:
        """The target maximum number of rows per slice."""
        return int(
            self.store.spark.conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS))
        )


def build_slice_filter(time_slices: Collection[Slice]) -> Column:
    """Build a filter for rows in the given slices. Requires the ``from_minute`` column."""
    slice_keys = (
        MINUTES_PER_DAY
        * (NULL_DATE_SENTINEL if day is None else int(np.datetime64(day).astype(int)))
        + start
        for day, start in time_slices
    )
    return _encode_date_minute(col("date"), col(SLICE_COLUMN)).isin(sorted(slice_keys))


def _minute_of_day() -> Column:
    """Return the minute of the UTC day, or 0 for a null timestamp."""
    minute = pmod(period_number("timestamp", 60), lit(MINUTES_PER_DAY))
    return coalesce(minute.cast("int"), lit(0))


def _encode_date_minute(date: Column, minute: Column) -> Column:
    """Encode a nullable date and a minute as a single integer key."""
    return (
        coalesce(unix_date(date), lit(NULL_DATE_SENTINEL)).cast("long")
        * MINUTES_PER_DAY
        + minute
    )
