"""Keyed tables (one row per key) that a stream updates incrementally.

A row's partition is derived from its key. An upsert reads only the partitions of the incoming keys
and rewrites, through a journal, only those with changed rows, so replaying a batch writes nothing.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64

from ratelab import schemas
from ratelab.sources import files
from ratelab.sources.files import Location
from ratelab.sources.journal import JournaledTable
from ratelab.workspace import cached

log = logging.getLogger(__name__)

NUM_BUCKETS = 16
BUCKET_COUNT_MARKER = "_parts-"

# Takes the existing and incoming rows and returns the new contents of the affected partitions.
MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


@dataclass(frozen=True)
class KeyedTable:
    """A table of ``schema`` partitioned by an extra column, ``by``. Key columns must be non-null."""

    spark: SparkSession
    root: str
    schema: str
    key: tuple[str, ...] = ("currency",)
    by: str = "part"
    by_type: str = "int"

    def read(self) -> DataFrame:
        """Read the full table, including any pending journal. A missing table reads as empty."""
        df = files.read_table(self.spark, self.root, self._filed)
        return self._journaled.as_if_finished(df).drop(self.by)

    def hashed_folder(self, num_buckets: int = NUM_BUCKETS) -> Column:
        """Return the key's hash bucket. ``num_buckets`` is used and recorded only for a new table."""
        table = Location(self.spark, self.root)
        if markers := table.names(f"{BUCKET_COUNT_MARKER}*"):
            num_buckets = int(markers[0].removeprefix(BUCKET_COUNT_MARKER))
        elif table.has_data():
            raise ValueError(f"{self.root} holds something other than a table in parts")
        elif num_buckets < 1:
            raise ValueError("the table needs at least one part")
        else:
            (table / f"{BUCKET_COUNT_MARKER}{num_buckets}").touch()
        return pmod(xxhash64(*self.key), lit(num_buckets))

    def update(
        self, df: DataFrame, partition_expr: Column, merge: MergeFunction | None = None
    ) -> list[str]:
        """Upsert rows (one per key) by ``partition_expr`` and return the rewritten partitions.

        An incoming row replaces the existing row with the same key, unless ``merge`` overrides this.
        """
        self._journaled.finish()
        self._require_same_kind(df)
        with cached(
            df.withColumn(self.by, partition_expr.cast(self.by_type))
        ) as incoming:
            affected = self._folders_of(incoming)
            if not affected:
                return []
            existing = self._read_folders(affected)
            with cached((merge or self._replaced)(existing, incoming)) as merged:
                changed = self._folders_of(
                    merged.select(existing.columns).subtract(existing)
                )
                log.info("%s: rewriting %d folders", self.root, len(changed))
                if changed:
                    is_changed = col(self.by).cast("string").isin(changed)
                    self._journaled.rewrite(merged.filter(is_changed))
                return changed

    def _replaced(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return existing.join(incoming, list(self.key), "anti").unionByName(incoming)

    def _folders_of(self, df: DataFrame) -> list[str]:
        partitions = df.select(self.by).distinct().select(col(self.by).cast("string"))
        return sorted(value for (value,) in partitions.collect())

    def _read_folders(self, partitions: list[str]) -> DataFrame:
        if existing := set(
            files.partition_values(self.spark, self.root, self.by)
        ).intersection(partitions):
            return files.read_partitions(
                self.spark, self.root, self._filed, self.by, existing
            )
        return files.empty_table(self.spark, self._filed)

    def _require_same_kind(self, df: DataFrame) -> None:
        """Validate columns and partitioning, as a table at a mistyped path would apply our journal."""
        if sample_file := Location(self.spark, self.root).first_file():
            columns = self.spark.read.parquet(sample_file.path).columns
            partition_dir = sample_file.path.split("/")[-2]
            if set(columns) != set(df.columns) or not partition_dir.startswith(
                f"{self.by}="
            ):
                raise ValueError(f"{self.root} holds something other than this table")

    @property
    def _filed(self) -> str:
        return f"{self.schema}, {self.by} {self.by_type}"

    @property
    def _journaled(self) -> JournaledTable:
        return JournaledTable(self.spark, self.root, self._filed, (self.by,), self.key)


def get_trend_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of fitted trend lines, keyed and hash-bucketed by currency."""
    return KeyedTable(spark, root, schemas.LINE)


def get_provider_gap_table(spark: SparkSession, root: str) -> KeyedTable:
    """Return the table of both providers' rates per currency and hour, partitioned by UTC date."""
    return KeyedTable(
        spark, root, schemas.HOURLY_GAP, ("currency", "hour_start"), "date", "date"
    )
