"""Helpers for listing directories and for reading and writing Parquet tables."""

import copy
import secrets
import time
import uuid
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from urllib.parse import unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, inline
from pyspark.sql.types import StructType

from ratelab import session

# The value Spark uses in the directory name when a partition column is null.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Marker files for table creation. A write that began but did not complete may be retried.
BEGUN, COMPLETE = "_BEGUN", "_COMPLETE"

# Spark's marker file for a successful write.
SUCCESS = "_SUCCESS"

WRITE_SETTINGS = {
    # Spark's default timestamp encoding has no statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A task writes its files sequentially, so even a few rows over many days need many tasks.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
}

# A single partition column, or a tuple of columns for nested partitions.
PartitionColumns = str | tuple[str, ...]


class Location:
    """A path whose file system is resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._hadoop_path(self.path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> "Location":
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._hadoop_path(
            self._path, name
        )
        return child

    def beside(self) -> tuple["Location", str]:
        """Return the parent directory and base name of this path."""
        qualified = self._files.makeQualified(self._path)
        return (
            Location(self.spark, qualified.getParent().toString()),
            qualified.getName(),
        )

    def uri(self) -> str:
        """Return the fully qualified URI, using the configured scheme and host if omitted."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def has_data(self) -> bool:
        """Return whether this is a file, or a directory with any entry not hidden from Spark."""
        if not self.exists():
            return False
        if self._files.getFileStatus(self._path).isFile():
            return True
        listing = self._files.listStatusIterator(self._path)
        while listing.hasNext():
            if not listing.next().getPath().getName().startswith(("_", ".")):
                return True
        return False

    def first_file(self) -> "Location | None":
        """Search recursively and return the first file not hidden from Spark, or None."""
        if not self.exists():
            return None
        if self._files.getFileStatus(self._path).isFile():
            return self
        listing = self._files.listStatusIterator(self._path)
        while listing.hasNext():
            name = listing.next().getPath().getName()
            if not name.startswith(("_", ".")) and (
                data_file := (self / name).first_file()
            ):
                return data_file
        return None

    def n_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names in this directory that match a glob pattern."""
        statuses = self._files.globStatus(self._hadoop_path(self._path, pattern))
        return [status.getPath().getName() for status in statuses or ()]

    def touch(self) -> None:
        self._files.create(self._path).close()


class ScratchDirectory:
    """A uniquely named directory that the current run owns and can safely delete."""

    def __init__(self, parent: Location, prefix: str):
        self.location = parent / f"{prefix}{uuid.uuid4().hex}"

    def remove(self, marker: str) -> None:
        """Delete the commit marker before the directory, as deletion may not be atomic."""
        for target in (self.location / marker, self.location):
            target._files.delete(target._path, True)


def touch_all(markers: Iterable[Location]) -> None:
    """Create empty files concurrently, as each needs a round trip to the file system."""
    with ThreadPoolExecutor() as pool:
        list(pool.map(Location.touch, markers))


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    return spark.range(0).select(inline(array().cast(f"array<struct<{schema}>>")))


def read(
    spark: SparkSession, schema: str | StructType, *paths: str, **options: object
) -> DataFrame:
    """Read Parquet with an explicit schema. Corrupt files fail regardless of session settings."""
    # Cap listing parallelism; Spark would otherwise start one task per directory.
    listing_settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": session.get_shuffle_partitions(
            spark
        )
    }
    reader = spark.read.schema(schema).options(ignoreCorruptFiles=False, **options)
    with session.defaults(spark, listing_settings):
        return reader.parquet(*paths)


def read_table(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """Read a Parquet table in schema column order. Missing tables are empty; corrupt ones fail."""
    empty_df = empty_table(spark, schema)
    data_path = find_table(spark, root)
    return (
        empty_df
        if data_path is None
        else read(spark, schema, data_path).select(*empty_df.columns)
    )


def find_table(spark: SparkSession, root: str) -> str | None:
    """Return the path to a table's data, or None if it has none.

    This is ``root``, or a sibling staging directory if ``replace_table`` was interrupted.
    """
    table = Location(spark, root)
    if not ((table / SUCCESS).exists() and table.has_data()):
        parent, name = table.beside()
        dir_names = parent.names("_staged-*")
        staging_dirs = (
            parent / dir_name
            for dir_name in dir_names
            if dir_name.startswith(_staging_prefix(name))
        )
        if committed_paths := [
            staging_dir.path
            for staging_dir in staging_dirs
            if (staging_dir / SUCCESS).exists()
        ]:
            return f"{max(committed_paths)}/rows"
    return root if table.has_data() else None


def require_columns(df: DataFrame, columns: Sequence[str], root: str) -> None:
    """Raise ValueError if ``df`` is missing any of the columns.

    Readers check a footer first because an explicit schema would fill missing columns with nulls.
    """
    if missing := [name for name in columns if name not in df.columns]:
        raise ValueError(f"the table at {root} lacks the columns {', '.join(missing)}")


def partition_values(spark: SparkSession, root: str, column: str) -> list[str | None]:
    """Return partition values as strings from directory names, without listing data files."""
    names = Location(spark, root).names(f"{column}=*")
    values = [unquote(name.split("=", 1)[1]) for name in names]
    return [None if value == NULL_PARTITION else value for value in values]


def partition_name(column: str, value: str | None) -> str:
    return f"{column}={NULL_PARTITION if value is None else value}"


def partition_folders(
    root: str, column: str, values: Iterable[str | None]
) -> list[str]:
    return [f"{root}/{partition_name(column, value)}" for value in values]


def read_partitions(
    spark: SparkSession,
    root: str,
    schema: str,
    column: str,
    values: Iterable[str | None],
) -> DataFrame:
    """Read the given partitions, all of which must exist, without listing other directories."""
    return read(spark, schema, *partition_folders(root, column, values), basePath=root)


def get_distinct_dates(rows: DataFrame, column: str = "date") -> list[str | None]:
    """Return a column's distinct dates as strings. Low cardinality makes them safe to collect."""
    dates_df = rows.select(column).distinct().select(col(column).cast("string"))
    return [day for (day,) in dates_df.collect()]


def rebalance(rows: DataFrame, by: PartitionColumns) -> DataFrame:
    """Shuffle so that small partitions get one task and one file, and large ones are split.

    The writers below do this automatically. It is cheaper to rebalance before a step that
    increases the row count; in that case, pass ``is_balanced`` to the writer.
    """
    if rows.sparkSession.conf.get("spark.sql.adaptive.enabled").lower() == "false":
        # Spark ignores the hint without AQE, as in every micro-batch of a streaming aggregation.
        return rows.repartition(*_normalize_columns(by))
    return rows.hint("rebalance", *_normalize_columns(by))


def rebalance_for_sorted_write(
    rows: DataFrame, by: PartitionColumns, order: Sequence[str]
) -> DataFrame:
    """Apply ``rebalance`` and sort within partitions so that files are sorted by ``order``."""
    return rebalance(rows, by).sortWithinPartitions(*_normalize_columns(by), *order)


def create_table(
    rows: DataFrame, root: str, by: PartitionColumns | None = None
) -> None:
    """Write a new table. Fail if ``root`` has data, unless an interrupted call left it there."""
    table = Location(rows.sparkSession, root)
    has_data = table.has_data()
    if has_data and ((table / COMPLETE).exists() or not (table / BEGUN).exists()):
        raise FileExistsError(f"{root} already holds data")
    (table / BEGUN).touch()
    write(rows, root, "overwrite" if has_data else "append", by)
    (table / COMPLETE).touch()


def create_partitions(
    rows: DataFrame, root: str, by: PartitionColumns, order: Sequence[str] = ()
) -> None:
    """Call ``create_table``, partitioning by ``by`` and sorting files by ``order``."""
    create_table(rebalance_for_sorted_write(rows, by, order), root, by)


def append_partitions(
    rows: DataFrame, root: str, by: PartitionColumns, is_balanced: bool = False
) -> None:
    """Append rows to their partitions, leaving existing files unchanged."""
    write(rows if is_balanced else rebalance(rows, by), root, "append", by)


def replace_partitions(
    rows: DataFrame, root: str, by: PartitionColumns, is_balanced: bool = False
) -> None:
    """Overwrite only the partitions present in ``rows``. Empty input overwrites nothing."""
    _require_same_kind(rows, root, _normalize_columns(by))
    write(rows if is_balanced else rebalance(rows, by), root, "overwrite", by)


def replace_table(rows: DataFrame, root: str) -> None:
    """Overwrite an unpartitioned table through a sibling staging directory.

    Spark deletes the existing table before writing, so the rows are staged first. If staging fails,
    the table is untouched. If the final copy is interrupted, ``read_table`` reads the staged data.
    """
    _require_same_kind(rows, root)
    parent, name = Location(rows.sparkSession, root).beside()
    staging_dir = ScratchDirectory(parent, f"{_staging_prefix(name)}{time.time_ns()}-")
    try:
        write(rows, (staging_dir.location / "rows").path)
    except BaseException:
        staging_dir.remove(SUCCESS)
        raise
    (staging_dir.location / SUCCESS).touch()
    write(
        read(rows.sparkSession, rows.schema, (staging_dir.location / "rows").path),
        root,
        "overwrite",
    )
    staging_dir.remove(SUCCESS)


def write(
    rows: DataFrame,
    root: str,
    mode: str = "errorifexists",
    by: PartitionColumns | None = None,
) -> None:
    """Write the rows with ``build_parquet_writer``, using ``WRITE_SETTINGS`` as defaults."""
    with session.defaults(rows.sparkSession, WRITE_SETTINGS):
        build_parquet_writer(rows, mode, by).parquet(root)


def build_parquet_writer(
    rows: DataFrame, mode: str, by: PartitionColumns | None = None
) -> DataFrameWriter:
    """Build a writer for Snappy-compressed Parquet, partitioned by ``by`` if given."""
    options = {
        "compression": "snappy",
        "partitionOverwriteMode": "dynamic",
        # Hadoop commits every finished task it finds under this attempt ID. With the default of
        # 0, a rerun would also commit a killed run's leftover output, producing duplicate rows.
        "mapreduce.job.application.attempt.id": 1 + secrets.randbelow(2**30),
    }
    writer = rows.write.mode(mode).options(**options)
    return writer if by is None else writer.partitionBy(*_normalize_columns(by))


def _staging_prefix(name: str) -> str:
    return f"_staged-{len(name)}-{name}-"


def _normalize_columns(by: PartitionColumns) -> tuple[str, ...]:
    return (by,) if isinstance(by, str) else by


def _require_same_kind(rows: DataFrame, root: str, by: tuple[str, ...] = ()) -> None:
    """Validate the existing layout and schema so a mistyped ``root`` is not overwritten."""
    spark = rows.sparkSession
    location = Location(spark, root)
    if not location.has_data():
        return
    names = location.names("[^_.]*")
    prefix = f"{by[0]}=" if by else "part-"
    if names and all(name.startswith(prefix) for name in names):
        sample_file = location.first_file()
        existing_fields = (
            set(spark.read.parquet(sample_file.path).dtypes) if sample_file else set()
        )
        new_fields = {(name, dtype) for name, dtype in rows.dtypes if name not in by}
        if existing_fields <= new_fields or new_fields <= existing_fields:
            return
    raise ValueError(
        f"{root} holds something other than an earlier version of this table"
    )
