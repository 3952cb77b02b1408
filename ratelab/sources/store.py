"""The observation store: a Parquet table partitioned by ``date`` and then by time slice.

A store has one base currency and one time zone for its dates, recorded by ``register_metadata``,
and one writer at a time. Files are sorted by timestamp, so a merge scans only its batch's time
ranges and rewrites only the slices in which it replaces a row; see ``slices`` and ``journal``.
"""

import collections
import contextlib
import datetime
import logging
from collections.abc import Collection, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count_if, expr, lit

from ratelab import schemas
from ratelab.operators import joins, versions
from ratelab.sources import files, footers, slices, snapshots
from ratelab.sources.files import Location
from ratelab.sources.journal import JournaledTable
from ratelab.sources.slices import Layout, MinuteStats, Slice
from ratelab.workspace import cached

log = logging.getLogger(__name__)

Day = datetime.date | str

FILE_ORDER = ("timestamp",)
IN_EVERY_FILE = ("currency", "rate", "timestamp")


def read(
    spark: SparkSession, root: str, days: Collection[Day] | None = None
) -> DataFrame:
    """Read the whole store, or list and read only the partitions for ``days``.

    A missing store reads as empty. A corrupt file, or a footer missing a required column, raises
    an error. Unpartitioned tables and the legacy snapshot layout are also supported; a missing
    ``seq`` defaults to 0.
    """
    df = _read_with_slices(Layout.listed(spark, root), days).drop(slices.SLICE_COLUMN)
    return df if days is None else df.filter(build_date_filter(days))


def read_slices(layout: Layout, time_slices: Collection[Slice]) -> DataFrame:
    """Read the given slices of the layout, including the ``from_minute`` column."""
    paths = sorted(layout.folder(s).path for s in time_slices)
    df = _scan(layout.store.spark, paths, IN_EVERY_FILE, basePath=layout.store.path)
    return df if layout.is_sliced else df.withColumn(slices.SLICE_COLUMN, lit(0))


def read_time_ranges(
    spark: SparkSession, root: str, minutes: list[MinuteStats]
) -> DataFrame:
    """Read the minutes' time ranges, possibly with some extra rows. For the store's writer only."""
    layout = prepare_write_layout(spark, root, _get_distinct_dates(minutes))
    df = read_slices(layout, layout.slices() & set(map(layout.slice_of, minutes)))
    return df.filter(slices.build_time_filter(minutes)).drop(slices.SLICE_COLUMN)


def count(spark: SparkSession, root: str) -> DataFrame:
    """Return one row with the store's ``total_records``, computed from Parquet footers."""
    return read(footers.create_count_pushdown_session(spark), root).agg(
        F.count("*").alias("total_records")
    )


def count_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Count records per ``date``. Reads only footers if the store is partitioned by date."""
    layout = Layout.listed(footers.create_count_pushdown_session(spark), root)
    df = _read_with_slices(layout, None)
    partition_counts = df.groupBy(
        [name for name in layout.columns if name in df.columns]
    ).count()
    return partition_counts.groupBy("date").agg(F.sum("count").alias("total_records"))


def register_metadata(spark: SparkSession, root: str, **facts: str) -> None:
    """Record the store's ``zone`` or ``base`` if unset, and raise on a conflicting value."""
    validate_metadata(spark, root, **facts)
    if missing_keys := facts.keys() - declared(spark, root).keys():
        prepare_write_layout(spark, root)
        for key in missing_keys:
            (Location(spark, root) / f"_{key}-{quote(facts[key], safe='')}").touch()


def validate_metadata(spark: SparkSession, root: str, **facts: str) -> None:
    """Raise if the store has recorded a different ``zone`` or ``base``. Nothing is written."""
    metadata = declared(spark, root)
    for key, value in facts.items():
        if metadata.get(key, value) != value:
            raise ValueError(
                f"the store at {root} has the {key} {metadata[key]}, not {value}"
            )


def declared(spark: SparkSession, root: str) -> dict[str, str]:
    """Return the metadata that ``register_metadata`` stored in the names of hidden marker files."""
    entries = (
        name[1:].split("-", 1) for name in Location(spark, root).names("_{base,zone}-*")
    )
    return {key: unquote(value) for key, value in entries}


def list_partition_dates(spark: SparkSession, root: str) -> list[str | None]:
    """The dates that the store has folders for; none if it is not filed by date."""
    return files.partition_values(spark, root, "date")


def build_date_filter(days: Collection[Day | None]) -> Column:
    """Build a filter for rows whose ``date`` is in ``days``; ``None`` matches null dates."""
    literals = ", ".join(sorted(f"DATE '{day}'" for day in days if day is not None))
    in_days = expr(f"date IN ({literals})") if literals else lit(False)
    return (in_days | col("date").isNull()) if None in days else in_days


def prepare_write_layout(
    spark: SparkSession, root: str, days: Collection[str | None] = ()
) -> Layout:
    """Finish any interrupted merge and return the layout of ``days``. For the store's writer only.

    Raises if the store uses another layout, as adding date partitions would hide its existing rows.
    """
    layout = Layout.listed(spark, root)
    _journaled(layout).finish()
    sample_file = layout.store.first_file()
    if sample_file is not None and not sample_file.path.startswith(
        f"{layout.store.path}/date="
    ):
        raise ValueError(
            f"{root} is not filed by date; migrate or refile it before writing to it"
        )
    return Layout.listed(spark, root, days)


def create(
    observations: DataFrame,
    root: str,
    like: DataFrame,
    order: Sequence[str] = FILE_ORDER,
) -> None:
    """Write a new store, sizing its slices from ``like``, a cheaper approximation of the rows."""
    sizes = _count_rows_by_day(like)
    empty_layout = Layout(
        Location(like.sparkSession, root), True, {day: [] for day in sizes}
    )
    layout = empty_layout.cut_for(_collect_large_day_minutes(empty_layout, like, sizes))
    files.create_partitions(_filed(layout, observations), root, layout.columns, order)


def append(observations: DataFrame, root: str, is_balanced: bool = False) -> None:
    """Append rows to their date partitions without merging or modifying existing files."""
    _append(_prepare_append_layout(observations, root), observations, is_balanced)


def overwrite_date_partitions(observations: DataFrame, root: str) -> None:
    """Overwrite the date partitions present in ``observations``."""
    spark = observations.sparkSession
    with cached(observations.select(*schemas.OBSERVATION_COLUMNS)) as df:
        minutes = slices.collect_minute_stats(df)
        layout = prepare_write_layout(
            spark, root, _get_distinct_dates(minutes)
        ).cut_for(minutes)
        balanced = files.rebalance_for_sorted_write(
            _filed(layout, df), layout.columns, FILE_ORDER
        )
        files.replace_partitions(balanced, root, layout.columns, is_balanced=True)
    empty_df = files.empty_table(spark, schemas.OBSERVATION).drop("date")
    for stale_slice in layout.slices() - set(map(layout.slice_of, minutes)):
        files.write(empty_df, layout.folder(stale_slice).path, "overwrite")


def rewrite_date_partitions(observations: DataFrame, root: str) -> None:
    """Compact date partitions via the journal. The input must keep a row per stored timestamp."""
    minutes = slices.collect_minute_stats(observations)
    layout = prepare_write_layout(
        observations.sparkSession, root, _get_distinct_dates(minutes)
    ).cut_for(minutes)
    _journaled(layout).rewrite(
        layout.label(observations.select(*schemas.OBSERVATION_COLUMNS))
    )


def upsert(observations: DataFrame, root: str) -> list[str]:
    """Upsert rows, keeping the highest ``seq`` per currency and timestamp, and return their dates.

    On equal ``seq`` the incoming row wins. Only slices with updated rows are rewritten. Slices
    with only inserts are appended to, and a replayed batch writes nothing.
    """
    valid_df = observations.select(*schemas.OBSERVATION_COLUMNS).dropna(
        subset=[*versions.KEY_COLUMNS]
    )
    incoming = versions.get_latest_versions(valid_df)
    if not prepare_write_layout(observations.sparkSession, root).store.has_data():
        layout = _prepare_append_layout(valid_df, root)
        _append(layout, incoming)
        return sorted(layout.starts, key=str)
    minutes = slices.collect_minute_stats(
        valid_df, joins.estimate_row_bytes(valid_df.select(*versions.KEY_COLUMNS))
    )
    layout = Layout.listed(
        observations.sparkSession, root, _get_distinct_dates(minutes)
    )
    if overlapping := layout.slices() & set(map(layout.slice_of, minutes)):
        _merge(valid_df, minutes, read_slices(layout, overlapping), layout)
    elif minutes:
        _append(layout.cut_for(minutes), incoming)
    return _get_distinct_dates(minutes)


def _merge(
    batch: DataFrame, minutes: list[MinuteStats], existing: DataFrame, layout: Layout
) -> None:
    """Merge a batch: write the journal, append, and only then replace the files both steps read.

    If the batch's keys are small enough to broadcast, as with an hourly batch, unmatched existing
    rows are written to the journal without a shuffle.
    """
    join_keys = list(versions.KEY_COLUMNS)
    candidates = existing.filter(slices.build_time_filter(minutes))
    use_broadcast = joins.can_broadcast(
        batch.sparkSession, sum(m.n_bytes for m in minutes)
    )
    if use_broadcast:
        candidates = candidates.join(
            broadcast(batch.select(join_keys)), join_keys, "semi"
        )
    with cached(layout.label(versions.detect_changes(batch, candidates))) as changes:
        to_rewrite, to_append, new_layout = _plan_merge(changes, layout)
        with contextlib.ExitStack() as stack:
            if to_rewrite:
                updated = changes.filter("replaces").select(join_keys)
                unchanged = existing.join(
                    broadcast(updated) if use_broadcast else updated, join_keys, "anti"
                )
                merged = unchanged.unionByName(changes.select(existing.columns))
                resliced = new_layout.label(
                    merged.filter(slices.build_slice_filter(to_rewrite))
                )
                stack.enter_context(_journaled(layout).rewriting(resliced))
            if to_append:
                _append(
                    new_layout, changes.filter(slices.build_slice_filter(to_append))
                )


def _plan_merge(
    changes: DataFrame, layout: Layout
) -> tuple[set[Slice], set[Slice], Layout]:
    """Return the slices to rewrite, the slices to append to, and the layout after any splits."""
    to_rewrite = set()
    n_added = {}
    is_update = col("replaces")
    by_slice = changes.groupBy(col("date").cast("string"), slices.SLICE_COLUMN)
    for *key, n_inserts, has_updates in by_slice.agg(
        count_if(~is_update), F.max(is_update)
    ).collect():
        n_added[Slice(*key)] = n_inserts
        if has_updates:
            to_rewrite.add(Slice(*key))
    to_append = n_added.keys() - to_rewrite
    root = layout.store.path
    log.info(
        "%s: rewriting %d slices, appending to %d",
        root,
        len(to_rewrite),
        len(to_append),
    )
    if oversized := _find_oversized_slices(layout, n_added):
        added = slices.collect_minute_stats(
            changes.filter(~is_update & slices.build_slice_filter(oversized))
        )
        layout = _split_slices(layout, oversized, added, to_rewrite)
    return to_rewrite, to_append, layout


def _prepare_append_layout(df: DataFrame, root: str) -> Layout:
    """Return the layout for the dates in ``df``, with any splits needed to append its rows."""
    sizes = _count_rows_by_day(df)
    n_added = collections.Counter()
    layout = prepare_write_layout(df.sparkSession, root, sizes)
    added = _collect_large_day_minutes(layout, df, sizes)
    for minute in added:
        n_added[layout.slice_of(minute)] += minute.n_rows
    return _split_slices(layout, _find_oversized_slices(layout, n_added), added)


def _find_oversized_slices(layout: Layout, n_added: Mapping[Slice, int]) -> set[Slice]:
    """Return slices that would exceed the row limit, using footer counts for those large on disk."""
    sizes = {
        s: n for s, n in n_added.items() if layout.may_overflow(layout.folder(s), n)
    }
    if paths := [layout.folder(s).path for s in sizes.keys() & layout.slices()]:
        count_session = footers.create_count_pushdown_session(layout.store.spark)
        df = files.read(
            count_session, schemas.FILED_OBSERVATION, *paths, basePath=layout.store.path
        )
        counts = df.groupBy(*layout.columns).count()
        for *key, n_stored in counts.withColumn(
            "date", col("date").cast("string")
        ).collect():
            sizes[Slice(*key)] += n_stored
    return {s for s, n_rows in sizes.items() if n_rows > layout.limit}


def _split_slices(
    layout: Layout,
    oversized: set[Slice],
    added: list[MinuteStats],
    to_rewrite: Collection[Slice] = (),
) -> Layout:
    """Split oversized slices by row count. Only existing rows in ``to_rewrite`` slices may move."""
    to_scan = oversized & layout.slices()
    existing = (
        slices.collect_minute_stats(read_slices(layout, to_scan)) if to_scan else []
    )
    movable = [minute for minute in existing if layout.slice_of(minute) in to_rewrite]
    retained = [
        minute for minute in existing if layout.slice_of(minute) not in to_rewrite
    ]
    return layout.cut_for(added + movable, retained)


def _count_rows_by_day(df: DataFrame) -> dict[str | None, int]:
    counts = df.groupBy("date").count()
    return dict(counts.withColumn("date", col("date").cast("string")).collect())


def _collect_large_day_minutes(
    layout: Layout, df: DataFrame, sizes: dict[str | None, int]
) -> list[MinuteStats]:
    """Collect per-minute statistics only for days that may need more than one slice."""
    large_days = [
        day
        for day, n in sizes.items()
        if layout.may_overflow(layout.day_folder(day), n)
    ]
    return (
        slices.collect_minute_stats(df.filter(build_date_filter(large_days)))
        if large_days
        else []
    )


def _append(layout: Layout, df: DataFrame, is_balanced: bool = False) -> None:
    output_df = _filed(layout, df)
    balanced = output_df if is_balanced else files.rebalance(output_df, layout.columns)
    sorted_df = balanced.sortWithinPartitions(*layout.columns, *FILE_ORDER)
    files.append_partitions(
        sorted_df, layout.store.path, layout.columns, is_balanced=True
    )


def _filed(layout: Layout, df: DataFrame) -> DataFrame:
    df = df.select(*schemas.OBSERVATION_COLUMNS)
    return layout.label(df) if layout.is_sliced else df


def _journaled(layout: Layout) -> JournaledTable:
    schema = schemas.FILED_OBSERVATION if layout.is_sliced else schemas.OBSERVATION
    return JournaledTable(
        layout.store.spark, layout.store.path, schema, layout.columns, FILE_ORDER
    )


def _get_distinct_dates(minutes: list[MinuteStats]) -> list[str | None]:
    return sorted({minute.day for minute in minutes}, key=str)


def _read_with_slices(layout: Layout, days: Collection[Day] | None) -> DataFrame:
    return _journaled(layout).as_if_finished(_read_folders(layout, days))


def _read_folders(layout: Layout, days: Collection[Day] | None) -> DataFrame:
    spark = layout.store.spark
    root = layout.store.path
    requested_days = None if days is None else {str(day) for day in days}
    if stored_days := list_partition_dates(spark, root):
        paths = files.partition_folders(
            root, "date", sorted((requested_days or set()) & set(stored_days))
        )
        return _scan(
            spark, [root] if days is None else paths, IN_EVERY_FILE, basePath=root
        )
    if snapshots.list_snapshot_dates(spark, root):
        return snapshots.read(spark, root, requested_days).drop("snapshot")
    has_data = layout.store.has_data()
    df = _scan(spark, [root] if has_data else [], schemas.SNAPSHOT_COLUMNS)
    if has_data and not df.inputFiles():
        raise ValueError(f"{root} holds something other than a store")
    return df


def _scan(
    spark: SparkSession, folders: Sequence[str], required: Sequence[str], **options: str
) -> DataFrame:
    if folders:
        df = files.read(spark, schemas.FILED_OBSERVATION, *folders, **options)
        footers.require_columns(df, required)
    else:
        df = files.empty_table(spark, schemas.FILED_OBSERVATION)
    seq = coalesce("seq", lit(0)).alias("seq")
    return df.select(*schemas.SNAPSHOT_COLUMNS, seq, slices.SLICE_COLUMN)
