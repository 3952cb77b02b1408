"""Test time-slice partitioning and that write and validation costs scale with the affected data."""

import os
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, max_by

from ratelab import schemas
from ratelab.jobs import forecast, ingest, maintenance
from ratelab.operators import versions
from ratelab.sources import files, footers, runs, slices, store
from tests.building import (
    make_arrow_table,
    at,
    get_file_mtimes,
    day,
    epoch,
    make_df,
    observations,
    get_physical_plan,
    responses,
    collect_sorted_rows,
)
from tests.scans import count_input_records, count_shuffle_records

LARGE_DAY_ROW_COUNT = 3 * 86_400

# Two currencies quoted every six hours for two days.
STORED = [
    (currency, float(step), at(hours=6 * step), 2 * step + index)
    for step in range(8)
    for index, currency in enumerate(("EUR", "JPY"))
]


@pytest.fixture
def root(spark, tmp_path, slices_of_four_rows):
    store.upsert(observations(spark, STORED), f"{tmp_path}/store")
    return f"{tmp_path}/store"


@pytest.fixture
def busy_root(spark, tmp_path, setting):
    """Yield the path of a store with one day partitioned into twelve slices."""
    with setting(slices.SLICE_ROWS_CONF_KEY, LARGE_DAY_ROW_COUNT // 12):
        store.append(make_large_day_df(spark), f"{tmp_path}/busy")
        yield f"{tmp_path}/busy"


def get_slice_boundaries(root, day_offset):
    partition_names = (
        name for name in os.listdir(f"{root}/date={day(day_offset)}") if "=" in name
    )
    return sorted(int(name.split("=")[1]) for name in partition_names)


def get_changed_partitions(mtimes_before, mtimes_after):
    return {
        path.rsplit("/", 1)[0]
        for path, _ in mtimes_before.items() ^ mtimes_after.items()
    }


def content(spark, root):
    return collect_sorted_rows(
        store.read(spark, root), "currency", "rate", "timestamp", "seq"
    )


def deduplicate_latest(rows):
    return sorted(
        {(row[0], row[2]): row for row in sorted(rows, key=lambda row: row[3])}.values()
    )


def make_large_day_df(spark):
    """Build one day of per-second quotes for three currencies, in pseudorandom order."""
    ids_df = spark.range(LARGE_DAY_ROW_COUNT).orderBy(F.hash("id"))
    return ids_df.selectExpr(
        "array('EUR', 'GBP', 'JPY')[id % 3] AS currency",
        "double(id) AS rate",
        f"timestamp_seconds({epoch()} + id div 3) AS timestamp",
        f"DATE '{day(0)}' AS date",
        "id AS seq",
    )


def test_single_correction_reads_and_rewrites_one_slice(spark, busy_root):
    mtimes_before = get_file_mtimes(busy_root)
    correction_df = observations(
        spark, [("EUR", 0.5, at(hours=13), LARGE_DAY_ROW_COUNT)]
    )
    n_read = count_input_records(spark, lambda: store.upsert(correction_df, busy_root))

    assert get_slice_boundaries(busy_root, 0) == list(range(0, 1440, 120))
    assert get_changed_partitions(mtimes_before, get_file_mtimes(busy_root)) == {
        f"date={day(0)}/from_minute=720"
    }
    # The slice is read three times: to match keys, to copy it to the journal and to copy it back.
    assert n_read <= 3 * LARGE_DAY_ROW_COUNT // 12
    summary_df = store.read(spark, busy_root).agg(count("*"), max_by("rate", "seq"))
    assert collect_sorted_rows(summary_df) == [(LARGE_DAY_ROW_COUNT, 0.5)]


def test_small_upsert_does_not_shuffle_unmatched_stored_rows(spark, busy_root, setting):
    replay_table = make_large_day_df(spark).filter("seq % 2000 = 0").toArrow()
    mtimes_before = get_file_mtimes(busy_root)
    batch_df = spark.createDataFrame(replay_table)
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        n_shuffled = count_shuffle_records(
            spark, lambda: store.upsert(batch_df, busy_root)
        )
    # Allow for the batch's minute stats, its rows and matching stored rows, plus per-slice stats.
    assert n_shuffled <= 3 * len(replay_table) + len(get_slice_boundaries(busy_root, 0))
    assert get_file_mtimes(busy_root) == mtimes_before


def test_detect_changes_uses_single_shuffle(spark):
    stored_rows = [
        (currency, 1.0, at(), 5)
        for currency in ("fixed", "late", "replayed", "tied", "untouched")
    ]
    stored_rows += [
        ("fixed", 7.0, at(), 2),
        ("void", None, at(), 5),
        ("nan", float("nan"), at(), 5),
    ]
    batch = [
        *[("new", 2.0, at(), 8)] * 2,
        ("new", 3.0, at(), 7),
        ("fixed", None, at(), 6),
        ("late", 2.0, at(), 4),
        ("tied", 2.0, at(), 5),
        ("replayed", 1.0, at(), 5),
        *stored_rows[-2:],
    ]
    changes_df = versions.detect_changes(
        observations(spark, batch), observations(spark, stored_rows)
    )
    assert get_physical_plan(changes_df).count("Exchange") == 1
    assert collect_sorted_rows(changes_df, "currency", "rate", "seq", "replaces") == [
        ("fixed", None, 6, True),
        ("new", 2.0, 8, False),
        ("tied", 2.0, 5, True),
    ]


def test_inserts_add_slices_and_rewrite_splits_oversized_slice(spark, root):
    mtimes_before = get_file_mtimes(root)
    late_and_new_rows = [
        ("GBP", 1.0, at(hours=hours), 50 + hours) for hours in (1, 2, 4, 20, 23)
    ]
    store.upsert(observations(spark, late_and_new_rows), root)
    assert mtimes_before.items() < get_file_mtimes(root).items()
    assert get_slice_boundaries(root, 0) == [0, 720, 1200]

    corrections = [("EUR", 9.0, at(hours=6), 90), ("GBP", 2.0, at(hours=23), 91)]
    store.upsert(observations(spark, corrections), root)
    assert get_slice_boundaries(root, 0) == [0, 240, 720, 1200]
    assert content(spark, root) == deduplicate_latest(
        STORED + late_and_new_rows + corrections
    )


def test_out_of_order_upserts_match_keys_across_slice_splits(spark, root):
    rng = random.Random(3)
    timestamps = [at(seconds=rng.randrange(-600, 2 * 86_400)) for _ in range(25)]
    rows = [
        (rng.choice("AB"), float(seq), rng.choice(timestamps), seq)
        for seq in range(20, 95)
    ]
    rng.shuffle(rows)
    for offset in range(0, len(rows), 25):
        store.upsert(observations(spark, rows[offset : offset + 30]), root)
    assert content(spark, root) == deduplicate_latest(STORED + rows)
    assert len(get_slice_boundaries(root, 0)) > 3


def test_interrupted_slice_split_loses_no_data(spark, root, tmp_path, monkeypatch):
    def fail_after_first_slice(df, target_path, partition_cols, _):
        files.write(
            df.filter("from_minute = 0"), target_path, "overwrite", partition_cols
        )
        raise OSError("stopped")

    batch = [("EUR", 9.0, at(), 90), ("GBP", 1.0, at(hours=1), 91)]
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "replace_partitions", fail_after_first_slice)
        store.upsert(observations(spark, batch), root)
    assert get_slice_boundaries(root, 0) == [0, 720]
    assert content(spark, root) == deduplicate_latest(STORED + batch)
    assert collect_sorted_rows(store.count(spark, root)) == [(17,)]

    moved_row_update = ("JPY", 8.0, at(hours=6), 92)
    store.upsert(observations(spark, [moved_row_update]), root)
    assert get_slice_boundaries(root, 0) == [0, 360, 720]
    assert content(spark, root) == deduplicate_latest(
        [*STORED, *batch, moved_row_update]
    )


def test_date_partition_overwrite_removes_all_existing_slices(spark, root):
    replacement_row = ("GBP", 1.0, at(hours=13), 0)
    store.overwrite_date_partitions(observations(spark, [replacement_row]), root)
    assert content(spark, root) == deduplicate_latest([replacement_row, *STORED[8:]])


def test_rows_with_null_date_or_timestamp_are_partitioned_and_compacted(
    spark, root, tmp_path
):
    rows_with_nulls = [("X", 1.0, at(hours=n), None, 30 + n) for n in range(6)] + [
        ("X", 1.0, None, day(0), 40)
    ]
    store.append(
        make_df(spark, rows_with_nulls + rows_with_nulls, schemas.OBSERVATION), root
    )
    maintenance.compact(spark, root, f"{tmp_path}/compacted")
    compacted_df = store.read(spark, f"{tmp_path}/compacted").filter("currency = 'X'")
    assert (
        sorted(collect_sorted_rows(compacted_df), key=lambda row: row[-1])
        == rows_with_nulls
    )
    assert len(os.listdir(f"{root}/date={files.NULL_PARTITION}")) == 3

    store.upsert(
        make_df(spark, [("X", 2.0, at(hours=5), None, 50)], schemas.OBSERVATION), root
    )
    assert collect_sorted_rows(
        store.read(spark, root).filter("date IS NULL AND seq > 34"), "seq"
    ) == [(50,)]


def test_upsert_preserves_date_only_partitioning(spark, tmp_path, slices_of_four_rows):
    root = f"{tmp_path}/old"
    batch = [("EUR", 9.0, at(), 90), ("GBP", 1.0, at(1), 91)]
    observations(spark, STORED).write.partitionBy("date").parquet(root)
    store.upsert(observations(spark, batch), root)
    assert content(spark, root) == deduplicate_latest(STORED + batch)
    assert set(spark.read.parquet(root, mergeSchema=True).columns) == {
        *schemas.OBSERVATION_COLUMNS
    }


def test_upsert_scan_scales_with_batch_size_not_partition_size(
    spark, tmp_path, setting
):
    root = f"{tmp_path}/store"
    store.append(make_large_day_df(spark), root)

    def count_upsert_reads(*hours):
        batch = [(f"N{len(hours)}", 1.0, at(hours=hour), hour) for hour in hours]
        return count_input_records(
            spark, lambda: store.upsert(observations(spark, batch), root)
        )

    # A Parquet page holds 20,000 rows.
    with setting(slices.SLICE_ROWS_CONF_KEY, LARGE_DAY_ROW_COUNT + 4):
        assert count_upsert_reads(23) < 21_000 < count_upsert_reads(1, 9, 22) < 61_000
    assert collect_sorted_rows(store.count(spark, root)) == [(LARGE_DAY_ROW_COUNT + 4,)]


def test_time_filter_merges_excess_ranges_across_smallest_gaps(spark):
    seconds = [7 * n * n for n in range(100)]
    batch_df = observations(spark, [("EUR", 1.0, at(seconds=n), n) for n in seconds])
    filtered_df = make_large_day_df(spark).filter(
        slices.build_time_filter(slices.collect_minute_stats(batch_df))
    )
    matched_seconds = {seq // 3 for (seq,) in collect_sorted_rows(filtered_df, "seq")}
    assert matched_seconds == {*range(seconds[-slices.MAX_RANGES]), *seconds}


def test_incremental_refresh_skips_unchanged_slices(spark, busy_root, tmp_path):
    def refresh():
        forecast.refresh_daily_forecasts(
            spark, busy_root, f"{tmp_path}/runs", [day(0)], horizon=1
        )

    assert count_input_records(spark, refresh) >= LARGE_DAY_ROW_COUNT
    store.append(
        observations(spark, [("CHF", 0.5, at(hours=13), LARGE_DAY_ROW_COUNT)]),
        busy_root,
    )
    assert (
        LARGE_DAY_ROW_COUNT // 12
        < count_input_records(spark, refresh)
        < LARGE_DAY_ROW_COUNT // 12 + 100
    )


def test_incremental_refresh_matches_full_run_after_failure(
    spark, root, tmp_path, monkeypatch
):
    def fail(*_):
        raise OSError("stopped")

    incremental_path = f"{tmp_path}/refreshed"
    full_run_path = f"{tmp_path}/full"
    days = [day(0), day(1), day(7)]
    forecast.refresh_daily_forecasts(spark, root, incremental_path, days, horizon=1)
    retractions = [
        (currency, None, timestamp, 100 + seq)
        for currency, _, timestamp, seq in STORED[:4]
    ]
    split_trigger_rows = [("EUR", 0.25, at(1), 98), ("GBP", 1.0, at(1, hours=1), 99)]
    store.upsert(observations(spark, retractions + split_trigger_rows), root)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(runs, "save", fail)
        forecast.refresh_daily_forecasts(spark, root, incremental_path, days, horizon=1)

    assert (
        len(
            forecast.refresh_daily_forecasts(
                spark, root, incremental_path, days, horizon=1
            )
        )
        == 2
    )
    forecast.forecast_days(spark, root, full_run_path, days, horizon=1)
    assert collect_sorted_rows(
        runs.read(spark, incremental_path)
    ) == collect_sorted_rows(runs.read(spark, full_run_path))
    assert get_slice_boundaries(root, 1) == [0, 360, 720]


@pytest.mark.parametrize("few", [footers.FILES_PER_TASK, 1])
def test_full_and_pruned_reads_detect_missing_column_without_scan(
    spark, root, monkeypatch, few
):
    table_without_rate = make_arrow_table(
        [("GBP", at(1), 8)], "currency string, timestamp timestamp, seq bigint"
    )
    monkeypatch.setattr(footers, "FILES_PER_TASK", few)
    assert count_input_records(spark, lambda: store.read(spark, root)) == 0
    pq.write_table(
        table_without_rate, f"{root}/date={day(1)}/from_minute=720/part-z%20 z.parquet"
    )
    for days in (None, [day(1)]):
        with pytest.raises(ValueError, match="z.parquet lacks the columns rate"):
            store.read(spark, root, days)
    assert store.read(spark, root, [day(0)]).count() == 8


def test_schema_validation_uses_statistics_on_spark_only_filesystems(
    spark, root, setting
):
    mount_table = os.path.basename(os.path.dirname(root)).replace("_", "")
    viewfs_path = f"viewfs://{mount_table}/store"
    with setting(f"fs.viewfs.mounttable.{mount_table}.link./store", f"file://{root}"):
        assert count_input_records(spark, lambda: store.read(spark, viewfs_path)) == 0
        assert collect_sorted_rows(store.count(spark, viewfs_path)) == [(len(STORED),)]

        complete_table = make_arrow_table(
            [(None,) * 3], "currency string, rate double, timestamp timestamp"
        )
        for column in complete_table.column_names:
            pq.write_table(
                complete_table.drop(column),
                f"{root}/date={day(1)}/from_minute=0/part-z.parquet",
            )
            with pytest.raises(
                ValueError, match=f"part-z.parquet lacks the columns {column}"
            ):
                store.read(spark, viewfs_path)


def test_count_uses_aggregate_pushdown_and_preserves_session_config(
    spark, root, tmp_path
):
    conf_before = spark.conf.getAll
    count_df = store.count(spark, root)
    assert "PushedAggregation: [COUNT(*)]" in get_physical_plan(count_df.select("*"))
    assert collect_sorted_rows(count_df) == [(len(STORED),)]
    daily_counts_df = store.count_by_day(spark, root)
    assert "PushedAggregation: [COUNT(*)]" in get_physical_plan(daily_counts_df)
    assert collect_sorted_rows(daily_counts_df) == [(day(0), 8), (day(1), 8)]
    assert collect_sorted_rows(store.count(spark, f"{tmp_path}/nowhere")) == [(0,)]
    assert spark.conf.getAll == conf_before


def test_repartitioned_store_and_processed_zone_reject_base_currency_mismatch(
    spark, root, tmp_path
):
    repartitioned_path, processed_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("refiled", "zone", "rejects")
    )
    store.register_metadata(spark, root, base="EUR")
    maintenance.refile(spark, root, repartitioned_path)
    with pytest.raises(ValueError, match="has the base EUR, not USD"):
        ingest.ingest_responses(
            responses(spark, []), repartitioned_path, quarantine_path
        )

    ingest.load_conversions(
        responses(spark, []), f"{tmp_path}/raw", processed_path, quarantine_path, "EUR"
    )
    with pytest.raises(ValueError, match="has the base EUR, not USD"):
        ingest.load_conversions(
            responses(spark, []), f"{tmp_path}/raw", processed_path, quarantine_path
        )
