"""Test store reads, upserts, compaction and migration."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from ratelab import schemas
from ratelab.jobs import forecast, ingest, maintenance
from ratelab.operators import profile
from ratelab.sources import files, journal, snapshots, store
from tests.building import (
    make_arrow_table,
    at,
    get_file_mtimes,
    day,
    make_df,
    observations,
    responses,
    collect_sorted_rows,
)

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)

STORED = [
    ("EUR", 0.90, at(0), 1),
    ("JPY", 150.0, at(0), 2),
    (None, 7.0, at(0), 3),
    ("EUR", 0.91, at(1), 4),
    ("EUR", 0.92, at(2), 5),
]


@pytest.fixture
def root(spark, tmp_path):
    store.append(observations(spark, STORED), f"{tmp_path}/store")
    return f"{tmp_path}/store"


def content(spark, root):
    return collect_sorted_rows(store.read(spark, root), "seq", "currency", "rate")


def get_partition_files(root, day_offset):
    return get_file_mtimes(f"{root}/date={day(day_offset)}")


def write_snapshot(root, label, rows):
    snapshot_dir = root / f"{label}.parquet"
    snapshot_dir.mkdir(parents=True)
    pq.write_table(
        make_arrow_table(rows, schemas.SNAPSHOT), snapshot_dir / "part-0.parquet"
    )


def test_missing_or_empty_store_reads_as_empty(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    for store_path in (f"{tmp_path}/nowhere", str(tmp_path)):
        assert collect_sorted_rows(
            profile.totals(profile.tallies(store.read(spark, store_path)))
        ) == [(0, 0, 0)]


def test_read_fails_on_corrupt_file(spark, root):
    # Deliberately write an invalid Parquet file.
    with open(
        f"{root}/date={day(1)}/from_minute=0/part-damaged.parquet", "wb"
    ) as corrupt_file:
        corrupt_file.write(b"no footer here")
    with pytest.raises(SPARK_EXCEPTIONS):
        store.read(spark, root).collect()
    assert collect_sorted_rows(store.read(spark, root, [day(2)]), "seq") == [(5,)]


def test_read_fails_on_missing_column(spark, tmp_path):
    df = observations(spark, STORED).drop("rate")
    df.write.partitionBy("date").parquet(f"{tmp_path}/by_date")
    df.write.parquet(f"{tmp_path}/flat")
    for layout in ("by_date", "flat"):
        with pytest.raises(ValueError, match="lacks the columns rate"):
            store.read(spark, f"{tmp_path}/{layout}", [day(0)])


def test_legacy_layout_is_read_only(spark, tmp_path):
    rows = [("EUR", 0.9, at(0), day(0)), ("EUR", 0.8, at(1), day(1))]
    write_snapshot(tmp_path, "2024-01-01/00-00-00", rows[:1])
    write_snapshot(tmp_path, "2024-01-02/00-00-00", rows[1:])
    assert collect_sorted_rows(store.read(spark, str(tmp_path)).drop("seq")) == sorted(
        rows
    )
    assert collect_sorted_rows(store.read(spark, str(tmp_path), [day(1)])) == [
        (*rows[1], 0)
    ]
    with pytest.raises(ValueError, match="not filed by date"):
        store.upsert(observations(spark, STORED), str(tmp_path))


def test_unrelated_directory_is_not_treated_as_empty_store(spark, tmp_path):
    (tmp_path / "reports").mkdir()
    with pytest.raises(ValueError, match="something other than a store"):
        store.read(spark, str(tmp_path))


def test_read_by_date_prunes_partitions(spark, root):
    day_df = store.read(spark, root, [day(1), day(30)])
    assert [path.split("/")[-3] for path in day_df.inputFiles()] == ["date=2024-01-02"]
    assert collect_sorted_rows(day_df) == [("EUR", 0.91, at(1), day(1), 4)]


def test_upsert_rewrites_only_partitions_with_updated_rows(spark, root):
    mtimes_before = [get_partition_files(root, day_offset) for day_offset in range(3)]
    batch = [
        ("EUR", 0.80, at(0), 9),
        ("GBP", 0.79, at(1), 8),
        ("EUR", 0.10, at(2), 0),
        ("GBP", 0.78, at(3), 7),
    ]
    store.upsert(observations(spark, batch), root)

    assert content(spark, root) == [
        (2, "JPY", 150.0),
        (3, None, 7.0),
        (4, "EUR", 0.91),
        (5, "EUR", 0.92),
        (7, "GBP", 0.78),
        (8, "GBP", 0.79),
        (9, "EUR", 0.80),
    ]
    assert not mtimes_before[0].keys() & get_partition_files(root, 0).keys()
    assert mtimes_before[1].items() < get_partition_files(root, 1).items()
    assert mtimes_before[2] == get_partition_files(root, 2)
    assert not [name for name in os.listdir(root) if name.startswith(journal.PREFIX)]

    mtimes_after = get_file_mtimes(root)
    store.upsert(observations(spark, batch), root)
    store.upsert(observations(spark, []), root)
    assert get_file_mtimes(root) == mtimes_after


def test_upsert_prefers_incoming_row_on_equal_seq(spark, root, nothing_broadcast):
    store.upsert(observations(spark, [("EUR", 0.5, at(1), 4)]), root)
    assert collect_sorted_rows(store.read(spark, root, [day(1)]), "rate") == [(0.5,)]


def test_upsert_interrupted_during_partition_swap_loses_no_data(
    spark, root, tmp_path, monkeypatch
):
    def remove_partition_and_fail(*_):
        os.rename(f"{root}/date={day(0)}", tmp_path / "lost")
        raise OSError("stopped")

    batch_df = observations(spark, [("EUR", 0.80, at(0), 9)])
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "replace_partitions", remove_partition_and_fail)
        store.upsert(batch_df, root)

    assert [row[0] for row in content(spark, root)] == [2, 3, 4, 5, 9]
    assert collect_sorted_rows(store.read(spark, root, [day(0)]), "seq") == [
        (2,),
        (3,),
        (9,),
    ]
    assert collect_sorted_rows(store.read(spark, root, [day(1)]), "seq") == [(4,)]

    store.upsert(batch_df, root)
    assert collect_sorted_rows(store.read(spark, root, [day(0)]), "seq") == [
        (2,),
        (3,),
        (9,),
    ]

    # An already applied journal must not revert a later correction.
    store.upsert(observations(spark, [("EUR", 0.70, at(0), 10)]), root)
    store.append(observations(spark, []), root)
    assert collect_sorted_rows(store.read(spark, root, [day(0)]), "seq") == [
        (2,),
        (3,),
        (10,),
    ]


def test_upsert_does_not_commit_orphaned_task_output(spark, root):
    # Simulate the output of a completed task whose job was killed before committing.
    orphaned_dir = Path(
        root, "_temporary/0/task_202401010000000000_0001_m_000000", f"date={day(3)}"
    )
    orphaned_dir /= "from_minute=0"
    orphaned_dir.mkdir(parents=True)
    row = ("GBP", 0.78, at(3), 7)
    schema = "currency string, rate double, timestamp timestamp, seq bigint"
    pq.write_table(make_arrow_table([row], schema), orphaned_dir / "part-0.parquet")

    store.upsert(observations(spark, [row]), root)
    assert collect_sorted_rows(store.read(spark, root, [day(3)]), "seq") == [(7,)]


@settings(
    max_examples=3,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(
    keys=st.lists(
        st.tuples(st.sampled_from(["EUR", "eur"]), st.integers(0, 3)), min_size=6
    ),
    chance=st.randoms(use_true_random=False),
)
def test_upsert_result_is_independent_of_batch_order(
    spark, tmp_path_factory, keys, chance
):
    rows = [
        (currency, float(seq), at(hours=12 * step), seq)
        for seq, (currency, step) in enumerate(keys)
    ]
    latest_by_key = {
        (currency, timestamp): (seq, currency, rate)
        for currency, rate, timestamp, seq in rows
    }
    chance.shuffle(rows)
    store_path = str(tmp_path_factory.mktemp("store"))
    for batch in (rows[:3], rows[2:]):
        store.upsert(observations(spark, batch), store_path)
    assert content(spark, store_path) == sorted(latest_by_key.values())


def test_compaction_deduplicates_without_modifying_source(spark, root, tmp_path):
    extra_rows = [
        ("EUR", None, at(1), day(2), 6),
        (None, 7.0, at(0), day(0), 3),
        ("X", 1.0, None, None, 8),
    ]
    store.append(make_df(spark, extra_rows + extra_rows, schemas.OBSERVATION), root)
    mtimes_before = get_file_mtimes(root)
    maintenance.compact(spark, root, f"{tmp_path}/once")
    maintenance.compact(spark, f"{tmp_path}/once", f"{tmp_path}/twice")

    assert get_file_mtimes(root) == mtimes_before
    assert [row[0] for row in content(spark, f"{tmp_path}/once")] == [1, 2, 3, 5, 6, 8]
    assert content(spark, f"{tmp_path}/twice") == content(spark, f"{tmp_path}/once")
    assert len(get_partition_files(f"{tmp_path}/once", 0)) == 1
    for existing_path in (root, f"{tmp_path}/once"):
        with pytest.raises(FileExistsError):
            maintenance.compact(spark, root, existing_path)
    assert get_file_mtimes(root) == mtimes_before


def test_in_place_compaction_recovers_from_failure(spark, root, monkeypatch):
    extra_rows = [
        ("EUR", 0.89, at(0), day(0), 6),
        ("EUR", 0.80, at(1), day(0), 7),
        ("EUR", 0.93, at(2), day(2), 8),
        ("X", 1.0, None, None, 9),
    ]
    store.append(make_df(spark, extra_rows + extra_rows, schemas.OBSERVATION), root)
    untouched_mtimes = get_partition_files(root, 2)
    expected_seqs = [2, 3, 4, 5, 6, 7, 8, 8, 9, 9]

    def fail(*_):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "replace_partitions", fail)
        maintenance.compact_days(spark, root, [day(0), day(1)])
    assert [row[0] for row in content(spark, root)] == expected_seqs

    maintenance.compact_days(spark, root, [day(0), day(1), day(30)])
    assert [row[0] for row in content(spark, root)] == expected_seqs
    assert len(get_partition_files(root, 0)) == 1
    assert get_partition_files(root, 2) == untouched_mtimes


def test_output_does_not_overwrite_unrelated_data(spark, root, tmp_path):
    observations(spark, STORED).write.parquet(f"{tmp_path}/flat")
    (tmp_path / "notes").write_text("not a table")
    mtimes_before = get_file_mtimes(tmp_path)
    for target_path in (root, f"{tmp_path}/flat", f"{tmp_path}/notes", str(tmp_path)):
        with pytest.raises(ValueError, match="something other than"):
            forecast.forecast_history(spark, root, target_path)
    with pytest.raises(ValueError, match="something other than"):
        maintenance.write_daily_sketches(spark, root, root)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_timestamp_column_has_min_max_statistics(root):
    for path in get_file_mtimes(root):
        footer = pq.read_metadata(f"{root}/{path}")
        column_index = footer.schema.names.index("timestamp")
        assert footer.row_group(0).column(column_index).statistics.has_min_max


def test_migration_preserves_all_rows(spark, tmp_path):
    legacy_root = tmp_path / "old"
    write_snapshot(legacy_root, "2024-01-01/00-00-00", [("EUR", 0.9, at(), day(0))] * 2)
    write_snapshot(
        legacy_root, "2024-01-01/17-04-09", [(None, None, at(hours=17), day(1))]
    )
    write_snapshot(
        legacy_root, "2024-01-03/05-00-00", [("JPY", 150.0, at(2, hours=5), None)]
    )
    assert maintenance.migrate(spark, str(legacy_root), f"{tmp_path}/new") == 4
    migrated_df = maintenance.read_migrated(spark, f"{tmp_path}/new")
    assert collect_sorted_rows(migrated_df, "date", "currency", "seq", "snapshot") == [
        (day(0), "EUR", 0, "2024-01-01/00-00-00"),
        (day(0), "EUR", 0, "2024-01-01/00-00-00"),
        (day(1), None, 0, "2024-01-01/17-04-09"),
        (day(2), "JPY", 0, "2024-01-03/05-00-00"),
    ]
    assert store.read(spark, f"{tmp_path}/new").count() == 4


def test_migration_allows_missing_source_but_rejects_invalid_source(spark, tmp_path):
    assert snapshots.read(spark, f"{tmp_path}/nowhere").isEmpty()
    assert maintenance.migrate(spark, f"{tmp_path}/nowhere", f"{tmp_path}/empty") == 0
    with pytest.raises(ValueError, match="no folders named by day"):
        maintenance.migrate(spark, str(tmp_path), f"{tmp_path}/new")
    # Deliberately write an invalid Parquet file.
    (tmp_path / "old/2024-01-01/00-00-00.parquet").mkdir(parents=True)
    (tmp_path / "old/2024-01-01/00-00-00.parquet/part-0.parquet").write_bytes(
        b"no footer here"
    )
    with pytest.raises(SPARK_EXCEPTIONS):
        maintenance.migrate(spark, f"{tmp_path}/old", f"{tmp_path}/new")


def test_daily_forecast_fails_on_file_with_missing_column(spark, root, tmp_path):
    table_without_rate = make_arrow_table(
        [("GBP", at(1), 8)], "currency string, timestamp timestamp, seq bigint"
    )
    pq.write_table(
        table_without_rate, f"{root}/date={day(1)}/from_minute=0/part-zzz.parquet"
    )
    with pytest.raises(ValueError, match="part-zzz.parquet lacks the columns rate"):
        forecast.forecast_days(spark, root, f"{tmp_path}/runs", [day(1)])


def test_store_rejects_time_zone_or_base_currency_mismatch(spark, root, tmp_path):
    store.register_metadata(spark, root, zone="Asia/Jakarta", base="USD")
    maintenance.compact(spark, root, f"{tmp_path}/compacted")
    assert store.declared(spark, f"{tmp_path}/compacted") == {
        "zone": "Asia/Jakarta",
        "base": "USD",
    }
    quotes_df = make_df(spark, [], schemas.QUOTE_RECORD)
    quarantine_path = f"{tmp_path}/rejects"
    with pytest.raises(ValueError, match="has the zone Asia/Jakarta, not UTC"):
        ingest.ingest_records(quotes_df, root, quarantine_path)
    with pytest.raises(ValueError, match="has the base USD, not EUR"):
        ingest.ingest_responses(
            responses(spark, []), root, quarantine_path, "EUR", zone="Asia/Jakarta"
        )


@pytest.mark.parametrize("leftover", ["_temporary/0", f"date={day(0)}"])
def test_interrupted_compaction_can_be_retried(
    spark, root, tmp_path, monkeypatch, leftover
):
    def fail_with_partial_output(_, target_path, *__):
        Path(target_path, leftover).mkdir(parents=True)
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write", fail_with_partial_output)
        maintenance.compact(spark, root, f"{tmp_path}/compacted")
    maintenance.compact(spark, root, f"{tmp_path}/compacted")
    assert content(spark, f"{tmp_path}/compacted") == content(spark, root)


def test_failed_replacement_leaves_complete_table_readable(
    spark, tmp_path, monkeypatch
):
    table_path = f"{tmp_path}/table"
    original_write = files.write

    def read_ids():
        return collect_sorted_rows(files.read_table(spark, table_path, "id bigint"))

    def fail_during_copy(df, target_path, *args):
        if target_path != table_path:
            return original_write(df, target_path, *args)
        os.rename(table_path, tmp_path / "lost")
        raise OSError("stopped")

    files.replace_table(spark.range(1), table_path)
    with pytest.raises(SPARK_EXCEPTIONS):
        files.replace_table(
            spark.range(2).filter("assert_true(id < 1) IS NULL"), table_path
        )
    assert read_ids() == [(0,)] and os.listdir(tmp_path) == ["table"]

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "write", fail_during_copy)
        files.replace_table(spark.range(1, 2), table_path)
    assert read_ids() == [(1,)]
    files.replace_table(spark.range(2, 3), table_path)
    assert read_ids() == [(2,)]


def test_missing_models_are_not_treated_as_empty_history(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no models"):
        forecast.update_models(
            observations(spark, STORED), f"{tmp_path}/typo", f"{tmp_path}/new"
        )
