"""Streaming results match batch results despite late data, corrections, failures and restarts."""

import collections
import itertools
import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ratelab import schemas
from ratelab.functions.times import utc_day
from ratelab.jobs import forecast
from ratelab.operators import daily, outcomes
from ratelab.sources import (
    files,
    keyed,
    landing,
    latest,
    quarantine,
    runs,
    store,
    tables,
)
from ratelab.streaming import batches, live_tables, loops, playback
from tests.building import (
    make_arrow_table,
    at,
    get_file_mtimes,
    day,
    make_envelope,
    epoch,
    collect_sorted_rows,
    make_series_df,
)
from tests.test_ingest import RAW_RESPONSES, STORED_IDR


class LandingZone:
    """A streaming source directory where tests write one Parquet file per batch of rows."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = folder
        self.schema = schema
        self.numbers = itertools.count()
        self.stream = landing.stream(spark, str(folder), schema, files_per_batch=1)

    def drop(self, *input_batches):
        for rows in input_batches:
            name = f"landed-{next(self.numbers)}.parquet"
            pq.write_table(make_arrow_table(rows, self.schema), self.folder / name)
        return self.stream


def make_stream_paths(tmp_path, *names):
    return [f"{tmp_path}/{name}" for name in (*names, "checkpoint")]


def fail_once(monkeypatch, module, name):
    """Patch a function to raise after its next call completes, forcing a batch replay."""
    original_func = getattr(module, name)

    def call_then_fail(*args):
        original_func(*args)
        monkeypatch.undo()
        raise OSError("stopped")

    monkeypatch.setattr(module, name, call_then_fail)


def test_ingest_handles_failure_stale_write_and_empty_batches(
    spark, tmp_path, monkeypatch
):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.ENVELOPE)
    paths = make_stream_paths(tmp_path, "store", "rejects")

    def run_stream(*input_batches):
        loops.keep_ingesting(
            landing_zone.drop(*input_batches), *paths, symbols=["IDR"]
        ).awaitTermination()

    fail_once(monkeypatch, store, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream(RAW_RESPONSES[2:6])
    run_stream(RAW_RESPONSES[:2] + RAW_RESPONSES[5:])
    mtimes_before = get_file_mtimes(tmp_path)
    run_stream([], RAW_RESPONSES)

    assert get_file_mtimes(tmp_path) == mtimes_before
    assert collect_sorted_rows(store.read(spark, paths[0])) == STORED_IDR
    rejects_df = quarantine.read_responses(spark, paths[1])
    assert collect_sorted_rows(rejects_df, "seq") == [(seq,) for seq in range(5, 10)]


def test_stream_progress_counts_quarantined_responses(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.ENVELOPE)
    paths = make_stream_paths(tmp_path, "store", "rejects")
    query = loops.keep_ingesting(
        landing_zone.drop(RAW_RESPONSES[:5] + RAW_RESPONSES[1:5], RAW_RESPONSES[5:]),
        *paths,
    )
    query.awaitTermination()

    outcomes_by_batch = outcomes.collect_stream_outcomes(query)
    counts = sum(
        map(collections.Counter, outcomes_by_batch.values()), collections.Counter()
    )
    rejects = collect_sorted_rows(
        quarantine.read_responses(spark, paths[1]), "seq", "currency", "reason"
    )
    quarantined = {
        (seq, reason if code is None else "partly_accepted")
        for seq, code, reason in rejects
    }
    assert len(outcomes_by_batch) == 2 and counts.pop("accepted") == 9
    assert counts == collections.Counter(outcome for _, outcome in quarantined)
    assert len(counts) == 4


def test_correction_updates_only_affected_run_on_batch_replay(
    spark, tmp_path, monkeypatch
):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.QUOTE_RECORD)
    paths = make_stream_paths(tmp_path, "store", "rejects", "runs")

    def run_stream(*input_batches):
        loops.keep_forecasting(
            landing_zone.drop(*input_batches), *paths, horizon=1
        ).awaitTermination()

    run_stream(
        [
            (1, "EUR", 1.0, epoch(0)),
            (2, "EUR", 2.0, epoch(0, 1)),
            (3, "EUR", 5.0, epoch(9)),
        ]
    )
    unaffected_run_mtimes = get_file_mtimes(f"{paths[2]}/run_date={day(9)}")
    fail_once(monkeypatch, store, "upsert")
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream([(4, "EUR", 4.0, epoch(0))])
    run_stream()

    saved_forecasts = collect_sorted_rows(
        runs.read(spark, paths[2]), "run_date", "forecasted_rate"
    )
    assert saved_forecasts == [(day(0), 3), (day(9), 5)]
    assert get_file_mtimes(f"{paths[2]}/run_date={day(9)}") == unaffected_run_mtimes


def test_hourly_bar_is_recomputed_when_high_is_corrected(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.QUOTE_RECORD)
    paths = make_stream_paths(tmp_path, "store", "rejects", "bars")
    start = epoch()
    for input_batch in (
        [
            (1, "EUR", 1.0, start + 1),
            (2, "EUR", 90.0, start + 3599),
            (3, "EUR", 7.0, start + 3600),
        ],
        [(4, "EUR", 2.0, start + 3599), (0, "EUR", 3.0, start), (5, None, 1.0, start)],
    ):
        live_tables.keep_hourly_bars(
            landing_zone.drop(input_batch), *paths
        ).awaitTermination()
    assert collect_sorted_rows(
        files.read_table(spark, paths[2], schemas.HOURLY_BAR).drop("date")
    ) == [
        ("EUR", at(), 3.0, 3.0, 1.0, 2.0, 3),
        ("EUR", at(hours=1), 7.0, 7.0, 7.0, 7.0, 1),
    ]


def test_batch_recomputes_only_affected_hours(spark, tmp_path, monkeypatch):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.QUOTE_RECORD)
    paths = make_stream_paths(tmp_path, "store", "rejects", "bars")
    start = epoch()
    input_row_counts = []
    original_bars = daily.bars

    def bars_spy(rates, period):
        input_row_counts.append(rates.count())
        return original_bars(rates, period)

    monkeypatch.setattr(daily, "bars", bars_spy)
    stream = landing_zone.drop(
        [(hour, "EUR", 9.0, start + 3600 * hour) for hour in range(3)],
        [(3, "EUR", 2.0, start + 3600), (4, "EUR", 5.0, epoch(1))],
    )
    first_file = landing_zone.folder / "landed-0.parquet"
    os.utime(first_file, (first_file.stat().st_mtime - 60,) * 2)
    live_tables.keep_hourly_bars(stream, *paths).awaitTermination()

    assert input_row_counts == [3, 1, 1]
    bars_df = files.read_table(spark, paths[2], schemas.HOURLY_BAR)
    assert collect_sorted_rows(bars_df, "hour_start", "high_rate") == [
        (at(), 9.0),
        (at(hours=1), 2.0),
        (at(hours=2), 9.0),
        (at(1), 5.0),
    ]


def test_batch_replay_restores_bars_lost_in_partial_write(spark, tmp_path, monkeypatch):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.QUOTE_RECORD)
    paths = make_stream_paths(tmp_path, "store", "rejects", "bars")

    def run_stream(*input_batches):
        live_tables.keep_hourly_bars(
            landing_zone.drop(*input_batches), *paths
        ).awaitTermination()

    def fail_after_partial_write(bars_df, root, column):
        files.write(bars_df.filter("high_rate = 2"), root, "overwrite", column)
        monkeypatch.undo()
        raise OSError("stopped")

    run_stream([(1, "EUR", 1.0, epoch())])
    monkeypatch.setattr(files, "replace_partitions", fail_after_partial_write)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream([(2, "EUR", 2.0, epoch() + 3600)])
    run_stream()
    assert collect_sorted_rows(
        files.read_table(spark, paths[2], schemas.HOURLY_BAR), "high_rate"
    ) == [
        (1.0,),
        (2.0,),
    ]


def test_latest_rate_updates_only_on_newer_quote_or_correction(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.QUOTE_RECORD)
    paths = make_stream_paths(tmp_path, "latest")
    for input_batch, expected in (
        ([(5, "EUR", 1.0, epoch(1))], ("EUR", 1.0, at(1), 5)),
        (
            [(9, "EUR", 2.0, epoch(0)), (8, "EUR", None, epoch(2))],
            ("EUR", 1.0, at(1), 5),
        ),
        (
            [(4, "EUR", 3.0, epoch(1)), (6, "EUR", 4.0, epoch(1))],
            ("EUR", 4.0, at(1), 6),
        ),
    ):
        live_tables.keep_latest_rates(
            landing_zone.drop(input_batch), *paths
        ).awaitTermination()
        assert collect_sorted_rows(latest.read(spark, paths[0])) == [expected]


def test_batch_rewrites_only_partitions_with_changed_latest_rates(
    spark, tmp_path, monkeypatch
):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.QUOTE_RECORD)
    table_path, checkpoint = make_stream_paths(tmp_path, "latest")
    expected = {f"C{n}": 1.0 for n in range(20)}

    def run_stream(*input_batches, n_parts):
        stream = landing_zone.drop(*input_batches)
        live_tables.keep_latest_rates(
            stream, table_path, checkpoint, n_parts=n_parts
        ).awaitTermination()

    def remove_partition_and_fail(df, *_):
        os.rename(f"{table_path}/part={df.first().part}", tmp_path / "lost")
        monkeypatch.undo()
        raise OSError("stopped")

    run_stream(
        [(seq, code, 1.0, epoch(1)) for seq, code in enumerate(expected)], n_parts=4
    )
    mtimes_before = get_file_mtimes(table_path)
    stale_rows = [(seq, code, 2.0, epoch(0)) for seq, code in enumerate(expected, 20)]
    monkeypatch.setattr(files, "replace_partitions", remove_partition_and_fail)
    with pytest.raises(StreamingQueryException, match="stopped"):
        run_stream([*stale_rows, (99, "C7", 3.0, epoch(2))], n_parts=9)
    assert dict(
        collect_sorted_rows(latest.read(spark, table_path), "currency", "rate")
    ) == expected | {"C7": 3.0}

    run_stream(n_parts=9)
    mtimes_after = {
        name: mtime
        for name, mtime in get_file_mtimes(table_path).items()
        if name.startswith("part=")
    }
    assert (
        len(mtimes_before) == len(mtimes_after) == 4
        and len(mtimes_before.items() & mtimes_after.items()) == 3
    )
    assert dict(
        collect_sorted_rows(latest.read(spark, table_path), "currency", "rate")
    ) == expected | {"C7": 3.0}


def test_trend_models_are_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.OBSERVATION)
    paths = make_stream_paths(tmp_path, "models")
    fail_once(monkeypatch, files, "replace_partitions")
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream = landing_zone.drop([("EUR", 5.0, None, day(2), 1)])
        live_tables.keep_trend_models(stream, *paths).awaitTermination()
    stream = landing_zone.drop([("EUR", 1.0, None, day(0), 2)])
    live_tables.keep_trend_models(stream, *paths).awaitTermination()
    assert collect_sorted_rows(
        forecast.read_models(spark, paths[0]), "n_obs", "slope"
    ) == [(2, 2.0)]


def test_day_profiles_are_idempotent_on_batch_replay(spark, tmp_path, monkeypatch):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.OBSERVATION)
    paths = make_stream_paths(tmp_path, "tallies", "profile")
    fail_once(monkeypatch, files, "replace_partitions")
    with pytest.raises(StreamingQueryException, match="stopped"):
        stream = landing_zone.drop(
            [("EUR", 1.0, at(0), day(0), 1), ("EUR", 1.0, None, None, 2)]
        )
        live_tables.keep_day_profiles(stream, *paths).awaitTermination()
    stream = landing_zone.drop(
        [("EUR", 1.0, at(0), day(0), 1), (None, 1.0, at(0, 5), day(0), 3)]
    )
    live_tables.keep_day_profiles(stream, *paths).awaitTermination()
    assert collect_sorted_rows(
        files.read_table(spark, paths[1], schemas.DAY_PROFILE)
    ) == [
        (None, 1, 1, None),
        (day(0), 3, 2, at(0, 5)),
    ]


def test_appends_to_date_partitioned_store_can_be_streamed(spark, tmp_path):
    root, *paths = make_stream_paths(tmp_path, "store", "models")
    for day_offset in range(2):
        store.append(
            make_series_df(spark, {"EUR": [(day_offset, 1 + 3 * day_offset)]}), root
        )
        stream = landing.stream(spark, root, schemas.FILED_OBSERVATION)
        live_tables.keep_trend_models(stream, *paths).awaitTermination()
    assert collect_sorted_rows(
        forecast.read_models(spark, paths[0]), "n_obs", "slope"
    ) == [(2, 3.0)]


def test_late_provider_response_updates_hourly_gap(spark, tmp_path):
    landing_a, landing_b = (
        LandingZone(spark, tmp_path / name, schemas.ENVELOPE) for name in "ab"
    )
    paths = make_stream_paths(tmp_path, "gaps")
    landing_b.drop(
        [
            make_envelope(
                1, {"conversion_rates": {"EUR": 1.0, "CHF": 1.0}}, at(hours=0.5)
            )
        ]
    )
    late_response = make_envelope(
        2, {"timestamp": epoch(), "rates": {"EUR": 1.25}}, at(30)
    )
    for late_rows, expected in (
        ([], ("EUR", at(), None, 1.0, None)),
        ([late_response], ("EUR", at(), 1.25, 1.0, 0.25)),
    ):
        live_tables.keep_provider_gaps(
            landing_a.drop(late_rows), landing_b.stream, *paths
        ).awaitTermination()
        assert collect_sorted_rows(
            files.read_table(spark, paths[0], schemas.HOURLY_GAP)
        ) == [expected]


def test_batch_rewrites_only_affected_model_partitions(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.OBSERVATION)
    paths = make_stream_paths(tmp_path, "models")
    stream = landing_zone.drop([(f"C{n}", 1.0, None, day(0), n) for n in range(20)])
    live_tables.keep_trend_models(stream, *paths, n_parts=4).awaitTermination()
    mtimes_before = get_file_mtimes(paths[0])
    stream = landing_zone.drop([("C7", 7.0, None, day(2), 99)])
    live_tables.keep_trend_models(stream, *paths).awaitTermination()
    assert (
        len(mtimes_before) == 4
        and len(mtimes_before.items() & get_file_mtimes(paths[0]).items()) == 3
    )
    models_df = forecast.read_models(spark, paths[0])
    assert models_df.count() == 20 and collect_sorted_rows(
        models_df.filter("n_obs > 1"), "slope"
    ) == [(3.0,)]


def test_hourly_update_rewrites_only_its_date_partition_despite_failure(
    spark, tmp_path, monkeypatch
):
    def remove_partition_and_fail(*_):
        os.rename(f"{table.root}/date={day(1)}", tmp_path / "lost")
        raise OSError("stopped")

    def upsert(rows):
        return table.update(
            spark.createDataFrame(make_arrow_table(rows, table.schema)), partition_expr
        )

    table = keyed.get_provider_gap_table(spark, f"{tmp_path}/gaps")
    partition_expr = utc_day("hour_start")
    hourly_rows = [("EUR", at(n // 2, n % 2), None, 1.0, None) for n in range(6)]
    assert upsert([]) == [] and len(upsert(hourly_rows)) == 3
    mtimes_before = get_file_mtimes(table.root)
    hourly_rows[2] = ("EUR", at(1), 1.5, 1.0, 0.5)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(files, "replace_partitions", remove_partition_and_fail)
        upsert(hourly_rows[1:3])
    assert set(collect_sorted_rows(table.read())) == set(hourly_rows)

    assert upsert(hourly_rows[1:3]) == []
    assert len(mtimes_before.items() & get_file_mtimes(table.root).items()) == 2
    assert collections.Counter(
        collect_sorted_rows(table.read())
    ) == collections.Counter(hourly_rows)


def test_live_table_rejects_directory_of_another_table(spark, tmp_path):
    store.append(make_series_df(spark, {"EUR": [(0, 1)]}), root := f"{tmp_path}/store")
    entries_before = set(os.listdir(root))
    gaps_df = spark.createDataFrame(
        make_arrow_table([("EUR", at(), 1.0, 1.0, 0.0)], schemas.HOURLY_GAP)
    )
    with pytest.raises(ValueError, match="something other"):
        keyed.get_provider_gap_table(spark, root).update(gaps_df, utc_day("hour_start"))
    assert set(os.listdir(root)) == entries_before


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path / "landing", schemas.QUOTE_RECORD)
    paths = make_stream_paths(tmp_path, "latest")
    stream = landing_zone.drop([(1, "EUR", 1.0, epoch())])
    query = live_tables.keep_latest_rates(stream, *paths, every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert collect_sorted_rows(latest.read(spark, paths[0]), "seq") == [(1,)]


def test_playback_delivers_rows_exactly_once_across_batches_and_restart(
    spark, odd_data, tmp_path
):
    quotes_df = tables.read(spark, odd_data, "quote_records")
    rows_by_batch, batch_counts_at_start = {}, []

    def start_query(stream):
        batch_counts_at_start.append(len(rows_by_batch))
        return batches.start(stream, record_batch, f"{tmp_path}/checkpoint", every=None)

    def record_batch(batch_df, batch_id):
        rows_by_batch[batch_id] = collect_sorted_rows(batch_df, "seq")

    playback.replay_tables(start_query, f"{tmp_path}/landing", quotes_df)
    assert batch_counts_at_start == [0, 2] and len(rows_by_batch) == 3
    assert sorted(itertools.chain(*rows_by_batch.values())) == collect_sorted_rows(
        quotes_df, "seq"
    )
