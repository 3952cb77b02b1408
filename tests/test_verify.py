"""Tests for the verification report and approximate profiling of the store."""

import math
import random
from collections import defaultdict

import pytest

from ratelab import schemas
from ratelab.jobs import maintenance, verify
from ratelab.operators import payloads, profile, reconcile
from ratelab.sources import store, tables
from tests.building import (
    at,
    get_file_mtimes,
    day,
    make_envelope,
    make_df,
    observations,
    get_physical_plan,
    responses,
    collect_sorted_rows,
)

QUOTED = {"EUR": 0.92, "GBP": 0.79, "JPY": 150, "SGD": 0, "CHF": 0.85, "USD": 1}
STORED = [
    ("EUR", 0.95, at(0), 9),
    ("EUR", 0.90, at(1), 2),
    ("EUR", 0.10, None, 10),
    ("GBP", 0.70, at(1), 3),
    ("GBP", 0.79, at(1), 4),
    ("IDR", 15500.0, at(1), 5),
    ("SGD", 1.34, at(1), 6),
    ("CHF", 0.86, at(1), 7),
]


def make_conversion_response(seq, body, **envelope_fields):
    return make_envelope(seq, body, provider="b", **envelope_fields)


@pytest.fixture(scope="module")
def conversions(spark):
    return responses(
        spark,
        [
            make_conversion_response(1, {"conversion_rates": {"IDR": 15000}}),
            make_conversion_response(2, {"conversion_rates": QUOTED}, status=503),
            make_conversion_response(3, {"conversion_rates": {"EUR": 1}}, base="EUR"),
            make_conversion_response(4, {"error": True}),
        ],
    )


def test_report_includes_all_sections(spark, conversions, tmp_path):
    store.append(observations(spark, STORED), f"{tmp_path}/store")
    report = verify.verify(conversions, f"{tmp_path}/store")

    polls = collect_sorted_rows(
        report.provider, "seq", "status_code", "quote_count", "is_used"
    )
    assert polls == [(2, 503, 6, True), (4, 200, None, False)]
    assert collect_sorted_rows(report.profile) == [(8, 3, 5)]
    assert collect_sorted_rows(report.newest, "place", "seq") == [
        (1, 7),
        (2, 6),
        (3, 5),
        (4, 4),
        (5, 3),
    ]
    assert collect_sorted_rows(report.coverage) == [(6, 5, 4)]
    assert collect_sorted_rows(report.comparison) == [
        (0, "EUR", 0.92, 0.90, pytest.approx(0.02), True),
        (1, "GBP", 0.79, 0.79, 0, True),
        (2, "JPY", 150, 0, 0, False),
        (3, "IDR", 0, 15500, 0, False),
        (4, "SGD", 0, 1.34, 0, False),
    ]
    lines = collect_sorted_rows(reconcile.format_report_lines(report.comparison))
    assert lines[0] == (0, "EUR      |   0.9200 |    0.9000 |    0.0200")
    assert lines[3] == (3, "IDR      |   0.0000 | 15500.0000 |    0.0000")


@pytest.mark.parametrize(
    "watchlist",
    [["EUR", "GBP", "JPY", "IDR", "SGD"], ["UNTIMED", "ONEDAY", "DEAD", ""], []],
)
def test_partition_pruned_report_matches_full_scan(
    spark, conversions, odd_data, watchlist
):
    stored_df = tables.read(spark, odd_data, "observations")
    report = verify.verify(
        conversions, tables.path(odd_data, "observations"), watchlist
    )
    expected_df = reconcile.compare_watchlist(
        reconcile.get_latest_quotes(conversions), stored_df, watchlist
    )
    assert collect_sorted_rows(report.comparison) == collect_sorted_rows(expected_df)
    assert collect_sorted_rows(report.newest.drop("rate")) == collect_sorted_rows(
        profile.newest(stored_df).drop("rate")
    )


def test_date_partitions_are_ranked_by_row_timestamps(spark):
    rows = [
        ("IDR", 1.0, at(day_offset), day(day_offset), day_offset)
        for day_offset in range(9)
    ] + [
        ("IDR", 1.0, at(20), None, 10),
        ("IDR", 1.0, at(8), day(-5), 11),
        ("EUR", 1.0, at(2), day(2), 12),
        ("EUR", 1.0, at(2), day(3), 13),
        ("EUR", 1.0, at(1), day(4), 14),
        ("GBP", 1.0, None, day(0), 15),
    ]
    daily_stats_df = profile.tallies(make_df(spark, rows, schemas.OBSERVATION))
    latest_dates = profile.find_latest_dates(daily_stats_df, ["EUR", "GBP", "SGD"], n=2)
    assert set(latest_dates) == {
        None,
        *(str(day(day_offset)) for day_offset in (-5, 0, 2, 3, 8)),
    }


def test_report_includes_watchlist_without_store_or_valid_response(
    conversions, tmp_path
):
    watchlist = ["JPY", "EUR", "JPY"]
    report = verify.verify(
        conversions.filter("seq = 4"), f"{tmp_path}/nowhere", watchlist
    )
    assert collect_sorted_rows(report.comparison) == [
        (position, code, 0, 0, 0, False) for position, code in enumerate(watchlist)
    ]
    assert collect_sorted_rows(report.coverage) == [(0, 0, 0)]


def test_invalid_latest_rate_does_not_fall_back_to_older_rate(spark, conversions):
    stored_df = observations(
        spark, [("EUR", 0.9, at(0), 1), ("EUR", math.nan, at(1), 2)]
    )
    comparison_df = reconcile.compare_watchlist(
        reconcile.get_latest_quotes(conversions), stored_df, ["EUR"]
    )
    assert collect_sorted_rows(comparison_df) == [(0, "EUR", 0.92, 0, 0, False)]


def test_finds_latest_valid_response_despite_long_outage(spark):
    failed_responses = [
        make_conversion_response(seq, None)
        for seq in range(2, 2 * payloads.RECENT_RESPONSES)
    ]
    responses_df = responses(
        spark,
        [make_conversion_response(1, {"conversion_rates": {"EUR": 0.9}})] * 2
        + failed_responses,
    )
    assert collect_sorted_rows(reconcile.get_latest_quotes(responses_df)) == [
        ("EUR", 0.9)
    ]


def test_report_numbers_round_half_away_from_zero(spark):
    comparison_df = make_df(
        spark, [(0, "EUR", 0.03125, -1.00005, 1e7, True)], schemas.COMPARISON
    )
    assert collect_sorted_rows(
        reconcile.format_report_lines(comparison_df), "line"
    ) == [("EUR      |   0.0313 |   -1.0001 | 10000000.0000",)]


def assert_percentile(estimate, values, quantile):
    assert estimate in values
    assert sum(value < estimate for value in values) <= (quantile + 0.005) * len(values)
    assert sum(value <= estimate for value in values) >= (quantile - 0.005) * len(
        values
    )


def test_rate_percentile_rank_error_is_within_half_a_percent(spark, odd_data):
    rng = random.Random(5)
    hot_key_rows = [
        ("BUSY", rng.lognormvariate(0, 1), at(), seq) for seq in range(40_000)
    ]
    observations_df = tables.read(spark, odd_data, "observations").unionByName(
        observations(spark, hot_key_rows)
    )
    rates_by_currency = defaultdict(list)
    for code, rate in observations_df.select("currency", "rate").toLocalIterator():
        if code is not None and rate is not None and math.isfinite(rate):
            rates_by_currency[code].append(rate)

    ranges = collect_sorted_rows(
        profile.compute_rate_ranges(observations_df.repartition(7))
    )
    assert [row[0] for row in ranges] == sorted(rates_by_currency)
    for code, n_obs, low, *estimates, high in ranges:
        assert (n_obs, low, high) == (
            len(rates_by_currency[code]),
            min(rates_by_currency[code]),
            max(rates_by_currency[code]),
        )
        for estimate, quantile in zip(estimates, (0.01, 0.5, 0.99), strict=True):
            assert_percentile(estimate, rates_by_currency[code], quantile)


def test_daily_sketch_can_be_rebuilt_for_single_date(spark, tmp_path):
    root = f"{tmp_path}/store"
    sketches_path = f"{tmp_path}/sketches"
    store.append(
        observations(spark, [("", 1.0, at(0), 1), (None, 1.0, at(1), 2)]), root
    )
    maintenance.write_daily_sketches(spark, root, sketches_path)
    first_day_mtimes = get_file_mtimes(f"{sketches_path}/date={day(0)}")
    store.append(observations(spark, [(None, 1.0, at(1, hours=1), 3)]), root)
    maintenance.write_daily_sketches(spark, root, sketches_path, [day(1)])

    assert get_file_mtimes(f"{sketches_path}/date={day(0)}") == first_day_mtimes
    assert collect_sorted_rows(
        maintenance.estimate_period_profiles(spark, sketches_path)
    ) == [
        ("2024-01", 3, 1, 3),
        ("2024-01-01", 1, 1, 1),
        ("2024-01-02", 2, 0, 2),
        ("all", 3, 1, 3),
    ]


def test_failed_poll_is_reported_when_no_poll_succeeded(spark, tmp_path):
    failed_responses_df = responses(
        spark,
        [
            make_conversion_response(1, None, status=500),
            make_conversion_response(2, "<html>", status=503),
        ],
    )
    report = verify.verify(failed_responses_df, f"{tmp_path}/nowhere")
    assert collect_sorted_rows(report.provider, "seq", "status_code", "is_used") == [
        (2, 503, False)
    ]


def test_finds_latest_rows_without_sort(spark):
    latest_df = profile.latest(observations(spark, STORED))
    assert "Sort" not in get_physical_plan(latest_df)
    assert collect_sorted_rows(
        latest_df.filter("currency IN ('EUR', 'GBP')"), "seq"
    ) == [(2,), (4,)]
