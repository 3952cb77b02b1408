"""Tests for failed polls, late-arriving quotes and hourly gap filling. All responses are synthetic."""

import pytest

from ratelab.jobs import ingest, publish, verify
from ratelab.operators import late_quotes, payloads, polls
from ratelab.operators.payloads import CONVERSIONS_FEED, RATES_FEED
from ratelab.sources import quarantine, store
from tests.building import (
    at,
    get_file_mtimes,
    day,
    make_envelope,
    epoch,
    observations,
    responses,
    collect_sorted_rows,
)


def quoted(seq, rates, fetched_at=None, **fields):
    return make_envelope(
        seq, {"conversion_rates": rates}, fetched_at, provider="b", **fields
    )


def snapshot(seq, hour, rates, fetched_at=None):
    return make_envelope(seq, {"timestamp": epoch(0, hour), "rates": rates}, fetched_at)


def status_of(spark, envelopes):
    return collect_sorted_rows(
        polls.get_latest_status(responses(spark, envelopes), CONVERSIONS_FEED)
    )


def test_status_reports_failed_poll_alongside_latest_valid_response(spark):
    valid_response = quoted(2, {"EUR": 0.9, "GBP": None}, at(9))
    failed_responses = [make_envelope(3, "<html>", status=503)] * 2 + [
        make_envelope(5, None, at(1), status=None)
    ]
    assert status_of(
        spark, [quoted(1, {}), valid_response, valid_response, *failed_responses]
    ) == [(5, at(1), None, 2, at(9), 2, 2)]
    assert status_of(spark, failed_responses) == [(5, at(1), None, None, None, None, 2)]


def test_status_accepts_empty_rates_and_returns_nulls_without_polls(spark):
    assert status_of(spark, [quoted(1, {}, at(0), status=500)]) == [
        (1, at(0), 500, 1, at(0), 0, 0)
    ]
    assert status_of(spark, []) == [(None,) * 6 + (0,)]


@pytest.mark.parametrize("n_failed", [0, 31, 40])
def test_preview_skips_failed_polls_and_deduplicates(spark, n_failed):
    failed_responses = [make_envelope(seq, "<html>") for seq in range(n_failed)]
    valid_responses = [snapshot(100 + i, 1, {"IDR": i}) for i in range(40)]
    preview_df = ingest.preview_responses(
        responses(spark, valid_responses[::-1] + failed_responses + valid_responses),
        n=2,
    )
    assert collect_sorted_rows(preview_df, "place", "rate", "seq") == [
        (1, 0.0, 100),
        (2, 1.0, 101),
    ]


def test_only_quotes_fetched_after_day_end_revise_forecast(spark):
    envelopes = [
        snapshot(1, 1, {"IDR": 10, "EUR": 1}, at(0, 1)),
        snapshot(3, 2, {"IDR": 20}, at(1, seconds=-0.001)),
        snapshot(2, 2, {"IDR": 99, "EUR": 1}, at(1)),
        snapshot(4, 1, {"IDR": 30, "SGD": 2, "EUR": "n/a"}, at(1)),
    ]
    impact_df = late_quotes.compute_forecast_impact(
        payloads.quotes(responses(spark, envelopes * 2), RATES_FEED)
    )
    assert collect_sorted_rows(impact_df) == [
        (day(0), "EUR", 1, 2, 1.0, 1.0, 0.0),
        (day(0), "IDR", 2, 2, 15.0, 25.0, 10.0),
        (day(0), "SGD", 0, 1, None, 2.0, None),
    ]


@pytest.fixture
def folders(tmp_path):
    return tuple(str(tmp_path / name) for name in ("store", "hourly", "rejects"))


def test_store_rate_replaces_fallback_rate_once_available(spark, folders):
    store_root, hourly_root, rejects_root = folders
    stored_rows = [
        ("EUR", 1.0, at(0, 1), 1),
        ("EUR", 2.0, at(1, 1), 2),
        ("EUR", -1.0, at(1, 1), 3),
    ]
    store.append(observations(spark, stored_rows), store_root)
    fallback_responses = [
        quoted(7, {"EUR": 7, "SGD": 0}, at(0, 1.5)),
        quoted(8, {"EUR": 8}, at(1, 1.5)),
    ]
    responses_df = responses(
        spark, [*fallback_responses, make_envelope(9, "<html>", at(1, 2), provider="b")]
    )

    def read_published_rates():
        return collect_sorted_rows(
            publish.read_hourly_rates(spark, hourly_root),
            "hour_start",
            "source",
            "rate",
        )

    store_mtimes = get_file_mtimes(store_root)
    publish.publish_hourly_rates(responses_df, *folders)
    assert read_published_rates() == [
        (at(0, 1), "store", 1.0),
        (at(1, 1), "provider_b", 8.0),
    ]
    assert get_file_mtimes(store_root) == store_mtimes

    first_day_mtimes = get_file_mtimes(f"{hourly_root}/date={day(0)}")
    store.append(observations(spark, [("EUR", 3.0, at(1, 1), 4)]), store_root)
    publish.publish_hourly_rates(responses_df, *folders, since=day(1))
    assert read_published_rates() == [
        (at(0, 1), "store", 1.0),
        (at(1, 1), "store", 3.0),
    ]
    assert (
        first_day_mtimes
        and get_file_mtimes(f"{hourly_root}/date={day(0)}") == first_day_mtimes
    )
    assert collect_sorted_rows(
        quarantine.read_responses(spark, rejects_root), "seq"
    ) == [(9,)]


def test_publish_hourly_rates_never_overwrites_store(spark, folders, tmp_path):
    store_root, _, rejects_root = folders
    store.append(observations(spark, [("EUR", 1.0, at(0), 1)]), store_root)
    responses_df = responses(spark, [quoted(2, {"EUR": 2})])
    mtimes_before = get_file_mtimes(store_root)
    with pytest.raises(ValueError, match="apart from the store"):
        publish.publish_hourly_rates(
            responses_df, store_root, f"{store_root}/hourly", rejects_root
        )
    with pytest.raises(ValueError, match="lacks the columns"):
        publish.publish_hourly_rates(
            responses_df, str(tmp_path / "other"), store_root, rejects_root
        )
    assert get_file_mtimes(store_root) == mtimes_before


def test_publish_and_verify_raise_on_base_currency_mismatch(spark, folders):
    store.register_metadata(spark, folders[0], base="EUR")
    responses_df = responses(spark, [quoted(1, {"IDR": 2})])
    with pytest.raises(ValueError, match="has the base EUR"):
        publish.publish_hourly_rates(responses_df, *folders)
    with pytest.raises(ValueError, match="has the base EUR"):
        verify.verify(responses_df, folders[0])
