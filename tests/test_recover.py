"""Test recovery of quarantined records. The malformed response bodies are synthetic."""

import datetime

import pytest

from ratelab.jobs import ingest, recover
from ratelab.operators import repairs
from ratelab.sources import quarantine
from tests.building import (
    at,
    get_file_mtimes,
    day,
    make_envelope,
    epoch,
    responses,
    collect_sorted_rows,
)

HOUR_ONE = "2024-01-01T01:00:00Z"

RAW_RESPONSES = [
    make_envelope(
        1, {"timestamp": epoch(), "rates": {"IDR": 1, "EUR": "0,9", "JPY": "150,125"}}
    ),
    make_envelope(
        2,
        {
            "timestamp": epoch() * 1000 + 999,
            "rates": {"IDR": 2, "GBP": "0,75", "X": {}},
        },
    ),
    make_envelope(3, {"timestamp": HOUR_ONE, "rates": {"IDR": 3, "EUR": "0.8"}}, at(5)),
    make_envelope(4, {"timestamp": epoch(hours=1), "rates": {"IDR": 4}}),
    make_envelope(5, {"timestamp": "yesterday", "rates": {"IDR": "5,5"}}),
    make_envelope(6, "<html>"),
    make_envelope(7, {"timestamp": HOUR_ONE, "rates": {"IDR": 7}}, base="EUR"),
]


@pytest.fixture
def roots(tmp_path):
    return [f"{tmp_path}/{name}" for name in ("rejects", "store", "ledger")]


def test_recovery_upserts_repaired_quotes_without_overwriting_newer_rows(
    spark, roots, tmp_path
):
    quarantine_path, store_path, ledger_path = roots
    responses_df = responses(spark, RAW_RESPONSES + RAW_RESPONSES)
    ingest.ingest_responses(responses_df, store_path, quarantine_path, symbols=None)
    ingest.ingest_responses(
        responses_df, f"{tmp_path}/in_euros", quarantine_path, base="EUR"
    )
    counts = recover.recover_quotes(spark, *roots, symbols=None)

    assert counts == {
        "recovered": 5,
        "bad_rate": 2,
        "missing_timestamp": 1,
        "malformed_json": 1,
    }
    assert collect_sorted_rows(
        recover.read_with_recovered_flag(spark, store_path, ledger_path).drop("date")
    ) == [
        ("EUR", 0.8, at(hours=1), 3, True),
        ("EUR", 0.9, at(), 1, True),
        ("GBP", 0.75, at(), 2, True),
        ("IDR", 2.0, at(), 2, True),
        ("IDR", 4.0, at(hours=1), 4, False),
    ]
    attempts_df = quarantine.read_attempts(spark, ledger_path).filter("seq IN (2, 5)")
    assert collect_sorted_rows(attempts_df, "seq", "currency", "reason", "repairs") == [
        (2, "GBP", "recovered", "milliseconds,decimal_comma"),
        (2, "IDR", "recovered", "milliseconds"),
        (2, "X", "bad_rate", None),
        (5, None, "missing_timestamp", None),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    assert recover.recover_quotes(spark, *roots, symbols=None) == counts
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_recovery_filters_by_symbol_and_start_date(spark, roots):
    quarantine_path, store_path, ledger_path = roots
    assert recover.recover_quotes(spark, *roots) == {}
    ingest.ingest_responses(
        responses(spark, RAW_RESPONSES), store_path, quarantine_path, symbols=["EUR"]
    )
    assert recover.recover_quotes(spark, *roots, symbols=["EUR"], since=day(5)) == {
        "recovered": 1
    }
    assert collect_sorted_rows(
        recover.read_with_recovered_flag(spark, store_path, ledger_path),
        "currency",
        "seq",
    ) == [("EUR", 3)]


def test_repairs_only_epoch_millis_iso_timestamps_and_decimal_commas(spark):
    unix_epoch, leap_day = (
        datetime.datetime.fromtimestamp(n, at().tzinfo) for n in (0, epoch(59))
    )
    time_cases = dict.fromkeys(
        [10**12 - 1, 10**13, -(10**12), 1.7e12, str(epoch()), f"{epoch()}000"]
    )
    time_cases |= dict.fromkeys(
        ["2023-02-29T00:00:00Z", "2024-01-01T24:00:00Z", "1969-12-31T23:59:59Z"]
    )
    time_cases |= dict.fromkeys(
        ["2024-01-01T23:59:60Z", "2024-01-01 01:00:00Z", "2024-1-01T01:00:00Z"]
    )
    time_cases |= dict.fromkeys(
        [HOUR_ONE[:-1], f"{HOUR_ONE}\n", HOUR_ONE.replace("Z", "+00:00"), None]
    )
    time_cases |= {"1970-01-01T00:00:00Z": unix_epoch, "2024-02-29T00:00:00Z": leap_day}
    rate_cases = dict.fromkeys(
        ["1,000", "-1,5", "1,", ",5", "1,2,3", "1.0,5", " 1,5", "1,5\n", "١,٥"]
    )
    rate_cases |= {"9" * 400 + ",5": None, "007,50": 7.5, "12,5000": 12.5, "0,0": 0.0}
    bodies = [
        {"timestamp": timestamp, "rates": {"A": "1,5"}} for timestamp in time_cases
    ]
    bodies += [{"timestamp": epoch(), "rates": {"A": rate}} for rate in rate_cases]
    quarantined_df = responses(
        spark, [make_envelope(*seq_and_body) for seq_and_body in enumerate(bodies)]
    )

    attempts_df = repairs.attempt(
        quarantined_df.selectExpr("*", "'bad_rate' AS reason")
    )
    _, actual_times, actual_rates = zip(
        *collect_sorted_rows(attempts_df, "seq", "timestamp", "rate")
    )
    assert list(actual_times[: len(time_cases)]) == list(time_cases.values())
    assert list(actual_rates[len(time_cases) :]) == list(rate_cases.values())
