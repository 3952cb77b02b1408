"""Tests for the ingest jobs. Malformed bodies are synthetic."""

import json

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from ratelab import schemas
from ratelab.functions import times
from ratelab.jobs import ingest
from ratelab.operators import outcomes, payloads, records
from ratelab.sources import landing, quarantine, raw_zone, store
from tests.building import (
    at,
    get_file_mtimes,
    day,
    make_envelope,
    epoch,
    make_df,
    observations,
    get_physical_plan,
    responses,
    collect_sorted_rows,
)

RAW_RESPONSES = [
    make_envelope(1, {"timestamp": epoch(), "rates": {"IDR": 15400}}),
    make_envelope(
        2,
        {
            "timestamp": epoch(hours=1),
            "rates": {"IDR": 15410.5, "EUR": 0.9, "JPY": "n/a"},
        },
    ),
    make_envelope(3, {"timestamp": epoch(), "rates": {"IDR": 15405}}, status=500),
    make_envelope(4, {"timestamp": epoch(hours=17.5), "rates": {"IDR": "15420.25"}}),
    make_envelope(5, "<html>"),
    make_envelope(6, {"error": True}),
    make_envelope(7, {"timestamp": epoch(hours=2), "rates": {"EUR": 0.9}}),
    make_envelope(8, {"rates": {"IDR": 15400}}),
    make_envelope(9, {"timestamp": epoch(), "rates": {"IDR": None}}),
    make_envelope(10, {"timestamp": epoch(), "rates": {"IDR": 17000}}, base="EUR"),
]
STORED_IDR = [
    ("IDR", 15405.0, at(), day(0), 3),
    ("IDR", 15410.5, at(hours=1), day(0), 2),
    ("IDR", 15420.25, at(hours=17.5), day(0), 4),
]


def test_last_write_wins_and_rejects_record_first_failure_reason(spark, tmp_path):
    roots = f"{tmp_path}/store", f"{tmp_path}/rejects"
    assert ingest.ingest_responses(
        responses(spark, RAW_RESPONSES + RAW_RESPONSES), *roots
    ) == ["2024-01-01"]
    assert collect_sorted_rows(store.read(spark, roots[0])) == STORED_IDR
    assert collect_sorted_rows(
        quarantine.read_responses(spark, roots[1]), "seq", "reason", "body"
    ) == [
        (5, "malformed_json", "<html>"),
        (6, "missing_rates", RAW_RESPONSES[5][-1]),
        (7, "missing_symbol", RAW_RESPONSES[6][-1]),
        (8, "missing_timestamp", RAW_RESPONSES[7][-1]),
        (9, "bad_rate", RAW_RESPONSES[8][-1]),
    ]

    mtimes_before = get_file_mtimes(tmp_path)
    ingest.ingest_responses(responses(spark, RAW_RESPONSES), *roots)
    assert get_file_mtimes(tmp_path) == mtimes_before


def test_ingest_logs_accepted_and_rejected_counts(spark, tmp_path, caplog):
    with caplog.at_level("INFO", logger="ratelab"):
        responses_df = responses(spark, RAW_RESPONSES[:5])
        ingest.ingest_responses(
            responses_df, f"{tmp_path}/store", f"{tmp_path}/rejects"
        )
    assert "'accepted': 4" in caplog.text
    assert "'malformed_json': 1" in caplog.text


def test_empty_batch_has_zero_outcome_counts(spark):
    for empty_df in (
        responses(spark, []),
        responses(spark, RAW_RESPONSES).filter("false"),
    ):
        counts = outcomes.collect_batch_outcomes(
            payloads.validate_responses(empty_df, payloads.RATES_FEED)
        )
        assert counts["accepted"] == 0 and not outcomes.has_rejects(counts)


def test_invalid_entries_are_rejected_individually_without_symbol_filter(spark):
    validated_df = payloads.validate_responses(
        payloads.filter_by_base(responses(spark, RAW_RESPONSES)), payloads.RATES_FEED
    )
    assert collect_sorted_rows(
        payloads.accepted(validated_df).filter("seq = 2"), "currency"
    ) == [("EUR",), ("IDR",)]
    assert collect_sorted_rows(
        payloads.get_rejects(validated_df), "seq", "currency", "reason"
    ) == [
        (2, "JPY", "bad_rate"),
        (5, None, "malformed_json"),
        (6, None, "missing_rates"),
        (8, None, "missing_timestamp"),
        (9, "IDR", "bad_rate"),
    ]


def test_base_currency_symbols_and_timezone_are_configurable(spark, tmp_path):
    responses_df = responses(spark, RAW_RESPONSES)
    ingest.ingest_responses(
        responses_df, f"{tmp_path}/eur", f"{tmp_path}/rejects", base="EUR"
    )
    assert collect_sorted_rows(store.read(spark, f"{tmp_path}/eur"), "rate") == [
        (17000.0,)
    ]
    validated_df = payloads.validate_responses(
        payloads.filter_by_base(responses_df), payloads.RATES_FEED, ["IDR", "EUR"]
    )
    accepted_rows = collect_sorted_rows(
        payloads.accepted(validated_df, "Asia/Jakarta"), "seq", "currency", "date"
    )
    assert accepted_rows[-2:] == [(4, "IDR", day(1)), (7, "EUR", day(0))]


def test_filters_do_not_duplicate_json_parsing(spark, small_data):
    responses_df = landing.read(spark, f"{small_data}/rate_payloads.parquet")
    spark.conf.set("spark.sql.debug.maxToStringFields", "200")
    decoded_plan = get_physical_plan(payloads.decode(responses_df, payloads.RATES_FEED))
    accepted_plan = get_physical_plan(
        payloads.accepted(
            payloads.validate_responses(responses_df, payloads.RATES_FEED, ["IDR"])
        )
    )
    assert accepted_plan.count("from_json") == decoded_plan.count("from_json") > 0


def test_landing_reads_json_lines(spark, tmp_path):
    lines = (
        json.dumps(dict(zip(schemas.ENVELOPE_COLUMNS, row)), default=str)
        for row in RAW_RESPONSES
    )
    (tmp_path / "polls.json").write_text("\n".join(lines).replace("+00:00", ""))
    assert (
        collect_sorted_rows(landing.read(spark, str(tmp_path), file_format="json"))
        == RAW_RESPONSES
    )


def test_ingest_propagates_write_errors(spark, tmp_path):
    (tmp_path / "file").write_text("not a folder")
    with pytest.raises((Py4JJavaError, PySparkException)):
        ingest.ingest_responses(
            responses(spark, RAW_RESPONSES),
            f"{tmp_path}/file/store",
            f"{tmp_path}/rejects",
        )


def test_invalid_records_are_quarantined_with_reason(spark, tmp_path):
    batch = [
        (1, "EUR", 0.0, epoch()),
        (2, None, 1.0, epoch()),
        (3, "EUR", float("nan"), epoch()),
        (4, "EUR", None, None),
        (5, "EUR", 1.0, epoch() * 1000),
        (6, "EUR", 1.0, None),
    ]
    roots = f"{tmp_path}/store", f"{tmp_path}/rejects"
    for _ in range(2):
        ingest.append_records(make_df(spark, batch, schemas.QUOTE_RECORD), *roots)
    assert collect_sorted_rows(store.read(spark, roots[0]), "seq") == [(1,), (1,)]
    assert collect_sorted_rows(
        quarantine.read_records(spark, roots[1]), "seq", "reason"
    ) == [
        (2, "missing_currency"),
        (3, "bad_rate"),
        (4, "bad_rate"),
        (5, "bad_timestamp"),
        (6, "bad_timestamp"),
    ]


def test_snapshot_labels_use_given_timezone_across_session_dst_transition(spark):
    # 02:30 on 2024-03-10 falls in the session time zone's DST gap.
    epochs = [0, epoch(68, hours=19.5), times.MAX_EPOCH_SECONDS - 7 * 3600, -1, 2**62]
    batch_df = make_df(
        spark, [(n, "EUR", 1.0, s) for n, s in enumerate(epochs)], schemas.QUOTE_RECORD
    )
    labelled_df = records.cast_to_observations(batch_df, "Asia/Jakarta").select(
        "seq",
        col("date").cast("string"),
        times.snapshot_label("timestamp", "Asia/Jakarta"),
    )
    assert collect_sorted_rows(labelled_df) == [
        (0, "1970-01-01", "1970-01-01/07-00-00"),
        (1, "2024-03-10", "2024-03-10/02-30-00"),
        (2, "9999-12-31", "9999-12-31/23-59-59"),
        (3, None, None),
        (4, None, None),
    ]


def test_conversions_are_deduplicated_across_loads(spark, tmp_path):
    first, second = (
        make_envelope(
            seq, {"conversion_rates": {"EUR": 0.9, "JPY": None}}, provider="b"
        )
        for seq in (1, 2)
    )
    raw_root, processed_root, rejects_root = (
        f"{tmp_path}/{name}" for name in ("raw", "processed", "rejects")
    )
    ingest.load_conversions(
        responses(spark, [first, first]), raw_root, processed_root, rejects_root
    )
    mtimes_before = get_file_mtimes(tmp_path)
    ingest.load_conversions(
        responses(spark, [first, second]), raw_root, processed_root, rejects_root
    )

    assert mtimes_before.items() <= get_file_mtimes(tmp_path).items()
    assert all(name.endswith(".snappy.parquet") for name in get_file_mtimes(tmp_path))
    assert collect_sorted_rows(
        store.read(spark, processed_root), "seq", "currency"
    ) == [(1, "EUR"), (2, "EUR")]
    assert collect_sorted_rows(raw_zone.read(spark, raw_root), "seq") == [
        (1,),
        (1,),
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(
        quarantine.read_responses(spark, rejects_root), "seq"
    ) == [(1,), (2,)]


def test_replay_includes_late_arrivals_and_overwrites_only_requested_dates(
    spark, tmp_path
):
    raw_root = f"{tmp_path}/raw"
    store_root = f"{tmp_path}/store"
    archived_responses = [
        make_envelope(1, {"timestamp": epoch(1), "rates": {"EUR": 0.91}}, at(40)),
        make_envelope(2, {"timestamp": epoch(2), "rates": {"EUR": 0.92}}, at(2)),
        make_envelope(3, {"timestamp": epoch(1), "rates": {"EUR": 0.5}}, provider="b"),
    ]
    raw_zone.archive(responses(spark, archived_responses), raw_root)
    store.append(
        observations(spark, [("EUR", 0.9, at(0), 0), ("JPY", 1.0, at(1), 0)]),
        store_root,
    )
    for _ in range(2):
        ingest.replay(spark, raw_root, store_root, day(1), day(1))
        assert collect_sorted_rows(store.read(spark, store_root), "date", "rate") == [
            (day(0), 0.9),
            (day(1), 0.91),
        ]
    with pytest.raises(ValueError, match="before it starts"):
        ingest.replay(spark, raw_root, store_root, day(2), day(1))


def test_deduplication_shuffles_only_duplicate_response_bodies(spark):
    responses_df = responses(spark, [make_envelope(seq, "{}") for seq in (1, 2, 2, 3)])
    deduplicated_df = payloads.deduplicate_responses(responses_df)
    assert collect_sorted_rows(deduplicated_df, "seq") == [(1,), (2,), (3,)]
    unique_plan, duplicates_plan = get_physical_plan(deduplicated_df).split("LeftAnti")
    assert "Exchange" not in unique_plan and "LeftSemi" in duplicates_plan
