"""Tests for the CLI, run in-process against the test Spark session."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from ratelab import cli, schemas, workspace
from ratelab.jobs import forecast
from ratelab.sources import runs, store
from tests.building import (
    make_arrow_table,
    day,
    make_envelope,
    epoch,
    collect_sorted_rows,
)
from tests.test_ingest import RAW_RESPONSES, STORED_IDR


@pytest.fixture
def run(spark, capsys, tmp_path):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""

    def run_command(command):
        cli.main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out

    return run_command


def write_landing_file(landing_dir, rows, schema=schemas.ENVELOPE):
    landing_dir.mkdir()
    pq.write_table(make_arrow_table(rows, schema), landing_dir / "landed.parquet")


def test_ingest_forecast_and_verify(spark, run, tmp_path):
    write_landing_file(tmp_path / "a", RAW_RESPONSES)
    write_landing_file(
        tmp_path / "b",
        [make_envelope(1, {"conversion_rates": {"IDR": 15400}}, provider="b")],
    )

    assert "1 days" in run("ingest @a @store @rejects")
    assert collect_sorted_rows(store.read(spark, f"{tmp_path}/store")) == STORED_IDR
    assert "Saved" in run("forecast-day @store @runs --run-date 2024-01-01 --horizon 2")
    assert collect_sorted_rows(runs.read(spark, f"{tmp_path}/runs"), "date") == [
        (day(1),),
        (day(2),),
    ]
    assert "nothing saved" in run("forecast-day @store @runs")
    report = run("verify @store @b --watchlist IDR,EUR").splitlines()
    assert report[-2:] == [
        "IDR      | 15400.0000 | 15420.2500 |   20.2500",
        "EUR      |   0.0000 |    0.0000 |    0.0000",
    ]


def test_recovered_quote_is_counted_and_refreshes_forecast_run(run, tmp_path):
    # The rate with a decimal comma is synthetic test data.
    write_landing_file(
        tmp_path / "a",
        [
            *RAW_RESPONSES,
            make_envelope(11, {"timestamp": epoch(3), "rates": {"IDR": "1,5"}}),
        ],
    )
    run("ingest @a @store @rejects")
    assert "Saved 1 runs" in run("refresh-runs @store @runs")
    assert ["recovered", "1"] in map(
        str.split, run("recover @rejects @store @ledger").splitlines()
    )
    assert "|2024-01-04|1 " in run("count @store --by-day")
    assert "Saved 1 runs" in run("refresh-runs @store @runs")
    assert "Saved 0 runs" in run("refresh-runs @store @runs")


def test_preview_responses_writes_no_files(run, tmp_path):
    write_landing_file(tmp_path / "a", RAW_RESPONSES)
    assert "|15420.25|" in run("preview-responses @a")
    assert [path.name for path in tmp_path.iterdir()] == ["a"]


def test_stream_ingest_drains_available_landing_files(spark, run, tmp_path):
    write_landing_file(tmp_path / "a", RAW_RESPONSES)
    run("stream-ingest @a @store @rejects @checkpoint --symbols IDR --drain")
    assert collect_sorted_rows(store.read(spark, f"{tmp_path}/store")) == STORED_IDR


def test_parser_reads_options_from_args_file(tmp_path):
    (tmp_path / "service.args").write_text("--symbols=IDR,EUR\n--zone=Asia/Jakarta\n")
    args = cli.build_parser().parse_args(
        ["ingest", "a", "b", "c", f"@{tmp_path}/service.args"]
    )
    assert (args.symbols, args.zone, args.ui) == (["IDR", "EUR"], "Asia/Jakarta", False)


def test_default_run_date_is_today_in_store_timezone(spark):
    date_diff = forecast.today(spark, "+14:00") - forecast.today(spark, "-12:00")
    assert date_diff.days in (1, 2)


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf=SimpleNamespace(get=lambda key, default: default),
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_dir(cluster_session)
