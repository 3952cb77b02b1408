"""Tests for linear trend forecasts and the jobs that write them."""

import math
import random

import pytest
from pyspark.ml.regression import LinearRegression
from pyspark.sql.functions import col, xxhash64

from ratelab import schemas
from ratelab.jobs import forecast
from ratelab.operators import refits, robust, trend
from ratelab.sources import files, runs, store, tables
from tests.building import (
    at,
    get_file_mtimes,
    day,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    make_series_df,
)

POINTS = {
    "EUR": [(0, 1), (1, 1.5), (2, 2)],
    "GBP": [(1, 10), (4, 4)],
    "IDR": [(0, 10), (0, 20), (0, 60)],
    "JPY": [(0, 0), (0, 0), (1, 11), (2, 0)],
    "SGD": [(3, 7)],
}
UNUSABLE_ROWS = [
    (None, 1.0, at(-9), day(-9), 100),
    ("EUR", 1.0, at(-9), None, 101),
    ("EUR", None, at(-9), day(-9), 102),
    ("EUR", math.nan, at(-9), day(-9), 103),
    ("CHF", math.inf, at(-9), day(-9), 104),
]


@pytest.fixture(scope="module")
def history(spark):
    return make_series_df(spark, POINTS).unionByName(
        make_df(spark, UNUSABLE_ROWS, schemas.OBSERVATION)
    )


@pytest.fixture(scope="module")
def store_root(history, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("store"))
    store.append(history, root)
    return root


def test_trend_models_share_origin_and_weight_rows_equally(history):
    models_df = trend.with_origin(trend.fit(trend.usable(history)))
    assert collect_sorted_rows(
        models_df, "currency", "origin_date", "last_day", "slope", "intercept"
    ) == [
        ("EUR", day(0), 2, pytest.approx(0.5), pytest.approx(1)),
        ("GBP", day(0), 4, pytest.approx(-2), pytest.approx(12)),
        ("IDR", day(0), 0, 0, 30),
        ("JPY", day(0), 2, pytest.approx(1), pytest.approx(2)),
        ("SGD", day(0), 3, 0, 7),
    ]


def test_forecast_starts_after_last_date_of_series_and_is_not_clamped(history):
    forecast_rows = collect_sorted_rows(
        trend.extrapolate(trend.fit(trend.usable(history))).filter("currency = 'GBP'")
    )
    assert forecast_rows == [
        (day(n), "GBP", pytest.approx(12 - 2 * n)) for n in range(5, 35)
    ]


def test_trend_fit_matches_mllib_linear_regression(spark):
    rng = random.Random(3)
    noisy_points = [
        (n := rng.randrange(90), 15_000 + 3 * n + rng.gauss(0, 40)) for _ in range(500)
    ]
    df = make_series_df(
        spark, {"IDR": noisy_points, "ONE": [(7, 2), (7, 4)], "JPY": POINTS["JPY"]}
    )
    coefficients = collect_sorted_rows(
        trend.with_origin(trend.fit(df)), "currency", "slope", "intercept"
    )
    for currency, slope, intercept in coefficients:
        training_df = trend.build_feature_vectors(df).filter(
            col("currency") == currency
        )
        model = LinearRegression().fit(training_df)
        assert slope == pytest.approx(model.coefficients[0], rel=1e-9, abs=1e-9)
        assert intercept == pytest.approx(model.intercept, rel=1e-9)


def test_merged_partial_fits_match_full_fit(spark, small_data):
    df = trend.usable(tables.read(spark, small_data, "observations"))
    partial_fits_df = trend.fit(
        df.withColumn("part", xxhash64("seq") > 0), ["currency", "part"]
    )
    for full_fit, merged_fit in zip(
        collect_sorted_rows(trend.fit(df)),
        collect_sorted_rows(trend.merge_partial_fits(partial_fits_df)),
        strict=True,
    ):
        assert merged_fit[:6] == full_fit[:6]
        assert merged_fit[6:] == pytest.approx(
            full_fit[6:], rel=1e-8, abs=1e-12 * abs(full_fit[7])
        )


def test_forecast_uses_one_scan_and_one_shuffle_for_all_series(spark, small_data):
    df = trend.usable(tables.read(spark, small_data, "observations"))
    plan = get_physical_plan(trend.extrapolate(trend.fit(df)))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        1,
        0,
    )
    assert "ReadSchema: struct<currency:string,rate:double,date:date>" in plan


def test_constant_and_exactly_linear_series_have_zero_width_intervals(spark):
    points = {
        "PEG": [(n, 0.1) for n in range(7)],
        "LINE": [(n, n / 8) for n in range(7)],
    }
    for _, _, rate, lower, upper in collect_sorted_rows(
        refits.intervals(make_series_df(spark, points))
    ):
        assert lower == rate == upper


def test_outlier_trimming_stops_at_max_refits(spark):
    outliers = [(5, 10.0**power) for power in range(2, 7)]
    df = make_series_df(
        spark, {"EUR": [(n % 11, 1 + n % 11) for n in range(66)] + outliers}
    )
    columns = ("n_obs", "n_kept", "n_refits")
    assert collect_sorted_rows(
        robust.fit_trimmed_trend(df, max_refits=2), *columns
    ) == [(71, 69, 2)]
    converged = collect_sorted_rows(
        robust.fit_trimmed_trend(df), *columns, "line.slope"
    )
    assert converged == [(71, 66, 5, pytest.approx(1))]


def test_forecast_raises_on_horizon_below_one(spark, store_root, tmp_path):
    with pytest.raises(ValueError, match="at least 1"):
        forecast.forecast_history(spark, store_root, str(tmp_path), horizon=0)
    with pytest.raises(ValueError, match="at least 1"):
        forecast.forecast_days(spark, store_root, str(tmp_path), [day(99)], horizon=0)


def test_rerun_overwrites_trend_forecast_unless_input_has_no_series(
    spark, store_root, tmp_path
):
    output_path = f"{tmp_path}/forecast"
    assert forecast.forecast_history(spark, store_root, output_path)
    assert forecast.forecast_history(spark, store_root, output_path, horizon=2)
    assert not forecast.forecast_history(spark, f"{tmp_path}/nowhere", output_path)
    assert files.read_table(spark, output_path, schemas.FORECAST).count() == 2 * len(
        POINTS
    )


def test_daily_run_overwrites_only_its_own_partition(spark, store_root, tmp_path):
    runs_root = f"{tmp_path}/runs"
    assert (
        forecast.forecast_days(spark, store_root, runs_root, [day(-9), day(50)]) == []
    )
    assert not (tmp_path / "runs").exists()

    forecast.forecast_days(spark, store_root, runs_root, [day(0), day(4)], horizon=1)
    forecast.forecast_days(
        spark, store_root, runs_root, [day(0)], horizon=1, currencies=["IDR"]
    )
    forecast.forecast_days(spark, store_root, runs_root, [day(4)], currencies=[])
    assert collect_sorted_rows(runs.read(spark, runs_root)) == [
        (day(0), day(1), "IDR", 30),
        (day(4), day(5), "GBP", 4),
    ]


def test_backfill_writes_only_missing_runs(spark, store_root, tmp_path):
    runs_root = str(tmp_path)
    assert forecast.backfill(spark, store_root, runs_root, before=day(2)) == [
        "2024-01-01",
        "2024-01-02",
    ]
    initial_mtimes = get_file_mtimes(runs_root)
    assert forecast.backfill(spark, store_root, runs_root) == [
        "2024-01-03",
        "2024-01-04",
        "2024-01-05",
    ]
    backfilled_mtimes = get_file_mtimes(runs_root)
    assert initial_mtimes.items() < backfilled_mtimes.items()
    assert forecast.backfill(spark, store_root, runs_root) == []
    assert get_file_mtimes(runs_root) == backfilled_mtimes


def test_backfill_does_not_read_partitions_with_existing_runs(spark, tmp_path):
    source_root = f"{tmp_path}/store"
    runs_root = f"{tmp_path}/runs"
    store.append(make_series_df(spark, {"EUR": [(0, 1)]}), source_root)
    assert forecast.backfill(spark, source_root, runs_root) == ["2024-01-01"]
    store.append(make_series_df(spark, {"EUR": [(1, 2)]}), source_root)
    # Deliberately invalid Parquet, so reading this partition would fail.
    (tmp_path / f"store/date={day(0)}/part-0.parquet").write_bytes(b"no footer here")
    assert forecast.backfill(spark, source_root, runs_root) == ["2024-01-02"]


def test_models_update_incrementally_from_saved_state(spark, store_root, tmp_path):
    saved_path = f"{tmp_path}/saved"
    updated_path = f"{tmp_path}/updated"
    forecast.fit_models(spark, store_root, saved_path)
    forecast.update_models(
        make_series_df(spark, {"SGD": [(5, 11)], "NEW": [(-1, 2)]}),
        saved_path,
        updated_path,
    )
    models_df = forecast.read_models(spark, updated_path).filter(
        "currency IN ('NEW', 'SGD')"
    )
    assert collect_sorted_rows(
        models_df, "currency", "n_obs", "origin_date", "slope", "intercept"
    ) == [
        ("NEW", 1, day(-1), 0, 2),
        ("SGD", 2, day(-1), pytest.approx(2), pytest.approx(-1)),
    ]
