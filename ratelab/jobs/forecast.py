"""Batch jobs that forecast rates from a store and maintain the fitted trend models."""

import datetime
import logging
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp

from ratelab import defaults, schemas
from ratelab.functions.times import local_day
from ratelab.operators import trend
from ratelab.sources import files, runs, slice_totals, store
from ratelab.sources.keyed import KeyedTable
from ratelab.workspace import cached, checkpoint

log = logging.getLogger(__name__)


def today(spark: SparkSession, zone: str = defaults.TIME_ZONE) -> datetime.date:
    """Return the current date in the store's time zone, used as the default run date."""
    return spark.range(1).select(local_day(current_timestamp(), zone)).first()[0]


def forecast_days(
    spark: SparkSession,
    store_root: str,
    runs_root: str,
    run_dates: Collection[store.Day],
    horizon: int = defaults.HORIZON_DAYS,
    currencies: Sequence[str] | None = None,
) -> list[str]:
    """Compute and save a daily forecast for each run date, using only that day's data.

    A single-day fit has zero slope, so the forecast is the day's mean. A run overwrites the previous
    one for its date, unless it has no series. Returns the run dates that were saved. The job fails
    if any file for those dates is missing a column.
    """
    df = store.read(spark, store_root, run_dates)
    if currencies is not None:
        df = df.filter(col("currency").isin(list(currencies)))
    return _save_runs(trend.fit_daily_levels(trend.usable(df)), runs_root, horizon)


def refresh_daily_forecasts(
    spark: SparkSession,
    store_root: str,
    runs_root: str,
    run_dates: Collection[store.Day] | None = None,
    horizon: int = defaults.HORIZON_DAYS,
) -> list[str]:
    """Recompute the stale runs among ``run_dates`` (all dates by default) and return the dates saved.

    Daily means are derived from per-time-slice totals stored alongside the runs, so only changed
    slices are read from the store. No other job may write to the store concurrently.
    """
    candidate_dates = (
        store.list_partition_dates(spark, store_root)
        if run_dates is None
        else run_dates
    )
    dates = {str(day) for day in candidate_dates if day is not None}
    layout = store.prepare_write_layout(spark, store_root, dates)
    fingerprints = {
        day: f"{layout.stamp(layout.slices([day]))}-{horizon}" for day in dates
    }
    stale_dates = runs.find_stale_runs(spark, runs_root, fingerprints)
    totals_df = slice_totals.refresh_totals(
        layout, runs.get_totals_path(runs_root), stale_dates
    )
    saved_dates = _save_runs(
        trend.fit_levels_from_totals(totals_df), runs_root, horizon
    )
    runs.record_sources(
        spark, runs_root, {day: fingerprints[day] for day in saved_dates}
    )
    return saved_dates


def backfill(
    spark: SparkSession,
    store_root: str,
    runs_root: str,
    horizon: int = defaults.HORIZON_DAYS,
    before: datetime.date | None = None,
) -> list[str]:
    """Backfill every stored date that has no run in a single pass, and return the dates saved.

    ``before`` is an exclusive upper bound, useful for skipping a day that is still incomplete. If
    the store is partitioned by date, files in the other partitions are not listed.
    """
    completed_dates = runs.list_completed_runs(spark, runs_root)
    partition_dates = store.list_partition_dates(spark, store_root)
    missing_dates = (
        set(partition_dates) - {None, *completed_dates} if partition_dates else None
    )
    df = store.read(spark, store_root, missing_dates).filter(
        ~store.build_date_filter(completed_dates)
    )
    if before is not None:
        df = df.filter(col("date") < before)
    return _save_runs(trend.fit_daily_levels(trend.usable(df)), runs_root, horizon)


def forecast_history(
    spark: SparkSession,
    store_root: str,
    output: str,
    horizon: int = defaults.HORIZON_DAYS,
) -> bool:
    """Forecast each currency's trend from its full history, overwriting the previous output.

    Returns False and leaves the output unchanged if the store has no usable rows.
    """
    trend.validate_horizon(horizon)
    models_df = checkpoint(trend.fit(trend.usable(store.read(spark, store_root))))
    if models_df.isEmpty():
        return False
    files.replace_table(trend.extrapolate(models_df, horizon), output)
    return True


def fit_models(spark: SparkSession, store_root: str, models_root: str) -> None:
    """Fit and save one linear model per currency, with the moments that ``update_models`` needs."""
    models_df = trend.fit(trend.usable(store.read(spark, store_root)))
    files.replace_table(trend.with_origin(models_df), models_root)


def update_models(
    observations_df: DataFrame, models_root: str, updated_root: str
) -> None:
    """Incrementally update saved models with a batch, without rereading the history.

    Output goes to a new directory, so a failure loses no data and a rerun cannot apply a batch twice.
    """
    if files.find_table(observations_df.sparkSession, models_root) is None:
        raise FileNotFoundError(f"there are no models at {models_root}; fit them first")
    saved_models_df = read_models(observations_df.sparkSession, models_root)
    batch_models_df = trend.fit(trend.usable(observations_df))
    updated_df = trend.merge_partial_fits(
        batch_models_df.unionByName(saved_models_df.select(*batch_models_df.columns))
    )
    files.create_table(trend.with_origin(updated_df), updated_root)


def read_models(spark: SparkSession, models_root: str) -> DataFrame:
    """Read saved models, whether written in full by a batch job or maintained in buckets by a stream."""
    return KeyedTable(spark, models_root, schemas.MODEL).read()


def _save_runs(levels_df: DataFrame, runs_root: str, horizon: int) -> list[str]:
    trend.validate_horizon(horizon)
    with cached(levels_df):
        run_dates = sorted(files.get_distinct_dates(levels_df, "run_date"))
        if run_dates:
            runs.save(levels_df, runs_root, horizon)
            log.info(
                "%s: saved %d runs up to %s", runs_root, len(run_dates), run_dates[-1]
            )
        return run_dates
