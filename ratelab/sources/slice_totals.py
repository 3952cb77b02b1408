"""Incrementally maintained rate counts and sums per currency and time slice of a store.

The table is partitioned like the store. Each partition has a marker with the fingerprint of the
store files its totals were computed from. A file listing is therefore enough to detect stale totals
after a batch, an interruption at any point, or a write by another job.
"""

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from ratelab import schemas
from ratelab.operators import trend
from ratelab.sources import files, slices, store
from ratelab.sources.files import Location
from ratelab.sources.slices import Layout, Slice

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("date", slices.SLICE_COLUMN)


def refresh_totals(layout: Layout, root: str, days: Collection[str]) -> DataFrame:
    """Return slice totals for the given days of the layout, reusing those of unchanged slices.

    Totals are not saved for single-slice days, as there are no other slices to avoid rescanning.
    """
    single_slice_days = [day for day in days if len(layout.starts[day]) == 1]
    totals = _totals(layout, layout.slices(single_slice_days))
    if remaining_slices := layout.slices(days) - layout.slices(single_slice_days):
        return totals.unionByName(_load_saved_totals(layout, root, remaining_slices))
    return totals


def _load_saved_totals(
    layout: Layout, root: str, time_slices: Collection[Slice]
) -> DataFrame:
    spark = layout.store.spark
    totals_layout = Layout(Location(spark, root), True, layout.starts)
    markers = {
        s: totals_layout.folder(s) / f"_of-{layout.stamp([s])}" for s in time_slices
    }
    if stale := [s for s in time_slices if not markers[s].exists()]:
        log.info("%s: totalling %d of %d slices", root, len(stale), len(time_slices))
        totals = _totals(layout, stale).unionByName(_build_zero_totals(spark, stale))
        files.replace_partitions(totals, root, PARTITION_COLUMNS)
        files.touch_all(markers[s] for s in stale)
    paths = (totals_layout.folder(s).path for s in time_slices)
    return files.read(spark, schemas.SLICE_TOTAL, *paths, basePath=root).filter(
        "n_obs > 0"
    )


def _totals(layout: Layout, time_slices: Collection[Slice]) -> DataFrame:
    return trend.aggregate_rate_totals(
        trend.usable(store.read_slices(layout, time_slices)), PARTITION_COLUMNS
    )


def _build_zero_totals(
    spark: SparkSession, time_slices: Collection[Slice]
) -> DataFrame:
    """Build a placeholder row per slice, so slices with no usable rates are still overwritten."""
    values = ", ".join(
        f"(NULL, 0L, 0D, DATE '{day}', {start})" for day, start in time_slices
    )
    return spark.sql(
        f"VALUES {values} AS zeros(currency, n_obs, rate_sum, {', '.join(PARTITION_COLUMNS)})"
    )
