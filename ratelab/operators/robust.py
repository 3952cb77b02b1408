"""Fit a robust linear trend by iteratively removing outliers and refitting."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_append, col, get, greatest, lit, sqrt

from ratelab.functions import lines
from ratelab.operators import trend
from ratelab.operators.joins import LookupTable
from ratelab.workspace import checkpoint

# A row is an outlier if its residual exceeds both OUTLIER_THRESHOLD times the RMSE and
# MIN_RESIDUAL times the mean absolute rate. Residuals below the latter may be rounding error.
OUTLIER_THRESHOLD = 3.0
MIN_RESIDUAL = 1e-6
MAX_REFITS = 10

# Checkpoint the active rows once they are at most this fraction of the rows being scanned.
SET_ASIDE_FRACTION = 0.5


def fit_trimmed_trend(
    observations: DataFrame, max_refits: int = MAX_REFITS
) -> DataFrame:
    """Fit a ``line`` per currency to the rows left after iterative outlier removal.

    Also returns ``n_obs`` and ``last_date`` before trimming, ``n_kept`` and ``mean_abs_rate`` of
    the inliers, and ``n_refits``, the number of iterations that dropped rows.

    A row is an inlier if it lies within the band of every previous fit, so each refit takes one
    scan and one aggregation. Once most rows belong to converged currencies, the rest are
    checkpointed and later refits scan only those.
    """
    observations = observations.select("currency", "date", "rate")
    fits = checkpoint(
        trend.fit(observations).select(
            "currency",
            "n_obs",
            "last_date",
            lit(0).alias("n_refits"),
            lit(True).alias("unsettled"),
            *_fit_result_columns(),
            array(_inlier_band()).alias("bands"),
        )
    )

    # Every refit uses the same expressions, so Spark compiles them once.
    is_outlier = lit(False)
    for index in range(max_refits):
        is_outlier |= _is_outlier(get("bands", index))
    refit_columns = *_fit_result_columns(), _inlier_band().alias("band")
    has_dropped_rows = col("n_kept") < col("n_before")
    state_updates = {
        "n_refits": col("n_refits") + has_dropped_rows.cast("int"),
        "unsettled": has_dropped_rows,
        "bands": array_append("bands", col("band")),
    }

    converged_fits, n_scanned = [], 0
    for _ in range(max_refits):
        n_active = fits.filter("unsettled").agg(F.sum("n_kept")).first()[0]
        if not n_active:
            break
        active_fits = fits.filter("unsettled").drop("mean_abs_rate", "line")
        fit_lookup = LookupTable(
            active_fits.withColumnRenamed("n_kept", "n_before"), trend.SERIES_KEYS
        )
        inliers = (
            fit_lookup.attach(observations, "inner")
            .filter(~is_outlier)
            .select(*observations.columns)
        )
        n_scanned = n_scanned or n_active
        if n_active <= SET_ASIDE_FRACTION * n_scanned:
            observations = inliers = checkpoint(inliers)
            n_scanned = n_active
        new_fits = trend.fit(inliers).select("currency", *refit_columns)
        converged_fits.append(fits.filter(~col("unsettled")))
        refitted = new_fits.join(fit_lookup.hinted, "currency").withColumns(
            state_updates
        )
        fits = checkpoint(refitted.select(*fits.columns))
    return reduce(DataFrame.unionByName, converged_fits, fits).drop(
        "unsettled", "bands"
    )


def _fit_result_columns() -> list[Column]:
    return [
        col("n_obs").alias("n_kept"),
        col("mean_abs_rate"),
        lines.as_struct().alias("line"),
    ]


def _inlier_band() -> Column:
    """Return the fitted line with ``width``, the largest absolute residual allowed for an inlier."""
    sse = greatest(col("syy") - col("slope") * col("sxy"), lit(0.0))
    rmse = sqrt(sse / col("n_obs"))
    width = greatest(OUTLIER_THRESHOLD * rmse, MIN_RESIDUAL * col("mean_abs_rate"))
    return lines.as_struct().withField("width", width)


def _is_outlier(band: Column) -> Column:
    """Check whether the rate lies outside ``band``. False if the band is null (not fitted yet)."""
    residual = col("rate") - lines.predict_rate("date", band)
    return band.isNotNull() & (F.abs(residual) > band["width"])
