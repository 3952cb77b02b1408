"""DuckDB SQL equivalents of the modelling queries that have exact results.

These queries refit every trend from individual rows, whereas Spark uses daily aggregates.
"""

from ratelab.plans.shared_sql import (
    HORIZON_CTE,
    CLOSES_CTE,
    USABLE_CTE,
    bands,
    interval_half_width_sql,
    trend_value_sql,
    lines,
    zero_below_sql,
)

_CUTOFF = "DATE '2024-03-01'"

_HOLDOUT_CTE = (
    f"held_out AS (FROM usable WHERE date BETWEEN {_CUTOFF} + 1 AND {_CUTOFF} + 30)"
)

_ERROR_TOLERANCE = "1e-9 * avg(abs(rate))"


def _build_refits_cte(table: str, start_date: str) -> str:
    """Build the ``refits`` CTE: a trend per currency and ``day``, fitted from ``start_date``."""
    return f"""days AS (
    SELECT currency, date AS day, avg(rate) AS day_mean FROM {table} GROUP BY ALL),
spans AS (
    SELECT currency, day, date, rate FROM days JOIN {table} USING (currency)
    WHERE date <= day AND date >= {start_date}),
refits AS ({lines("spans", "currency, day")})"""


def _build_trim_step_cte(step: int) -> str:
    """Build the ``kept_<step>`` CTE: refit on the previous step's rows and drop outliers."""
    previous_cte = f"kept_{step - 1}"
    return f"""fit_{step} AS MATERIALIZED ({lines(previous_cte)}),
kept_{step} AS MATERIALIZED (
    SELECT currency, date, rate FROM (
        SELECT *, abs(rate - {trend_value_sql("date")}) AS residual
        FROM {previous_cte} JOIN fit_{step} USING (currency))
    QUALIFY NOT (residual > 3 * sqrt(avg(residual ^ 2) OVER (PARTITION BY currency))
                 AND residual > 1e-6 * scale))"""


ROLLING_TREND = f"""
WITH {USABLE_CTE}, {_build_refits_cte("usable", "day - 29")}
SELECT currency, day AS date, n_obs, slope, {trend_value_sql("day + 1")} AS next_day_rate FROM refits"""

FORECAST_REVISIONS = f"""
WITH {USABLE_CTE}, {_build_refits_cte("usable", "'-infinity'::DATE")}
SELECT currency, day AS run_date, n_obs, {trend_value_sql("DATE '2024-04-15'")} AS forecasted_rate,
       lag(forecasted_rate) OVER (PARTITION BY currency ORDER BY day) AS previous_rate
FROM refits"""

TREND_DIAGNOSTICS = f"""
WITH {USABLE_CTE}, fits AS ({lines("usable")}),
residuals AS (SELECT *, rate - {trend_value_sql("date")} AS residual FROM usable JOIN fits USING (currency))
SELECT currency, n_obs, {zero_below_sql("sqrt(avg(residual ^ 2))", "1e-7 * scale")} AS rmse,
       {zero_below_sql("max(abs(residual))", "1e-7 * scale")} AS max_abs_residual,
       CASE WHEN NOT flat THEN {zero_below_sql("corr(rate, date - first_date) ^ 2", "1e-12")} END
           AS r_squared
FROM residuals GROUP BY currency, n_obs, scale, flat"""

FORECAST_BACKTEST = f"""
WITH {USABLE_CTE}, {_HOLDOUT_CTE}, training AS (FROM usable WHERE date <= {_CUTOFF}),
fits AS ({lines("training")}),
levels AS (
    SELECT currency, avg(rate) AS level FROM training JOIN fits USING (currency)
    WHERE date = last_date GROUP BY currency),
errors AS (
    SELECT *, {trend_value_sql("date")} - rate AS error
    FROM held_out JOIN fits USING (currency) JOIN levels USING (currency))
SELECT currency, n_obs AS n_train, count(*) AS n_test,
       {zero_below_sql("avg(abs(error))", _ERROR_TOLERANCE)} AS trend_mae,
       {zero_below_sql("sqrt(avg(error ^ 2))", _ERROR_TOLERANCE)} AS trend_rmse,
       {zero_below_sql("avg(error)", _ERROR_TOLERANCE)} AS trend_bias,
       {zero_below_sql("avg(abs(level - rate))", _ERROR_TOLERANCE)} AS flat_mae
FROM errors GROUP BY currency, n_obs"""

INTERVAL_COVERAGE = f"""
WITH {USABLE_CTE}, {_HOLDOUT_CTE}, training AS (FROM usable WHERE date <= {_CUTOFF}), {bands("training")},
cases AS (
    SELECT currency, rate - {trend_value_sql("date")} AS residual,
           {interval_half_width_sql("date")} + 1e-9 * scale AS reach
    FROM held_out JOIN bands USING (currency))
SELECT currency, count(*) AS n_test, count(*) FILTER (residual < -reach) AS n_below,
       count(*) FILTER (residual > reach) AS n_above,
       avg((abs(residual) <= reach)::INT) AS coverage
FROM cases GROUP BY currency"""

FORECAST_ERROR_BY_HORIZON = f"""
WITH {USABLE_CTE}, positive AS (FROM usable WHERE rate > 0), {_build_refits_cte("positive", "'-infinity'::DATE")}
SELECT (later.day - refits.day)::INT AS horizon, count(*) AS n_cases,
       avg(abs({trend_value_sql("later.day")} - later.day_mean) / later.day_mean) AS trend_error,
       avg(abs(origin.day_mean - later.day_mean) / later.day_mean) AS flat_error
FROM refits JOIN days origin USING (currency, day)
JOIN days later ON later.currency = refits.currency AND later.day - refits.day BETWEEN 1 AND 30
GROUP BY ALL"""

SELECT_HISTORY_LENGTH = f"""
WITH {USABLE_CTE}, {_HOLDOUT_CTE},
history AS (
    FROM usable, (VALUES (1), (7), (30), (90)) lengths(days)
    WHERE date <= {_CUTOFF} AND date > {_CUTOFF} - days),
fits AS ({lines("history", "currency, days")}),
trials AS (
    SELECT currency, days, avg(abs({trend_value_sql("date")} - rate)) AS error, {_ERROR_TOLERANCE} AS noise
    FROM held_out JOIN fits USING (currency) GROUP BY currency, days),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY currency) AS n,
           error - min(error) OVER (PARTITION BY currency) <= noise AS good_enough
    FROM trials)
SELECT currency, n::INT AS n_candidates, days AS history_days, {zero_below_sql("error", "noise")} AS mae
FROM ranked WHERE good_enough QUALIFY row_number() OVER (PARTITION BY currency ORDER BY days) = 1"""

ROBUST_TREND = f"""
WITH {USABLE_CTE}, kept_0 AS (FROM usable), {", ".join(map(_build_trim_step_cte, range(1, 11)))},
fit_11 AS ({lines("kept_10")}),
sizes AS ({" UNION ".join(f"SELECT currency, n_obs FROM fit_{step}" for step in range(1, 12))}),
start AS (SELECT currency, n_obs AS n_start, last_date AS end_date FROM fit_1)
SELECT currency, n_start AS n_obs, fit_11.n_obs AS n_kept,
       (SELECT count(*) - 1 FROM sizes WHERE sizes.currency = start.currency)::INT AS n_rounds,
       end_date AS last_date, slope, {trend_value_sql("end_date + 30")} AS day_30_rate
FROM start JOIN fit_11 USING (currency)"""

SMOOTHED_FORECAST = f"""
WITH RECURSIVE {CLOSES_CTE}, {HORIZON_CTE},
spans AS MATERIALIZED (
    SELECT currency, min(date) AS first_date, max(date) AS last_date,
           arg_min(close_rate, date) AS first_close
    FROM closes GROUP BY currency),
states(currency, day, last_date, level, trend) AS (
    SELECT currency, first_date, last_date, first_close, 0::DOUBLE FROM spans
    UNION ALL
    SELECT s.currency, day + 1, last_date,
           level + trend + 0.5 * coalesce(close_rate - (level + trend), 0),
           trend + 0.05 * coalesce(close_rate - (level + trend), 0)
    FROM states s LEFT JOIN closes c ON c.currency = s.currency AND c.date = day + 1
    WHERE day < last_date)
SELECT currency, day + h AS date, level + h * trend AS forecasted_rate
FROM states, ahead WHERE day = last_date"""
