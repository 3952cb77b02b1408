"""DuckDB reference SQL for the forecasting queries."""

from ratelab.plans.shared_sql import (
    HORIZON_CTE,
    FEED_A_CTE,
    INGESTED_CTE,
    OBSERVATIONS_CTE,
    RECORDS_CTE,
    USABLE_CTE,
    WATCHLIST_SQL,
    bands,
    interval_half_width_sql,
    latest_versions_sql,
    trend_value_sql,
    lines,
    zero_below_sql,
)

_FITS_CTE = f"{USABLE_CTE}, {HORIZON_CTE}, fits AS ({lines('usable')})"

_RUNS_CTE = f"""{USABLE_CTE}, {HORIZON_CTE}, levels AS (
    SELECT date AS run_date, currency, avg(rate) AS forecasted_rate FROM usable GROUP BY ALL),
runs AS (SELECT run_date, run_date + h AS date, currency, forecasted_rate FROM levels, ahead)"""

FORECAST_TREND = f"""
WITH {_FITS_CTE}
SELECT last_date + h AS date, currency, {trend_value_sql("last_date + h")} AS forecasted_rate
FROM fits, ahead"""

FORECAST_DAY = f"WITH {_RUNS_CTE} SELECT * FROM runs WHERE run_date = DATE '2024-03-28'"

FORECAST_BACKFILL = f"""
WITH {_RUNS_CTE}
SELECT run_date, currency, run_date + 1 AS first_date, run_date + 30 AS last_date,
       30::BIGINT AS n_rows, forecasted_rate
FROM levels"""

RERUN_FORECAST = f"""
WITH {_RUNS_CTE}, rerun AS (FROM runs WHERE run_date = DATE '2024-03-28' AND currency IN {WATCHLIST_SQL})
FROM runs WHERE run_date = DATE '2024-03-27'
UNION ALL FROM rerun
UNION ALL FROM runs WHERE run_date = DATE '2024-03-28' AND NOT EXISTS (FROM rerun)"""

REFRESHED_RUNS = f"""
WITH {OBSERVATIONS_CTE}, {RECORDS_CTE}, incoming AS ({latest_versions_sql("records")}), stored AS ({latest_versions_sql("obs")}),
merged AS (
    SELECT currency, timestamp::DATE AS run_date,
           s.seq IS NULL OR i.seq > s.seq OR (i.seq = s.seq AND i.rate IS DISTINCT FROM s.rate)
               AS is_change,
           if(is_change, i.rate, s.rate) AS rate
    FROM incoming i FULL JOIN stored s USING (currency, timestamp)
    QUALIFY bool_or(is_change) OVER (PARTITION BY run_date))
SELECT run_date, currency, run_date + 1 AS first_date, run_date + 30 AS last_date,
       30::BIGINT AS n_rows, avg(rate) AS forecasted_rate
FROM merged WHERE isfinite(rate) GROUP BY run_date, currency"""

UNION_FORECASTS = f"""
SELECT 'day' AS method, date, currency, forecasted_rate FROM ({FORECAST_DAY})
UNION ALL SELECT 'trend', date, currency, forecasted_rate FROM ({FORECAST_TREND})"""

FORECAST_PAIRS = f"""
WITH {FEED_A_CTE}, {HORIZON_CTE},
quotes AS (
    SELECT *, timestamp::DATE AS date FROM a_entries WHERE base IS NOT NULL AND rate IS NOT NULL),
written AS ({latest_versions_sql("quotes", "base, currency, timestamp")}),
fits AS ({lines("written", "base, currency")})
SELECT base, currency, last_date + h AS date, {trend_value_sql("last_date + h")} AS forecasted_rate
FROM fits, ahead"""

FORECAST_INTERVALS = f"""
WITH {USABLE_CTE}, {HORIZON_CTE}, {bands("usable")}
SELECT currency, last_date + h AS date, {trend_value_sql("last_date + h")} AS forecasted_rate,
       forecasted_rate - {interval_half_width_sql("last_date + h")} AS lower_rate,
       forecasted_rate + {interval_half_width_sql("last_date + h")} AS upper_rate
FROM bands, ahead"""

TRAINING_SET = f"""
WITH {USABLE_CTE}
SELECT seq, currency, min(date) OVER () AS origin_date,
       (date - origin_date)::INT AS days_since_start,
       [days_since_start::DOUBLE] AS features, rate AS label
FROM usable"""

FIT_TREND = f"""
WITH {_FITS_CTE}
SELECT currency, min(first_date) OVER () AS origin_date, n_obs,
       (last_date - origin_date)::INT AS last_day, slope,
       mean_y + slope * (origin_date - DATE '2024-01-01' - mean_x) AS intercept
FROM fits"""

UPDATE_TREND_MODELS = f"""
WITH {USABLE_CTE}, {RECORDS_CTE},
both_sides AS (
    SELECT currency, date, rate FROM usable UNION ALL SELECT currency, date, rate FROM records),
fits AS ({lines("both_sides")})
SELECT currency, n_obs, (SELECT count(*) FROM records r WHERE r.currency = fits.currency) AS n_new,
       last_date, slope, {trend_value_sql("last_date + 1")} AS next_day_rate
FROM fits"""

SCORE_REQUESTS = f"""
WITH {_FITS_CTE}
SELECT request_id, currency, target_date, (target_date - last_date)::INT AS days_ahead,
       {trend_value_sql("target_date")} AS forecasted_rate
FROM (SELECT DISTINCT * FROM rate_requests) LEFT JOIN fits USING (currency)"""

LATE_QUOTE_IMPACT = f"""
WITH {INGESTED_CTE}, in_time AS (
    FROM a_entries
    WHERE base = 'USD' AND rate IS NOT NULL AND fetched_at < timestamp::DATE + INTERVAL 1 DAY),
day_end AS (
    SELECT timestamp::DATE AS run_date, currency, count(*) AS n, avg(rate) AS day_end_rate
    FROM ({latest_versions_sql("in_time")}) GROUP BY ALL),
final AS (
    SELECT date AS run_date, currency, count(*) AS n_final, avg(rate) AS final_rate
    FROM ingested GROUP BY ALL)
SELECT run_date, currency, coalesce(n, 0) AS n_day_end, n_final, day_end_rate, final_rate,
       {zero_below_sql("final_rate - day_end_rate", "1e-7 * abs(final_rate)")} AS revision
FROM final LEFT JOIN day_end USING (run_date, currency)"""
