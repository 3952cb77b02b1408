"""DuckDB batch SQL equivalents of the streaming queries' final results."""

from ratelab.plans.shared_sql import (
    FEED_A_CTE,
    INGESTED_CTE,
    OBSERVATIONS_CTE,
    RECORDS_CTE,
    USABLE_CTE,
    WATCHLIST_SQL,
    latest_versions_sql,
    trend_value_sql,
    lines,
    build_provider_closes_ctes,
)

_WRITTEN = f"{RECORDS_CTE}, written AS ({latest_versions_sql('records')})"

STREAM_INGEST = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

STREAM_INGEST_OUTCOMES = f"""
WITH {FEED_A_CTE}, judged AS (
    SELECT seq, CASE WHEN document IS NULL THEN 'malformed_json'
                     WHEN rates IS NULL THEN 'missing_rates'
                     WHEN timestamp IS NULL THEN 'missing_timestamp'
                     WHEN seq IN (SELECT seq FROM a_entries WHERE rate IS NULL)
                     THEN 'partly_accepted' END AS outcome
    FROM a WHERE base = 'USD')
SELECT outcome, count(seq) AS n_reported, count(seq) AS n_quarantined
FROM (SELECT unnest(['partly_accepted', 'malformed_json', 'missing_rates', 'missing_symbol',
                     'missing_timestamp', 'bad_rate']) AS outcome)
LEFT JOIN judged USING (outcome) GROUP BY outcome"""

STREAM_FORECAST = f"""
WITH {_WRITTEN}
SELECT date AS run_date, currency, date + 1 AS first_date, date + 30 AS last_date,
       30::BIGINT AS n_rows, avg(rate) AS forecasted_rate
FROM written GROUP BY date, currency"""

STREAM_LATEST_RATES = f"""
WITH {RECORDS_CTE}
SELECT currency, rate, timestamp, seq FROM records
QUALIFY row_number() OVER (PARTITION BY currency ORDER BY timestamp DESC, seq DESC) = 1"""

STREAM_TREND_MODELS = f"""
WITH {USABLE_CTE}, fits AS ({lines("usable")})
SELECT currency, n_obs, first_date, last_date, slope, {trend_value_sql("last_date + 30")} AS day_30_rate
FROM fits"""

STREAM_HOURLY_BARS = f"""
WITH {_WRITTEN}
SELECT currency, date_trunc('hour', timestamp) AS hour_start, arg_min(rate, timestamp) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate, arg_max(rate, timestamp) AS close_rate,
       count(*) AS n_obs
FROM written GROUP BY ALL"""

STREAM_RECONCILE = f"""
WITH {build_provider_closes_ctes("date_trunc('hour', timestamp)")}, hours AS (
    SELECT currency, period AS hour_start, rate_a, rate_b, abs(rate_a - rate_b) AS difference
    FROM closes_a FULL JOIN closes_b USING (currency, period))
SELECT * FROM hours WHERE currency IN {WATCHLIST_SQL}"""

STREAM_STORE_PROFILE = f"""
WITH {OBSERVATIONS_CTE}
SELECT date, count(*) AS total_records,
       count(DISTINCT currency) + max((currency IS NULL)::INT) AS unique_currencies,
       max(timestamp) AS newest_timestamp
FROM obs GROUP BY date"""
