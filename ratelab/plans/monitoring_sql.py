"""DuckDB SQL equivalents of the monitoring queries that have exact results."""

from ratelab.plans.shared_sql import (
    CLOSES_CTE,
    FEED_A_CTE,
    FEED_B_CTE,
    EFFECTIVE_RATES_CTE,
    OBSERVATIONS_CTE,
)

_POLLS_CTE = f"""{FEED_A_CTE}, {FEED_B_CTE}, polls AS (
    SELECT 'a' AS provider, seq, fetched_at, status_code, good FROM a
    UNION ALL SELECT 'b', seq, fetched_at, status_code, good FROM b)"""

_SERIES_WINDOW = "WINDOW series AS (PARTITION BY currency ORDER BY timestamp)"

POLL_HEALTH = f"""
WITH {_POLLS_CTE}
SELECT provider, fetched_at::DATE AS fetch_date, count(*) AS n_polls,
       count(*) FILTER (NOT good) AS n_failed,
       count(*) FILTER (status_code IS DISTINCT FROM 200) AS n_not_200,
       count(*) FILTER (NOT good AND status_code = 200) AS n_failed_with_200,
       (count(DISTINCT hour(fetched_at)) FILTER (good))::INT AS n_hours_served
FROM polls GROUP BY ALL"""

FETCH_OUTAGES = f"""
WITH {_POLLS_CTE}, numbered AS (
    SELECT *, row_number() OVER timeline AS place, sum(good::INT) OVER timeline AS outage,
           lead(fetched_at) OVER timeline AS next_poll
    FROM polls WINDOW timeline AS (PARTITION BY provider ORDER BY fetched_at, seq))
SELECT provider, arg_min(seq, place) AS first_seq, min(fetched_at) AS started_at,
       max(fetched_at) AS last_failed_at, count(*) AS n_failed,
       arg_max_null(next_poll, place) AS recovered_at
FROM numbered WHERE NOT good GROUP BY provider, outage"""

LATE_ARRIVALS = f"""
WITH {FEED_A_CTE}, snapshots AS (
    SELECT *, date_diff('second', timestamp, date_trunc('second', fetched_at)) AS lag,
           max(timestamp) OVER (ORDER BY seq) AS newest
    FROM a WHERE good)
SELECT timestamp::DATE AS date, count(*) AS n_payloads, count(*) FILTER (lag > 3600) AS n_late,
       count(*) FILTER (fetched_at::DATE > timestamp::DATE) AS n_after_day,
       count(*) FILTER (newest > timestamp) AS n_out_of_order, max(lag) AS max_lag_seconds
FROM snapshots GROUP BY ALL"""

STORE_QUALITY_AUDIT = f"""
WITH {OBSERVATIONS_CTE}
SELECT date, count(*) AS n_rows, count(*) - count(DISTINCT seq) AS repeated_rows,
       count(*) FILTER (currency IS NULL) AS null_currency,
       count(*) FILTER (NOT regexp_full_match(currency, '[A-Z]{{3,5}}')) AS odd_currency,
       count(*) FILTER (rate IS NULL OR NOT isfinite(rate)) AS unusable_rate,
       count(*) FILTER (isfinite(rate) AND rate <= 0) AS non_positive_rate,
       count(*) FILTER (timestamp IS NULL) AS null_timestamp,
       count(*) FILTER (date <> timestamp::DATE) AS date_mismatch
FROM obs GROUP BY date"""

MISWRITTEN_CODES = rf"""
WITH {CLOSES_CTE}, odd AS (
    SELECT *, array_to_string(
                  [chr(unicode(c) - CASE WHEN c BETWEEN 'Ａ' AND 'Ｚ' THEN 65248 ELSE 0 END)
                   FOR c IN regexp_extract_all(upper(currency), '(?s).')], '') AS plain,
           regexp_replace(plain, '^[A-Z]{{3}}/|[ \t\r\n\xA0]', '', 'g') AS bare,
           CASE WHEN regexp_full_match(bare, '[A-Z]{{3,5}}') THEN bare END AS meant
    FROM obs WHERE NOT regexp_full_match(currency, '[A-Z]{{3,5}}')),
compared AS (
    SELECT odd.currency, meant,
           CASE WHEN isfinite(rate) AND rate > 0 THEN abs(rate / close_rate - 1) END AS gap
    FROM odd LEFT JOIN closes c ON c.currency = meant AND c.date = odd.timestamp::DATE)
SELECT currency, meant, count(*) AS n_rows, count(gap) AS n_compared,
       count(*) FILTER (gap <= 0.05) AS n_agreeing
FROM compared GROUP BY currency, meant"""

SERIES_GAPS = f"""
WITH {EFFECTIVE_RATES_CTE}, pairs AS (
    SELECT currency, lag(timestamp) OVER series AS gap_start, timestamp AS gap_end
    FROM in_force {_SERIES_WINDOW})
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_seconds,
       gap_seconds // 3600 - 1 AS missed_polls
FROM pairs WHERE gap_seconds >= 7200"""

STALE_RATE_RUNS = f"""
WITH {EFFECTIVE_RATES_CTE}, marked AS (
    SELECT *, rate IS DISTINCT FROM lag(rate) OVER series AS starts,
           lead(timestamp) OVER series IS NULL AS is_last
    FROM in_force {_SERIES_WINDOW}),
runs AS (SELECT *, sum(starts::INT) OVER series AS run FROM marked {_SERIES_WINDOW})
SELECT currency, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp,
       count(*) AS n_obs, rate, bool_or(is_last) AS ongoing
FROM runs GROUP BY currency, run, rate
HAVING max(timestamp) >= min(timestamp) + INTERVAL 24 HOUR"""

RATE_SPIKES = f"""
WITH {EFFECTIVE_RATES_CTE}, triples AS (
    SELECT currency, timestamp, seq, rate, lag(rate) OVER series AS previous_rate,
           lead(rate) OVER series AS next_rate
    FROM in_force {_SERIES_WINDOW})
SELECT *, CASE WHEN rate > 1.1 * greatest(previous_rate, next_rate) THEN 'up'
               WHEN 1.1 * rate < least(previous_rate, next_rate) THEN 'down' END AS direction
FROM triples WHERE previous_rate IS NOT NULL AND next_rate IS NOT NULL AND direction IS NOT NULL"""
