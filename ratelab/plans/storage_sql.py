"""DuckDB reference SQL for the storage queries."""

from ratelab.plans.shared_sql import OBSERVATIONS_CTE, RECORDS_CTE, latest_versions_sql

UPSERT_QUOTES = f"""
WITH {OBSERVATIONS_CTE}, {RECORDS_CTE}, writes AS (
    SELECT currency, rate, timestamp, seq, 0 AS incoming FROM obs
    UNION ALL SELECT currency, rate, timestamp, seq, 1 FROM records)
SELECT currency, rate, timestamp, timestamp::DATE AS date, seq FROM writes
WHERE currency IS NOT NULL AND timestamp IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY currency, timestamp ORDER BY seq DESC, incoming DESC) = 1"""

UPSERT_CHANGES = f"""
WITH {OBSERVATIONS_CTE}, {RECORDS_CTE}, incoming AS ({latest_versions_sql("records")}), stored AS ({latest_versions_sql("obs")})
SELECT currency, timestamp,
       CASE WHEN s.seq IS NULL THEN 'insert' WHEN s.seq > i.seq THEN 'outdated'
            WHEN s.rate = i.rate THEN 'unchanged' ELSE 'update' END AS action,
       s.rate AS old_rate, i.rate AS new_rate, s.seq AS old_seq, i.seq AS new_seq
FROM incoming i LEFT JOIN stored s USING (currency, timestamp)"""

APPEND_QUOTES = f"""
WITH {RECORDS_CTE}, both_sides AS (
    SELECT date, currency, seq, true AS was_stored FROM observations
    UNION ALL SELECT date, currency, seq, false FROM records)
SELECT date, count(*) FILTER (was_stored) AS rows_before, count(*) AS rows_after,
       count(DISTINCT currency) AS n_currencies, max(seq) AS max_seq
FROM both_sides GROUP BY date"""

COMPACT_STORE = """
WITH marked AS (
    SELECT *, CASE WHEN currency IS NULL OR timestamp IS NULL
                   THEN row_number() OVER (PARTITION BY seq)
                   ELSE row_number() OVER (PARTITION BY currency, timestamp ORDER BY seq DESC)
              END = 1 AS kept
    FROM observations)
SELECT date, count(*) AS rows_before, count(*) FILTER (kept) AS rows_after,
       min(seq) FILTER (kept) AS min_seq, max(seq) FILTER (kept) AS max_seq
FROM marked GROUP BY date"""

DAILY_RECORD_COUNTS = (
    "SELECT date, count(*) AS total_records FROM observations GROUP BY date"
)

CURRENCY_HISTORY = f"""
WITH {OBSERVATIONS_CTE} SELECT currency, rate, timestamp, date FROM obs WHERE currency = 'IDR'"""

SNAPSHOT_MAPS = f"""
WITH {OBSERVATIONS_CTE}, written AS ({latest_versions_sql("obs")})
SELECT timestamp, count(*)::INT AS n_currencies, list(currency ORDER BY currency) AS codes,
       list(rate ORDER BY currency) AS rates
FROM written WHERE isfinite(rate) GROUP BY timestamp"""

CORRECTION_HISTORY = f"""
WITH {OBSERVATIONS_CTE}, writes AS (
    SELECT DISTINCT seq, currency, timestamp, rate FROM obs
    WHERE currency IS NOT NULL AND timestamp IS NOT NULL)
SELECT seq, currency, timestamp, (row_number() OVER versions)::INT AS version, rate,
       lag(rate) OVER versions AS previous_rate, lead(seq) OVER versions AS replaced_by
FROM writes WINDOW versions AS (PARTITION BY currency, timestamp ORDER BY seq)
QUALIFY count(*) OVER (PARTITION BY currency, timestamp) > 1"""
