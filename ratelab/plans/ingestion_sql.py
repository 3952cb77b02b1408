"""DuckDB reference SQL for the ingestion queries."""

from ratelab.plans.shared_sql import (
    FEED_A_CTE,
    FEED_B_CTE,
    INGESTED_CTE,
    LATEST_QUOTES_CTE,
    RECORDS_CTE,
    latest_versions_sql,
    trend_value_sql,
    lines,
)

INGEST_RATES = f"WITH {INGESTED_CTE} SELECT * FROM ingested WHERE currency = 'IDR'"

INGEST_ALL_SYMBOLS = f"WITH {INGESTED_CTE} SELECT * FROM ingested"

INGEST_FORECAST_VERIFY = f"""
WITH {INGESTED_CTE}, {LATEST_QUOTES_CTE}, fits AS ({lines("ingested")}),
latest AS (SELECT currency, arg_max(rate, timestamp) AS stored_rate FROM ingested GROUP BY ALL)
SELECT currency, n_obs, stored_rate, quotes.rate AS quoted_rate,
       abs(quoted_rate - stored_rate) AS difference, last_date + 30 AS forecast_date,
       {trend_value_sql("last_date + 30")} AS forecasted_rate
FROM fits JOIN latest USING (currency) LEFT JOIN quotes USING (currency)"""

QUARANTINE_PAYLOADS = f"""
WITH {FEED_A_CTE}
SELECT a.seq, a.fetched_at, status_code, body,
       CASE WHEN document IS NULL THEN 'malformed_json'
            WHEN rates IS NULL THEN 'missing_rates'
            WHEN e.currency IS NULL THEN 'missing_symbol'
            WHEN a.timestamp IS NULL THEN 'missing_timestamp'
            WHEN e.rate IS NULL THEN 'bad_rate' END AS reason
FROM a LEFT JOIN a_entries e ON e.seq = a.seq AND e.currency = 'IDR'
WHERE a.base = 'USD' AND reason IS NOT NULL"""

# ``lenient``: every entry of a USD response, with its timestamp and rate after any repairs.
_LENIENT_PARSE_CTE = rf"""{FEED_A_CTE}, times AS (
    SELECT seq, timestamp AS strict_time, m.value ->> '$' AS text,
           CASE WHEN epoch BETWEEN 1000000000000 AND 9999999999999
                THEN make_timestamp(epoch // 1000 * 1000000) END AS from_millis,
           try_strptime(text, '%Y-%m-%dT%H:%M:%SZ') AS parsed,
           CASE WHEN strftime(parsed, '%Y-%m-%dT%H:%M:%SZ') = text AND year(parsed) >= 1970
                THEN parsed END AS from_text
    FROM a LEFT JOIN (FROM a_members WHERE key = 'timestamp') m USING (seq)
    WHERE base = 'USD' AND rates IS NOT NULL),
lenient AS (
    SELECT seq, currency, coalesce(strict_time, from_millis, from_text) AS timestamp,
           CASE WHEN regexp_full_match(v.text, '[0-9]+,([0-9][0-9]?|[0-9]{{4,}})')
                THEN nullif(try_cast(replace(v.text, ',', '.') AS DOUBLE), 'inf') END AS from_comma,
           coalesce(e.rate, from_comma) AS rate,
           concat_ws(',', CASE WHEN from_millis IS NOT NULL THEN 'milliseconds' END,
                     CASE WHEN from_text IS NOT NULL THEN 'iso_time' END,
                     CASE WHEN from_comma IS NOT NULL THEN 'decimal_comma' END) AS repairs
    FROM times LEFT JOIN (a_entries e JOIN a_values v USING (seq, currency)) USING (seq))"""

RECOVER_QUARANTINED_QUOTES = f"""
WITH {_LENIENT_PARSE_CTE}, quotes AS (
    SELECT currency, rate, timestamp, timestamp::DATE AS date, seq, repairs <> '' AS recovered
    FROM lenient WHERE rate IS NOT NULL)
{latest_versions_sql("quotes")}"""

RECOVERY_OUTCOMES = f"""
WITH {_LENIENT_PARSE_CTE}, ledger AS (
    SELECT seq, CASE WHEN timestamp IS NOT NULL THEN currency END AS code,
           CASE WHEN timestamp IS NULL THEN 'missing_timestamp'
                WHEN currency IS NULL THEN 'missing_symbol'
                WHEN rate IS NULL THEN 'bad_rate' ELSE 'recovered' END AS reason,
           CASE WHEN reason = 'recovered' THEN repairs END AS taken
    FROM lenient
    WHERE timestamp IS NULL OR repairs <> '' OR (currency IS NOT NULL AND rate IS NULL)
    UNION ALL
    SELECT seq, NULL, if(document IS NULL, 'malformed_json', 'missing_rates'), NULL
    FROM a WHERE base = 'USD' AND rates IS NULL)
SELECT reason, taken AS repairs, count(DISTINCT seq) AS n_responses, count(code) AS n_entries
FROM ledger GROUP BY ALL"""

APPEND_CONVERSIONS = f"""
WITH {FEED_B_CTE}
SELECT fetched_at::DATE AS date, currency, count(*) AS n_rows, min(rate) AS min_rate,
       max(rate) AS max_rate, max(fetched_at) AS last_timestamp
FROM b_entries WHERE base = 'USD' AND rate IS NOT NULL GROUP BY ALL"""

ARCHIVE_RAW_PAYLOADS = """
SELECT provider, make_timestamp(epoch_us(fetched_at))::DATE AS fetch_date, count(*) AS n_rows,
       count(DISTINCT seq) AS n_payloads, count(*) - count(body) AS n_null_bodies,
       sum(coalesce(strlen(body), 0))::BIGINT AS body_bytes,
       min(seq) AS min_seq, max(seq) AS max_seq
FROM (FROM rate_payloads UNION ALL FROM conversion_payloads) GROUP BY ALL"""

REPLAY_RAW_ZONE = f"""
WITH {INGESTED_CTE}
SELECT * FROM ingested WHERE date BETWEEN DATE '2024-02-01' AND DATE '2024-02-29'"""

DECODE_RATES = (
    f"WITH {FEED_A_CTE} SELECT seq, base, timestamp, currency, rate FROM a_entries"
)

DECODE_CONVERSIONS = (
    f"WITH {FEED_B_CTE} SELECT seq, base, fetched_at, currency, rate FROM b_entries"
)

REBASE_CONVERSIONS = f"""
WITH {FEED_B_CTE}
SELECT e.seq, e.base, e.fetched_at, e.currency, e.rate / usd.rate AS usd_rate
FROM b_entries e JOIN b_entries usd ON usd.seq = e.seq AND usd.currency = 'USD'
WHERE e.base <> 'USD' AND e.rate > 0 AND usd.rate > 0"""

TYPE_QUOTE_RECORDS = """
WITH typed AS (
    SELECT * REPLACE (CASE WHEN timestamp BETWEEN 0 AND 253402300799
                           THEN make_timestamp(timestamp * 1000000) END AS timestamp)
    FROM quote_records)
SELECT seq, currency, rate, timestamp, (timestamp + INTERVAL 7 HOUR)::DATE AS date,
       strftime(timestamp + INTERVAL 7 HOUR, '%Y-%m-%d/%H-%M-%S') AS snapshot_label
FROM typed"""

PREVIEW_BATCH = f"""
WITH {RECORDS_CTE}
SELECT (row_number() OVER (ORDER BY seq))::INT AS place, * FROM records QUALIFY place <= 20"""

PREVIEW_RESPONSES = f"""
WITH {INGESTED_CTE}
SELECT (row_number() OVER (ORDER BY seq))::INT AS place, * FROM usd_quotes
WHERE currency = 'IDR' QUALIFY place <= 20"""
