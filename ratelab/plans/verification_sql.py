"""DuckDB reference SQL for the verification queries that have exact results."""

from ratelab.plans.shared_sql import (
    COMPARISON_COLUMNS_SQL,
    FEED_A_CTE,
    FEED_B_CTE,
    EFFECTIVE_RATES_CTE,
    INGESTED_CTE,
    LATEST_STORED_CTE,
    LATEST_QUOTES_CTE,
    OBSERVATIONS_CTE,
    QUOTED_AND_STORED_CTE,
    USABLE_CTE,
    latest_versions_sql,
    build_provider_closes_ctes,
)


def _format_decimal_sql(column: str, width: int) -> str:
    text_expr = f"round({column}::VARCHAR::DECIMAL(38, 20), 4)::VARCHAR"
    return f"repeat(' ', {width} - length({text_expr})) || {text_expr}"


VERIFY_STORE = f"""
WITH {QUOTED_AND_STORED_CTE}
SELECT position, currency, {COMPARISON_COLUMNS_SQL} FROM watchlist LEFT JOIN sides USING (currency)"""

REPORT_LINES = f"""
SELECT position, concat_ws(' | ', rpad(currency, 8, ' '), {_format_decimal_sql("quoted_rate", 8)},
                           {_format_decimal_sql("stored_rate", 9)},
                           {_format_decimal_sql("difference", 9)}) AS line
FROM ({VERIFY_STORE})"""

RECONCILE_ALL_CURRENCIES = f"""
WITH {QUOTED_AND_STORED_CTE}
SELECT currency, quoted_rate, stored_rate,
       CASE WHEN NOT is_stored THEN 'quoted_only' WHEN NOT is_quoted THEN 'stored_only'
            WHEN quoted_rate <> 0 AND stored_rate <> 0 THEN 'compared'
            ELSE 'not_comparable' END AS status,
       CASE WHEN status = 'compared' THEN abs(quoted_rate - stored_rate) END AS difference,
       difference / abs(quoted_rate) AS relative_difference
FROM sides"""

RECONCILE_WATCHLISTS = f"""
WITH {QUOTED_AND_STORED_CTE}, watched AS (
    SELECT list_id, (generate_subscripts(codes, 1) - 1)::INT AS position, unnest(codes) AS currency
    FROM watchlists)
SELECT list_id, position, currency, {COMPARISON_COLUMNS_SQL} FROM watched LEFT JOIN sides USING (currency)"""

RECONCILE_AS_OF = f"""
WITH {EFFECTIVE_RATES_CTE}, {FEED_B_CTE}, matched AS (
    SELECT q.currency, abs(q.rate - s.rate) / s.rate AS gap,
           (epoch_us(q.fetched_at) - epoch_us(s.timestamp)) // 1000000 AS age
    FROM (FROM b_entries WHERE base = 'USD' AND rate > 0) q
    ASOF LEFT JOIN in_force s ON s.currency = q.currency AND q.fetched_at >= s.timestamp)
SELECT currency, count(*) AS n_quotes, count(gap) AS n_matched, avg(gap) AS mean_gap,
       max(gap) AS max_gap, max(age) AS max_age_seconds
FROM matched GROUP BY currency"""

PROVIDER_GAP_DAILY = f"""
WITH {build_provider_closes_ctes("timestamp::DATE")}
SELECT currency, period AS date, rate_a, rate_b, (rate_b - rate_a) / rate_a AS relative_gap
FROM closes_a JOIN closes_b USING (currency, period)"""

STORE_COMPLETENESS = f"""
WITH {INGESTED_CTE}, {OBSERVATIONS_CTE}, stored AS ({latest_versions_sql("obs")})
SELECT i.date, count(*) AS n_quotes, count(*) - count(s.seq) AS n_missing,
       count(s.seq) FILTER (s.rate IS DISTINCT FROM i.rate) AS n_different
FROM ingested i LEFT JOIN stored s USING (currency, timestamp) GROUP BY i.date"""

CROSS_BASE_CONSISTENCY = f"""
WITH {FEED_A_CTE}, {EFFECTIVE_RATES_CTE}, other_bases AS (FROM a_entries WHERE base <> 'USD' AND rate IS NOT NULL),
direct AS ({latest_versions_sql("other_bases", "base, currency, timestamp")}),
gaps AS (
    SELECT d.base, d.currency, d.timestamp - INTERVAL 3601 SECOND AS too_old,
           CASE WHEN d.currency = 'USD' THEN 1 WHEN c.timestamp > too_old THEN c.rate END
               / CASE WHEN b.timestamp > too_old THEN b.rate END AS implied,
           abs(d.rate / implied - 1) AS gap
    FROM direct d
    ASOF LEFT JOIN in_force c ON c.currency = d.currency AND d.timestamp >= c.timestamp
    ASOF LEFT JOIN in_force b ON b.currency = d.base AND d.timestamp >= b.timestamp
    WHERE d.rate > 0)
SELECT base, currency, count(*) AS n_quotes, count(gap) AS n_checked, avg(gap) AS mean_gap,
       max(gap) AS max_gap
FROM gaps GROUP BY base, currency"""

PROVIDER_CHECK = f"""
WITH {FEED_B_CTE}, counts AS (
    SELECT seq, count(*) AS n_codes, count(rate) AS n_rates FROM b_entries GROUP BY seq)
SELECT seq, fetched_at, status_code,
       CASE WHEN good THEN coalesce(n_codes, 0)::INT END AS quote_count,
       CASE WHEN good THEN coalesce(n_rates, 0)::INT END AS usable_count
FROM b LEFT JOIN counts USING (seq)"""

COVERAGE_COUNTS = f"""
WITH {LATEST_QUOTES_CTE}, stored AS (SELECT DISTINCT currency FROM observations)
SELECT (SELECT count(*) FROM quotes) AS quoted_currencies,
       (SELECT count(*) FROM stored) AS stored_currencies,
       (SELECT count(*) FROM quotes JOIN stored USING (currency)) AS shared_currencies"""

STORE_PROFILE = """
SELECT (SELECT count(*) FROM observations) AS total_records,
       (SELECT count(*) FROM (SELECT DISTINCT date FROM observations)) AS unique_dates,
       (SELECT count(*) FROM (SELECT DISTINCT currency FROM observations)) AS unique_currencies"""

NEWEST_RATES = f"""
WITH {OBSERVATIONS_CTE}
SELECT (row_number() OVER (ORDER BY timestamp DESC NULLS LAST, seq DESC))::INT AS place,
       currency, rate, timestamp, seq
FROM obs QUALIFY place <= 5"""

LATEST_RATES = f"WITH {LATEST_STORED_CTE} SELECT * FROM latest"

SERIES_CATALOG = f"""
WITH {USABLE_CTE}
SELECT currency, count(*) AS n_obs, count(DISTINCT date) AS n_days,
       (SELECT min(date) FROM usable) AS origin_date, min(date) AS first_date,
       max(date) AS last_date, (max(date) - (SELECT min(date) FROM usable))::INT AS last_day,
       ((SELECT max(date) FROM usable) - max(date))::INT AS days_behind
FROM usable GROUP BY currency"""

LATEST_POLL_STATUS = f"""
WITH {FEED_B_CTE}, polls AS (FROM b WHERE base = 'USD'),
newest AS (FROM polls ORDER BY seq DESC LIMIT 1),
used AS (FROM polls WHERE good ORDER BY seq DESC LIMIT 1)
SELECT (SELECT seq FROM newest) AS seq, (SELECT fetched_at FROM newest) AS fetched_at,
       (SELECT status_code FROM newest) AS status_code, (SELECT seq FROM used) AS used_seq,
       (SELECT fetched_at FROM used) AS used_fetched_at,
       (SELECT len(list_distinct(json_keys(rates)))::INT FROM used) AS used_quote_count,
       (SELECT count(*) FROM polls p
        WHERE NOT EXISTS (FROM used u WHERE u.seq >= p.seq)) AS n_failed_since"""
