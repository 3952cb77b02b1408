"""DuckDB SQL equivalents of the market queries that have exact results."""

from ratelab.plans.shared_sql import (
    CLOSES_CTE,
    FEED_A_CTE,
    FEED_B_CTE,
    EFFECTIVE_RATES_CTE,
    RETURNS_CTE,
    WATCHLIST_SQL,
)

DAILY_BARS = f"""
WITH {EFFECTIVE_RATES_CTE}
SELECT currency, timestamp::DATE AS date, arg_min(rate, timestamp) AS open_rate,
       max(rate) AS high_rate, min(rate) AS low_rate, arg_max(rate, timestamp) AS close_rate,
       avg(rate) AS mean_rate, count(*) AS n_obs
FROM in_force GROUP BY ALL"""

TIME_WEIGHTED_RATES = f"""
WITH {EFFECTIVE_RATES_CTE}, spells AS (
    SELECT currency, rate, timestamp AS since,
           lead(timestamp, 1, 'infinity') OVER (PARTITION BY currency ORDER BY timestamp) AS until
    FROM in_force),
days AS (
    SELECT currency, timestamp::DATE AS date, avg(rate) AS mean_rate FROM in_force GROUP BY ALL),
parts AS (
    SELECT *, (epoch_us(least(until, date + INTERVAL 1 DAY))
               - epoch_us(greatest(since, date::TIMESTAMP))) / 1e6 AS seconds
    FROM days JOIN spells USING (currency) WHERE since < date + INTERVAL 1 DAY AND until > date)
SELECT currency, date, sum(rate * seconds) / sum(seconds) AS weighted_rate, mean_rate,
       sum(seconds) AS covered_seconds
FROM parts GROUP BY currency, date, mean_rate"""

MONTHLY_RATES = f"""
WITH {CLOSES_CTE}, months AS (
    SELECT currency, date_trunc('month', date)::DATE AS month_start, count(*)::INT AS n_days,
           avg(close_rate) AS average_rate, max(date) AS closing_date,
           arg_max(close_rate, date) AS closing_rate
    FROM closes GROUP BY ALL)
SELECT m.*, m.closing_rate / p.closing_rate - 1 AS month_change
FROM months m LEFT JOIN months p
  ON p.currency = m.currency AND p.month_start = m.month_start - INTERVAL 1 MONTH"""

DAILY_FILLED_RATES = f"""
WITH {CLOSES_CTE}, calendar AS (
    SELECT currency,
           unnest(generate_series(min(date), (SELECT max(date) FROM closes), INTERVAL 1 DAY))::DATE
               AS date
    FROM closes GROUP BY currency)
SELECT d.currency, d.date, close_rate AS rate, (d.date - c.date)::INT AS age_days
FROM calendar d ASOF JOIN closes c ON c.currency = d.currency AND d.date >= c.date"""

ROLLING_VOLATILITY = f"""
WITH {RETURNS_CTE}
SELECT m.currency, m.date, m.close_rate, m.log_return, avg(p.close_rate) AS moving_average,
       count(p.log_return)::INT AS n_returns, stddev_samp(p.log_return) AS volatility
FROM moves m JOIN moves p ON p.currency = m.currency AND m.date - p.date BETWEEN 0 AND 29
GROUP BY ALL"""

TOP_MOVERS = f"""
WITH {RETURNS_CTE}, changes AS (
    SELECT *, close_rate / previous_rate - 1 AS day_change FROM moves
    WHERE close_rate <> previous_rate)
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY abs(day_change) DESC, currency))::INT
           AS place,
       currency, previous_rate, close_rate, day_change
FROM changes QUALIFY place <= 10"""

CROSS_RATES = f"""
WITH {CLOSES_CTE}
SELECT c.date, b.currency AS base, c.currency, c.close_rate / b.close_rate AS cross_rate
FROM closes c JOIN closes b ON b.date = c.date AND b.currency <> c.currency
WHERE b.currency IN {WATCHLIST_SQL}"""

WATCHLIST_CORRELATIONS = f"""
WITH {RETURNS_CTE}
SELECT w.currency AS watched, m.currency, count(*)::INT AS n_days,
       CASE WHEN count(DISTINCT m.log_return) > 1 AND count(DISTINCT w.log_return) > 1
            THEN corr(m.log_return, w.log_return) END AS correlation
FROM moves m JOIN moves w ON w.date = m.date AND w.currency <> m.currency
WHERE w.currency IN {WATCHLIST_SQL} AND m.log_return IS NOT NULL AND w.log_return IS NOT NULL
GROUP BY w.currency, m.currency HAVING count(*) >= 20"""

_REQUEST_RATES_CTE = f"""{EFFECTIVE_RATES_CTE}, requests AS (
    SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(requested_at)) AS requested_at)
    FROM rate_requests),
answered AS (
    SELECT r.*, s.timestamp AS rate_timestamp, s.rate,
           (epoch_us(requested_at) - epoch_us(s.timestamp)) // 1000000 AS age
    FROM requests r
    ASOF LEFT JOIN in_force s ON s.currency = r.currency AND requested_at >= s.timestamp)"""

CONVERT_AMOUNTS_AS_OF = f"""
WITH {_REQUEST_RATES_CTE}
SELECT request_id, currency, rate_timestamp, rate, usd_amount * rate AS converted_amount
FROM answered"""

REQUEST_FRESHNESS = f"""
WITH {_REQUEST_RATES_CTE}
SELECT currency, count(*) AS n_requests, count(*) - count(rate) AS n_unanswered,
       count(*) FILTER (age > 86400) AS n_stale, max(age) AS max_age_seconds,
       coalesce(sum(abs(usd_amount)) FILTER (isfinite(usd_amount) AND coalesce(age > 86400, true)),
                0) AS exposed_usd
FROM answered WHERE currency IS NOT NULL AND requested_at IS NOT NULL GROUP BY currency"""

IMPLIED_USD_RATES = f"""
WITH RECURSIVE {FEED_A_CTE},
links AS MATERIALIZED (
    SELECT base, currency, rate FROM a_entries
    WHERE base IS NOT NULL AND timestamp IS NOT NULL AND rate > 0
    QUALIFY row_number() OVER (PARTITION BY base, currency ORDER BY timestamp DESC, seq DESC) = 1),
walks(currency, hops) AS (
    SELECT 'USD', 0
    UNION
    SELECT l.currency, hops + 1 FROM walks w JOIN links l ON l.base = w.currency
    WHERE hops < (SELECT count(DISTINCT base) FROM links)),
distances AS (SELECT currency, min(hops) AS hops FROM walks GROUP BY currency),
tree AS MATERIALIZED (
    SELECT d.currency, min(l.base) AS via, arg_min(l.rate, l.base) AS rate
    FROM distances d JOIN links l USING (currency)
    JOIN distances v ON v.currency = l.base AND v.hops = d.hops - 1
    GROUP BY d.currency),
implied(currency, hops, via, usd_rate) AS (
    SELECT 'USD', 0, NULL::VARCHAR, 1::DOUBLE
    UNION ALL
    SELECT t.currency, hops + 1, t.via, usd_rate * t.rate
    FROM implied i JOIN tree t ON t.via = i.currency)
SELECT * FROM implied"""

FAILOVER_HOURLY_RATES = f"""
WITH {EFFECTIVE_RATES_CTE}, {FEED_B_CTE}, candidates AS (
    SELECT currency, 'store' AS source, rate, timestamp, seq FROM in_force
    UNION ALL
    SELECT currency, 'provider_b', rate, timestamp, seq FROM b_entries
    WHERE base = 'USD' AND rate > 0)
SELECT currency, date_trunc('hour', timestamp) AS hour_start, source, rate, timestamp, seq
FROM candidates
QUALIFY row_number() OVER (
    PARTITION BY currency, hour_start
    ORDER BY source = 'store' DESC, timestamp DESC, seq DESC) = 1"""
