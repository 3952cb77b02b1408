"""CTEs and SQL fragments shared by the DuckDB query modules.

Timestamps are normalized to naive UTC here, so no query depends on DuckDB's session time zone.
"""

WATCHLIST_SQL = "('EUR', 'GBP', 'JPY', 'IDR', 'SGD')"

OBSERVATIONS_CTE = """obs AS (
    SELECT * REPLACE (make_timestamp(epoch_us(timestamp)) AS timestamp) FROM observations)"""

RECORDS_CTE = """records AS (
    SELECT currency, rate, make_timestamp(timestamp * 1000000) AS timestamp,
           make_timestamp(timestamp * 1000000)::DATE AS date, seq
    FROM quote_records
    WHERE currency IS NOT NULL AND isfinite(rate) AND timestamp BETWEEN 0 AND 253402300799)"""

USABLE_CTE = f"""{OBSERVATIONS_CTE}, usable AS (
    SELECT * FROM obs WHERE currency IS NOT NULL AND date IS NOT NULL AND isfinite(rate))"""

HORIZON_CTE = "ahead AS (SELECT range::INT AS h FROM range(1, 31))"


def latest_versions_sql(table: str, keys: str = "currency, timestamp") -> str:
    return f"""SELECT * FROM {table} WHERE currency IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY seq DESC) = 1"""


EFFECTIVE_RATES_CTE = f"""{OBSERVATIONS_CTE}, written AS ({latest_versions_sql("obs")}), in_force AS (
    SELECT currency, timestamp, rate, seq FROM written WHERE isfinite(rate) AND rate > 0)"""

CLOSES_CTE = f"""{EFFECTIVE_RATES_CTE}, closes AS (
    SELECT currency, timestamp::DATE AS date, arg_max(rate, timestamp) AS close_rate
    FROM in_force GROUP BY ALL)"""

RETURNS_CTE = f"""{CLOSES_CTE}, moves AS (
    SELECT c.*, p.close_rate AS previous_rate, ln(c.close_rate / p.close_rate) AS log_return
    FROM closes c LEFT JOIN closes p ON p.currency = c.currency AND p.date = c.date - 1)"""


def lines(table: str, keys: str = "currency") -> str:
    """Build a query fitting a least-squares line per key; evaluate with ``trend_value_sql``."""
    return f"""SELECT {keys}, count(*) AS n_obs, min(date) AS first_date, max(date) AS last_date,
        avg(date - DATE '2024-01-01') AS mean_x, avg(abs(rate)) AS scale,
        min(date) = max(date) OR min(rate) = max(rate) AS flat,
        CASE WHEN min(rate) = max(rate) THEN min(rate) ELSE avg(rate) END AS mean_y,
        CASE WHEN flat THEN 0 ELSE regr_slope(rate, date - DATE '2024-01-01') END AS raw_slope,
        CASE WHEN abs(raw_slope) < 1e-10 * scale THEN 0 ELSE raw_slope END AS slope
    FROM {table} GROUP BY {keys}"""


def trend_value_sql(date: str) -> str:
    return f"(mean_y + raw_slope * (({date}) - DATE '2024-01-01' - mean_x))"


def bands(table: str) -> str:
    """Build the ``bands`` CTE: trend fits with enough data for a prediction interval.

    Evaluate the interval with ``interval_half_width_sql``.
    """
    return f"""band_lines AS ({lines(table)}), spreads AS (
    SELECT currency, sum((rate - {trend_value_sql("date")}) ^ 2) AS sse,
           sum((date - DATE '2024-01-01' - mean_x) ^ 2) AS sxx
    FROM {table} JOIN band_lines USING (currency) GROUP BY currency),
bands AS (
    FROM band_lines JOIN spreads USING (currency) WHERE n_obs >= 3 AND first_date < last_date)"""


def interval_half_width_sql(date: str) -> str:
    leverage = f"1 / n_obs + (({date}) - DATE '2024-01-01' - mean_x) ^ 2 / sxx"
    return f"(1.96 * sqrt(sse / (n_obs - 2)) * sqrt(1 + {leverage}))"


def zero_below_sql(value: str, tolerance: str) -> str:
    return f"CASE WHEN abs({value}) < {tolerance} THEN 0 ELSE {value} END"


def _build_feed_ctes(name: str, table: str, rates_key: str, timestamp_expr: str) -> str:
    """Build CTEs ``<name>`` (one row per poll) and ``<name>_entries`` (per poll and currency)."""
    return rf"""{name}_bodies AS MATERIALIZED (
    SELECT *, CASE WHEN json_valid(body) THEN
                  CASE WHEN json_type(body) = 'OBJECT' THEN body::JSON END END AS document
    FROM (SELECT DISTINCT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
          FROM {table})),
{name}_members AS MATERIALIZED (
    SELECT seq, m.key, m.type, m.value FROM {name}_bodies, json_each(document) m
    WHERE m.key IN ('timestamp', '{rates_key}')
    QUALIFY row_number() OVER (PARTITION BY seq, m.key ORDER BY m.id DESC) = 1),
{name} AS MATERIALIZED (
    SELECT b.*, r.value AS rates, try_cast(t.value::VARCHAR AS BIGINT) AS epoch,
           {timestamp_expr} AS timestamp, rates IS NOT NULL AND timestamp IS NOT NULL AS good
    FROM {name}_bodies b
    LEFT JOIN {name}_members r ON r.seq = b.seq AND r.key = '{rates_key}' AND r.type = 'OBJECT'
    LEFT JOIN {name}_members t
      ON t.seq = b.seq AND t.key = 'timestamp' AND t.type IN ('BIGINT', 'UBIGINT')),
{name}_values AS (
    SELECT seq, base, fetched_at, timestamp, e.key AS currency, e.value ->> '$' AS text
    FROM {name}, json_each(rates) e
    QUALIFY row_number() OVER (PARTITION BY seq, e.key ORDER BY e.id DESC) = 1),
{name}_entries AS (
    SELECT * EXCLUDE (text),
           CASE WHEN regexp_full_match(text, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS rate
    FROM {name}_values)"""


FEED_A_CTE = _build_feed_ctes(
    "a",
    "rate_payloads",
    "rates",
    "CASE WHEN epoch BETWEEN 0 AND 253402300799 THEN make_timestamp(epoch * 1000000) END",
)
FEED_B_CTE = _build_feed_ctes(
    "b", "conversion_payloads", "conversion_rates", "b.fetched_at"
)

INGESTED_CTE = f"""{FEED_A_CTE}, usd_quotes AS (
    SELECT currency, rate, timestamp, timestamp::DATE AS date, seq
    FROM a_entries WHERE base = 'USD' AND rate IS NOT NULL AND timestamp IS NOT NULL),
ingested AS ({latest_versions_sql("usd_quotes")})"""

LATEST_QUOTES_CTE = f"""{FEED_B_CTE}, quotes AS (
    SELECT currency, rate FROM b_entries
    WHERE seq = (SELECT max(seq) FROM b WHERE base = 'USD' AND good))"""

LATEST_STORED_CTE = f"""{OBSERVATIONS_CTE}, latest AS (
    SELECT currency, rate, timestamp, date, seq FROM obs
    QUALIFY row_number() OVER (
        PARTITION BY currency ORDER BY timestamp DESC NULLS LAST, seq DESC) = 1)"""

QUOTED_AND_STORED_CTE = f"""{LATEST_QUOTES_CTE}, {LATEST_STORED_CTE}, sides AS (
    SELECT coalesce(q.currency, s.currency) AS currency,
           q.currency IS NOT NULL AS is_quoted, s.currency IS NOT NULL AS is_stored,
           q.rate AS quoted_rate, CASE WHEN isfinite(s.rate) THEN s.rate END AS stored_rate
    FROM quotes q FULL JOIN (FROM latest WHERE currency IS NOT NULL) s USING (currency)),
watchlist AS (
    FROM (VALUES (0, 'EUR'), (1, 'GBP'), (2, 'JPY'), (3, 'IDR'), (4, 'SGD'))
         w(position, currency))"""

COMPARISON_COLUMNS_SQL = """coalesce(quoted_rate, 0) AS quoted_rate, coalesce(stored_rate, 0) AS stored_rate,
    CASE WHEN quoted_rate <> 0 AND stored_rate <> 0 THEN abs(quoted_rate - stored_rate)
         ELSE 0 END AS difference,
    coalesce(quoted_rate <> 0 AND stored_rate <> 0, false) AS comparable"""


def build_provider_closes_ctes(period: str) -> str:
    """Build ``closes_a`` and ``closes_b``: each provider's last positive USD rate per period."""
    close_ctes = (
        f"""closes_{provider} AS (
    SELECT currency, {period} AS period, rate AS rate_{provider} FROM {provider}_entries
    WHERE base = 'USD' AND rate > 0 AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY currency, period ORDER BY timestamp DESC, seq DESC) = 1)"""
        for provider in "ab"
    )
    return ", ".join((FEED_A_CTE, FEED_B_CTE, *close_ctes))
