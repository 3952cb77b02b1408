"""DuckDB SQL equivalents of the individual pipeline steps."""

from ratelab.plans.shared_sql import (
    HORIZON_CTE,
    COMPARISON_COLUMNS_SQL,
    FEED_A_CTE,
    INGESTED_CTE,
    OBSERVATIONS_CTE,
    RECORDS_CTE,
    QUOTED_AND_STORED_CTE,
    USABLE_CTE,
    trend_value_sql,
    lines,
)

_INDEXED = f"""{USABLE_CTE}, indexed AS (
    SELECT *, min(date) OVER () AS origin_date, (date - origin_date)::INT AS days_since_start
    FROM usable)"""

_HORIZON = f"""{_INDEXED}, {HORIZON_CTE}, ends AS (
    SELECT currency, origin_date, max(days_since_start) AS last_day FROM indexed GROUP BY ALL)"""

PAYLOAD_SCAN = """
SELECT * REPLACE (make_timestamp(epoch_us(fetched_at)) AS fetched_at)
FROM (FROM rate_payloads UNION ALL FROM conversion_payloads)"""

QUOTE_LOOKUP = f"""
WITH {FEED_A_CTE}
SELECT a.seq, a.base, e.rate FROM a LEFT JOIN a_entries e ON e.seq = a.seq AND e.currency = 'IDR'"""

SELECT_SYMBOLS = f"WITH {INGESTED_CTE} SELECT * FROM usd_quotes WHERE currency = 'IDR'"

NUMERIC_CASTS = f"""
WITH {FEED_A_CTE}
SELECT seq, currency, rate FROM a_entries"""

EPOCH_TO_TIMESTAMP = """
SELECT seq, q.timestamp AS epoch,
       CASE WHEN epoch BETWEEN 0 AND 253402300799 THEN make_timestamp(epoch * 1000000) END
           AS timestamp
FROM quote_records q"""

TYPED_OBSERVATIONS = f"WITH {RECORDS_CTE} SELECT * FROM records"

OBSERVATION_DATE = f"WITH {OBSERVATIONS_CTE} SELECT seq, timestamp, date, timestamp::DATE AS zone_date FROM obs"

SNAPSHOT_LABEL = f"""
WITH {OBSERVATIONS_CTE}
SELECT timestamp, count(*) AS n_rows, strftime(timestamp, '%Y-%m-%d/%H-%M-%S') AS snapshot_label
FROM obs GROUP BY timestamp"""

SCAN_STORE = (
    f"WITH {OBSERVATIONS_CTE} SELECT currency, rate, timestamp, date, seq FROM obs"
)

SCAN_DAY = f"{SCAN_STORE} WHERE date = DATE '2024-03-28'"

PROJECT_COLUMNS = (
    f"WITH {OBSERVATIONS_CTE} SELECT currency, rate, timestamp, date FROM obs"
)

RUN_DATE = f"""
WITH {USABLE_CTE}
SELECT date AS run_date, seq, currency, rate FROM usable WHERE date = DATE '2024-03-28'"""

DISTINCT_CURRENCIES = f"WITH {USABLE_CTE} SELECT DISTINCT currency FROM usable"

ORIGIN_DATE = f"WITH {USABLE_CTE} SELECT min(date) AS origin_date FROM usable"

ATTACH_ORIGIN = f"WITH {_INDEXED} SELECT seq, currency, date, origin_date FROM indexed"

DAY_INDEX = (
    f"WITH {_INDEXED} SELECT DISTINCT date, origin_date, days_since_start FROM indexed"
)

DERIVE_COLUMNS = (
    f"WITH {USABLE_CTE} SELECT seq, 'USD' AS base, currency, rate AS label FROM usable"
)

ASSEMBLE_FEATURES = f"""
WITH {_INDEXED}
SELECT seq, currency, days_since_start::DOUBLE AS feature, rate AS label FROM indexed"""

LAST_DAY_INDEX = f"WITH {_HORIZON} SELECT currency, last_day FROM ends"

FORECAST_HORIZON = f"""
WITH {_HORIZON} SELECT currency, last_day + h AS days_since_start FROM ends, ahead"""

INDEX_TO_DATE = f"""
WITH {_HORIZON}
SELECT currency, last_day + h AS days_since_start, origin_date + days_since_start AS date
FROM ends, ahead"""

SCORE_TREND = f"""
WITH {USABLE_CTE}, fits AS ({lines("usable")})
SELECT seq, currency, date, rate, {trend_value_sql("date")} AS forecasted_rate
FROM usable JOIN fits USING (currency)"""

COUNT_RECORDS = "SELECT count(*) AS total_records FROM observations"

COUNT_DATES = (
    "SELECT count(*) AS unique_dates FROM (SELECT DISTINCT date FROM observations)"
)

COUNT_CURRENCIES = """
SELECT count(*) AS unique_currencies FROM (SELECT DISTINCT currency FROM observations)"""

WATCHLIST_LOOKUP = f"""
WITH {QUOTED_AND_STORED_CTE}
SELECT position, currency, quoted_rate, stored_rate
FROM watchlist LEFT JOIN sides USING (currency)"""

_REPORTED = f"WITH {QUOTED_AND_STORED_CTE}, reported AS (SELECT currency, {COMPARISON_COLUMNS_SQL} FROM sides)"

DEFAULT_ZERO = f"{_REPORTED} SELECT currency, quoted_rate, stored_rate FROM reported"

GUARDED_ABS_DIFF = f"{_REPORTED} SELECT currency, difference, comparable FROM reported"
