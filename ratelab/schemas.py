"""Explicit schemas for every table that the library reads or writes.

``seq`` is a row's arrival sequence number: higher values arrived later, and rows that share one are
duplicates from at-least-once delivery. It defines the last-write-wins order across a cluster.
"""

# A raw provider response, as landed.
ENVELOPE = "seq bigint, provider string, fetched_at timestamp, base string, status_code int, body string"
ENVELOPE_COLUMNS = ("seq", "provider", "fetched_at", "base", "status_code", "body")
RAW_ZONE = f"{ENVELOPE}, fetch_date date"

# A rejected response (currency is null) or entry. A response's first rejected entry has the body.
REJECT = f"{ENVELOPE}, currency string, reason string"

# The result of a recovery attempt on a rejected entry or a whole response (currency is null).
ATTEMPT = "seq bigint, currency string, rate double, timestamp timestamp, repairs string, reason string"

# An extracted quote before type conversion; timestamp is in epoch seconds.
QUOTE_RECORD = "seq bigint, currency string, rate double, timestamp bigint"
REJECTED_RECORD = f"{QUOTE_RECORD}, reason string"

# A row of the store. The legacy snapshot layout has the same columns without seq.
SNAPSHOT = "currency string, rate double, timestamp timestamp, date date"
SNAPSHOT_COLUMNS = ("currency", "rate", "timestamp", "date")
OBSERVATION = f"{SNAPSHOT}, seq bigint"
OBSERVATION_COLUMNS = (*SNAPSHOT_COLUMNS, "seq")
MIGRATED_OBSERVATION = f"{OBSERVATION}, snapshot string"

# A store row as laid out on disk: data columns, then the date and time slice partition columns.
FILED_OBSERVATION = "currency string, rate double, timestamp timestamp, seq bigint, date date, from_minute int"
SLICE_TOTAL = (
    "currency string, n_obs bigint, rate_sum double, date date, from_minute int"
)

WATCHLIST = "list_id bigint, codes array<string>"
RATE_REQUEST = (
    "request_id bigint, currency string, usd_amount double, requested_at timestamp, "
    "target_date date"
)

FORECAST = "date date, currency string, forecasted_rate double"
FORECAST_RUN = f"run_date date, {FORECAST}"

# A linear fit, with the moments needed to update it incrementally without rereading old rows.
LINE = (
    "currency string, n_obs bigint, first_date date, last_date date, min_rate double, "
    "max_rate double, mean_day double, mean_rate double, mean_abs_rate double, sxx double, "
    "sxy double, syy double, slope double"
)
MODEL = f"{LINE}, origin_date date, last_day int, intercept double"

COMPARISON = (
    "position int, currency string, quoted_rate double, stored_rate double, difference double, "
    "comparable boolean"
)
DAY_SKETCH = "date date, total_records bigint, currencies binary, timestamps binary"

# The last rate per currency and hour from the store, falling back to the second provider.
HOURLY_RATE = (
    "currency string, hour_start timestamp, source string, rate double, timestamp timestamp, "
    "seq bigint, date date"
)

# Live tables maintained by the streaming jobs.
LATEST_RATE = "currency string, rate double, timestamp timestamp, seq bigint"
HOURLY_BAR = (
    "currency string, hour_start timestamp, open_rate double, high_rate double, "
    "low_rate double, close_rate double, n_obs bigint, date date"
)
HOURLY_GAP = "currency string, hour_start timestamp, rate_a double, rate_b double, difference double"
DAILY_CURRENCY_COUNT = "date date, currency string, n_rows bigint, newest_timestamp timestamp, batch bigint"
DAY_PROFILE = "date date, total_records bigint, unique_currencies bigint, newest_timestamp timestamp"
