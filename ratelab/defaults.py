"""Default configuration. Jobs and operators accept each setting as a parameter."""

# Currencies stored by the hourly ingest, and the time zone of the store's date partitions.
BASE_CURRENCY = "USD"
SYMBOLS = ("IDR",)
TIME_ZONE = "UTC"

# Currencies shown in the verification report, in report order.
WATCHLIST = ("EUR", "GBP", "JPY", "IDR", "SGD")

# Forecast horizon in days, and row limits for the latest-rows and preview listings.
HORIZON_DAYS = 30
LATEST_ROWS = 5
PREVIEW_ROWS = 20

# Trigger intervals for the streaming jobs.
INGEST_INTERVAL = "1 hour"
FORECAST_INTERVAL = "24 hours"
