"""Rate comparison and formatting expressions for the verification report."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, format_string, lit, when

from ratelab.functions.numbers import finite_or_null

# Report line fields: currency code, quoted rate, stored rate, difference.
REPORT_LINE_FORMAT = "%-8s | %8.4f | %9.4f | %9.4f"


def rate_or_zero(rate: Column) -> Column:
    """Replace a null or non-finite rate with 0 for the report."""
    return coalesce(finite_or_null(rate), lit(0.0))


def are_comparable(quoted: Column, stored: Column) -> Column:
    """Check that both rates are finite and non-zero, so their difference is meaningful."""
    return (rate_or_zero(quoted) != 0) & (rate_or_zero(stored) != 0)


def abs_difference_or_zero(quoted: Column, stored: Column) -> Column:
    """Return the absolute difference of two rates, or 0 if they are not comparable."""
    return when(are_comparable(quoted, stored), F.abs(quoted - stored)).otherwise(0.0)


def format_report_line(
    currency: Column, quoted: Column, stored: Column, difference: Column
) -> Column:
    return format_string(REPORT_LINE_FORMAT, currency, quoted, stored, difference)
