"""Numeric predicates and conversions for rates."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

MAX_DOUBLE = sys.float_info.max

# The JSON number grammar (RFC 8259).
JSON_NUMBER = r"\A-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?\z"


def is_finite(value: Column) -> Column:
    """Check that a value is not NaN or infinite. Spark sorts NaN above infinity, so a range test suffices."""
    return (value >= -MAX_DOUBLE) & (value <= MAX_DOUBLE)


def is_finite_positive(value: Column) -> Column:
    """Check that a value is finite and positive, so it is safe for division and logarithms."""
    return (value > 0) & (value <= MAX_DOUBLE)


def finite_or_null(value: Column) -> Column:
    return when(is_finite(value), value)


def parse_json_number(text: Column) -> Column:
    """Parse ``text`` as a JSON number, returning null if it is invalid.

    A plain cast would also accept padding, ``NaN``, hexadecimal and suffixes such as ``1d``.
    """
    return when(text.rlike(JSON_NUMBER), text.try_cast("double"))


def zero_if_negligible(value: Column, tolerance: Column | float) -> Column:
    """Replace a value with 0 if its magnitude is below the rounding error ``tolerance``."""
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def clip(value: Column, limit: float) -> Column:
    """Clip ``value`` to the range ``[-limit, limit]``, preserving nulls."""
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)
