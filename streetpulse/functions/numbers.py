"""Parsing and validation for numbers that the feeds send as strings."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, when

# Spark's cast is more permissive: it also accepts "1d", "0x1p3" and "NaN".
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)
_DIGITS_PATTERN = r"\A[0-9]++\z"


def is_finite(number: Column) -> Column:
    """Check whether ``number`` is neither infinite nor NaN."""
    return F.abs(number) <= sys.float_info.max


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, returning null if invalid and infinity on overflow."""
    return when(text.rlike(_DECIMAL_PATTERN), text.try_cast("double"))


def is_digits(text: Column) -> Column:
    """Check whether ``text`` is non-empty and contains only ASCII digits."""
    return text.rlike(_DIGITS_PATTERN)


def parse_status_code(text: Column) -> Column:
    """Parse digits as a bigint, returning 0 for other strings and null for null or overflow."""
    return when(is_digits(text), text.try_cast("bigint")).when(text.isNotNull(), 0)


def to_millimetres(metres: Column) -> Column:
    """Convert a length or coordinate to whole millimetres, rounding halves up."""
    return floor(metres * 1000 + 0.5)
