"""Strict number parsing. Spark's built-in casts also accept 'NaN', 'inf' and '1.0d'."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, lit, nanvl, replace, when

from aforo.functions.text import is_full_match

INTEGER_PATTERN = r"[+-]?\d++"
DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"

# Enough optional decimal places to format the smallest double without scientific notation.
_PLAIN_FORMAT = "0." + "#" * 340


def is_finite(number: Column) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def nan_to_null(number: Column | str) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return nanvl(number, lit(None).cast("double"))


def null_if_negative(number: Column) -> Column:
    """Replace negative values with null, since sensors report faults as -1."""
    return when(number >= 0, number)


def clamp(number: Column, low: float, high: float) -> Column:
    """Clamp a number to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(number < low, low).when(number > high, high).otherwise(number)


def parse_double(text: Column, decimal_comma: bool = False) -> Column:
    """Parse a finite double with optional sign, decimal point and exponent; return null for any other input."""
    if decimal_comma:
        text = replace(text, lit(","), lit("."))
    number = text.try_cast("double")
    return when(is_full_match(text, DECIMAL_PATTERN) & is_finite(number), number)


def parse_integer(text: Column, data_type: str = "bigint") -> Column:
    """Parse digits with an optional sign; return null for any other input or on overflow."""
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast(data_type))


def parse_whole_number(text: Column) -> Column:
    """Parse any integer-valued decimal that fits in 64 bits ('007', '12.0', '1e3') without losing precision."""
    as_decimal = text.try_cast("decimal(38,18)")
    as_bigint = as_decimal.try_cast("bigint")
    is_integral = (as_decimal == as_bigint) & (text.try_cast("double") == as_bigint)
    return when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_full_match(text, DECIMAL_PATTERN) & is_integral, as_bigint
    )


def format_decimal(number: Column) -> Column:
    """Format a number without scientific notation or trailing fractional zeros, e.g. 120 or 100.5."""
    return call_function(
        "format_number", normalize_negative_zero(number), lit(_PLAIN_FORMAT)
    )


def normalize_negative_zero(number: Column) -> Column:
    """Convert -0.0 to 0.0, leaving all other values unchanged."""
    return number + 0.0
