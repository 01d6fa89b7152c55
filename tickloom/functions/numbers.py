"""Strict number parsing and numeric column helpers."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    greatest,
    lit,
    percentile_approx,
    pmod,
    size,
    try_divide,
    when,
)

from tickloom.functions.columns import as_column

# Spark's casts also accept "NaN", "1d", hexadecimal floats and stray control characters, so input is
# validated against these patterns first.
_DECIMAL_PATTERN = r"\A *[+-]?([0-9]++(\.[0-9]*+)?|\.[0-9]++)([eE][+-]?[0-9]++)? *\z"
_JSON_NUMBER_PATTERN = (
    r"\A[ \t\r\n]*-?(0|[1-9][0-9]*+)(\.[0-9]++)?([eE][+-]?[0-9]++)?[ \t\r\n]*\z"
)
_INTEGER_PATTERN = r"\A-?[0-9]++\z"


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Perform exact integer division, rounding towards negative infinity."""
    divisor = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor), divisor)


def is_finite(col: Column | str) -> Column:
    """Check whether ``col`` is neither NaN nor infinite; null for null input."""
    return F.abs(col) < math.inf


def finite_or_null(col: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    return when(is_finite(col), as_column(col))


def _parse_number(text: Column | str, pattern: str, data_type: str) -> Column:
    text = as_column(text)
    number = text.try_cast(data_type)
    return when(
        text.rlike(pattern), finite_or_null(number) if data_type == "double" else number
    )


def decimal_number(text: Column | str) -> Column:
    """Parse ``text`` as a finite decimal number, optionally signed and space-padded; null if invalid."""
    return _parse_number(text, _DECIMAL_PATTERN, "double")


def json_number(text: Column | str) -> Column:
    """Parse ``text`` as a finite JSON number; null if invalid, including JSON strings such as ``"5"``."""
    return _parse_number(text, _JSON_NUMBER_PATTERN, "double")


def whole_number(text: Column | str) -> Column:
    """Parse ``text`` as a 64-bit integer (an optional minus sign and ASCII digits); null if invalid."""
    return _parse_number(text, _INTEGER_PATTERN, "bigint")


def array_mean(col: Column | str) -> Column:
    """Return the mean of an array, summed in element order; null if the array is empty."""
    return try_divide(aggregate(col, lit(0.0), lambda acc, x: acc + x), size(col))


def array_tail(col: Column | str, length: int) -> Column:
    """Return the last ``length`` elements of an array, or the whole array if it is shorter."""
    return F.slice(col, greatest(size(col) - (length - 1), lit(1)), length)


def quantile_aggregates(col: Column | str) -> list[Column]:
    """Build the ``p50``, ``p90`` and ``p99`` aggregates from one mergeable sketch with a rank error of 0.1%."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        col, [percentile / 100 for percentile in percentiles], 1000
    )
    return [
        quantiles[i].alias(f"p{percentile}") for i, percentile in enumerate(percentiles)
    ]


def range_aggregates(col: Column | str) -> list[Column]:
    """Build the ``low`` (min), ``high`` (max) and ``spread`` (max minus min) aggregates."""
    low, high = F.min(col), F.max(col)
    return [low.alias("low"), high.alias("high"), (high - low).alias("spread")]
