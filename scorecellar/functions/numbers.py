"""Numeric guards, and strict parsing of numbers from text."""

import math
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
_MAX_LONG_DIGITS = 19


def literal_array(values: Iterable[float | None], element_type: str) -> Column:
    """Build a numeric array literal with one JVM call rather than one per element."""
    items = ", ".join("NULL" if value is None else f"'{value}'" for value in values)
    return F.expr(f"CAST(array({items}) AS array<{element_type}>)")


def is_finite(value: Column | str) -> Column:
    """Check whether the value is finite: false for NaN and infinities, null for null."""
    return F.abs(value) < math.inf


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), value)


def log_keeping_zero(value: Column) -> Column:
    """Return the natural log, mapping 0 to 0 and negative or non-finite values to null."""
    return F.when(value == 0, 0.0).otherwise(F.log(finite_or_null(value)))


def finite_mean(value: Column) -> Column:
    """Aggregate function: return the mean of finite doubles, even if their sum would overflow."""
    return F.coalesce(finite_or_null(F.avg(value)), F.avg(value / 2.0**64) * 2.0**64)


def has_multiple_values(value: Column | str) -> Column:
    """Aggregate function: check whether a group has at least two distinct values.

    Variance is unreliable for this: merging partial aggregates can leave a tiny positive variance
    for a constant group.
    """
    return F.min(value) < F.max(value)


def sample_stddev(value: Column | str) -> Column:
    """Aggregate function: return the sample stddev; null for one value, exactly 0 if constant."""
    return F.when(has_multiple_values(value), F.stddev_samp(value)).when(
        F.count(value) > 1, 0.0
    )


def decimal_text_or_null(text: Column) -> Column:
    """Return the text if it is an ASCII decimal (optional sign, fraction, exponent), else null."""
    return F.when(text.rlike(_DECIMAL_PATTERN), text)


def parse_decimal(text: Column) -> Column:
    """Parse an ASCII decimal as a double; return null if it is invalid or not finite."""
    return F.when(text.rlike(_DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def parse_integer(text: Column, data_type: str) -> Column:
    """Parse an optionally signed integer as ``data_type``; null if invalid or out of range."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast(data_type))


def parse_truncated(text: Column) -> Column:
    """Parse a decimal and truncate it to a bigint; null if invalid or out of range."""
    return parse_integer(text, "bigint").when(
        text.rlike(_DECIMAL_PATTERN), _extract_integer_part(text)
    )


def _extract_integer_part(decimal_text: Column) -> Column:
    """Extract the integer part with string operations, as a double cannot hold 19-digit ids."""
    mantissa = F.substring_index(F.lower(decimal_text), "e", 1)
    digits = F.regexp_replace(mantissa, r"\A[-+0.]+|\.", "")
    fraction = F.split_part(mantissa, F.lit("."), F.lit(2))
    exponent = F.split_part(F.lower(decimal_text), F.lit("e"), F.lit(2)).try_cast(
        "double"
    )
    integer_length = (
        F.length(digits) - F.length(fraction) + F.coalesce(exponent, F.lit(0.0))
    )
    sign = F.when(decimal_text.startswith("-"), "-").otherwise("")
    integer_text = F.concat(sign, F.rpad(digits, integer_length.try_cast("int"), "0"))
    return F.when((digits == "") | (integer_length <= 0), 0).when(
        integer_length <= _MAX_LONG_DIGITS, integer_text.try_cast("bigint")
    )
