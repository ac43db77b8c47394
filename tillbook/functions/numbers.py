"""Decimal helpers for parsing, aggregation and formatting."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.schema import NUMERIC_TYPE

_MANTISSA = r"^\s*+[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_DECIMAL_PATTERN = _MANTISSA + r"\s*+\z"
_SCIENTIFIC_PATTERN = _MANTISSA + r"[eE][+-]?+\d++\s*+\z"


@cache
def parse_number(name: str) -> Column:
    """Parse a string column as a decimal with scale 4, returning null if invalid or too large."""
    text = F.col(name).cast("string")
    decimal_value = text.try_cast(NUMERIC_TYPE)
    # Check the magnitude as a double first, because rescaling a decimal such as 1e-999999999
    # would stall the task.
    magnitude = F.abs(text.try_cast("double"))
    scientific = F.when(magnitude < 1e-5, F.lit(0).cast(NUMERIC_TYPE)).when(
        magnitude < 1e15, decimal_value
    )
    return F.when(text.rlike(_DECIMAL_PATTERN), decimal_value).when(
        text.rlike(_SCIENTIFIC_PATTERN), scientific
    )


def total(values: Column | str, where: Column | None = None) -> Column:
    """Sum the values, optionally filtered by ``where``, returning 0 instead of null."""
    if where is not None:
        values = F.when(where, F.col(values) if isinstance(values, str) else values)
    return F.coalesce(F.sum(values), F.lit(0))


def overflow_safe_sum(values: Column) -> Column:
    """Sum decimal products exactly and return a double, even if a decimal sum would overflow."""
    integer_sum = F.sum(F.floor(values))
    fraction_sum = F.sum(F.pmod(values, F.lit(1)))
    exact_sum = integer_sum.try_cast("decimal(29,0)") + fraction_sum
    return F.coalesce(exact_sum.cast("double"), integer_sum.cast("double"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles to avoid decimal precision loss, returning null for a zero denominator."""
    operands = [
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    ]
    return F.try_divide(*[operand.cast("double") for operand in operands])


def format_decimal(number: Column) -> Column:
    """Format a decimal without exponent or trailing fractional zeros: ``1200``, ``-0.5``, ``0``."""
    return F.regexp_replace(number.try_cast("string"), r"\.0*$|(\.\d*[1-9])0+$", "$1")
