"""Price band expressions. A band is represented by its lower bound and only labelled for output."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@cache
def band_start(price: str, width: int) -> Column:
    """Return the lower bound of the band containing the price, or null for a negative price."""
    truncated_price = F.col(price).cast("long")
    return F.when(
        F.col(price) >= 0, F.call_function("div", truncated_price, F.lit(width)) * width
    )


@cache
def band_label(start: str, width: int) -> Column:
    """Format a band as an interval label, such as ``[50, 100)``."""
    return _interval_label(F.col(start), F.col(start) + width)


def price_range_label(min_price: Column, max_price: Column, width: int) -> Column:
    """Format a price range with its bounds rounded outwards to multiples of ``width``.

    The bounds may be equal, as in ``[100, 100)``.
    """
    return _interval_label(
        _floor_to_multiple(min_price, width), -_floor_to_multiple(-max_price, width)
    )


def _floor_to_multiple(value: Column, width: int) -> Column:
    floored = F.floor(value).cast("long")
    return floored - F.pmod(floored, F.lit(width))


def _interval_label(low: Column, high: Column) -> Column:
    return F.concat(
        F.lit("["), low.cast("string"), F.lit(", "), high.cast("string"), F.lit(")")
    )
