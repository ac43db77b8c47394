"""Helpers for parsing sale timestamps, converting them to store-local time and labelling dayparts.

All expressions are independent of the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.settings import Daypart

DAY, NIGHT, OTHER = "DAY", "NIGHT", "OTHER"
DAY_FIRST_FORMAT = "dd/MM/yyyy HH:mm"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"\d\d:\d\d"
_SECONDS_PATTERN = r":\d\d(?:\.\d++)?+"
_OFFSET_PATTERN = r"Z|[+-]\d\d:\d\d"
_STRICT_ISO_PATTERN = (
    rf"^{_DATE_PATTERN}T{_TIME_PATTERN}{_SECONDS_PATTERN}(?:{_OFFSET_PATTERN})\z"
)
_LENIENT_ISO_PATTERN = rf"^\s*+({_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}(?:{_SECONDS_PATTERN})?+|(?=\s*+\z)))({_OFFSET_PATTERN})?+\s*+\z"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


@cache
def parse_instant(name: str, formats: tuple[str, ...] = ()) -> Column:
    """Parse a string column as a timestamp, returning null for malformed or invalid values.

    Tries ISO-8601 first, then each of ``formats``. Values without an offset are treated as UTC.
    """
    text = F.col(name)
    # Pad partial timestamps by overlaying them on a template. The template itself casts to null.
    padded = F.concat(
        F.overlay(
            F.lit("0000-00-00T00:00:00"),
            F.regexp_extract(text, _LENIENT_ISO_PATTERN, 1),
            1,
        ),
        F.overlay(F.lit("Z"), F.regexp_extract(text, _LENIENT_ISO_PATTERN, 2), 1),
    )
    iso_timestamp = (
        F.when(text.rlike(_STRICT_ISO_PATTERN), text)
        .otherwise(padded)
        .try_cast("timestamp")
    )
    utc_text = F.concat(F.regexp_extract(text, r"(?s)^\s*+(.*\S)", 1), F.lit(" Z"))
    fallbacks = [
        F.try_to_timestamp(utc_text, F.lit(f"{pattern} X")) for pattern in formats
    ]
    return F.coalesce(iso_timestamp, *fallbacks)


def to_local_time(instant: Column | str, zone: Column | str) -> Column:
    """Convert an instant to local time in ``zone``, as a ``timestamp_ntz``."""
    micros = F.unix_micros(F.from_utc_timestamp(instant, zone))
    return F.expr(_EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def local_time_to_instant(date: Column, time_of_day: timedelta, zone: str) -> Column:
    """Convert a local date and time of day in ``zone`` to an instant."""
    seconds = (
        F.unix_date(date) * timedelta(days=1).total_seconds()
        + time_of_day.total_seconds()
    )
    return F.to_utc_timestamp(F.timestamp_seconds(seconds), zone)


def local_epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to seconds since 1970-01-01, truncating fractional seconds."""
    return (timestamp - F.expr(_EPOCH)).cast("long")


def hour_label(
    timestamp: Column | str, dayparts: Mapping[str, Daypart], default: str | None
) -> Column:
    """Return the daypart name for the timestamp's hour, or ``default`` if none matches."""
    label_by_hour = {
        hour: name for name, daypart in dayparts.items() for hour in daypart.hours
    }
    labels = _literal_array(*[label_by_hour.get(hour) for hour in range(24)])
    return F.coalesce(F.get(labels, F.hour(timestamp)), F.lit(default))


def format_timestamp(timestamp: Column) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(timestamp.cast("string"), ".", 1)


def truncate_to_hour(timestamp: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour."""
    return F.to_date(timestamp).cast("timestamp_ntz") + F.expr(
        "INTERVAL 1 HOUR"
    ) * F.hour(timestamp)


def truncate_to_month(timestamp: Column | str) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(F.to_date(timestamp), "month")


def format_month(date: Column) -> Column:
    """Format a date or a timestamp string as ``yyyy-MM``."""
    return F.substring_index(date.cast("string"), "-", 2)


@cache
def _literal_array(*values: str | None) -> Column:
    return F.array(*[F.lit(value) for value in values])
