"""Normalise manually entered identifiers: stock codes, customer names and phone numbers."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import null_if_any, strip

UNKNOWN_CUSTOMER = "unknown"

# Placeholder values that exports write for a missing name or phone number.
_MISSING_NAMES = ("", "nan")
_MISSING_PHONES = ("", "nan", "None")


@cache
def normalise_stock_code(name: str) -> Column:
    """Strip padding, leading zeros and the ``.0`` suffix spreadsheets add. Never returns null."""
    return F.coalesce(F.regexp_replace(strip(name), r"^0+|\.0\z", ""), F.lit(""))


@cache
def extract_first_name(name: str) -> Column:
    """Return the lowercased ASCII letters of the first word containing any, or null if missing."""
    first_word = F.regexp_extract(name, r"(?U)[A-Za-z]\S*+", 0)
    return null_if_any(
        F.lower(F.regexp_replace(first_word, "[^A-Za-z]+", "")), *_MISSING_NAMES
    )


@cache
def clean_phone_number(name: str) -> Column:
    """Trim the phone number without reformatting it. Return null if it is missing."""
    return null_if_any(strip(name), *_MISSING_PHONES)


@cache
def customer_label(first: str, phone: str) -> Column:
    """Build a ``name - phone`` label, falling back to whichever is present, then to ``unknown``."""
    label = null_if_any(F.concat_ws(" - ", first, phone), "")
    return F.coalesce(label, F.lit(UNKNOWN_CUSTOMER))
