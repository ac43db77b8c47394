"""String column helpers for trimming, null normalisation and hashing."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace characters.
_WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def quoted_column(name: str) -> Column:
    """Reference a column by its backtick-quoted name, since sheet headers may contain dots."""
    return F.col("`" + name.replace("`", "``") + "`")


def strip(text: Column | str) -> Column:
    """Trim all leading and trailing Unicode whitespace, not just ASCII spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def null_if_any(text: Column, *placeholders: str) -> Column:
    """Replace any of the given missing-value placeholders with null."""
    for placeholder in placeholders:
        text = F.nullif(text, F.lit(placeholder))
    return text


@cache
def empty_as_null(name: str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return null_if_any(quoted_column(name), "")


def is_padded(text: Column) -> Column:
    """Return whether the text has leading or trailing Unicode whitespace."""
    return strip(text) != text


@cache
def fingerprint(*names: str) -> Column:
    """Hash string columns into a 32-byte digest, a compact key for shuffles and streaming state.

    Nulls and empty strings hash the same. Each value is length-prefixed to keep column
    boundaries unambiguous.
    """
    columns = [F.coalesce(quoted_column(name), F.lit("")) for name in names]
    parts = [part for column in columns for part in (F.octet_length(column), column)]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))
