"""Map row cells to the sale columns by header name, regardless of column order."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillbook.functions.text import null_if_any, strip
from tillbook.schema import TEXT_COLUMNS


def normalize_header(header: Column) -> Column:
    """Trim header cells and replace nulls with empty strings so name lookups never return null."""
    return F.transform(header, lambda cell: F.coalesce(strip(cell), F.lit("")))


@cache
def find_column_positions(names: str) -> Column:
    """Return the index of each sale column's first occurrence in ``names``, or -1 if missing."""
    return F.array(
        *[(F.array_position(names, name) - 1).cast("int") for name in TEXT_COLUMNS]
    )


@cache
def extract_sale_columns(cells: str, positions: str) -> tuple[Column, ...]:
    """Extract a row's sale columns. Missing columns, short rows and empty cells yield null."""
    return tuple(
        null_if_any(F.get(cells, F.col(positions)[index]), "").alias(name)
        for index, name in enumerate(TEXT_COLUMNS)
    )
