"""Row filters for cleaning and reporting."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.identifiers import UNKNOWN_CUSTOMER
from tillbook.operators.columns import (
    add_pushdown_barrier,
    with_customer_label,
    with_first_name,
)
from tillbook.schema import CUSTOMER_KEY, ESSENTIAL_COLUMNS


def filter_cashier(df: DataFrame, cashier: str | None) -> DataFrame:
    """Keep lines whose ``billed_by`` exactly matches ``cashier``, or all lines for ``None``."""
    return df if cashier is None else df.filter(F.col("billed_by") == cashier)


def drop_incomplete(
    df: DataFrame, columns: Iterable[str] = ESSENTIAL_COLUMNS
) -> DataFrame:
    """Drop rows with a null in any of the given columns."""
    return df.dropna(subset=list(columns))


def keep_values(df: DataFrame, column: str, values: Iterable[object]) -> DataFrame:
    """Keep rows where ``column`` is in ``values``."""
    return df.filter(F.col(column).isin(*values))


def exclude_value(df: DataFrame, column: str, value: object) -> DataFrame:
    """Drop rows where ``column`` equals ``value``. Nulls are kept."""
    return df.filter(~F.col(column).eqNullSafe(value))


def has_rows(df: DataFrame) -> bool:
    """Check whether ``df`` is non-empty. Unlike ``isEmpty``, this avoids a task per split."""
    return bool(df.select(F.lit(True)).take(1))


def filter_dated_lines(lines: DataFrame) -> DataFrame:
    """Keep clean lines with a non-null ``date``."""
    return add_pushdown_barrier(lines, "date").filter(F.isnotnull("date"))


def filter_known_customers(lines: DataFrame) -> DataFrame:
    """Keep lines with a known customer, adding the customer label and phone number."""
    labelled = add_pushdown_barrier(
        with_customer_label(with_first_name(lines)), CUSTOMER_KEY
    )
    return exclude_value(labelled, CUSTOMER_KEY, UNKNOWN_CUSTOMER)
