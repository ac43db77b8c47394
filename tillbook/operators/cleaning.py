"""Clean the raw sales sheet into the typed fact table used by all reports."""

from __future__ import annotations

from functools import cache, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import parse_number
from tillbook.functions.text import empty_as_null
from tillbook.functions.times import parse_instant
from tillbook.operators import columns, filters
from tillbook.schema import ESSENTIAL_COLUMNS, TEXT_COLUMNS
from tillbook.settings import Settings

OTHER_CASHIER = "other_cashier"
UNLISTED_CATEGORY = "unlisted_category"
INCOMPLETE = "incomplete"

# Possible statuses of a row that passes cleaning.
TIMED, NO_DATE, UNREADABLE_DATE = CLEAN_FATES = ("timed", "no_date", "unreadable_date")


def clean_lines(raw: DataFrame, settings: Settings) -> DataFrame:
    """Parse and filter sale lines row by row, so ``raw`` may be a stream or multiple sheets.

    A clean line matches the configured cashier, has a brand, a name and a parseable price, and is
    in a reported category. Duplicates and lines without a timestamp, quantity or amount are kept.
    Adds ``revenue``, ``price_range`` and ``day_night``; unknown columns pass through.
    """
    return (
        raw.transform(columns.trim_headers)
        .transform(filters.filter_cashier, settings.cashier)
        .transform(_parse_required_columns, settings)
        .transform(filters.drop_incomplete)
        .transform(filters.keep_values, "category", settings.categories)
        .transform(parse_line_details, settings)
    )


def classify_lines(raw: DataFrame, settings: Settings) -> DataFrame:
    """Like ``clean_lines``, but keep and tag every row so all statuses can be counted in one pass.

    For clean lines, the status column ``fate`` is one of ``CLEAN_FATES``. For rejected rows, it
    names the failed filter and the sale columns are null. ``raw`` must have all sale columns.
    """
    is_incomplete = reduce(or_, map(F.isnull, ESSENTIAL_COLUMNS))
    rejection_reason = (
        F.when(~_is_reported_cashier(settings), OTHER_CASHIER)
        .when(is_incomplete, INCOMPLETE)
        .when(~F.col("category").isin(*settings.categories), UNLISTED_CATEGORY)
    )
    masked_cols = {name: F.when(F.isnull("fate"), F.col(name)) for name in TEXT_COLUMNS}
    date_status = F.when(F.isnotnull("date"), TIMED).when(
        F.col("_typed"), UNREADABLE_DATE
    )
    return (
        raw.transform(columns.trim_headers)
        .withColumn(
            "category", F.when(_is_reported_cashier(settings), F.col("category"))
        )
        .transform(_parse_required_columns, settings)
        .withColumns({"fate": rejection_reason, "_typed": F.isnotnull("date")})
        .withColumns(masked_cols)
        .transform(parse_line_details, settings)
        .withColumn("fate", F.coalesce("fate", date_status, F.lit(NO_DATE)))
        .drop("_typed")
    )


def parse_line_details(lines: DataFrame, settings: Settings) -> DataFrame:
    """Parse quantity, amount and timestamp, then add derived columns. Expects a parsed price."""
    return (
        lines.transform(columns.coerce_numeric, ["quantity", "totalAmount"])
        .transform(
            columns.localize_time, "date", settings.time_zone, settings.date_formats
        )
        .transform(columns.with_revenue)
        .transform(columns.with_price_band, "saleUnitPrice", settings.band_width)
        .transform(columns.with_day_night, "date", settings)
    )


def clean_sales(
    raw: DataFrame, settings: Settings, has_skus: bool | None = None
) -> DataFrame:
    """Clean one complete sheet, then resolve and normalise ``sku``.

    Pass ``has_skus`` (whether any clean line has a SKU), if known, to avoid an extra scan.
    """
    return (
        clean_lines(raw, settings)
        .transform(columns.fallback_column, "sku", "code", has_skus)
        .transform(columns.normalize_sku)
    )


def lines_with_timestamp(raw: DataFrame, settings: Settings) -> DataFrame:
    """Return clean lines with a valid timestamp, adding the event time as ``sold_at``."""
    lines = clean_lines(raw.withColumn("sold_at", F.col("date")), settings)
    parsed = lines.withColumn(
        "sold_at", parse_instant("sold_at", settings.date_formats)
    )
    return columns.add_pushdown_barrier(parsed, "sold_at").filter(
        F.isnotnull("sold_at")
    )


def with_rejection_reason(raw: DataFrame, settings: Settings) -> DataFrame:
    """Add the rejection ``reason``, or null for valid rows. Raw values are unchanged."""
    return (
        raw.transform(columns.trim_headers)
        .withColumn("_label", F.when(_is_reported_cashier(settings), F.col("category")))
        .transform(columns.classify_category, "_label", settings.category_rules)
        .transform(columns.add_pushdown_barrier, "_label")
        .withColumn("reason", _rejection_reason(settings))
        .transform(columns.add_pushdown_barrier, "reason")
        .drop("_label")
    )


def cleaning_funnel(raw: DataFrame, settings: Settings) -> DataFrame:
    """Count the rows remaining after each cleaning stage in a single scan. Returns one row."""
    return with_rejection_reason(raw, settings).agg(*funnel_counts())


def funnel_counts() -> list[Column]:
    """Return the cleaning funnel's aggregate expressions, which require a ``reason`` column."""
    reason = F.col("reason")
    return [
        F.count("*").alias("loaded"),
        F.count_if(~reason.eqNullSafe(OTHER_CASHIER)).alias("after_cashier"),
        F.count_if(reason.isNull() | (reason == UNLISTED_CATEGORY)).alias(
            "after_null_drop"
        ),
        F.count_if(reason.isNull()).alias("after_category"),
    ]


def _parse_required_columns(rows: DataFrame, settings: Settings) -> DataFrame:
    """Parse the columns needed to validate a row."""
    return (
        rows.transform(columns.blank_to_null)
        .transform(columns.classify_category, "category", settings.category_rules)
        .transform(columns.coerce_numeric, ["saleUnitPrice"])
        .transform(columns.add_pushdown_barrier, "category", "saleUnitPrice")
    )


def _is_reported_cashier(settings: Settings) -> Column:
    return F.lit(settings.cashier is None) | F.col("billed_by").eqNullSafe(
        settings.cashier
    )


@cache
def _rejection_reason(settings: Settings) -> Column:
    return (
        F.when(~_is_reported_cashier(settings), OTHER_CASHIER)
        .when(empty_as_null("brand").isNull(), "no_brand")
        .when(empty_as_null("category").isNull(), "no_category")
        .when(parse_number("saleUnitPrice").isNull(), "bad_price")
        .when(empty_as_null("name").isNull(), "no_name")
        .when(~F.col("_label").isin(*settings.categories), UNLISTED_CATEGORY)
    )
