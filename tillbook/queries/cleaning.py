"""Queries for the full sales cleaning pipeline and for its individual steps.

Single-step queries run on all cashiers' rows and return the step's output by ``row_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.identifiers import UNKNOWN_CUSTOMER
from tillbook.operators import cleaning, columns, filters
from tillbook.plans.validation import validate_and_clean_sales
from tillbook.queries.common import (
    MAIN_STORE,
    read_unvalidated_sheet,
    main_store_lines,
    query,
    read_sales_sheet,
)
from tillbook.schema import CUSTOMER_KEY, ESSENTIAL_COLUMNS, NUMERIC_COLUMNS


@query
def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the sheet, log row counts per filter and return the main store's typed fact table."""
    return validate_and_clean_sales(read_unvalidated_sheet(spark, data_dir), MAIN_STORE)


@query
def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows loaded and the rows remaining after each cleaning filter."""
    return cleaning.cleaning_funnel(read_sales_sheet(spark, data_dir), MAIN_STORE)


@query
def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace blank values in the sheet with nulls."""
    return columns.blank_to_null(read_sales_sheet(spark, data_dir))


@query
def localize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each sale timestamp to the store's time zone and label it as day or night."""
    rows = columns.with_day_night(
        _local_times(spark, data_dir), "local_time", MAIN_STORE
    )
    return rows.select("row_id", "local_time", "day_night")


@query
def with_daypart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's time segment, which may differ from that of its bill."""
    segments = {
        daypart.label: daypart for daypart in (MAIN_STORE.day, MAIN_STORE.night)
    }
    rows = _local_times(spark, data_dir)
    labelled = columns.with_daypart(rows, "local_time", segments, None, "time_segment")
    return labelled.select("row_id", "time_segment")


@query
def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse price, quantity and amount as numbers (null if unparseable) and add revenue."""
    rows = columns.with_revenue(_parsed_numeric_rows(spark, data_dir))
    return rows.select("row_id", *NUMERIC_COLUMNS, "revenue")


@query
def with_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each row's revenue at its unit price, before discounts."""
    return columns.with_revenue(_parsed_numeric_rows(spark, data_dir)).select(
        "row_id", "revenue"
    )


@query
def classify_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's category label, or its normalised text if no rule matches."""
    is_allowed = F.coalesce(
        F.col("category").isin(*MAIN_STORE.categories), F.lit(False)
    )
    return _categorized_rows(spark, data_dir).select(
        "row_id", "category", is_allowed.alias("allowed")
    )


@query
def with_price_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's price and the lower bound of its price band."""
    return _price_bands(spark, data_dir)


@query
def label_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's price and the price band label used in reports."""
    return columns.label_bands(
        _price_bands(spark, data_dir), ["price_range"], MAIN_STORE.band_width
    )


@query
def normalize_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each row's SKU and product code for comparison."""
    codes = read_sales_sheet(spark, data_dir).select("row_id", "sku", "code")
    return columns.normalize_sku(columns.normalize_sku(codes, "sku"), "code")


@query
def fallback_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean line's raw ``sku``, falling back to ``code`` if no line has a SKU."""
    lines = main_store_lines(spark, data_dir)
    return columns.fallback_column(lines, "sku", "code").select("row_id", "sku")


@query
def with_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first name from each row's free-text customer name."""
    return columns.with_first_name(read_sales_sheet(spark, data_dir)).select(
        "row_id", "first_name"
    )


@query
def with_customer_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer label that reports use for each clean line."""
    lines = columns.with_first_name(main_store_lines(spark, data_dir))
    return columns.with_customer_label(lines).select("row_id", CUSTOMER_KEY)


@query
def customer_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's first name, phone number and customer label."""
    return _labelled_customer_rows(spark, data_dir).select(
        "row_id", "first_name", "phone", CUSTOMER_KEY
    )


@query
def filter_cashier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw rows to the main store's cashier login."""
    return filters.filter_cashier(read_sales_sheet(spark, data_dir), MAIN_STORE.cashier)


@query
def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows that are missing a brand, category, parseable price or name."""
    rows = columns.blank_to_null(_parsed_numeric_rows(spark, data_dir))
    return filters.drop_incomplete(rows).select("row_id", *ESSENTIAL_COLUMNS)


@query
def keep_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter rows to the categories included in reports."""
    rows = columns.add_pushdown_barrier(_categorized_rows(spark, data_dir), "category")
    return filters.keep_values(rows, "category", MAIN_STORE.categories).select(
        "row_id", "category"
    )


@query
def exclude_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude rows whose customer is unknown."""
    rows = columns.add_pushdown_barrier(
        _labelled_customer_rows(spark, data_dir), CUSTOMER_KEY
    )
    return filters.exclude_value(rows, CUSTOMER_KEY, UNKNOWN_CUSTOMER).select(
        "row_id", CUSTOMER_KEY
    )


def _local_times(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = columns.localize_time(
        read_sales_sheet(spark, data_dir), "date", MAIN_STORE.time_zone
    )
    return rows.withColumnRenamed("date", "local_time")


def _parsed_numeric_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.coerce_numeric(read_sales_sheet(spark, data_dir))


def _categorized_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_sales_sheet(spark, data_dir)
    return columns.classify_category(raw, "category", MAIN_STORE.category_rules)


def _price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _parsed_numeric_rows(spark, data_dir).select("row_id", "saleUnitPrice")
    return columns.with_price_band(prices, "saleUnitPrice", MAIN_STORE.band_width)


def _labelled_customer_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return columns.with_customer_label(
        columns.with_first_name(read_sales_sheet(spark, data_dir))
    )
