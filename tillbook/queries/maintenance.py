"""Queries that update stored tables incrementally instead of rebuilding them."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.corrections import StoredBrandReport, StoredSheet
from tillbook.plans.daily_facts import DailyFacts
from tillbook.plans.erasure import EDIT_LOG, PERSONAL_COLUMNS, SHEET, RetainedSales
from tillbook.plans.mart import SalesMart
from tillbook.queries.common import (
    MAIN_STORE,
    main_store_lines,
    query,
    read_sales_sheet,
)
from tillbook.schema import CUSTOMER_KEY, PRODUCT_KEYS
from tillbook.sources.tables import read_table
from tillbook.workspace import make_unique_path

# Lines loaded into the sheet at or after this time form the second batch of the fact table.
SECOND_LOAD_FROM = datetime(2024, 12, 1, 0, 30, tzinfo=timezone.utc)

# Customers with no sales on or after this local date are considered lapsed.
RETENTION_CUT_OFF = date(2024, 7, 1)


@query
def apply_line_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the sales sheet, merge the edits into it and return the stored rows."""
    sheet = StoredSheet(spark, make_unique_path(spark, "sheet"))
    sheet.load(read_sales_sheet(spark, data_dir))
    sheet.apply(read_table(spark, data_dir, "line_edits"))
    return sheet.read()


@query
def refresh_brand_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the brand report, refresh it from the edits and return each row's change status."""
    raw = read_sales_sheet(spark, data_dir)
    report = StoredBrandReport(
        spark, make_unique_path(spark, "brand-report"), MAIN_STORE
    )
    report.build(raw)
    return report.refresh(raw, read_table(spark, data_dir, "line_edits"))


@query
def backfill_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge daily facts in two batches, the second with late-arriving lines, and total each day."""
    facts = DailyFacts(spark, make_unique_path(spark, "daily-facts"))
    for load_id, lines in _split_load_batches(spark, data_dir).items():
        facts.merge(lines, load_id)
    return facts.daily_sales()


@query
def load_sales_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the star schema in two batches and return the facts joined to their dimensions."""
    mart = SalesMart(spark, make_unique_path(spark, "mart"))
    for load_id, lines in _split_load_batches(spark, data_dir).items():
        mart.load(lines, load_id)
    dimension_columns = [
        "product_key",
        "customer_key",
        *PRODUCT_KEYS,
        CUSTOMER_KEY,
        "product_load",
        "customer_load",
    ]
    return mart.read().select(
        "row_id", "sale_date", *dimension_columns, "quantity", "totalAmount"
    )


@query
def erase_lapsed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erase lapsed customers' personal data from the stored sheet, edit log and rankings.

    Returns:
        The personal data columns of the sheet and edit log after erasure.
    """
    sales = RetainedSales(spark, make_unique_path(spark, "retention"), MAIN_STORE)
    sales.store(
        read_sales_sheet(spark, data_dir), read_table(spark, data_dir, "line_edits")
    )
    sales.erase_lapsed(RETENTION_CUT_OFF)

    def read_personal_data(table_name: str, id_column: str) -> DataFrame:
        record_key = [
            F.lit(table_name).alias("source"),
            F.col(id_column).alias("record_id"),
        ]
        return sales.read(table_name).select(*record_key, *PERSONAL_COLUMNS, "erased")

    return read_personal_data(SHEET, "row_id").union(
        read_personal_data(EDIT_LOG, "edit_id").distinct()
    )


def _split_load_batches(spark: SparkSession, data_dir: str) -> dict[int, DataFrame]:
    lines = main_store_lines(spark, data_dir)
    is_second_load = (F.col("loaded_at") >= SECOND_LOAD_FROM).eqNullSafe(True)
    return {1: lines.filter(~is_second_load), 2: lines.filter(is_second_load)}
