"""Chain-wide queries that use each store's local time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import stores
from tillbook.plans import chain
from tillbook.queries.common import (
    MAIN_STORE,
    read_unvalidated_sheet,
    query,
    read_sales_sheet,
)
from tillbook.sources.tables import read_table
from tillbook.workspace import make_unique_path


@query
def store_local_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sale times to each registered cashier's time zone and report unknown zones."""
    cashiers = read_table(spark, data_dir, "cashiers")
    chain.report_unknown_zones(
        cashiers, make_unique_path(spark, "cashiers"), MAIN_STORE
    )
    localized = stores.store_local_time(
        read_sales_sheet(spark, data_dir), cashiers, MAIN_STORE
    )
    return localized.select("row_id", "billed_by", "store", "local_time", "day_night")


@query
def store_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each cashier's category day/night report, partitioned by cashier."""
    raw = read_sales_sheet(spark, data_dir)
    cashiers = read_table(spark, data_dir, "cashiers")
    return chain.publish_day_night(
        raw, cashiers, make_unique_path(spark, "chain-run"), MAIN_STORE
    )


@query
def store_time_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each store's day and night bills and average order value with the whole chain."""
    raw = read_sales_sheet(spark, data_dir)
    cashiers = read_table(spark, data_dir, "cashiers")
    return stores.store_time_segments(
        stores.chain_lines(raw, cashiers, MAIN_STORE), MAIN_STORE
    )


@query
def publish_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all registered cashiers at once and return the stored manifest."""
    raw = read_unvalidated_sheet(spark, data_dir)
    cashiers = read_table(spark, data_dir, "cashiers")
    return chain.publish_chain(
        raw, cashiers, make_unique_path(spark, "chain-run"), MAIN_STORE
    )
