"""Daily report queries for the main store, each sorted in its published row order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics.sales import numbered_brand_report
from tillbook.operators.filters import keep_values
from tillbook.plans.publish import publish_top_lists
from tillbook.queries.common import MAIN_STORE, main_store_lines, query
from tillbook.reports import bills, consumers, price_bands
from tillbook.workspace import make_unique_path


@query
def product_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales, units and the selling price range for each product."""
    return price_bands.product_price_range(
        main_store_lines(spark, data_dir), MAIN_STORE
    )


@query
def category_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and units by category and price band, with each category's top band."""
    return price_bands.category_price_range(
        main_store_lines(spark, data_dir), MAIN_STORE
    )


@query
def brand_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and units by brand and price band, with each brand's top band."""
    return price_bands.brand_price_range(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def category_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day and night sales by category and price band."""
    return price_bands.category_day_night(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def brand_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare day and night sales by brand and price band."""
    return price_bands.brand_day_night(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def beauty_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return Cosmetics and Skincare sales in price bands of 100, with each one's top band."""
    return price_bands.beauty_price_bands(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def order_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand report with row numbers in published order, for pagination."""
    return numbered_brand_report(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def bill_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time and total of each day or night bill."""
    return bills.format_bill_level(
        bills.build_segmented_bills(main_store_lines(spark, data_dir), MAIN_STORE)
    )


@query
def time_segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare bill count, sales and average order value between day and night."""
    lines = main_store_lines(spark, data_dir)
    return bills.summarize_time_segments(bills.build_segmented_bills(lines, MAIN_STORE))


@query
def top_consumers_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the Skincare and Cosmetics tables of top customers by spend."""
    return _publish_top_consumers(spark, data_dir, "value")


@query
def top_consumers_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the Skincare and Cosmetics tables of top customers by units."""
    return _publish_top_consumers(spark, data_dir, "volume")


@query
def top_skincare_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five Skincare customers by spend."""
    return _get_top_consumers(spark, data_dir, "Skincare", "value")


@query
def top_skincare_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five Skincare customers by units purchased."""
    return _get_top_consumers(spark, data_dir, "Skincare", "volume")


@query
def top_cosmetics_by_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five Cosmetics customers by spend."""
    return _get_top_consumers(spark, data_dir, "Cosmetics", "value")


@query
def top_cosmetics_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five Cosmetics customers by units purchased."""
    return _get_top_consumers(spark, data_dir, "Cosmetics", "volume")


def _get_top_consumers(
    spark: SparkSession, data_dir: str, category: str, ranking: str
) -> DataFrame:
    lines = keep_values(main_store_lines(spark, data_dir), "category", [category])
    totals = consumers.aggregate_customer_totals(lines, ["category"])
    return consumers.get_top_consumers(totals, category, ranking, MAIN_STORE)


def _publish_top_consumers(
    spark: SparkSession, data_dir: str, ranking: str
) -> DataFrame:
    output_dir = make_unique_path(spark, "top-consumers")
    return publish_top_lists(
        main_store_lines(spark, data_dir), output_dir, ranking, MAIN_STORE
    )
