"""Queries that apply the report aggregations to groupings the daily reports do not cover."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators import aggregates, ranking
from tillbook.operators.columns import label_bands
from tillbook.queries.common import MAIN_STORE, main_store_lines, query
from tillbook.schema import ARTICLE_KEYS, BRAND_KEYS, PRODUCT_KEYS

_DAYPART_KEYS = ["category", "day_night"]
_TOP_PRODUCTS_LIMIT = 5


@query
def sales_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and units by category and brand."""
    return aggregates.sales_totals(main_store_lines(spark, data_dir), BRAND_KEYS)


@query
def price_envelope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price range, sales and units by category and brand."""
    lines = main_store_lines(spark, data_dir)
    return aggregates.sales_totals_with_price_range(
        lines, BRAND_KEYS, MAIN_STORE.band_width
    )


@query
def pivot_dayparts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each product's sales and units into day and night columns."""
    return aggregates.pivot_dayparts(main_store_lines(spark, data_dir), PRODUCT_KEYS)


@query
def collapse_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bill's start time and total, including bills excluded from daily reports."""
    return aggregates.aggregate_bills(main_store_lines(spark, data_dir))


@query
def order_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bill count, sales and average order value by local bill start date."""
    bills = aggregates.aggregate_bills(main_store_lines(spark, data_dir))
    return aggregates.order_metrics(
        bills.withColumn("sale_date", F.to_date("date")), ["sale_date"]
    )


@query
def top_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price band with the highest sales for each category and daypart."""
    top_bands = ranking.top_band(
        _aggregate_daypart_bands(spark, data_dir),
        _DAYPART_KEYS,
        "price_range",
        "total_sales",
    )
    return label_bands(top_bands, ["top_price_range"], MAIN_STORE.band_width)


@query
def attach_top_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales and units by category, daypart and price band, with the daypart's top band."""
    totals = _aggregate_daypart_bands(spark, data_dir)
    bands = ranking.attach_top_band(totals, _DAYPART_KEYS, "price_range", "total_sales")
    return label_bands(bands, ["price_range", "top_price_range"], MAIN_STORE.band_width)


@query
def top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five products by sales in each category."""
    products = aggregates.sales_totals(main_store_lines(spark, data_dir), PRODUCT_KEYS)
    return ranking.top_k(
        products, ["category"], "total_sales", _TOP_PRODUCTS_LIMIT, ARTICLE_KEYS
    )


def _aggregate_daypart_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.sales_totals(
        main_store_lines(spark, data_dir), [*_DAYPART_KEYS, "price_range"]
    )
