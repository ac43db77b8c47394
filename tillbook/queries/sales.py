"""Sales, product and pricing queries for the main store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import baskets, brands, identity, prices, products, sales
from tillbook.operators.cleaning import clean_sales
from tillbook.queries.common import (
    MAIN_STORE,
    YEAR_END,
    YEAR_START,
    main_store_lines,
    query,
    read_sales_sheet,
)


@query
def sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, units and bills from product to store level, with each level's share."""
    return sales.sales_rollup(main_store_lines(spark, data_dir))


@query
def brand_discounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate each brand's discounts by comparing unit prices with the amounts charged."""
    return sales.brand_discounts(main_store_lines(spark, data_dir))


@query
def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate bills and sales by hour of the week for shift planning."""
    return sales.hourly_traffic(main_store_lines(spark, data_dir))


@query
def daily_category_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily sales by category with a rolling week-over-week comparison."""
    return sales.daily_category_trend(main_store_lines(spark, data_dir))


@query
def monthly_top_band_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track monthly changes in each brand's top price band."""
    return sales.monthly_top_band_shift(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def sales_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each category's monthly sales change into price, volume and assortment effects."""
    return sales.sales_bridge(main_store_lines(spark, data_dir))


@query
def product_top_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's top price band and its sales in that band."""
    return products.product_top_band(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def product_abc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign products to ABC classes by cumulative sales: first 80%, next 15% and the rest."""
    return products.product_abc(main_store_lines(spark, data_dir))


@query
def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's price history with the effective period of each price."""
    return prices.price_history(main_store_lines(spark, data_dir))


@query
def price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index monthly like-for-like prices by category to separate inflation from mix shifts."""
    return prices.price_index(main_store_lines(spark, data_dir))


@query
def offer_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each product's promotion weeks and measure the uplift in units sold."""
    return prices.offer_weeks(main_store_lines(spark, data_dir))


@query
def selling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect likely stock-outs from long sales gaps in steady sellers and estimate lost sales."""
    return products.selling_gaps(
        main_store_lines(spark, data_dir), YEAR_START, YEAR_END
    )


@query
def natural_price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive up to four variable-width price tiers from each category's price distribution."""
    return prices.natural_price_tiers(main_store_lines(spark, data_dir))


@query
def basket_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with their lift."""
    return baskets.basket_pairs(main_store_lines(spark, data_dir))


@query
def frequent_brand_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent brand itemsets with a minimum support of five baskets and 0.2%."""
    return baskets.frequent_brand_sets(main_store_lines(spark, data_dir))


@query
def product_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group product names linked by shared stock codes into product families."""
    return identity.product_identity(
        clean_sales(read_sales_sheet(spark, data_dir), MAIN_STORE)
    )


@query
def merge_brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each brand's spelling variants to a canonical spelling."""
    return brands.merge_brand_spellings(main_store_lines(spark, data_dir))


@query
def merged_brand_price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the brand report with case variants and typos merged into the canonical brand."""
    return brands.merged_brand_price_range(
        main_store_lines(spark, data_dir), MAIN_STORE
    )
