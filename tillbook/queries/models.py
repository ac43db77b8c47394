"""Models trained on 2024 sales, with the end of the year held out for evaluation."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.models import categories, demand, recommendations, retention, segments
from tillbook.queries.common import (
    MAIN_STORE,
    YEAR_END,
    YEAR_START,
    main_store_lines,
    query,
    read_sales_sheet,
)

LAST_FORECAST_TRAINING_DAY = date(2024, 12, 3)
FIRST_OUTCOME_DAY = date(2024, 11, 1)


@query
def predict_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every product's category from its brand and name, even if no rule matches it."""
    return categories.predict_category(read_sales_sheet(spark, data_dir), MAIN_STORE)


@query
def forecast_category_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual daily units per category for the last four weeks of the year."""
    lines = main_store_lines(spark, data_dir)
    return demand.forecast_category_units(lines, YEAR_START, LAST_FORECAST_TRAINING_DAY)


@query
def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentage change in line quantity for a 1% increase in product price."""
    return demand.price_elasticity(main_store_lines(spark, data_dir))


@query
def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customers into six segments by their spend across categories."""
    return segments.customer_segments(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def predict_repeat_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's November-December repurchase probability and the actual outcome."""
    lines = main_store_lines(spark, data_dir)
    return retention.predict_repeat_purchase(lines, FIRST_OUTCOME_DAY, YEAR_END)


@query
def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five products each customer has not bought, based on purchases through October."""
    return recommendations.recommend_products(
        main_store_lines(spark, data_dir), FIRST_OUTCOME_DAY
    )
