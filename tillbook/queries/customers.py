"""Analytics queries for the main store's known customers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import brands, customers, identity
from tillbook.queries.common import (
    MAIN_STORE,
    YEAR_END,
    YEAR_START,
    main_store_lines,
    query,
)

REPORT_DAY = date(2025, 1, 1)


@query
def top_consumers_per_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each brand's top five customers by spend and its top five by units."""
    return customers.top_consumers_per_brand(
        main_store_lines(spark, data_dir), MAIN_STORE
    )


@query
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's recency, frequency and monetary (RFM) scores at year end."""
    return customers.customer_rfm(main_store_lines(spark, data_dir), REPORT_DAY)


@query
def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and spend by month for each monthly acquisition cohort."""
    return customers.customer_cohorts(main_store_lines(spark, data_dir))


@query
def repurchase_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute time to repurchase per category, for scheduling reminders."""
    return customers.repurchase_curve(
        main_store_lines(spark, data_dir), YEAR_START, YEAR_END
    )


@query
def customer_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer labels to identities using shared phone numbers and bills."""
    return identity.customer_identity(main_store_lines(spark, data_dir))


@query
def brand_switching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's next-purchase retention and the brands its customers switch to."""
    return brands.brand_switching(main_store_lines(spark, data_dir))
