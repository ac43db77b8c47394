"""Approximate aggregations and samples of the main store's sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import estimates
from tillbook.queries.common import MAIN_STORE, main_store_lines, query
from tillbook.reports.bills import build_segmented_bills
from tillbook.sources.sinks import store
from tillbook.workspace import make_unique_path


@query
def approx_distinct_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches per category and estimate distinct customers and bills from them."""
    sketches = estimates.reach_sketches(main_store_lines(spark, data_dir))
    return estimates.estimate_reach(
        store(sketches, make_unique_path(spark, "reach"), "ReachSketches")
    )


@query
def approx_bill_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate bill value percentiles for the day and night segments."""
    return estimates.bill_quantiles(
        build_segmented_bills(main_store_lines(spark, data_dir), MAIN_STORE)
    )


@query
def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for about 0.4% or more of the lines in each daypart."""
    return estimates.frequent_products(main_store_lines(spark, data_dir))


@query
def audit_sample_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible 2% sample of bills for receipt audits, stratified by month and day/night."""
    return estimates.sample_bills(
        build_segmented_bills(main_store_lines(spark, data_dir), MAIN_STORE)
    )
