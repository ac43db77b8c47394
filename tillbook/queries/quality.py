"""Data quality queries: rejected rows, anomalies that pass cleaning, and report reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import baskets, category_rules, prices, quality
from tillbook.plans.ingest import quarantine_rejects
from tillbook.plans.recovery import recover_lines
from tillbook.queries.common import (
    MAIN_STORE,
    main_store_lines,
    query,
    read_sales_sheet,
)
from tillbook.sources.tables import read_table
from tillbook.workspace import make_unique_path


@query
def rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rows rejected during cleaning and return each row's reason and amount."""
    output_dir = make_unique_path(spark, "quarantine")
    rejected = quarantine_rejects(
        read_sales_sheet(spark, data_dir), output_dir, MAIN_STORE
    )
    return rejected.select("row_id", "reason", "amount")


@query
def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing brand, name, category or price from the nearest sale with the same code."""
    return recover_lines(
        read_sales_sheet(spark, data_dir),
        make_unique_path(spark, "recovery"),
        MAIN_STORE,
    )


@query
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing, padded, distinct and unparseable values in each raw column."""
    return quality.column_profile(read_sales_sheet(spark, data_dir), MAIN_STORE)


@query
def category_text_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw category values with their sales to find those matching zero or multiple rules."""
    return category_rules.category_text_audit(
        read_sales_sheet(spark, data_dir), MAIN_STORE
    )


@query
def rule_set_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the lines and sales that each draft rule set would recategorize."""
    draft_rules = read_table(spark, data_dir, "category_rules")
    return category_rules.rule_set_impact(
        read_sales_sheet(spark, data_dir), draft_rules, MAIN_STORE
    )


@query
def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate lines in the sheet and measure how much they inflate report totals."""
    return quality.repeated_lines(read_sales_sheet(spark, data_dir), MAIN_STORE)


@query
def split_reused_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find separate purchases that are reported as one bill because they share a bill number."""
    return baskets.split_reused_bills(main_store_lines(spark, data_dir))


@query
def late_lines_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late-arriving lines first seen by each daily run."""
    return quality.late_lines_per_run(read_sales_sheet(spark, data_dir), MAIN_STORE)


@query
def report_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile category totals across the product, band, day/night and bill reports."""
    return quality.report_reconciliation(main_store_lines(spark, data_dir), MAIN_STORE)


@query
def unusual_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely price typos: outliers a factor of five above or below the product's median."""
    return prices.unusual_prices(main_store_lines(spark, data_dir))
