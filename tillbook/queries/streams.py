"""Queries that replay an input table through a streaming job, restarting it after each batch.

Each query returns the job's output table after the last batch has been processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.queries.common import MAIN_STORE, query, read_sales_sheet
from tillbook.sources.tables import get_table_path
from tillbook.streaming.edited_products import EditedProductTotals
from tillbook.streaming.landing import CleanSales, DistinctLines
from tillbook.streaming.live_table import LiveTable
from tillbook.streaming.replay import replay_table
from tillbook.streaming.reports import (
    BillLevel,
    BrandDayNight,
    HourlySales,
    TopConsumers,
)
from tillbook.streaming.visits import CustomerVisits
from tillbook.workspace import make_unique_path


@query
def stream_clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each clean line to the fact table exactly once as it arrives."""
    return _replay_sales(spark, data_dir, CleanSales)


@query
def stream_drop_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw lines from all cashiers, deduplicating redelivered lines."""
    return _replay_sales(spark, data_dir, DistinctLines)


@query
def stream_brand_day_night(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the brand day/night report after each micro-batch."""
    return _replay_sales(spark, data_dir, BrandDayNight)


@query
def stream_bill_level(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the bill table with no cutoff for late-arriving lines."""
    return _replay_sales(spark, data_dir, BillLevel)


@query
def stream_top_consumers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the top five customers for Skincare and for Cosmetics after each micro-batch."""
    return _replay_sales(spark, data_dir, TopConsumers)


@query
def stream_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update sales by local hour and category, counting lines over a day late separately."""
    return _replay_sales(spark, data_dir, HourlySales)


@query
def stream_customer_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize known customers' lines into visits, extending and merging them as lines arrive."""
    return _replay_sales(spark, data_dir, CustomerVisits)


@query
def stream_edited_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the product report after each micro-batch of sheet edits."""
    job = EditedProductTotals(spark, make_unique_path(spark, "stream"), MAIN_STORE)
    job.load(read_sales_sheet(spark, data_dir))
    return replay_table(get_table_path(data_dir, job.source), job)


def _replay_sales(
    spark: SparkSession, data_dir: str, kind: type[LiveTable]
) -> DataFrame:
    job = kind(spark, make_unique_path(spark, "stream"), MAIN_STORE)
    return replay_table(get_table_path(data_dir, job.source), job)
