"""Default parameters for the retail chain and helpers shared by all queries."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import decimals_as_doubles
from tillbook.settings import Settings
from tillbook.sources.raw import read_raw
from tillbook.sources.tables import read_table, get_table_path

Query = Callable[[SparkSession, str], DataFrame]

# All of the main store's counters share this cashier login.
MAIN_STORE = Settings(cashier="till-1")

# The trading year covered by the input tables.
YEAR_START = date(2024, 1, 1)
YEAR_END = date(2024, 12, 31)

# Timestamps of the year-end run and the next day's run.
YEAR_END_RUN = "2025-01-01 00:30:00"
FOLLOWING_RUN = "2025-01-02 00:30:00"


def query(build: Query) -> Query:
    """Mark a function as a query and cast the decimal columns in its result to doubles."""

    @wraps(build)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        return decimals_as_doubles(build(spark, data_dir))

    wrapper.is_query = True
    return wrapper


def read_sales_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales sheet, assuming it matches the declared schema."""
    return read_table(spark, data_dir, "pos_lines")


def read_unvalidated_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw sales sheet with its actual columns, for jobs that validate the schema."""
    return read_raw(spark, get_table_path(data_dir, "pos_lines"), "parquet")


def main_store_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main store's clean sales lines."""
    return clean_lines(read_sales_sheet(spark, data_dir), MAIN_STORE)
