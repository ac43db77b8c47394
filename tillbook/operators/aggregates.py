"""Aggregations over sale lines.

All use partial aggregation before the shuffle, so large groups do not cause skew. Rows with a null
grouping key are dropped, and empty sums return 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillbook.functions.bands import price_range_label
from tillbook.functions.numbers import safe_divide, total
from tillbook.functions.times import DAY, NIGHT
from tillbook.operators.columns import add_pushdown_barrier
from tillbook.operators.filters import drop_incomplete, keep_values


def sales_measures() -> list[Column]:
    """Return the aggregate expressions for ``total_sales`` and ``units_sold``."""
    return [
        total("totalAmount").alias("total_sales"),
        total("quantity").alias("units_sold"),
    ]


def sales_totals(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum sales and units per group."""
    return _group_by_non_null_keys(lines, keys).agg(*sales_measures())


def sales_totals_with_price_range(
    lines: DataFrame, keys: Sequence[str], width: int
) -> DataFrame:
    """Sum sales and units per group and add its price range, widened to multiples of ``width``.

    Pre-aggregated rows must hold their minimum price in ``saleUnitPrice`` and their maximum in
    ``highest_price``.
    """
    max_price_col = (
        "highest_price" if "highest_price" in lines.columns else "saleUnitPrice"
    )
    price_range = price_range_label(F.min("saleUnitPrice"), F.max(max_price_col), width)
    return _group_by_non_null_keys(lines, keys).agg(
        price_range.alias("price_range"), *sales_measures()
    )


def pivot_dayparts(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pivot sales and units into day and night columns, excluding lines in neither daypart."""
    is_day = F.col("day_night") == DAY
    is_night = F.col("day_night") == NIGHT
    day_sales = total("totalAmount", is_day)
    night_sales = total("totalAmount", is_night)
    day_night_lines = keep_values(
        add_pushdown_barrier(lines, "day_night"), "day_night", [DAY, NIGHT]
    )
    return _group_by_non_null_keys(day_night_lines, keys).agg(
        day_sales.alias("total_sales_day"),
        night_sales.alias("total_sales_night"),
        total("quantity", is_day).alias("units_sold_day"),
        total("quantity", is_night).alias("units_sold_night"),
        (day_sales + night_sales).alias("total_sales_combined"),
    )


def aggregate_bills(lines: DataFrame, keys: Sequence[str] = ("number",)) -> DataFrame:
    """Return one row per bill, with its earliest timestamp as ``date`` and its total amount."""
    return _group_by_non_null_keys(lines, keys).agg(
        F.min("date").alias("date"), total("totalAmount").alias("totalAmount")
    )


def order_metrics(bills: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute bill count, sales and average order value per group. Expects one row per bill."""
    transactions = F.count("*")
    sales = total("totalAmount")
    return _group_by_non_null_keys(bills, keys).agg(
        transactions.alias("transactions"),
        sales.alias("total_sales"),
        safe_divide(sales, transactions).alias("avg_order_value"),
    )


def _group_by_non_null_keys(df: DataFrame, keys: Sequence[str]) -> GroupedData:
    return drop_incomplete(df, keys).groupBy(*keys)
