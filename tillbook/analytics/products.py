"""Product analytics on cleaned lines: top price bands, ABC classification and sales gaps."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total
from tillbook.operators.aggregates import sales_totals
from tillbook.operators.columns import label_bands
from tillbook.operators.filters import filter_dated_lines
from tillbook.operators.ranking import top_band
from tillbook.operators.running import with_running_totals
from tillbook.schema import PRODUCT_KEYS
from tillbook.settings import Settings


def product_top_band(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return each product's top price band by sales and the number of bands it sells in."""
    band_totals = sales_totals(lines, [*PRODUCT_KEYS, "price_range"])
    top_bands = top_band(band_totals, PRODUCT_KEYS, "price_range", "total_sales")
    return label_bands(top_bands, ["top_price_range"], settings.band_width)


def product_abc(
    lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products with positive sales and assign each an ABC class.

    A product is in class A if higher-ranked products account for less than ``a_percent`` of
    sales, in class B if they account for less than ``b_percent``, and in class C otherwise.
    """
    products = (
        sales_totals(lines, PRODUCT_KEYS).filter("total_sales > 0").drop("units_sold")
    )
    sort_order = [F.desc("total_sales"), *PRODUCT_KEYS]
    ranked = with_running_totals(
        products, sort_order, {"products": F.lit(1), "sales": "total_sales"}
    )
    preceding_sales = F.col("running_sales") - F.col("total_sales")
    overall_sales = F.col("overall_sales")
    abc_class = (
        F.when(preceding_sales * 100 < overall_sales * a_percent, "A")
        .when(preceding_sales * 100 < overall_sales * b_percent, "B")
        .otherwise("C")
    )
    return ranked.select(
        *products.columns,
        F.col("running_products").alias("position"),
        safe_divide("running_sales", overall_sales).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def selling_gaps(
    lines: DataFrame, start_date: date, end_date: date, min_missed_days: int = 10
) -> DataFrame:
    """Detect unusually long gaps in a product's sales, which may indicate stockouts.

    The sales rate is estimated from all days outside the gap since the product's first sale. A gap
    is reported if both its expected selling days at that rate and the product's actual selling
    days are at least ``min_missed_days``. ``lost_sales`` is the expected sales over the gap.
    ``resumed_on`` is null for an ongoing gap.
    """
    daily_sales = (
        filter_dated_lines(lines.filter("quantity > 0"))
        .groupBy(*PRODUCT_KEYS, F.to_date("date").alias("last_sold"))
        .agg(total("totalAmount").alias("sales"))
        .filter(F.col("last_sold").between(start_date, end_date))
    )
    product_window = Window.partitionBy(*PRODUCT_KEYS).orderBy("last_sold")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    next_sale_date = F.lead("last_sold").over(product_window)
    end_exclusive = F.date_add(F.lit(end_date), 1)
    gaps = daily_sales.withColumns(
        {
            "resumed_on": next_sale_date,
            "idle_days": F.datediff(
                F.coalesce(next_sale_date, end_exclusive), "last_sold"
            ).cast("long")
            - 1,
            "listed_days": F.datediff(
                end_exclusive, F.min("last_sold").over(unbounded_window)
            ),
            "selling_days": F.count("*").over(unbounded_window),
            "sales": F.sum("sales").over(unbounded_window),
        }
    )
    idle_days = F.col("idle_days")
    selling_days = F.col("selling_days")
    baseline_days = F.col("listed_days") - idle_days
    is_long_gap = (selling_days >= min_missed_days) & (
        idle_days * selling_days >= baseline_days * min_missed_days
    )
    lost_sales = (safe_divide("sales", baseline_days) * idle_days).alias("lost_sales")
    return gaps.filter(is_long_gap).select(
        *PRODUCT_KEYS, "last_sold", "resumed_on", "idle_days", lost_sales
    )
