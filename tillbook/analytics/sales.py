"""Sales analytics on cleaned lines, by product hierarchy level and over time."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total, overflow_safe_sum
from tillbook.functions.times import truncate_to_month, format_month
from tillbook.operators.aggregates import (
    aggregate_bills,
    order_metrics,
    sales_measures,
    sales_totals,
)
from tillbook.operators.columns import label_bands
from tillbook.operators.filters import filter_dated_lines
from tillbook.operators.joins import salted_join
from tillbook.operators.ranking import top_band
from tillbook.operators.running import with_position
from tillbook.reports.price_bands import aggregate_band_sales
from tillbook.schema import BRAND_KEYS, PRODUCT_KEYS
from tillbook.settings import Settings
from tillbook.workspace import checkpoint

# Differences below one currency unit are point-of-sale rounding, not discounts.
MIN_DISCOUNT = 1


def numbered_brand_report(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the brand price-band report with each row's ``position`` in the published order."""
    band_sales = aggregate_band_sales(lines, BRAND_KEYS)
    numbered = with_position(band_sales, [*BRAND_KEYS, "price_range"]).select(
        "position", *band_sales.columns
    )
    return label_bands(
        numbered, ["price_range", "top_price_range"], settings.band_width
    )


def sales_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sales, units and distinct bills by product, brand and category, with a grand total.

    Key columns below a row's ``level`` are empty strings. ``share_of_parent`` is the row's share
    of its parent's sales.
    """
    level = (
        F.when(F.grouping("category") == 1, "total")
        .when(F.grouping("brand") == 1, "category")
        .when(F.grouping("name") == 1, "brand")
        .otherwise("product")
    )
    bill_count = F.count_distinct("number").alias("bills")
    rollup = lines.rollup(*PRODUCT_KEYS).agg(
        level.alias("level"), *sales_measures(), bill_count
    )
    parent_keys = ["level", "parent_category", "parent_brand"]
    rollup = checkpoint(
        rollup.fillna("", list(PRODUCT_KEYS)).selectExpr(
            "*",
            "IF(brand = '', '', category) AS parent_category",
            "IF(name = '', '', brand) AS parent_brand",
        )
    )
    parent_totals = checkpoint(
        rollup.groupBy(*parent_keys).agg(
            F.sum("total_sales").alias("parent_sales"), F.count("*").alias("children")
        )
    )
    share = F.when(
        F.col("level") != "total", safe_divide("total_sales", "parent_sales")
    )
    return salted_join(
        rollup, parent_totals, parent_keys, weight="children", spread_by=PRODUCT_KEYS
    ).select(
        "level",
        *PRODUCT_KEYS,
        "total_sales",
        "units_sold",
        "bills",
        share.alias("share_of_parent"),
    )


def brand_discounts(lines: DataFrame) -> DataFrame:
    """Compute each brand's discounts as revenue at list price minus the amount charged."""
    valid_lines = lines.filter(
        "saleUnitPrice > 0 AND quantity > 0 AND totalAmount IS NOT NULL"
    )
    revenue = overflow_safe_sum(F.col("revenue"))
    discount = F.col("revenue") - F.col("totalAmount")
    return valid_lines.groupBy(*BRAND_KEYS).agg(
        F.count("*").alias("lines"),
        revenue.alias("revenue"),
        F.sum("totalAmount").alias("total_sales"),
        overflow_safe_sum(discount).alias("discount"),
        safe_divide(overflow_safe_sum(discount), revenue).alias("discount_rate"),
        F.count_if(discount >= MIN_DISCOUNT).alias("discounted_lines"),
    )


def hourly_traffic(lines: DataFrame) -> DataFrame:
    """Return bills, sales and average order value for all 168 hours of the week (Monday = 1)."""
    bills = aggregate_bills(lines).selectExpr(
        "bigint(weekday(date) + 1) AS weekday",
        "bigint(hour(date)) AS hour",
        "totalAmount",
    )
    hours = lines.sparkSession.range(7 * 24, numPartitions=1)
    hour_spine = hours.selectExpr(
        "id DIV 24 + 1 AS weekday", "id - id DIV 24 * 24 AS hour"
    )
    traffic = hour_spine.join(
        order_metrics(bills, hour_spine.columns), hour_spine.columns, "left"
    )
    return traffic.fillna(0, ["transactions", "total_sales"])


def daily_category_trend(lines: DataFrame) -> DataFrame:
    """Return each category's daily sales, rolling 7-day total and week-over-week change."""
    daily_sales = (
        filter_dated_lines(lines)
        .groupBy("category", F.to_date("date").alias("sale_date"))
        .agg(total("totalAmount").alias("total_sales"))
    )
    category_window = Window.partitionBy("category").orderBy(F.unix_date("sale_date"))
    week_sales = F.sum("total_sales").over(category_window.rangeBetween(-6, 0))
    previous_week_sales = F.coalesce(
        F.sum("total_sales").over(category_window.rangeBetween(-13, -7)), F.lit(0)
    )
    rolling_sales = daily_sales.withColumns(
        {"week_sales": week_sales, "previous_week_sales": previous_week_sales}
    )
    baseline = F.col("previous_week_sales")
    week_change = F.when(
        baseline > 0, safe_divide(F.col("week_sales") - baseline, baseline)
    )
    return rolling_sales.withColumn("week_change", week_change)


def monthly_top_band_shift(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return each brand's monthly top price band and the shift from its previous sales month."""
    with_month = filter_dated_lines(lines).withColumn(
        "month", truncate_to_month("date")
    )
    band_totals = sales_totals(with_month, [*BRAND_KEYS, "month", "price_range"])
    top_bands = top_band(
        band_totals, [*BRAND_KEYS, "month"], "price_range", "total_sales"
    )
    brand_window = Window.partitionBy(*BRAND_KEYS).orderBy("month")
    shifts = top_bands.select(
        *BRAND_KEYS,
        format_month(F.col("month")).alias("month"),
        "top_price_range",
        "band_sales",
        format_month(F.lag("month").over(brand_window)).alias("previous_month"),
        (F.col("top_price_range") - F.lag("top_price_range").over(brand_window)).alias(
            "shift"
        ),
    )
    return label_bands(shifts, ["top_price_range"], settings.band_width)


def sales_bridge(lines: DataFrame) -> DataFrame:
    """Decompose each category's month-over-month sales change into four additive effects.

    For products sold in both calendar months, ``price_effect`` is current sales minus current units
    valued at the previous month's average prices, and ``volume_effect`` is the remaining change.
    ``entry_effect`` and ``exit_effect`` cover products sold in only one of the two months.
    """
    keys = [*PRODUCT_KEYS, "month"]
    monthly_totals = sales_totals(
        filter_dated_lines(lines).withColumn("month", truncate_to_month("date")), keys
    )
    previous_totals = monthly_totals.select(
        *PRODUCT_KEYS, F.add_months("month", 1), "total_sales", "units_sold"
    )
    joined = monthly_totals.join(
        previous_totals.toDF(*keys, "sales_before", "units_before"), keys, "full"
    )

    current_sales = F.col("total_sales")
    previous_sales = F.col("sales_before")
    sales_at_old_price = safe_divide(previous_sales, "units_before") * F.col(
        "units_sold"
    ).cast("double")
    rounded_sales_at_old_price = F.floor(sales_at_old_price * 100 + 0.5) * Decimal(
        "0.01"
    )
    price_effect = total(
        current_sales - rounded_sales_at_old_price,
        F.expr("units_sold > 0 AND units_before > 0"),
    )
    monthly_effects = joined.groupBy(
        "category", format_month(F.col("month")).alias("month")
    ).agg(
        F.sum(previous_sales).alias("previous_sales"),
        price_effect.alias("price_effect"),
        (total(current_sales - previous_sales) - price_effect).alias("volume_effect"),
        total(current_sales, previous_sales.isNull()).alias("entry_effect"),
        total(-previous_sales, current_sales.isNull()).alias("exit_effect"),
        F.sum(current_sales).alias("total_sales"),
    )
    return monthly_effects.dropna(subset=["previous_sales", "total_sales"])
