"""Selling price analytics: price history, price index, promotions, outliers and tier clustering.

Statistics are computed from line counts per price rather than collected lists of lines. Prices of
zero or less are ignored.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from decimal import Decimal
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide, total
from tillbook.functions.times import truncate_to_month, format_month
from tillbook.operators.filters import filter_dated_lines
from tillbook.operators.joins import salted_join
from tillbook.operators.running import value_at_rank, with_running_totals
from tillbook.schema import NUMERIC_TYPE, PRODUCT_KEYS
from tillbook.workspace import checkpoint, stage

_PRICE = "saleUnitPrice"

# A price is an outlier if it is above or below the median by at least this factor, provided the
# product has enough lines for a reliable median.
TYPO_FACTOR = 5
MIN_LINES_FOR_MEDIAN = 5

# Long enough to link seasonal products to their previous season, while excluding dates caused by
# a clock reset.
MAX_LINK_MONTHS = 12

# Lookback and lookahead, in days, of the baseline window used to detect promotions.
OFFER_CONTEXT_DAYS = 28


def price_history(lines: DataFrame) -> DataFrame:
    """Return each product's prices as validity intervals. The latest has a null ``valid_to``.

    The daily price is the modal price by line count, with ties going to the lowest. Days without
    sales do not close an interval.
    """
    daily_prices = _compute_modal_prices(lines, F.to_date("date"), "valid_from")
    product_window = Window.partitionBy(*PRODUCT_KEYS).orderBy("valid_from")
    unbounded_window = product_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    price_changes = daily_prices.withColumns(
        {
            "day_no": F.row_number().over(product_window),
            "days": F.count("*").over(unbounded_window),
            "price_before": F.lag("price").over(product_window),
        }
    ).filter("price IS DISTINCT FROM price_before")
    next_start = F.coalesce(F.lead("day_no").over(product_window), F.col("days") + 1)
    return price_changes.select(
        *PRODUCT_KEYS,
        "valid_from",
        F.lead("valid_from").over(product_window).alias("valid_to"),
        "price",
        (next_start - F.col("day_no")).alias("selling_days"),
    )


def price_index(lines: DataFrame) -> DataFrame:
    """Compute a chained monthly price index per category, controlling for product mix.

    ``monthly_factor`` is the Fisher index over the ``products`` sold in both a month and the
    category's previous month with sales, weighted by line count. Price changes by a factor of
    ``TYPO_FACTOR`` or more are excluded. ``price_index`` chains the monthly factors from 100 in
    ``base_month``. The index restarts with a new base when two such months have no products in
    common or are more than ``MAX_LINK_MONTHS`` apart.
    """
    product_window = Window.partitionBy(*PRODUCT_KEYS).orderBy("month")
    lag_columns = {
        f"old_{name}": F.lag(name).over(product_window)
        for name in ("month", "price", "lines")
    }
    monthly_prices = _compute_modal_prices(
        lines, truncate_to_month("date"), "month"
    ).withColumns(lag_columns)
    price = F.col("price")
    old_price = F.col("old_price")
    is_comparable = (price < old_price * TYPO_FACTOR) & (
        old_price < price * TYPO_FACTOR
    )

    def weighted_price_ratio(weight_col: str) -> Column:
        weight = F.when(is_comparable, F.col(weight_col))
        return safe_divide(F.sum(price * weight), F.sum(old_price * weight))

    category_window = Window.partitionBy("category").orderBy(F.unix_date("month"))
    previous_month = F.max("month").over(
        category_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    monthly_factors = (
        monthly_prices.groupBy("category", "month", "old_month")
        .agg(
            F.count_if(is_comparable).alias("products"),
            F.sqrt(
                weighted_price_ratio("old_lines") * weighted_price_ratio("lines")
            ).alias("monthly_factor"),
        )
        .withColumn("previous", previous_month)
        .filter("old_month = previous AND products > 0")
        .filter(F.months_between("month", "old_month") <= MAX_LINK_MONTHS)
    )
    is_chain_start = (
        ~F.lag("month").over(category_window).eqNullSafe(F.col("old_month"))
    )
    chain_window = Window.partitionBy("category", "base").orderBy("month")
    return (
        monthly_factors.withColumn(
            "opening", F.when(is_chain_start, F.col("old_month"))
        )
        .withColumn("base", F.max("opening").over(category_window))
        .withColumn("price_index", 100 * F.product("monthly_factor").over(chain_window))
        .withColumns(
            {
                "month": format_month(F.col("month")),
                "base_month": format_month(F.col("base")),
            }
        )
        .drop("old_month", "previous", "opening", "base")
    )


def offer_weeks(lines: DataFrame, min_percent_off: int = 5) -> DataFrame:
    """Detect the weeks in which a product was on promotion and compute the uplift in units.

    ``regular_price`` is the lower of the maximum weekly prices in the lookback and lookahead
    windows, so a permanent price change does not count as a promotion. Reductions by a factor of
    ``TYPO_FACTOR`` or more are also excluded. ``usual_units`` is the mean over the surrounding
    weeks in which the product sold without a promotion.
    """
    weekly_prices = _compute_modal_prices(
        lines, F.trunc(F.to_date("date"), "week"), "week"
    )
    product_window = Window.partitionBy(*PRODUCT_KEYS).orderBy(F.unix_date("week"))
    max_before = F.max("price").over(
        product_window.rangeBetween(-OFFER_CONTEXT_DAYS, -1)
    )
    max_after = F.max("price").over(product_window.rangeBetween(1, OFFER_CONTEXT_DAYS))
    baseline_price = F.when(max_before <= max_after, max_before).when(
        max_after < max_before, max_after
    )

    price = F.col("price")
    regular_price = F.col("regular_price")
    is_promo = (price * 100 <= regular_price * (100 - min_percent_off)) & (
        price * TYPO_FACTOR > regular_price
    )
    non_promo_units = F.when(~is_promo.eqNullSafe(True), F.col("units_sold"))
    baseline_window = product_window.rangeBetween(
        -OFFER_CONTEXT_DAYS, OFFER_CONTEXT_DAYS
    )
    baseline_units = safe_divide(
        F.sum(non_promo_units).over(baseline_window),
        F.count(non_promo_units).over(baseline_window),
    )
    uplift = F.when(F.col("usual_units") > 0, safe_divide("units_sold", "usual_units"))
    return (
        weekly_prices.withColumn("regular_price", baseline_price)
        .withColumn("usual_units", baseline_units)
        .filter(is_promo)
        .select(
            *PRODUCT_KEYS, "week", "price", "regular_price", "units_sold", "usual_units"
        )
        .withColumn("uplift", uplift)
    )


def unusual_prices(lines: DataFrame) -> DataFrame:
    """Return lines priced far from their product's exact median, with the outlier ``direction``."""
    priced_lines = _filter_positive_prices(lines).select(
        "row_id", *PRODUCT_KEYS, _PRICE
    )
    medians = _find_products_with_outliers(_price_counts(lines))
    with_medians = salted_join(
        priced_lines,
        medians,
        PRODUCT_KEYS,
        weight="product_lines",
        spread_by=["row_id"],
    )
    direction = _outlier_direction(F.col(_PRICE)).alias("direction")
    return with_medians.select(*priced_lines.columns, "median_price", direction).dropna(
        subset=["direction"]
    )


def natural_price_tiers(
    lines: DataFrame, max_tiers: int = 4, max_iterations: int = 10
) -> DataFrame:
    """Cluster each category's prices into at most ``max_tiers`` tiers with one-dimensional k-means.

    Outliers are excluded. Centroids are initialised at evenly spaced quantiles and all arithmetic
    is exact, so the result is deterministic. Only the centroids, a few per category, are collected
    to the driver.
    """
    price_counts = _price_counts(lines)
    medians = _find_products_with_outliers(price_counts)
    with_medians = salted_join(
        price_counts,
        medians,
        PRODUCT_KEYS,
        weight="prices",
        spread_by=[_PRICE],
        how="left",
    )
    inliers = with_medians.filter(_outlier_direction(F.col(_PRICE)).isNull())
    histogram = checkpoint(
        inliers.groupBy("category", _PRICE).agg(F.sum("lines").alias("lines"))
    )

    centroids = _collect_centroids(_initialise_centroids(histogram, max_tiers))
    for _ in range(max_iterations - 1):
        new_centroids = _collect_centroids(_assign_tiers(histogram, centroids))
        if new_centroids == centroids:
            break
        centroids = new_centroids
    tier_window = Window.partitionBy("category").orderBy("tier")
    tiers = _assign_tiers(histogram, centroids)
    return tiers.withColumn("tier", F.row_number().over(tier_window).cast("long"))


def _filter_positive_prices(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col(_PRICE) > 0)


def _compute_modal_prices(
    lines: DataFrame, period: Column, period_alias: str
) -> DataFrame:
    """Return the line count, units and modal ``price`` (lowest on a tie) per product and period."""
    return (
        _filter_positive_prices(filter_dated_lines(lines))
        .groupBy(*PRODUCT_KEYS, period.alias(period_alias), _PRICE)
        .agg(F.count("*").alias("lines"), F.sum("quantity").alias("units"))
        .groupBy(*PRODUCT_KEYS, period_alias)
        .agg(
            F.min_by(_PRICE, F.struct(-F.col("lines"), _PRICE)).alias("price"),
            F.sum("lines").alias("lines"),
            total("units").alias("units_sold"),
        )
    )


def _price_counts(lines: DataFrame) -> DataFrame:
    counts = (
        _filter_positive_prices(lines)
        .groupBy(*PRODUCT_KEYS, _PRICE)
        .agg(F.count("*").alias("lines"))
    )
    return with_running_totals(counts, [_PRICE], {"lines": "lines"}, by=PRODUCT_KEYS)


def _find_products_with_outliers(price_counts: DataFrame) -> DataFrame:
    """Return the ``median_price`` of each product that has at least one price outlier."""
    line_count = F.col("overall_lines")
    lower_median = value_at_rank(_PRICE, F.ceil(line_count / 2), "lines")
    upper_median = value_at_rank(_PRICE, F.floor(line_count / 2) + 1, "lines")
    product_stats = price_counts.groupBy(*PRODUCT_KEYS).agg(
        ((lower_median + upper_median) * Decimal("0.5")).alias("median_price"),
        F.sum("lines").alias("product_lines"),
        F.count("*").alias("prices"),
        F.min(_PRICE).alias("lowest"),
        F.max(_PRICE).alias("highest"),
    )
    has_outlier = F.coalesce(
        _outlier_direction(F.col("lowest")), _outlier_direction(F.col("highest"))
    ).isNotNull()
    return stage(
        product_stats.filter(
            has_outlier & (F.col("product_lines") >= MIN_LINES_FOR_MEDIAN)
        )
    )


def _outlier_direction(price: Column) -> Column:
    median = F.col("median_price")
    return F.when(price >= median * TYPO_FACTOR, "high").when(
        price * TYPO_FACTOR <= median, "low"
    )


def _initialise_centroids(histogram: DataFrame, num_tiers: int) -> DataFrame:
    cumulative_counts = with_running_totals(
        histogram, [_PRICE], {"lines": "lines"}, by=["category"]
    )
    ranks = [
        F.ceil(F.col("overall_lines") * (2 * tier + 1) / (2 * num_tiers))
        for tier in range(num_tiers)
    ]
    quantiles = F.array(*[value_at_rank(_PRICE, rank, "lines") for rank in ranks])
    initial_centroids = cumulative_counts.groupBy("category").agg(
        quantiles.alias("centres")
    )
    return initial_centroids.select("category", F.explode("centres").alias("centre"))


def _collect_centroids(centroids: DataFrame) -> dict[str, list[Decimal]]:
    by_category: dict[str, list[Decimal]] = {}
    for category, centroid in sorted(
        set(centroids.select("category", "centre").collect())
    ):
        by_category.setdefault(category, []).append(centroid)
    return by_category


def _assign_tiers(
    histogram: DataFrame, centroids: Mapping[str, list[Decimal]]
) -> DataFrame:
    """Assign each price to its nearest centroid (the lower on a tie) and aggregate per tier."""
    midpoints = {
        category: [str((low + high) / 2) for low, high in pairwise(sorted_centroids)]
        for category, sorted_centroids in centroids.items()
    }
    boundaries = F.from_json(
        F.lit(json.dumps(midpoints)), "map<string, array<decimal(19,5)>>"
    )
    tier = F.size(
        F.filter(
            boundaries[F.col("category")], lambda boundary: boundary < F.col(_PRICE)
        )
    )
    # Round the mean half up to four decimal places using integer arithmetic, because decimal
    # division would round twice.
    scaled_sum_sql = f"sum(CAST({_PRICE} * 10000 AS decimal(18,0)) * lines)"
    mean_sql = f"CAST((2 * {scaled_sum_sql} + sum(lines)) DIV (2 * sum(lines)) * 0.0001 AS {NUMERIC_TYPE})"
    return histogram.groupBy("category", tier.alias("tier")).agg(
        F.expr(mean_sql).alias("centre"),
        F.sum("lines").alias("lines"),
        F.min(_PRICE).alias("min_price"),
        F.max(_PRICE).alias("max_price"),
    )
