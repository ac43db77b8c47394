"""Sales reports by price band for products, brands and categories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillbook.operators.aggregates import (
    pivot_dayparts,
    sales_totals_with_price_range,
    sales_totals,
)
from tillbook.operators.columns import label_bands, with_price_band
from tillbook.operators.filters import keep_values
from tillbook.operators.ranking import attach_top_band, order_report
from tillbook.schema import BRAND_KEYS, PRODUCT_KEYS
from tillbook.settings import Settings


def product_price_range(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return sales, units and the selling price range for each product."""
    keys = [*by, *PRODUCT_KEYS]
    return order_report(
        sales_totals_with_price_range(lines, keys, settings.band_width), keys
    )


def category_price_range(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return sales and units by category and price band, with each category's top band."""
    return _build_all_day_report(lines, [*by, "category"], settings)


def brand_price_range(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return sales and units by brand and price band, with each brand's top band."""
    return _build_all_day_report(lines, [*by, *BRAND_KEYS], settings)


def category_day_night(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Compare day and night sales and units by category and price band."""
    return _build_day_night_report(lines, [*by, "category"], settings)


def brand_day_night(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Compare day and night sales and units by brand and price band."""
    return _build_day_night_report(lines, [*by, *BRAND_KEYS], settings)


def beauty_price_bands(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Return sales and units by focus category and wide band, with each category's top band."""
    keys = [*by, "category"]
    width = settings.focus_band_width
    column_mapping = {
        "price_range": f"price_band_{width}",
        "units_sold": "total_units",
        "top_price_range": "dominant_band",
    }
    return (
        lines.transform(keep_values, "category", settings.focus_categories)
        .transform(with_price_band, "saleUnitPrice", width)
        .transform(sales_totals, [*keys, "price_range"])
        .transform(_build_band_report, keys, "total_sales", width)
        .withColumnsRenamed(column_mapping)
    )


def aggregate_band_sales(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate sales and units by group and numeric (unlabeled) band, adding the top band."""
    totals = sales_totals(lines, [*keys, "price_range"])
    return attach_top_band(totals, keys, "price_range", "total_sales")


def format_band_report(bands: DataFrame, keys: Sequence[str], width: int) -> DataFrame:
    """Sort a band report in its published order and label its bands."""
    ordered = order_report(bands, [*keys, "price_range"])
    return label_bands(ordered, ["price_range", "top_price_range"], width)


def _build_all_day_report(
    lines: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    totals = sales_totals(lines, [*keys, "price_range"])
    return _build_band_report(totals, keys, "total_sales", settings.band_width)


def _build_day_night_report(
    lines: DataFrame, keys: Sequence[str], settings: Settings
) -> DataFrame:
    totals = pivot_dayparts(lines, [*keys, "price_range"])
    return _build_band_report(totals, keys, "total_sales_combined", settings.band_width)


def _build_band_report(
    totals: DataFrame, keys: Sequence[str], measure: str, width: int
) -> DataFrame:
    # Range-partition by the group keys so the window and the final sort share one shuffle.
    bands = attach_top_band(
        totals.repartitionByRange(*keys), keys, "price_range", measure
    )
    return format_band_report(bands, keys, width)
