"""Pre-aggregated inputs for the daily reports, computed in a single pass over the clean lines."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.identifiers import UNKNOWN_CUSTOMER
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import CLEAN_FATES, NO_DATE, TIMED
from tillbook.operators.columns import (
    with_customer_label,
    with_first_name,
    with_price_band,
)
from tillbook.operators.filters import drop_incomplete, exclude_value, keep_values
from tillbook.reports.bills import filter_segmented_bills
from tillbook.schema import CUSTOMER_KEY, PRODUCT_KEYS
from tillbook.settings import Settings
from tillbook.workspace import stage

_GRAIN_KEYS = {
    "products": (*PRODUCT_KEYS, "price_step", "day_night", "fate"),
    "customers": ("category", CUSTOMER_KEY),
    "bills": ("number",),
}


@dataclass(frozen=True)
class Summaries:
    """A run's sales, aggregated at the three grains used by its reports.

    Attributes:
        products: One row per product, price band and daypart; usable in place of clean lines.
        customers: Spend and units per known customer and focus category.
        bills: Bills that started during day or night hours.
        fates: Partial ``lines`` counts by cleaning status (``fate``), with several rows per status.
    """

    products: DataFrame
    customers: DataFrame
    bills: DataFrame
    fates: DataFrame

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Summaries:
        """Apply a transformation to all three grains."""
        return replace(
            self, **{name: func(getattr(self, name)) for name in _GRAIN_KEYS}
        )


def summarize(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> Summaries:
    """Aggregate lines at all three grains in one pass and stage the result in shared storage.

    The input lines are read and cleaned once and are never cached or shuffled themselves. All
    reports read the same snapshot, even if the sheet changes or executors are lost mid-run.
    Pass clean lines, or the output of ``classify_lines`` to also count rejected rows.
    """
    if "fate" not in lines.columns:
        lines = lines.withColumn(
            "fate", F.when(F.isnull("date"), NO_DATE).otherwise(TIMED)
        )
    grouping_sets = [[*by, *keys] for keys in _GRAIN_KEYS.values()]
    all_keys = dict.fromkeys(key for keys in grouping_sets for key in keys)
    grain = (
        F.when(F.grouping("name") == 0, "products")
        .when(F.grouping(CUSTOMER_KEY) == 0, "customers")
        .otherwise("bills")
    )
    grouped = _with_grain_keys(lines, settings).groupingSets(grouping_sets, *all_keys)
    aggregated = grouped.agg(
        total("totalAmount").alias("totalAmount"),
        total("quantity").alias("quantity"),
        F.min("saleUnitPrice").alias("saleUnitPrice"),
        F.max("saleUnitPrice").alias("highest_price"),
        F.min("date").alias("date"),
        F.count("*").alias("lines"),
        grain.alias("grain"),
    )
    staged = stage(aggregated, partition_by=["grain"])

    def read_grain(name: str, *measures: str) -> DataFrame:
        return staged.filter(F.col("grain") == name).selectExpr(
            *by, *_GRAIN_KEYS[name], *measures
        )

    products = read_grain(
        "products", "totalAmount", "quantity", "saleUnitPrice", "highest_price"
    )
    products = keep_values(products, "fate", CLEAN_FATES).drop("fate")
    customers = read_grain(
        "customers", "totalAmount AS total_value", "quantity AS total_units"
    )
    bills = read_grain("bills", "date", "totalAmount")
    return Summaries(
        products=with_price_band(products, "saleUnitPrice", settings.band_width),
        customers=exclude_value(customers, CUSTOMER_KEY, UNKNOWN_CUSTOMER),
        bills=filter_segmented_bills(drop_incomplete(bills, ["number"]), settings),
        fates=read_grain("products", "lines").select(*by, "fate", "lines"),
    )


def _with_grain_keys(lines: DataFrame, settings: Settings) -> DataFrame:
    # Bucket prices by the GCD so each bucket falls within one narrow band and one wide band.
    bucket_width = math.gcd(settings.band_width, settings.focus_band_width)
    is_focus_category = F.col("category").isin(*settings.focus_categories)
    focus_customer_columns = {
        name: F.when(is_focus_category, F.col(name))
        for name in ("customerName", "customerMobile")
    }
    return (
        lines.withColumns(focus_customer_columns)
        .transform(with_first_name)
        .transform(with_customer_label)
        .transform(with_price_band, "saleUnitPrice", bucket_width, out="price_step")
    )
