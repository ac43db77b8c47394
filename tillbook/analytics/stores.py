"""Chain-wide analytics for all registered cashiers, using each store's local time zone."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide
from tillbook.functions.times import DAY_FIRST_FORMAT, parse_instant, to_local_time
from tillbook.operators.aggregates import aggregate_bills, order_metrics
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.columns import with_day_night
from tillbook.operators.joins import join_lookup
from tillbook.reports.bills import with_time_segment
from tillbook.reports.price_bands import category_day_night
from tillbook.settings import Settings, get_timezone_names


def cashier_zones(cashiers: DataFrame, settings: Settings) -> DataFrame:
    """Add each cashier's ``zone``: the default if unset, or null if not a valid IANA name."""
    zone = F.coalesce("time_zone", F.lit(settings.time_zone))
    # Both checks are needed: Spark accepts offsets and abbreviations, and may lack newer zones.
    is_iana_name = F.array_contains(
        F.split(F.lit(" ".join(sorted(get_timezone_names()))), " "), zone
    )
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), zone
    ).isNotNull()
    return cashiers.withColumn("zone", F.when(is_iana_name & is_supported, zone))


def unknown_zones(cashiers: DataFrame, settings: Settings) -> DataFrame:
    """Return cashiers with an invalid ``time_zone``. Their sales have no local time until fixed."""
    return cashier_zones(cashiers, settings).filter(F.isnull("zone")).drop("zone")


def store_local_time(
    raw: DataFrame, cashiers: DataFrame, settings: Settings
) -> DataFrame:
    """Filter to registered cashiers and add ``store``, ``local_time`` and ``day_night``."""
    enriched = _with_store(raw.withColumn("sold_at", F.col("date")), cashiers, settings)
    localised = enriched.withColumn(
        "local_time", to_local_time("sold_at", F.col("zone"))
    )
    return with_day_night(localised, "local_time", settings)


def chain_lines(raw: DataFrame, cashiers: DataFrame, settings: Settings) -> DataFrame:
    """Return cleaned lines for all registered cashiers, with ``date`` in the store's local time.

    Adds ``store``, its ``zone`` and the absolute sale timestamp ``sold_at``.
    """
    cashier_rows = raw.filter(F.isnotnull("billed_by")).withColumn(
        "sold_at", F.col("date")
    )
    # Cleaning converts an empty login to null. Restore it, as it may be a registered login.
    lines = clean_lines(cashier_rows, replace(settings, cashier=None)).fillna(
        "", ["billed_by"]
    )
    enriched = _with_store(lines, cashiers, settings)
    localised = enriched.withColumn("date", to_local_time("sold_at", F.col("zone")))
    return with_day_night(localised, "date", settings)


def store_day_night(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the category day/night report for each cashier from chain-wide lines."""
    # Wrap the store in a struct so that a null store is still a valid grouping key.
    with_store_struct = lines.withColumn("store", F.struct("store"))
    report = category_day_night(with_store_struct, settings, by=["billed_by", "store"])
    return report.withColumn("store", F.col("store.store"))


def store_time_segments(lines: DataFrame, settings: Settings) -> DataFrame:
    """Return bills and average order value per store and time segment, with the chain average."""
    # Use absolute timestamps to find a bill's start, as local time can go back at a DST change.
    timestamped_lines = lines.withColumn("date", F.col("sold_at"))
    bills = aggregate_bills(timestamped_lines, ["billed_by", "number", "store", "zone"])
    localised = bills.withColumn("date", to_local_time("date", F.col("zone")))
    store_metrics = order_metrics(
        with_time_segment(localised, settings), ["store", "time_segment"]
    )
    segment_window = Window.partitionBy("time_segment")
    chain_average = safe_divide(
        F.sum("total_sales").over(segment_window),
        F.sum("transactions").over(segment_window),
    )
    return store_metrics.withColumn("chain_avg_order_value", chain_average)


def _with_store(df: DataFrame, cashiers: DataFrame, settings: Settings) -> DataFrame:
    """Filter to registered cashiers, add ``store`` and ``zone``, and parse ``sold_at``."""
    cashier_lookup = cashier_zones(cashiers, settings).select(
        "billed_by", "store", "zone"
    )
    enriched = join_lookup(df, cashier_lookup, ["billed_by"], spread_by=df.columns)
    sold_at = parse_instant("sold_at", (*settings.date_formats, DAY_FIRST_FORMAT))
    return enriched.withColumn("sold_at", sold_at)
