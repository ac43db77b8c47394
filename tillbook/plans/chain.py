"""Publish chain-wide reports for all registered cashiers, using each store's time zone."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.analytics.stores import chain_lines, store_day_night, unknown_zones
from tillbook.plans.bulk import publish_bulk_reports
from tillbook.plans.validation import validate_sheet, with_all_columns
from tillbook.reports.summaries import summarize
from tillbook.settings import Settings
from tillbook.sources.sinks import get_report_path, store, write_report

log = logging.getLogger(__name__)

UNKNOWN_ZONES = "UnknownTimeZones"
STORE_DAY_NIGHT = "Store_DayNight_PriceRange"


def report_unknown_zones(cashiers: DataFrame, root: str, settings: Settings) -> int:
    """Write the cashiers with an unknown time zone, warn if there are any and return the count."""
    unknown_count = write_report(unknown_zones(cashiers, settings), root, UNKNOWN_ZONES)
    if unknown_count:
        report_path = get_report_path(root, UNKNOWN_ZONES)
        log.warning(
            "%d cashiers have an unknown time zone: see %s", unknown_count, report_path
        )
    return unknown_count


def publish_chain(
    raw: DataFrame, cashiers: DataFrame, root: str, settings: Settings
) -> DataFrame:
    """Publish daily reports for all registered cashiers in one pass and return the stored manifest.

    Raises:
        InputError: The sheet is empty or lacks a required column. Nothing has been written.
    """
    missing_columns = F.lit(validate_sheet(raw)).cast("array<string>")
    report_unknown_zones(cashiers, root, settings)
    inputs = cashiers.withColumns({"absent": missing_columns, "has_rows": F.lit(True)})
    lines = chain_lines(with_all_columns(raw), cashiers, settings).withColumn(
        "absent", missing_columns
    )
    sums = summarize(lines, settings, by=["billed_by", "absent"])
    return publish_bulk_reports(inputs, sums, "billed_by", root, settings)


def publish_day_night(
    raw: DataFrame, cashiers: DataFrame, root: str, settings: Settings
) -> DataFrame:
    """Overwrite the chain's day/night report, partitioned by cashier, and return it as stored."""
    report = store_day_night(chain_lines(raw, cashiers, settings), settings)
    stored = store(report, root, STORE_DAY_NIGHT, partition_by=["billed_by"])
    # Empty partition values are read back as null. Logins are never null, so restore them to "".
    return stored.fillna("", ["billed_by"])
