"""Bill-level reports and day/night segmentation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.times import format_timestamp
from tillbook.operators.aggregates import aggregate_bills, order_metrics
from tillbook.operators.columns import with_daypart
from tillbook.operators.filters import drop_incomplete
from tillbook.operators.ranking import order_report
from tillbook.settings import Settings


def with_time_segment(bills: DataFrame, settings: Settings) -> DataFrame:
    """Add ``time_segment`` from each bill's start time; null if it is neither day nor night."""
    segments = {daypart.label: daypart for daypart in (settings.day, settings.night)}
    return with_daypart(bills, "date", segments, None, "time_segment")


def filter_segmented_bills(bills: DataFrame, settings: Settings) -> DataFrame:
    """Add ``time_segment`` and keep only bills that started during day or night hours."""
    return drop_incomplete(with_time_segment(bills, settings), ["time_segment"])


def build_segmented_bills(
    lines: DataFrame, settings: Settings, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate clean lines into day and night bills, segmenting each whole bill by start time."""
    return filter_segmented_bills(aggregate_bills(lines, [*by, "number"]), settings)


def format_bill_level(bills: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sort segmented bills by number and format their timestamps as strings for publishing."""
    return order_report(bills, [*by, "number"]).withColumn(
        "date", format_timestamp(F.col("date"))
    )


def summarize_time_segments(bills: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return bill count, sales and average order value for each time segment."""
    keys = [*by, "time_segment"]
    return order_report(order_metrics(bills, keys), keys)
