"""Sessionization: split each key's lines wherever inactivity exceeds a given gap.

An interval is a row with ``first_time``, ``last_time``, ``lines`` and ``total_sales``.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.functions.times import local_epoch_seconds


def aggregate_time_slots(
    lines: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Pre-aggregate timestamped lines into one interval per key and time slot.

    A slot is half the length of ``gap``, so its lines always share a session. The output size per
    key is bounded by the time range, regardless of the number of input lines.
    """
    slot = F.floor(local_epoch_seconds(F.col("date")) / (gap.total_seconds() / 2))
    intervals = lines.groupBy(*keys, slot.alias("_slot")).agg(
        F.min("date").alias("first_time"),
        F.max("date").alias("last_time"),
        F.count("*").alias("lines"),
        total("totalAmount").alias("total_sales"),
    )
    return intervals.drop("_slot")


def number_sessions(
    intervals: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session``, the 1-based session number per key. Intervals may overlap."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = previous_end.isNull() | (
        F.col("first_time") > previous_end + F.lit(gap)
    )
    flagged = intervals.withColumn("session", is_new_session.cast("long"))
    return flagged.withColumn("session", F.sum("session").over(window))


def sessionize(lines: DataFrame, keys: Sequence[str], gap: timedelta) -> DataFrame:
    """Aggregate timestamped lines into one interval per key and ``session``."""
    numbered = number_sessions(aggregate_time_slots(lines, keys, gap), keys, gap)
    return numbered.groupBy(*keys, "session").agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("lines").alias("lines"),
        F.sum("total_sales").alias("total_sales"),
    )
