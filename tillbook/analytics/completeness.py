"""Completeness checks for missing bills, inactive tills and duplicate export files."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.text import fingerprint, strip
from tillbook.operators.columns import localize_time
from tillbook.operators.filters import filter_dated_lines
from tillbook.operators.joins import salted_join
from tillbook.operators.running import with_previous
from tillbook.settings import Settings
from tillbook.workspace import checkpoint

# Splits a bill number into a series prefix and an incrementing serial short enough to fit a long.
_SERIAL_NUMBER = r"(?s)^(.*?)(\d{1,18})\z"

# Number of earlier weeks in the same-weekday baseline.
BASELINE_WEEKS = 7
# An anomaly must differ from the baseline by both this factor and this many standard deviations.
ANOMALY_FACTOR = 2
ANOMALY_DEVIATIONS = 4


def bill_number_gaps(raw: DataFrame) -> DataFrame:
    """Find the ranges of missing serials within each ``series`` of bill numbers.

    Tills number bills consecutively, so a gap indicates bills that were voided or never loaded.
    Case and padding are ignored, and bill numbers without a numeric suffix are skipped.
    """
    bill_number = F.upper(strip("number"))
    serials = (
        raw.filter(bill_number.rlike(_SERIAL_NUMBER))
        .select(
            F.regexp_extract(bill_number, _SERIAL_NUMBER, 1).alias("series"),
            F.regexp_extract(bill_number, _SERIAL_NUMBER, 2)
            .try_cast("long")
            .alias("serial"),
        )
        .distinct()
    )
    lagged = with_previous(
        serials, ["serial"], F.col("serial"), "previous", by=["series"]
    )
    return lagged.filter("serial - previous > 1").selectExpr(
        "series",
        "previous + 1 AS first_missing",
        "serial - 1 AS last_missing",
        "serial - previous - 1 AS missing_bills",
    )


def till_activity(raw: DataFrame, end_date: date, settings: Settings) -> DataFrame:
    """Compare each login's ``lines`` per local date with its baseline, through ``end_date``.

    The baseline, ``usual_lines``, is a rolling median for the same weekday, counting inactive days
    as 0. Its window ends at the last week with lines on that weekday, so a till that stops sending
    data keeps its baseline and is reported until it resumes. A row is returned when either count is
    positive. The ``verdict`` is ``low``, ``high`` or ``normal``, or null if there is no baseline.
    """
    cashier_lines = raw.filter("billed_by <> ''")
    daily_counts = (
        filter_dated_lines(
            localize_time(
                cashier_lines, "date", settings.time_zone, settings.date_formats
            )
        )
        .groupBy("billed_by", F.to_date("date").alias("day"))
        .agg(F.count("*").alias("rows"))
        .filter(F.col("day") <= end_date)
    )
    window = Window.partitionBy("billed_by", F.weekday("day")).orderBy(
        F.unix_date("day")
    )
    recent_counts = F.collect_list("rows").over(
        window.rangeBetween(7 * (1 - BASELINE_WEEKS), 0)
    )
    baseline = F.coalesce(
        F.get(F.sort_array(recent_counts, asc=False), BASELINE_WEEKS // 2), F.lit(0)
    )
    gap_end = F.coalesce(F.date_sub(F.lead("day").over(window), 1), F.lit(end_date))
    gap_weeks = F.when(F.col("habit") > 0, F.datediff(gap_end, "day") / 7).otherwise(0)
    activity = (
        daily_counts.withColumn("habit", baseline)
        .withColumn("earlier_habit", F.lag("habit", default=0).over(window))
        .withColumn("silent_weeks", gap_weeks.cast("int"))
        .withColumn("week", F.explode(F.sequence(F.lit(0), "silent_weeks")))
        .selectExpr(
            "billed_by",
            "date_add(day, 7 * week) AS sale_date",
            "IF(week = 0, rows, 0) AS lines",
            "IF(week = 0, earlier_habit, habit) AS usual_lines",
        )
    )

    actual = F.col("lines")
    expected = F.col("usual_lines")
    is_significant = F.abs(actual - expected) >= ANOMALY_DEVIATIONS * F.sqrt(
        F.greatest(actual, expected)
    )
    status = (
        F.when(is_significant & (actual * ANOMALY_FACTOR <= expected), "low")
        .when(is_significant & (actual >= expected * ANOMALY_FACTOR), "high")
        .otherwise("normal")
    )
    return activity.withColumn("verdict", F.when(expected > 0, status))


def resent_exports(files: DataFrame) -> DataFrame:
    """Find exports that duplicate the content of a lower file id and would double-count sales."""
    digests = checkpoint(
        files.filter("content <> ''").select(
            "file_id",
            fingerprint("content").alias("digest"),
            F.octet_length("content").cast("long").alias("bytes"),
        )
    )
    duplicate_digests = checkpoint(
        digests.groupBy("digest")
        .agg(F.min("file_id").alias("first_file_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined = salted_join(
        digests, duplicate_digests, ["digest"], weight="copies", spread_by=["file_id"]
    )
    duplicates = joined.filter("file_id <> first_file_id")
    return duplicates.select("file_id", "first_file_id", "copies", "bytes")
