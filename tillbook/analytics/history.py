"""Point-in-time history of the sales sheet, for auditing the results of past runs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.functions.times import (
    local_time_to_instant,
    truncate_to_month,
    format_month,
)
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.edits import is_delete, filter_known_edits
from tillbook.operators.filters import filter_dated_lines
from tillbook.operators.running import with_previous
from tillbook.schema import TEXT_COLUMNS
from tillbook.settings import Settings

# Month-end close happens in the next morning's daily run.
CLOSING_DELAY = timedelta(hours=6)


def line_history(sheet: DataFrame, edits: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each row, with validity ``[valid_from, valid_to)``.

    The initial version has a null ``edit_id`` and is valid from its load time, with no lower bound
    if that is unknown. The current version has a null ``valid_to``. A delete closes a version
    without creating a new one.
    """
    known_edits = filter_known_edits(edits)
    first_edits = known_edits.groupBy("row_id").agg(
        F.min("edited_at").alias("valid_to")
    )
    initial = sheet.withColumnRenamed("loaded_at", "valid_from").join(
        first_edits, "row_id", "left"
    )

    changes = known_edits.distinct().withColumnRenamed("edited_at", "valid_from")
    latest_first = [F.desc("valid_from"), F.desc("edit_id")]
    edited = with_previous(
        changes, latest_first, F.col("valid_from"), "valid_to", by=["row_id"]
    )

    versions = initial.unionByName(
        edited.filter(~is_delete()), allowMissingColumns=True
    )
    has_valid_interval = F.coalesce(
        F.col("valid_from") < F.col("valid_to"), F.lit(True)
    )
    version_columns = ("row_id", "edit_id", "valid_from", "valid_to")
    return versions.filter(has_valid_interval).select(*version_columns, *TEXT_COLUMNS)


def valid_at(as_of: Column) -> Column:
    """Return a predicate that filters the history to a snapshot of the sheet at ``as_of``."""
    has_started = F.isnull("valid_from") | (F.col("valid_from") <= as_of)
    return has_started & (F.isnull("valid_to") | (F.col("valid_to") > as_of))


def sales_restatements(
    history: DataFrame, settings: Settings, closing_delay: timedelta = CLOSING_DELAY
) -> DataFrame:
    """Compare sales at month-end close with current sales, per month and category.

    The difference is split into ``late_sales`` (lines loaded after close) and ``edited_sales``.
    """
    lines = filter_dated_lines(clean_lines(history, settings)).withColumn(
        "month", truncate_to_month("date")
    )
    closed_at = local_time_to_instant(
        F.add_months("month", 1), closing_delay, settings.time_zone
    )
    is_late_arrival = F.isnull("edit_id") & (F.col("valid_from") > F.col("closed"))
    closing = total("totalAmount", valid_at(F.col("closed")))
    late = total("totalAmount", is_late_arrival)
    current = total("totalAmount", F.isnull("valid_to"))
    monthly_sales = (
        lines.withColumn("closed", closed_at)
        .groupBy("month", "category")
        .agg(
            closing.alias("closing_sales"),
            late.alias("late_sales"),
            (current - closing - late).alias("edited_sales"),
            current.alias("current_sales"),
        )
    )
    return monthly_sales.withColumn("month", format_month(F.col("month")))
