"""Validate sheets before a run and determine which reports can be built from them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.cleaning import (
    clean_sales,
    funnel_counts,
    with_rejection_reason,
)
from tillbook.operators.columns import trim_headers
from tillbook.operators.filters import has_rows
from tillbook.reports.catalog import (
    EMPTY,
    NO_CLEAN_LINES,
    NO_FOCUS_LINES,
    build_daily_reports,
    missing_column_issue,
)
from tillbook.schema import REQUIRED_COLUMNS, TEXT_COLUMNS
from tillbook.settings import Settings
from tillbook.sources.raw import InputError

log = logging.getLogger(__name__)


def validate_sheet(raw: DataFrame) -> list[str]:
    """Validate that a sheet can be cleaned and return its missing optional sales columns.

    Raises:
        InputError: The sheet is missing a required column or has no rows.
    """
    found_columns = trim_headers(raw).columns
    missing_required = [name for name in REQUIRED_COLUMNS if name not in found_columns]
    if missing_required:
        raise InputError(
            f"the sales sheet lacks required columns: {', '.join(missing_required)}; "
            f"it has: {', '.join(found_columns)}"
        )
    if not has_rows(raw):
        raise InputError("the sales sheet has no data rows")
    return [name for name in TEXT_COLUMNS if name not in found_columns]


def with_all_columns(raw: DataFrame) -> DataFrame:
    """Add missing sales columns as nulls so that every report keeps its expected schema."""
    sheet = trim_headers(raw)
    missing_columns = [name for name in TEXT_COLUMNS if name not in sheet.columns]
    return sheet.withColumns(dict.fromkeys(missing_columns, F.lit(None).cast("string")))


def validate_and_clean_sales(raw: DataFrame, settings: Settings) -> DataFrame:
    """Validate a sheet, log the row count after each cleaning stage and return the fact table."""
    validate_sheet(raw)
    sku_count = F.expr("count_if(reason IS NULL AND sku <> '') AS with_sku")
    counts = (
        with_rejection_reason(with_all_columns(raw), settings)
        .agg(*funnel_counts(), sku_count)
        .first()
    )
    log.info("Rows left by cleaning: %s", counts.asDict())
    return clean_sales(raw, settings, has_skus=counts.with_sku > 0)


def validate_inputs(
    inputs: DataFrame, sales: DataFrame, key: str, settings: Settings
) -> DataFrame:
    """Return a ``runnable`` flag per input and ``report``, with the ``reason`` if it is blocked.

    Args:
        inputs: One row per input, with its missing columns in ``absent`` and a ``has_rows``
            flag.
        sales: The clean lines of all inputs, or aggregates of them that retain the category.
        key: The column that identifies an input, such as ``sheet_id``.
        settings: The run configuration.
    """
    focus_flags = sales.groupBy(key).agg(
        F.bool_or(F.col("category").isin(*settings.focus_categories)).alias("has_focus")
    )
    issues = F.array(
        F.when(~F.col("has_rows"), EMPTY),
        F.when(F.isnull("has_focus"), NO_CLEAN_LINES),
        F.when(~F.col("has_focus"), NO_FOCUS_LINES),
        *[
            F.when(F.array_contains("absent", name), missing_column_issue(name))
            for name in TEXT_COLUMNS
        ],
    )
    report_structs = [
        F.struct(
            F.lit(report.name).alias("report"),
            F.lit(list(report.blockers)).alias("blockers"),
        )
        for report in build_daily_reports(settings)
    ]
    reason = F.get(
        F.filter("blockers", lambda blocker: F.array_contains("problems", blocker)), 0
    )
    return (
        inputs.join(focus_flags, key, "left")
        .select(key, issues.alias("problems"))
        .select("*", F.inline(F.array(*report_structs)))
        .withColumn("reason", reason)
        .select(key, "report", F.isnull("reason").alias("runnable"), "reason")
    )
