"""Batch jobs that process multiple worksheets, each as an independent sales sheet."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.identifiers import normalise_stock_code
from tillbook.operators.cleaning import clean_lines, classify_lines
from tillbook.operators.joins import salted_join
from tillbook.plans.bulk import publish_bulk_reports
from tillbook.plans.sheet_log import SHEET_LOG, log_funnel_counts, build_worksheets_log
from tillbook.reports.summaries import summarize
from tillbook.schema import REQUIRED_COLUMNS
from tillbook.settings import Settings
from tillbook.sources.sinks import store
from tillbook.sources.worksheets import Worksheets
from tillbook.workspace import checkpoint, stage

log = logging.getLogger(__name__)

_MAX_LOGGED_REJECTIONS = 5


def publish_worksheets(sheets: Worksheets, root: str, settings: Settings) -> DataFrame:
    """Run the daily job for all sheets in one batch and return the stored manifest.

    ``SheetLog`` records each sheet's columns and its row count after each filter.
    """
    summaries = summarize(
        classify_lines(sheets.rows, settings), settings, by=["sheet_id", "absent"]
    )
    log_funnel_counts(
        summaries.fates.filter(
            ~F.arrays_overlap("absent", F.lit(list(REQUIRED_COLUMNS)))
        )
    )
    log_entries = store(
        build_worksheets_log(sheets.headers, summaries.fates), root, SHEET_LOG
    )
    rejected_sheets = log_entries.filter("size(columns_missing) > 0")
    for sheet, found_columns, missing_columns, *_ in rejected_sheets.take(
        _MAX_LOGGED_REJECTIONS
    ):
        log.warning(
            "Sheet %s lacks %s and has %s; %s lists all",
            sheet,
            missing_columns,
            found_columns,
            SHEET_LOG,
        )
    return publish_bulk_reports(sheets.headers, summaries, "sheet_id", root, settings)


def sheet_skus(sheets: Worksheets, settings: Settings) -> DataFrame:
    """Return each clean line's normalised ``sku`` and its source column, ``sku_source``.

    A sheet falls back to ``code`` only if none of its clean lines has a ``sku``. Sheets that are
    missing a required column are excluded.
    """
    valid_sheet_rows = sheets.rows.filter(
        ~F.arrays_overlap("absent", F.lit(list(REQUIRED_COLUMNS)))
    )
    codes = clean_lines(valid_sheet_rows, settings).select(
        "sheet_id", "row_no", "sku", "code", "absent"
    )
    lines = stage(codes)
    has_sku = ~F.array_contains("absent", "sku")
    has_code = ~F.array_contains("absent", "code")
    source_expr = F.when(has_code & (F.count("sku") == 0), "code").when(has_sku, "sku")
    sources_by_sheet = checkpoint(
        lines.groupBy("sheet_id", "absent")
        .agg(F.count("*").alias("lines"), source_expr.alias("sku_source"))
        .drop("absent")
    )
    source = F.col("sku_source")
    sku = F.when(source == "code", normalise_stock_code("code")).when(
        source == "sku", normalise_stock_code("sku")
    )
    joined = salted_join(
        lines, sources_by_sheet, ["sheet_id"], weight="lines", spread_by=["row_no"]
    )
    return joined.select("sheet_id", "row_no", "sku_source", sku.alias("sku"))
