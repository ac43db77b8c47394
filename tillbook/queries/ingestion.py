"""Queries that ingest sales from worksheets and CSV exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.operators.cleaning import clean_lines
from tillbook.plans import consolidation, ingest
from tillbook.plans import worksheets as worksheet_jobs
from tillbook.plans.validation import validate_inputs
from tillbook.queries.common import MAIN_STORE, YEAR_END_RUN, query
from tillbook.sources import worksheets
from tillbook.sources.tables import read_table
from tillbook.workspace import make_unique_path


@query
def load_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all worksheets into one raw sales table, regardless of their column layouts."""
    worksheet_rows = read_table(spark, data_dir, "worksheet_rows")
    return ingest.ingest_worksheets(
        worksheet_rows, make_unique_path(spark, "worksheets")
    )


@query
def read_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all till exports into one raw sales table and quarantine malformed records."""
    exports = read_table(spark, data_dir, "csv_exports")
    return ingest.ingest_exports(exports, make_unique_path(spark, "exports"))


@query
def check_input(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check which reports can run on each worksheet and why the others are blocked."""
    sheets = _read_worksheets(spark, data_dir)
    lines = clean_lines(sheets.rows, MAIN_STORE)
    return validate_inputs(sheets.headers, lines, "sheet_id", MAIN_STORE)


@query
def sku_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clean worksheet line's SKU and the source column used for its sheet."""
    return worksheet_jobs.sheet_skus(_read_worksheets(spark, data_dir), MAIN_STORE)


@query
def publish_worksheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for all worksheets in one batch and return the stored manifest."""
    root = make_unique_path(spark, "worksheet-run")
    return worksheet_jobs.publish_worksheets(
        _read_worksheets(spark, data_dir), root, MAIN_STORE
    )


@query
def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build combined reports from the edited sheet, worksheets and exports, and reconcile totals."""
    root = make_unique_path(spark, "consolidated")
    table_names = ("pos_lines", "line_edits", "worksheet_rows", "csv_exports")
    tables = [read_table(spark, data_dir, name) for name in table_names]
    consolidation.consolidate_sources(*tables, root, MAIN_STORE, YEAR_END_RUN)
    return consolidation.consolidated_totals(spark, root, MAIN_STORE)


def _read_worksheets(spark: SparkSession, data_dir: str) -> worksheets.Worksheets:
    return worksheets.load_worksheets(read_table(spark, data_dir, "worksheet_rows"))
