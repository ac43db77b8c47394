"""Queries for the daily publishing job, its sinks and failure simulations."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.edits import apply_edits, get_latest_edits
from tillbook.plans import audit, drills, publish, worksheets
from tillbook.plans.sheet_log import SHEET_LOG
from tillbook.queries.common import (
    FOLLOWING_RUN,
    MAIN_STORE,
    YEAR_END_RUN,
    read_unvalidated_sheet,
    main_store_lines,
    query,
)
from tillbook.reports import bills, price_bands
from tillbook.sources import sinks
from tillbook.sources.raw import InputError
from tillbook.sources.tables import read_table, get_table_path
from tillbook.sources.worksheets import load_worksheets
from tillbook.workspace import checkpoint, make_unique_path


@query
def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the main store and return the stored manifest."""
    root = make_unique_path(spark, "daily-run")
    publish.publish_reports(
        read_unvalidated_sheet(spark, data_dir), root, MAIN_STORE, YEAR_END_RUN
    )
    return audit.read_manifest(spark, root)


@query
def run_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the daily job and return its manifest without writing any reports."""
    root = make_unique_path(spark, "dry-run")
    raw = read_unvalidated_sheet(spark, data_dir)
    outcomes = publish.publish_reports(
        raw, root, MAIN_STORE, YEAR_END_RUN, drills.dry_run_writer
    )
    return publish.build_run_manifest(spark, outcomes, YEAR_END_RUN)


@query
def publish_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily job for the sales sheet and all worksheets, and return the combined sheet logs."""
    roots = [
        make_unique_path(spark, "daily-run"),
        make_unique_path(spark, "worksheet-run"),
    ]
    raw = spark.read.parquet(get_table_path(data_dir, "pos_lines"))
    with suppress(InputError):
        publish.publish_reports(
            raw,
            roots[0],
            MAIN_STORE,
            YEAR_END_RUN,
            sheet_name="pos_lines",
            log_refusal=True,
        )
    sheets = load_worksheets(read_table(spark, data_dir, "worksheet_rows"))
    worksheets.publish_worksheets(sheets, roots[1], MAIN_STORE)
    sales_sheet_log, worksheets_log = (
        sinks.read_report(spark, root, SHEET_LOG) for root in roots
    )
    return sales_sheet_log.unionByName(worksheets_log)


@query
def publish_with_write_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drill: the brand report cannot be written. Shows each report's status and what is stored."""
    root = make_unique_path(spark, "failure-drill")
    raw = read_unvalidated_sheet(spark, data_dir)
    failing_writer = drills.make_failing_writer("Brand_PriceRange")
    with suppress(publish.IncompleteRunError):
        publish.publish_reports(raw, root, MAIN_STORE, YEAR_END_RUN, failing_writer)
    attempts = audit.read_run_log(spark, root).filter(
        F.col("status") != publish.SKIPPED
    )
    attempts_with_totals = attempts.join(
        audit.control_totals(spark, root, MAIN_STORE), "tab", "left"
    )
    return attempts_with_totals.select(
        "tab", "status", "rows", "total", F.col("detail").alias("error")
    )


@query
def publish_after_interruption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a crash after four tables, rerun the job and compare the tables to the manifest."""
    root = make_unique_path(spark, "restart-drill")
    raw = read_unvalidated_sheet(spark, data_dir)
    drills.simulate_interrupted_run(raw, root, MAIN_STORE, YEAR_END_RUN, tables=4)
    publish.publish_reports(raw, root, MAIN_STORE, YEAR_END_RUN)
    totals = audit.control_totals(spark, root, MAIN_STORE)
    return totals.select("tab", "rows", "manifest_rows", "total")


@query
def republish_after_edits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the reports, overwrite them after applying edits and compare their control totals."""
    root = make_unique_path(spark, "daily-run")
    raw = read_unvalidated_sheet(spark, data_dir)
    publish.publish_reports(raw, root, MAIN_STORE, YEAR_END_RUN)
    totals_before = checkpoint(
        audit.control_totals(spark, root, MAIN_STORE).selectExpr(
            "tab", "rows AS rows_before", "total AS total_before"
        )
    )
    edited = apply_edits(
        raw, get_latest_edits(read_table(spark, data_dir, "line_edits"))
    )
    publish.publish_reports(edited, root, MAIN_STORE, FOLLOWING_RUN)
    comparison = audit.control_totals(spark, root, MAIN_STORE).join(
        totals_before, "tab", "left"
    )
    return comparison.selectExpr(
        "tab",
        "run_at",
        "rows_before",
        "rows AS rows_after",
        "total_before",
        "total AS total_after",
    )


@query
def export_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the product report as CSV for spreadsheets and read it back as strings."""
    root = make_unique_path(spark, "export")
    report_name = "Product_PriceRange"
    report = price_bands.product_price_range(
        main_store_lines(spark, data_dir), MAIN_STORE
    )
    sinks.write_report(report, root, report_name, "csv")
    return sinks.read_report(
        spark, root, report_name, "csv", sinks.render_text(report).schema
    )


@query
def render_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the day and night bills with every column formatted as a string for export."""
    return sinks.render_text(
        bills.build_segmented_bills(main_store_lines(spark, data_dir), MAIN_STORE)
    )


@query
def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the brand report as a standalone typed table and read it back."""
    report = price_bands.brand_price_range(
        main_store_lines(spark, data_dir), MAIN_STORE
    )
    return sinks.store(report, make_unique_path(spark, "report"), "Brand_PriceRange")
