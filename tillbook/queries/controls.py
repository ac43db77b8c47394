"""Audit queries for sales data completeness, loss prevention and change history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.analytics import completeness, history, losses
from tillbook.functions.times import to_local_time
from tillbook.queries.common import (
    MAIN_STORE,
    YEAR_END,
    main_store_lines,
    query,
    read_sales_sheet,
)
from tillbook.sources.tables import read_table


@query
def bill_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the tills' bill number sequences, which indicate bills missing from the sheet."""
    return completeness.bill_number_gaps(read_sales_sheet(spark, data_dir))


@query
def till_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each login's daily line count to its baseline to detect stalled or duplicated feeds."""
    return completeness.till_activity(
        read_sales_sheet(spark, data_dir), YEAR_END, MAIN_STORE
    )


@query
def resent_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate till exports that were already delivered under an earlier ID."""
    return completeness.resent_exports(read_table(spark, data_dir, "csv_exports"))


@query
def match_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its original purchase to identify unmatched refunds."""
    return losses.match_returns(main_store_lines(spark, data_dir))


@query
def cashier_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each login's return, discount, free item and void rates to the chain-wide rates."""
    raw = read_sales_sheet(spark, data_dir)
    edits = read_table(spark, data_dir, "line_edits")
    return losses.cashier_audit(raw, edits, MAIN_STORE)


@query
def line_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each row, with its validity period in the main store's time zone."""
    validity_exprs = {
        name: to_local_time(name, MAIN_STORE.time_zone)
        for name in ("valid_from", "valid_to")
    }
    return _line_versions(spark, data_dir).withColumns(validity_exprs)


@query
def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how late-arriving lines and edits changed each month's sales after month-end close."""
    return history.sales_restatements(_line_versions(spark, data_dir), MAIN_STORE)


def _line_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = read_sales_sheet(spark, data_dir)
    edits = read_table(spark, data_dir, "line_edits")
    return history.line_history(raw, edits)
