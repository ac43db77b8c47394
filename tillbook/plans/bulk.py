"""Publish the daily reports for many inputs at once, such as worksheets or cashiers.

Inputs are isolated, so an invalid one does not affect the others. The number of Spark jobs is
independent of the number of inputs.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.parallel import run_concurrently
from tillbook.plans.publish import MANIFEST, IncompleteRunError
from tillbook.plans.validation import validate_inputs
from tillbook.reports.catalog import Report, build_daily_reports
from tillbook.reports.summaries import Summaries
from tillbook.schema import TOTAL_TYPE
from tillbook.settings import Settings
from tillbook.sources.files import list_paths
from tillbook.sources.sinks import get_report_path, store, write_report
from tillbook.workspace import checkpoint

log = logging.getLogger(__name__)

SKIPPED_REPORTS = "SkippedReports"


def publish_bulk_reports(
    inputs: DataFrame, sums: Summaries, key: str, root: str, settings: Settings
) -> DataFrame:
    """Publish each report as a single table covering every input that is valid for it.

    ``SkippedReports`` lists the reports skipped for each input and the reason.

    Args:
        inputs: One row per input, as expected by ``validate_inputs``.
        sums: The sales of all inputs, aggregated by ``key`` and the input's ``absent`` columns.
        key: The column that identifies an input. It is the first column of every table.
        root: The output folder.
        settings: The run configuration.

    Returns:
        The stored manifest: ``rows``, ``cols`` and control ``total`` per input and ``tab``.
        It is truncated before any table is overwritten, and written last.

    Raises:
        IncompleteRunError: A report failed. The other reports were still published.
    """
    validation_results = checkpoint(
        validate_inputs(inputs, sums.products, key, settings)
    )
    if list_paths(inputs.sparkSession, get_report_path(root, MANIFEST)):
        write_report(_build_manifest(validation_results, {}, key), root, MANIFEST)
    skipped_count = write_report(
        validation_results.filter("NOT runnable").drop("runnable"),
        root,
        SKIPPED_REPORTS,
    )
    log.info(
        "Listed %d reports that their input cannot feed in %s",
        skipped_count,
        SKIPPED_REPORTS,
    )

    def publish(report: Report) -> DataFrame | None:
        # Only missing columns need a filter: inputs with other issues yield no rows for the report.
        has_required_columns = ~F.arrays_overlap("absent", F.lit(report.needed_columns))
        valid_sums = sums.transform(
            lambda df: df.filter(has_required_columns).drop("absent")
        )
        try:
            return store(report.build(valid_sums), root, report.name)
        except Exception as error:
            log.error("Could not publish %s: %s", report.name, error)
            return None

    reports = build_daily_reports(settings, by=[key])
    results = zip(reports, run_concurrently(inputs.sparkSession, publish, reports))
    tables = {report: table for report, table in results if table is not None}
    manifest = store(_build_manifest(validation_results, tables, key), root, MANIFEST)
    failed = [report.name for report in reports if report not in tables]
    if failed:
        raise IncompleteRunError(f"could not publish {', '.join(failed)}")
    return manifest


def _build_manifest(
    validation_results: DataFrame, tables: dict[Report, DataFrame], key: str
) -> DataFrame:
    """Compute counts and totals per stored table and valid input, including inputs with no rows."""
    report_names = [report.name for report in tables]
    placeholder_rows = validation_results.filter(
        F.col("runnable") & F.col("report").isin(report_names)
    ).selectExpr(
        key, "report AS tab", "0 AS rows", f"CAST(0 AS {TOTAL_TYPE}) AS measure"
    )
    stored_measures = [
        table.select(key, F.lit(report.name), F.lit(1), report.measure)
        for report, table in tables.items()
    ]
    column_count = F.lit(None).cast("long")
    for report, table in tables.items():
        column_count = F.when(
            F.col("tab") == report.name, len(table.drop(key).columns)
        ).otherwise(column_count)
    return (
        reduce(DataFrame.union, stored_measures, placeholder_rows)
        .groupBy(key, "tab")
        .agg(
            total("rows").alias("rows"),
            column_count.alias("cols"),
            total("measure").alias("total"),
        )
    )
