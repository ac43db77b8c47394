"""Audit a published output folder by reading back the stored tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.plans.publish import MANIFEST, MANIFEST_SCHEMA, RUN_LOG, RUN_LOG_SCHEMA
from tillbook.reports.catalog import Report, build_daily_reports
from tillbook.schema import TOTAL_TYPE
from tillbook.settings import Settings
from tillbook.sources.sinks import read_report


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Read the manifest of the latest run. It is empty if that run has not finished."""
    return read_report(spark, root, MANIFEST, schema=MANIFEST_SCHEMA)


def read_run_log(spark: SparkSession, root: str) -> DataFrame:
    """Read the outcome of each report in the last completed run."""
    return read_report(spark, root, RUN_LOG, schema=RUN_LOG_SCHEMA)


def control_totals(spark: SparkSession, root: str, settings: Settings) -> DataFrame:
    """Return each listed report's stored ``rows`` and ``total`` with its manifest row count."""
    manifest = read_manifest(spark, root).filter(F.col("tab") != MANIFEST)
    published_names = {row.tab for row in manifest.select("tab").collect()}
    reports = [
        report
        for report in build_daily_reports(settings)
        if report.name in published_names
    ]
    expected = manifest.select("tab", "run_at", F.col("rows").alias("manifest_rows"))
    if not reports:
        return expected.withColumns(
            {"rows": F.lit(0).cast("long"), "total": F.lit(0).cast(TOTAL_TYPE)}
        )
    actual = (
        reduce(
            DataFrame.union,
            [_read_stored_measure(spark, root, report) for report in reports],
        )
        .groupBy("tab")
        .agg(F.count("*").alias("rows"), total("measure").alias("total"))
    )
    return expected.join(actual, "tab", "left").fillna(0, ["rows", "total"])


def _read_stored_measure(spark: SparkSession, root: str, report: Report) -> DataFrame:
    table = read_report(
        spark, root, report.name, schema=f"{report.measure} {TOTAL_TYPE}"
    )
    return table.select(
        F.lit(report.name).alias("tab"), F.col(report.measure).alias("measure")
    )
