"""Consolidate sales from all sources into one fact table and one set of reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.analytics.completeness import resent_exports
from tillbook.functions.numbers import total
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.edits import apply_edits, filter_unknown_edits, get_latest_edits
from tillbook.plans.audit import control_totals
from tillbook.plans.ingest import ingest_exports
from tillbook.plans.publish import publish_summaries
from tillbook.reports.summaries import summarize
from tillbook.settings import Settings
from tillbook.sources.sinks import read_report, store
from tillbook.sources.tables import create_literal_table
from tillbook.sources.worksheets import load_worksheets

SALES = "Sales"
UNKNOWN_EDITS = "UnknownEdits"
RESENT_EXPORTS = "ResentExports"
SOURCES = ("sheet", "worksheets", "exports")


def consolidate_sources(
    sheet: DataFrame,
    edits: DataFrame,
    grid: DataFrame,
    exports: DataFrame,
    root: str,
    settings: Settings,
    run_at: str | None = None,
) -> None:
    """Write the clean lines of the edited sheet, worksheets and exports, and publish their reports.

    Each line of ``Sales`` records its ``source`` and its ``row_id``, ``sheet_id`` or ``file_id``.
    Bills, customers and products are aggregated across sources. Edits of unknown type, malformed
    records and duplicate files are excluded and listed in separate tables.

    Raises:
        InputError: No source has a clean line.
        IncompleteRunError: A report failed.
    """
    store(filter_unknown_edits(edits).distinct(), root, UNKNOWN_EDITS)
    duplicate_exports = store(resent_exports(exports), root, RESENT_EXPORTS)
    source_dfs = (
        apply_edits(sheet, get_latest_edits(edits)),
        load_worksheets(grid).rows.drop("absent"),
        ingest_exports(exports.join(duplicate_exports, "file_id", "left_anti"), root),
    )
    tagged_dfs = [
        df.withColumn("source", F.lit(source))
        for source, df in zip(SOURCES, source_dfs)
    ]
    raw = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
    facts = store(clean_lines(raw, settings), root, SALES)
    publish_summaries(summarize(facts, settings), root, settings, run_at)


def consolidated_totals(
    spark: SparkSession, root: str, settings: Settings
) -> DataFrame:
    """Return the stored ``rows`` and control ``total`` for each source and each report."""
    sums = read_report(spark, root, SALES).groupBy("source")
    sums = sums.agg(F.count("*").alias("rows"), total("totalAmount").alias("total"))
    sources = create_literal_table(
        spark, [{"source": source} for source in SOURCES], "source string"
    )
    sources = sources.join(sums, "source", "left").fillna(0)
    reports = control_totals(spark, root, settings).selectExpr(
        "'report'", "tab", "rows", "total"
    )
    return sources.selectExpr(
        "'source' AS kind", "source AS item", "rows", "total"
    ).union(reports)
