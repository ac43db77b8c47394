"""The daily run: validate and clean one sales sheet, then publish its reports and a manifest."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timezone
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import classify_lines
from tillbook.operators.filters import keep_values
from tillbook.operators.ranking import top_k
from tillbook.parallel import run_concurrently
from tillbook.plans.sheet_log import SHEET_LOG, build_sheet_log, log_funnel_counts
from tillbook.plans.validation import validate_sheet, with_all_columns
from tillbook.reports.catalog import (
    NO_FOCUS_LINES,
    Report,
    build_daily_reports,
    missing_column_issue,
    get_top_list_name,
)
from tillbook.reports.consumers import (
    RANKING_COLUMNS,
    aggregate_focus_customers,
    get_top_consumers,
)
from tillbook.reports.summaries import Summaries, summarize
from tillbook.schema import CUSTOMER_KEY
from tillbook.settings import Settings
from tillbook.sources.files import list_paths
from tillbook.sources.raw import InputError
from tillbook.sources.sinks import get_report_path, store, write_report
from tillbook.sources.tables import create_literal_table
from tillbook.workspace import checkpoint, scratch_scope

log = logging.getLogger(__name__)

MANIFEST = "RunMetadata"
MANIFEST_SCHEMA = "tab string, run_at string, rows long, cols long"
RUN_LOG = "RunLog"
RUN_LOG_SCHEMA = "tab string, run_at string, status string, detail string"

WRITTEN = "written"
SKIPPED = "skipped"
FAILED = "failed"

# Writes a DataFrame to the given output folder and table name, and returns its row count.
TableWriter = Callable[[DataFrame, str, str], int]


class IncompleteRunError(RuntimeError):
    """Some reports could not be published. The others are stored and listed in the manifest."""


@dataclass(frozen=True)
class ReportOutcome:
    """The result of publishing one report. ``detail`` holds the skip reason or error message."""

    tab: str
    status: str
    rows: int | None = None
    cols: int | None = None
    detail: str | None = None


def publish_reports(
    raw: DataFrame,
    root: str,
    settings: Settings,
    run_at: str | None = None,
    write: TableWriter = write_report,
    sheet_name: str = "sales",
    log_refusal: bool = False,
) -> list[ReportOutcome]:
    """Publish each report for a sales sheet as a separate table under ``root``.

    Tables are fully overwritten, so an interrupted run is safe to retry. A report whose required
    data is missing is truncated to avoid serving stale rows. A failed report does not block the
    others. ``RunLog`` records each outcome, and the ``RunMetadata`` manifest lists the tables this
    run published. The manifest is truncated first and written last, so it never describes a mix of
    two runs. ``SheetLog`` records the sheet's columns and the row count after each filter.

    Args:
        raw: The sales sheet, with string columns.
        root: The output folder.
        settings: The run configuration, including the cashier and time zone.
        run_at: The run timestamp. Defaults to the current UTC time.
        write: The function that writes each table. Defaults to writing Parquet.
        sheet_name: The sheet name to record in ``SheetLog``.
        log_refusal: Whether to write ``SheetLog`` even if the sheet is rejected.

    Raises:
        InputError: The sheet is empty, lacks a required column or has no clean line. No report has
            been modified.
        IncompleteRunError: A report failed. All others, the logs and the manifest are stored.
    """
    funnel_counts = None
    try:
        missing_columns = validate_sheet(raw)
        with scratch_scope(raw.sparkSession):
            sums = summarize(classify_lines(with_all_columns(raw), settings), settings)
            funnel_counts = log_funnel_counts(sums.fates)
            log_tables = {SHEET_LOG: build_sheet_log(raw, sheet_name, funnel_counts)}
            return publish_summaries(
                sums, root, settings, run_at, write, missing_columns, log_tables
            )
    except InputError as error:
        if log_refusal:
            log.warning("Refused %s: %s", sheet_name, error)
            write(build_sheet_log(raw, sheet_name, funnel_counts), root, SHEET_LOG)
        raise


def publish_summaries(
    sums: Summaries,
    root: str,
    settings: Settings,
    run_at: str | None = None,
    write: TableWriter = write_report,
    missing_columns: Sequence[str] = (),
    log_tables: dict[str, DataFrame] | None = None,
) -> list[ReportOutcome]:
    """Run the post-cleaning steps of ``publish_reports``, given the sheet's ``missing_columns``."""
    spark = sums.products.sparkSession
    run_at = run_at or datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    problems = {missing_column_issue(name) for name in missing_columns}
    # Safe to collect: there is at most one category per rule.
    sold_categories = {
        row.category for row in sums.products.select("category").distinct().collect()
    }
    if not sold_categories:
        raise InputError(f"no line of cashier {settings.cashier!r} survives cleaning")
    if sold_categories.isdisjoint(settings.focus_categories):
        problems.add(NO_FOCUS_LINES)

    if list_paths(spark, get_report_path(root, MANIFEST)):
        write(create_literal_table(spark, [], MANIFEST_SCHEMA), root, MANIFEST)
    publish = partial(
        _publish_report, sums=sums, problems=problems, root=root, write=write
    )
    outcomes = run_concurrently(spark, publish, build_daily_reports(settings))

    entries = [{**asdict(outcome), "run_at": run_at} for outcome in outcomes]
    log_tables = {
        **(log_tables or {}),
        RUN_LOG: create_literal_table(spark, entries, RUN_LOG_SCHEMA),
    }
    run_concurrently(
        spark, lambda name: write(log_tables[name], root, name), log_tables
    )
    write(build_run_manifest(spark, outcomes, run_at), root, MANIFEST)
    failed = [outcome.tab for outcome in outcomes if outcome.status == FAILED]
    if failed:
        raise IncompleteRunError(f"could not publish {', '.join(failed)}")
    return outcomes


def build_run_manifest(
    spark: SparkSession, outcomes: list[ReportOutcome], run_at: str
) -> DataFrame:
    """Build the manifest: one row for itself, without counts, then one per published report."""
    published = [asdict(outcome) for outcome in outcomes if outcome.status == WRITTEN]
    entries = [{**entry, "run_at": run_at} for entry in [{"tab": MANIFEST}, *published]]
    return create_literal_table(spark, entries, MANIFEST_SCHEMA)


def publish_top_lists(
    lines: DataFrame, root: str, ranking: str | Sequence[str], settings: Settings
) -> DataFrame:
    """Publish only the top-customer lists for one or more rankings, and return them as stored."""
    rankings = [ranking] if isinstance(ranking, str) else ranking
    return publish_top_lists_from_totals(
        aggregate_focus_customers(lines, settings), root, rankings, settings
    )


def publish_top_lists_from_totals(
    totals: DataFrame, root: str, rankings: Sequence[str], settings: Settings
) -> DataFrame:
    """Publish the top-customer lists from pre-aggregated ``totals`` shared by all rankings."""

    def rank_customers(ranking: str) -> DataFrame:
        ranked = top_k(
            totals,
            ["category"],
            RANKING_COLUMNS[ranking],
            settings.top_customers,
            [CUSTOMER_KEY],
        )
        return ranked.withColumn("ranked_by", F.lit(ranking))

    top_customers = checkpoint(reduce(DataFrame.union, map(rank_customers, rankings)))

    def publish(list_key: tuple[str, str]) -> DataFrame:
        category, ranking = list_key
        entries = keep_values(top_customers, "ranked_by", [ranking])
        top_list = get_top_consumers(entries, category, ranking, settings)
        return store(top_list, root, get_top_list_name(category, ranking, settings))

    list_keys = product(settings.focus_categories, rankings)
    return reduce(
        DataFrame.union, run_concurrently(totals.sparkSession, publish, list_keys)
    )


def _publish_report(
    report: Report, sums: Summaries, problems: set[str], root: str, write: TableWriter
) -> ReportOutcome:
    skip_reason = next(
        (problem for problem in report.blockers if problem in problems), None
    )
    try:
        table = report.build(sums)
        row_count = write(table.limit(0) if skip_reason else table, root, report.name)
    except Exception as error:
        log.error("Could not publish %s: %s", report.name, error)
        return ReportOutcome(
            report.name, FAILED, detail=f"{type(error).__name__}: {error}"
        )
    if skip_reason:
        log.warning("Skipped %s: %s", report.name, skip_reason)
        return ReportOutcome(report.name, SKIPPED, detail=skip_reason)
    log.info("Published %s with %d rows", report.name, row_count)
    return ReportOutcome(report.name, WRITTEN, row_count, len(table.columns))
