"""Test the daily run on real data with dry runs, injected write failures and interruptions."""

from __future__ import annotations

from contextlib import suppress
from threading import Semaphore

from pyspark.sql import DataFrame

from tillbook.plans.publish import TableWriter, publish_reports
from tillbook.settings import Settings
from tillbook.sources.sinks import write_report


class RunStopped(BaseException):
    """Simulates a kill signal. Extends ``BaseException`` to bypass per-report error handling."""


def dry_run_writer(report: DataFrame, root: str, name: str) -> int:
    """Return the table's row count without writing anything."""
    return report.count()


def make_failing_writer(failing_table: str) -> TableWriter:
    """Return a writer that fails on every write to the given table."""

    def write(report: DataFrame, root: str, name: str) -> int:
        if name == failing_table:
            raise OSError(f"drill: {name} cannot be written")
        return write_report(report, root, name)

    return write


def simulate_interrupted_run(
    raw: DataFrame, root: str, settings: Settings, run_at: str | None, tables: int
) -> None:
    """Start the daily run and stop it once it has written the given number of tables."""
    write_permits = Semaphore(tables)

    def write(report: DataFrame, folder: str, name: str) -> int:
        if not write_permits.acquire(blocking=False):
            raise RunStopped
        return write_report(report, folder, name)

    with suppress(RunStopped):
        publish_reports(raw, root, settings, run_at, write)
