"""Log row counts per sheet and cleaning stage, to expose sheets that lose most of their rows."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.operators import cleaning
from tillbook.schema import REQUIRED_COLUMNS
from tillbook.sources.tables import create_literal_table

log = logging.getLogger(__name__)

SHEET_LOG = "SheetLog"

_COMPLETE_STATUSES = (*cleaning.CLEAN_FATES, cleaning.UNLISTED_CATEGORY)

# Maps each count column in the log to the row statuses it includes.
_STATUSES_BY_STAGE = {
    "loaded": (*_COMPLETE_STATUSES, cleaning.INCOMPLETE, cleaning.OTHER_CASHIER),
    "after_cashier": (*_COMPLETE_STATUSES, cleaning.INCOMPLETE),
    "after_null_drop": _COMPLETE_STATUSES,
    "after_category": cleaning.CLEAN_FATES,
    "lines_without_time": (cleaning.NO_DATE, cleaning.UNREADABLE_DATE),
    "unreadable_dates": (cleaning.UNREADABLE_DATE,),
}
SHEET_LOG_SCHEMA = ", ".join(
    ["sheet string", "columns_found array<string>", "columns_missing array<string>"]
    + [f"{name} long" for name in _STATUSES_BY_STAGE]
)


def log_funnel_counts(status_counts: DataFrame) -> dict[str, int]:
    """Log and return a run's row counts per stage, and warn if any clean lines lack a timestamp."""
    counts = status_counts.agg(*_stage_counts()).first().asDict()
    log.info("Rows of the run: %s", counts)
    if counts["lines_without_time"]:
        log.warning(
            "%(lines_without_time)d of %(after_category)d clean lines have no time and are missing "
            "from the reports by time of day; %(unreadable_dates)d have a date in no known format",
            counts,
        )
    return counts


def build_sheet_log(
    raw: DataFrame, sheet_name: str, counts: dict[str, int] | None = None
) -> DataFrame:
    """Build one sheet's log entry. Omit ``counts`` if it is empty or lacks a required column."""
    found_columns = [name.strip() for name in raw.columns]
    missing_columns = [name for name in REQUIRED_COLUMNS if name not in found_columns]
    entry = {
        "sheet": sheet_name,
        "columns_found": found_columns,
        "columns_missing": missing_columns,
    }
    entry |= counts or dict.fromkeys(
        _STATUSES_BY_STAGE, None if missing_columns else 0
    ) | {"loaded": raw.count()}
    return create_literal_table(raw.sparkSession, [entry], SHEET_LOG_SCHEMA)


def build_worksheets_log(headers: DataFrame, status_counts: DataFrame) -> DataFrame:
    """Build one log entry per worksheet.

    If a worksheet is missing a required column, all of its counts except ``loaded`` are null.
    """
    sheet_counts = headers.join(
        status_counts.groupBy("sheet_id").agg(*_stage_counts()), "sheet_id", "left"
    )
    missing_columns = F.array_except(F.lit(list(REQUIRED_COLUMNS)), "names")
    return sheet_counts.fillna(0, list(_STATUSES_BY_STAGE)).select(
        F.col("sheet_id").cast("string").alias("sheet"),
        F.col("names").alias("columns_found"),
        missing_columns.alias("columns_missing"),
        "loaded",
        *[
            F.when(F.size(missing_columns) == 0, F.col(name)).alias(name)
            for name in list(_STATUSES_BY_STAGE)[1:]
        ],
    )


def _stage_counts() -> list[Column]:
    return [
        total("lines", F.col("fate").isin(*statuses)).alias(name)
        for name, statuses in _STATUSES_BY_STAGE.items()
    ]
