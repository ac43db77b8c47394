"""Ingest raw sales into tables and quarantine invalid records for inspection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.functions.numbers import parse_number
from tillbook.operators.cleaning import with_rejection_reason
from tillbook.schema import TEXT_COLUMNS
from tillbook.settings import Settings
from tillbook.sources.exports import parse_exports
from tillbook.sources.sinks import store, write_report
from tillbook.sources.worksheets import load_worksheets
from tillbook.workspace import cached

log = logging.getLogger(__name__)

RAW_SALES = "RawSales"
DAMAGED_RECORDS = "DamagedRecords"
REJECTED_LINES = "RejectedLines"


def ingest_worksheets(grid: DataFrame, root: str) -> DataFrame:
    """Write the data rows of all worksheets to ``RawSales`` and return the table."""
    return store(load_worksheets(grid).rows.drop("absent"), root, RAW_SALES)


def ingest_exports(files: DataFrame, root: str) -> DataFrame:
    """Write the well-formed records of CSV exports to ``RawSales`` and return the table.

    Records with the wrong number of fields are quarantined in ``DamagedRecords``.
    """
    with cached(parse_exports(files)) as records:
        is_malformed = F.isnotnull("damaged_record")
        malformed_count = write_report(
            records.filter(is_malformed).drop(*TEXT_COLUMNS), root, DAMAGED_RECORDS
        )
        log.info("Set %d records aside in %s", malformed_count, DAMAGED_RECORDS)
        return store(
            records.filter(~is_malformed).select("file_id", *TEXT_COLUMNS),
            root,
            RAW_SALES,
        )


def quarantine_rejects(raw: DataFrame, root: str, settings: Settings) -> DataFrame:
    """Write the rows dropped by cleaning to ``RejectedLines`` and return the table.

    Each row has its raw values, the rejection ``reason`` and the ``amount`` excluded from reports.
    """
    rejected = with_rejection_reason(raw, settings).filter(F.isnotnull("reason"))
    return store(
        rejected.withColumn("amount", parse_number("totalAmount")), root, REJECTED_LINES
    )
