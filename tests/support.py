"""Helpers for building test data and checking results. All names and phone numbers are synthetic."""

from __future__ import annotations

import io
import math
from collections.abc import Iterable, Mapping
from contextlib import redirect_stdout
from datetime import datetime, timedelta, timezone

import pyarrow as pa
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillbook import Settings
from tillbook.operators.cleaning import clean_lines
from tillbook.sources.tables import TABLE_SCHEMAS

SETTINGS = Settings(cashier="till-1")

# A valid daytime sales line, at 12:00 store-local time.
DEFAULT_LINE = {
    "date": "2024-03-01T06:30:00Z",
    "billed_by": "till-1",
    "number": "B1",
    "category": "Skincare",
    "brand": "Aura",
    "name": "Serum",
    "saleUnitPrice": "100",
    "quantity": "1",
    "totalAmount": "100",
    "sku": None,
    "code": "1",
    "customerName": "Asha",
    "customerMobile": "5550001",
}


def table(
    spark: SparkSession, schema: str, records: Iterable[Mapping | tuple]
) -> DataFrame:
    struct = StructType.fromDDL(schema)
    row_dicts = [
        row if isinstance(row, Mapping) else dict(zip(struct.names, row))
        for row in records
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(struct)), struct
    )


def sheet(spark: SparkSession, changes: Iterable[Mapping]) -> DataFrame:
    """Build a sales sheet with one row per entry in `changes`, each overriding `DEFAULT_LINE`."""
    records = [
        {"row_id": n, **DEFAULT_LINE, **change}
        for n, change in enumerate(changes, start=1)
    ]
    return table(spark, TABLE_SCHEMAS["pos_lines"], records)


def make_clean_lines(spark: SparkSession, changes: Iterable[Mapping]) -> DataFrame:
    return clean_lines(sheet(spark, changes), SETTINGS)


def make_edit(
    edit_id: int, row_id: int, hour: int, kind: str | None = "update", **cells
) -> dict:
    edited_at = datetime(2024, 6, 1, hour, tzinfo=timezone.utc)
    payload = {} if kind == "delete" else {**DEFAULT_LINE, **cells}
    return dict(
        edit_id=edit_id, row_id=row_id, edited_at=edited_at, edit_kind=kind, **payload
    )


def edits(spark: SparkSession, records: Iterable[Mapping]) -> DataFrame:
    return table(spark, TABLE_SCHEMAS["line_edits"], records)


def make_date_cell(local_time: str) -> str:
    """Convert a store-local time to the UTC string used in the date column."""
    return f"{datetime.fromisoformat(local_time) - timedelta(hours=5, minutes=30)}Z"


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def track_rows_read(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """Return a pass-through DataFrame and an accumulator counting rows read across all jobs."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that rows are equal, ignoring order and allowing a small floating-point tolerance."""

    def sort_key(row: tuple) -> list[str]:
        return [
            f"{cell + 0.0:.6e}" if isinstance(cell, float) else ascii(cell)
            for cell in row
        ]

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-11)
        return left == right

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)
