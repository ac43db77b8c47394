"""Read and write named output tables as typed Parquet or spreadsheet-ready CSV."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    FractionalType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillbook.functions.numbers import format_decimal
from tillbook.functions.text import quoted_column, strip
from tillbook.functions.times import format_timestamp
from tillbook.sources.files import list_paths
from tillbook.sources.raw import CSV_DIALECT
from tillbook.workspace import checkpoint

log = logging.getLogger(__name__)

# Strings that represent a missing value and are exported as empty cells.
NULL_TOKENS = ("nan", "NaN", "<NA>", "None", "NaT", "inf", "-inf")


def render_text(df: DataFrame) -> DataFrame:
    """Format every column as a trimmed string. Nulls and ``NULL_TOKENS`` become empty strings."""
    return df.select(*[_render_cell(field).alias(field.name) for field in df.schema])


def write_report(
    report: DataFrame,
    root: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> int:
    """Create or overwrite the table at ``root/name`` and return the number of rows written.

    A sorted report keeps its order when its files are read in filename order. New rows are
    checkpointed to the shared directory before an existing table is overwritten, so that table
    survives a failure to compute the report, and the report may be derived from it.
    """
    if file_format == "csv":
        report = render_text(report)
    if list_paths(report.sparkSession, get_report_path(root, name)):
        report = checkpoint(report)
    observation = Observation()
    writer = report.observe(observation, F.count("*").alias("rows")).write.format(
        file_format
    )
    if file_format == "csv":
        writer = writer.options(**CSV_DIALECT)
    if partition_by:
        writer = writer.partitionBy(*partition_by).option(
            "partitionOverwriteMode", "static"
        )
    writer.mode("overwrite").save(get_report_path(root, name))
    return observation.get["rows"]


def read_report(
    spark: SparkSession,
    root: str,
    name: str,
    file_format: str = "parquet",
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read an output table. CSV columns are read as strings, with empty cells as empty strings."""
    reader = spark.read.format(file_format)
    if schema is not None:
        reader = reader.schema(schema)
    if file_format == "csv":
        csv_df = reader.options(**CSV_DIALECT, multiLine=True).load(
            get_report_path(root, name)
        )
        return csv_df.fillna("")
    return reader.load(get_report_path(root, name))


def store(
    df: DataFrame, root: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a Parquet table and read it back."""
    row_count = write_report(df, root, name, partition_by=partition_by)
    log.info("Stored %s with %d rows", name, row_count)
    return read_report(df.sparkSession, root, name, schema=df.schema).select(
        *df.columns
    )


def get_report_path(root: str, name: str) -> str:
    """Return the table's directory, rejecting names that are not a direct child of ``root``."""
    if name in ("", ".", "..") or "/" in name:
        raise ValueError(f"not a table name: {name!r}")
    return f"{root.rstrip('/')}/{name}"


def _render_cell(field: StructField) -> Column:
    column = quoted_column(field.name)
    if isinstance(field.dataType, DecimalType):
        text = format_decimal(column)
    elif isinstance(field.dataType, FractionalType):
        overflow_fallback = F.when(F.abs(column) < float("inf"), column.cast("string"))
        text = F.coalesce(
            format_decimal(column.try_cast("decimal(38,18)")), overflow_fallback
        )
    elif isinstance(field.dataType, TimestampNTZType):
        text = format_timestamp(column)
    else:
        text = strip(column.cast("string"))
    return F.when(~text.isin(*NULL_TOKENS), text).otherwise("")
