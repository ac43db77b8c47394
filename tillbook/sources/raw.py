"""Load the raw sales sheet with every cell as a string."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Mapping
from functools import reduce
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampType

from tillbook.functions.text import quoted_column
from tillbook.functions.times import to_local_time
from tillbook.operators.columns import trim_headers
from tillbook.operators.filters import has_rows
from tillbook.schema import TEXT_COLUMNS
from tillbook.sources.large_csv import read_csv_records

# RFC 4180: a header row, quotes escaped by doubling, and whitespace preserved.
CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline files up to this size are read by a single task, which avoids a shuffle.
WHOLE_FILE_BYTES = 128 << 20

# Matches a line that is a complete record: every quoted cell is closed and no cell contains a CR.
_CELL_PATTERN = r'(?:"(?:[^"\r]++|"")*+"|(?!")[^,\r]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A\uFEFF?+{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\r?\z"


class InputError(ValueError):
    """Raised when the sales sheet is empty or invalid."""


def read_raw(
    spark: SparkSession,
    path: str,
    file_format: str = "csv",
    multiline: bool | None = None,
    line_end: str | None = None,
    column_types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a sheet from CSV files with headers or from a self-describing format such as Parquet.

    Column names are trimmed and the sale columns are cast to string. All CSV files must have the
    same header; use ``tillbook.sources.exports`` for files that do not.

    Args:
        spark: The Spark session.
        path: A file or a directory of files.
        file_format: A Spark data source name.
        multiline: Whether CSV cells contain line breaks. By default this is detected per file in a
            parallel scan; pass False to skip it. Multiline files larger than ``WHOLE_FILE_BYTES``
            are split across tasks using a staging table in the shared directory.
        line_end: The CSV line terminator. By default it is detected from each file's header.
        column_types: Data types for non-sale columns, such as ``{"row_id": "long"}``.

    Raises:
        InputError: There are no data rows, or a large file has a mismatched header.
    """
    try:
        if file_format == "csv":
            df = _read_csv(spark, path, multiline, line_end)
        else:
            df = spark.read.format(file_format).load(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise InputError(f"no data rows in {path}") from error
    if not has_rows(df):
        raise InputError(f"no data rows in {path}")
    casts = {
        name: quoted_column(name).cast(dtype)
        for name, dtype in (column_types or {}).items()
    }
    return _cast_sale_columns_to_string(trim_headers(df)).withColumns(casts)


def _read_csv(
    spark: SparkSession, path: str, multiline: bool | None, line_end: str | None
) -> DataFrame:
    layouts = _group_files_by_layout(spark, path) if multiline is not False else {}
    schema, dfs = None, []
    for (detected_line_end, is_large), files in (
        layouts or {(None, False): [path]}
    ).items():
        is_multiline = bool(multiline or detected_line_end)
        reader = spark.read.options(
            **CSV_DIALECT, multiLine=is_multiline, enforceSchema=False
        )
        # Without an explicit lineSep, Spark would also normalize line endings inside cells.
        if line_end or detected_line_end:
            reader = reader.option("lineSep", line_end or detected_line_end)
        if schema is None:
            columns = reader.csv(files[0]).columns
            schema = StructType([StructField(name, StringType()) for name in columns])
        if is_large and line_end in (None, detected_line_end):
            dfs.append(
                _apply_header(
                    read_csv_records(spark, files, detected_line_end), columns
                )
            )
        else:
            dfs.append(reader.schema(schema).csv(files if len(layouts) > 1 else path))
    return reduce(DataFrame.union, dfs)


def _apply_header(records_df: DataFrame, columns: list[str]) -> DataFrame:
    """Validate headers (case-insensitively, as Spark does) and map data rows to ``columns``."""
    for [header] in records_df.filter("header").select("cells").distinct().collect():
        if [(cell or "").lower() for cell in header] != [
            name.lower() for name in columns
        ]:
            raise InputError(f"the files' headers differ: {columns} and {header}")
    cells = [F.get("cells", index).alias(name) for index, name in enumerate(columns)]
    return records_df.filter("NOT header").select(cells)


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> dict[tuple[str | None, bool], list[str]]:
    """Group multiline files by line terminator and by whether they are large enough to split.

    All other files are grouped under ``(None, False)``.
    """
    lines_df = spark.read.text(path, lineSep="\n").select(
        "value",
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_block_start",
        F.expr(
            "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place"
        ),
    )
    header_cr = F.min_by(F.instr("value", "\r"), "place")
    header_length = F.min_by(F.length("value"), "place")
    line_end = (
        F.when(header_cr == 0, "\n")
        .when(header_cr == header_length, "\r\n")
        .otherwise("\r")
    )
    is_multiline = F.bool_or(~F.col("value").rlike(_COMPLETE_RECORD_PATTERN))
    is_large = F.bool_or(
        (F.col("file_size") > WHOLE_FILE_BYTES) & (F.col("file_block_start") > 0)
    )
    files_df = lines_df.groupBy("file_path").agg(
        F.when(is_multiline, line_end), is_multiline & is_large
    )

    # Safe to collect: the driver already holds the file list to plan the scan.
    layouts = defaultdict(list)
    for uri, terminator, should_split in sorted(files_df.collect()):
        layouts[terminator, should_split].append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))
        )
    return layouts


def _cast_sale_columns_to_string(df: DataFrame) -> DataFrame:
    casts = {}
    for field in df.schema:
        if field.name in TEXT_COLUMNS and not isinstance(field.dataType, StringType):
            is_timestamp = isinstance(field.dataType, TimestampType)
            column = (
                to_local_time(field.name, "UTC") if is_timestamp else F.col(field.name)
            )
            casts[field.name] = column.cast("string")
    return df.withColumns(casts)
