"""Read worksheets stored as grids: one row of ``cells`` per ``sheet_id`` and ``row_no``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.joins import salted_join
from tillbook.schema import TEXT_COLUMNS
from tillbook.sources.layouts import (
    find_column_positions,
    normalize_header,
    extract_sale_columns,
)
from tillbook.workspace import checkpoint


@dataclass(frozen=True)
class Worksheets:
    """The parsed headers and data rows of multiple sales sheets.

    In both DataFrames, ``absent`` lists the sale columns missing from the sheet's header.

    Attributes:
        headers: One row per ``sheet_id``, with the header's ``names`` and a ``has_rows`` flag.
        rows: One data row per ``sheet_id`` and ``row_no``, with the sale columns.
    """

    headers: DataFrame
    rows: DataFrame


def read_json_grids(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of sheets in spreadsheet API format: ``{"values": [[cell, ...], ...]}``.

    Each file is one sheet, with its path as the ``sheet_id``. A file that has no values or cannot
    be parsed is treated and reported as an empty sheet.
    """
    sheets_df = spark.read.json(path, "values array<array<string>>", multiLine=True)
    return sheets_df.select(
        "_metadata.file_path", F.posexplode_outer("values")
    ).selectExpr(
        "file_path AS sheet_id",
        "bigint(coalesce(pos, 0) + 1) AS row_no",
        "coalesce(col, array()) AS cells",
    )


def load_worksheets(grid_df: DataFrame) -> Worksheets:
    """Parse each sheet, using the row with its lowest ``row_no`` as the header."""
    sheets_df = grid_df.groupBy("sheet_id").agg(
        F.min("row_no").alias("header_row"),
        normalize_header(F.min_by("cells", "row_no")).alias("names"),
        F.count("*").alias("grid_rows"),
    )
    layout = {
        "positions": find_column_positions("names"),
        "absent": F.array_except(F.lit(list(TEXT_COLUMNS)), "names"),
        "has_rows": F.col("grid_rows") > 1,
    }
    headers_df = checkpoint(sheets_df.withColumns(layout))
    joined_df = salted_join(
        grid_df, headers_df, ["sheet_id"], weight="grid_rows", spread_by=["row_no"]
    )
    data_df = joined_df.filter(F.col("row_no") > F.col("header_row"))
    rows_df = data_df.select(
        "sheet_id", "row_no", *extract_sale_columns("cells", "positions"), "absent"
    )
    return Worksheets(headers_df, rows_df)
