"""Schemas and readers for input tables, each stored as ``<name>.parquet`` in a data directory."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import TEXT_SCHEMA

TABLE_SCHEMAS = {
    "pos_lines": f"row_id long, {TEXT_SCHEMA}, loaded_at timestamp",
    "line_edits": (
        f"edit_id long, row_id long, edited_at timestamp, edit_kind string, {TEXT_SCHEMA}"
    ),
    "worksheet_rows": "sheet_id long, row_no long, cells array<string>",
    "csv_exports": "file_id long, content string",
    "cashiers": "billed_by string, store string, time_zone string",
    "category_rules": (
        "rule_id long, rule_set string, priority int, pattern string, label string, allowed boolean"
    ),
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to avoid inferring it from Parquet footers."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping[str, object]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few metadata rows without using Python workers."""
    parsed = F.from_json(F.lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(F.inline(parsed))
