"""Parse POS exports: CSV files with per-file headers, stored one file per row in ``content``.

Spark's CSV source applies a single schema to all files and does not expose a record's field count,
so the files are parsed with regular expressions. Records are repartitioned before their fields are
parsed, so a very large file does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.schema import TEXT_COLUMNS
from tillbook.session import get_shuffle_partitions
from tillbook.sources.layouts import (
    find_column_positions,
    normalize_header,
    extract_sale_columns,
)

# A quote opens a quoted field only at the start of the field; a stray quote is a literal character.
# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_QUOTED_FIELD_PATTERN = r'"(?:[^"]++|"")*+"'
_FIELD_PATTERN = rf"(?:{_QUOTED_FIELD_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD_PATTERN = (
    rf"(?:\A\uFEFF)?+({_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_FIELD_CONTENT_PATTERN = r'"?+((?<=")(?:[^"]++|"")*+(?=",)|[^,]*+)"?+,'


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory of exports as one row per file: ``file_id`` (its path) and ``content``."""
    files_df = spark.read.text(path, wholetext=True)
    return files_df.selectExpr("_metadata.file_path AS file_id", "value AS content")


def parse_exports(files_df: DataFrame) -> DataFrame:
    """Parse exports into one row per data record, with its ``file_id`` and sale columns.

    A record is malformed if its field count (``fields``) differs from the header's
    (``expected_fields``). Its raw text is kept in ``damaged_record``, which is otherwise null.
    """
    num_partitions = get_shuffle_partitions(files_df.sparkSession)
    records_df = _extract_data_records(files_df).repartition(
        num_partitions, "file_id", "record_no"
    )

    field_count = F.size("cells")
    parsed_df = records_df.withColumn("cells", _split_fields(F.col("record"))).select(
        "file_id",
        "record_no",
        *extract_sale_columns("cells", "positions"),
        field_count.alias("fields"),
        "expected_fields",
        F.when(field_count != F.col("expected_fields"), F.col("record")).alias(
            "damaged_record"
        ),
    )
    escaped, quote = F.lit('""'), F.lit('"')
    return parsed_df.withColumns(
        {name: F.replace(name, escaped, quote) for name in TEXT_COLUMNS}
    )


def _extract_data_records(files_df: DataFrame) -> DataFrame:
    """Return one row per data ``record``, with the column layout from its file's header."""
    matches = F.regexp_extract_all("content", F.lit(_RECORD_PATTERN))
    records_df = files_df.select(
        "file_id", F.array_remove(matches, "").alias("records")
    )
    # The inline() generator makes Spark evaluate the layout once per file instead of per record.
    layout = F.struct(
        find_column_positions("names").alias("positions"),
        F.size("names").alias("expected_fields"),
    )
    return (
        records_df.withColumn(
            "names", normalize_header(_split_fields(F.get("records", 0)))
        )
        .select("file_id", "records", F.inline(F.array(layout)))
        .select("*", F.posexplode("records").alias("record_no", "record"))
        .filter(F.col("record_no") > 0)
        .drop("records")
    )


def _split_fields(record: Column) -> Column:
    """Split a record into fields and strip enclosing quotes. Embedded quotes remain doubled."""
    unquoted = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN)
    )
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))
