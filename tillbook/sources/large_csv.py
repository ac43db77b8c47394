"""Parallel reader for large multiline CSV files.

Spark reads a multiline file in a single task because a line alone does not reveal whether it starts
inside a quoted cell. Its quote state transition is known, however: each line preserves, toggles or
sets the state. These transitions are composed within each file block, and then across blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tillbook.operators.running import with_previous
from tillbook.workspace import stage

# A quote opens a quoted cell only at the start of the cell.
_OPEN_QUOTE_PATTERN = r'"(?:[^"]++|"")*+'
_CELL_PATTERN = rf'(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf"\A(?:{_CELL_PATTERN},)*+{_OPEN_QUOTE_PATTERN}\z"


def read_csv_records(spark: SparkSession, files: list[str], line_end: str) -> DataFrame:
    """Read each record as a ``cells`` array (empty cells become null) with a ``header`` flag."""
    separator = line_end[-1]
    lines_df = stage(_with_record_boundaries(_read_lines(spark, files, separator)))
    text = F.col("value")
    if line_end == "\r\n":
        text = F.regexp_replace(text, r"\r\z", "")
    records_df = _assemble_records(lines_df, separator).filter(text != "")
    cells = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(rf"\G({_CELL_PATTERN}),")
    )
    return records_df.select("header", F.transform(cells, _unquote_cell).alias("cells"))


def _read_lines(spark: SparkSession, files: list[str], separator: str) -> DataFrame:
    """Read lines with their position and quote state transition (1 = inside quotes, else 0)."""
    from_unquoted = F.col("value").rlike(_ENDS_IN_QUOTES_PATTERN)
    from_quoted = F.concat(F.lit('"'), "value").rlike(_ENDS_IN_QUOTES_PATTERN)
    has_quote = F.col("value").contains('"')
    return spark.read.text(files, lineSep=separator).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        (has_quote & from_unquoted & ~from_quoted).cast("int").alias("flips"),
        F.when(
            has_quote & (from_unquoted == from_quoted), from_unquoted.cast("int")
        ).alias("fixed"),
    )


def _accumulate_quote_state(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose transitions. Each sets the state to ``fixed`` (if not null), then adds ``flips``."""
    cumulative_df = df.withColumn(
        "earlier", F.sum("flips").over(window) - F.col("flips")
    )
    fixed_state = F.last(F.col("fixed") + F.col("earlier"), ignorenulls=True).over(
        window
    )
    return cumulative_df.withColumns(
        {"fixed": fixed_state, "flips": F.expr("earlier + flips")}
    )


def _with_record_boundaries(lines_df: DataFrame) -> DataFrame:
    """Flag whether each line ``starts`` a record, ``ends`` a record, and starts the ``header``."""
    block_window = Window.partitionBy("file", "block").orderBy("line")
    file_window = Window.partitionBy("file").orderBy("block")
    non_empty_count = F.count_if(~F.col("value").isin("", "\r")).over(block_window)
    lines_df = _accumulate_quote_state(
        lines_df.withColumn("filled", non_empty_count), block_window
    )

    totals = [
        F.max_by(name, "line").alias(name) for name in ("fixed", "flips", "filled")
    ]
    blocks_df = _accumulate_quote_state(
        lines_df.groupBy("file", "block").agg(*totals), file_window
    ).select(
        "file",
        "block",
        F.lag(F.expr("(coalesce(fixed, 0) + flips) % 2"), default=0)
        .over(file_window)
        .alias("entry"),
        (F.sum("filled").over(file_window) == F.col("filled")).alias("leads"),
    )
    lines_df = lines_df.join(F.broadcast(blocks_df), ["file", "block"])
    state = F.expr("(coalesce(fixed, entry) + flips) % 2")
    starts_record = F.coalesce(F.lag(state).over(block_window), "entry") == 0
    flags = {
        "starts": starts_record,
        "ends": state == 0,
        "header": F.expr("leads AND filled = 1"),
    }
    return lines_df.withColumns(flags).select("file", "block", "line", "value", *flags)


def _assemble_records(lines_df: DataFrame, separator: str) -> DataFrame:
    """Concatenate each record's lines into one ``value``, closing any unterminated quote at EOF."""
    is_single_line = F.col("starts") & F.col("ends")
    position = F.struct("block", "line")
    start = F.when(F.col("starts"), position)
    fragments_df = with_previous(
        lines_df.filter(~is_single_line), ["block", "line"], start, "start", by=["file"]
    )
    sorted_lines = F.sort_array(F.collect_list(F.struct("block", "line", "value")))
    closing_quote = F.when(F.bool_or("ends"), "").otherwise('"')
    multiline_df = fragments_df.groupBy("file", F.coalesce(start, "start")).agg(
        F.concat(F.array_join(sorted_lines["value"], separator), closing_quote).alias(
            "value"
        ),
        F.bool_or("header").alias("header"),
    )
    return (
        lines_df.filter(is_single_line)
        .select("value", "header")
        .union(multiline_df.select("value", "header"))
    )


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    text = F.when(
        cell.startswith('"') & cell.rlike(rf'\A{_OPEN_QUOTE_PATTERN}"\z'), unquoted
    ).otherwise(cell)
    return F.when(~cell.isin("", '""'), text)
