"""Compare built-in queries with their SQL equivalents in DuckDB, using edge-case data."""

from __future__ import annotations

import re
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest

from tests.odd_tables import write_edge_case_tables
from tests.support import assert_same_rows, get_query_plan, rows
from tillbook.queries import publishing, streams
from tillbook.queries.index import all_queries
from tillbook.queries.sql import has_statement, build_statement
from tillbook.schema import TEXT_COLUMNS
from tillbook.sources.tables import TABLE_SCHEMAS, get_table_path


@pytest.fixture(scope="module")
def data_dir(data_root, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("tables")
    write_edge_case_tables(data_root / "sf0.001", tables_dir)
    return str(tables_dir)


@pytest.fixture(scope="module")
def duck(data_dir):
    with duckdb.connect() as connection:
        connection.sql("SET timezone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.sql(
                f"CREATE VIEW {name} AS FROM '{get_table_path(data_dir, name)}'"
            )
        yield connection


@pytest.fixture
def checked(spark, monkeypatch):
    """Check the query plan on every checkpoint and write. Return the check for use on results."""

    def check_plan(df):
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_query_plan(df)
        )
        return df

    dataframe_cls = type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint
    original_write = dataframe_cls.write.fget
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: original_checkpoint(check_plan(df))
    )
    monkeypatch.setattr(
        dataframe_cls, "write", property(lambda df: original_write(check_plan(df)))
    )
    return check_plan


def columns(result: pa.Table) -> list[tuple[str, pa.DataType]]:
    """Return column names and types, ignoring engine-specific list element field names."""
    return [
        (name, pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype)
        for name, dtype in zip(result.schema.names, result.schema.types)
    ]


def arrow_rows(result: pa.Table) -> list[tuple]:
    return list(zip(*[column.to_pylist() for column in result.columns]))


def test_write_failure_does_not_affect_other_reports(spark, data_dir, duck):
    result_df = publishing.publish_with_write_failure(spark, data_dir)
    baseline_totals = (
        duck.sql(build_statement("report_totals"))
        .select("tab", '"rows"', "total")
        .fetchall()
    )

    expected = [
        (
            (tab, "failed", None, None, True)
            if tab == "Brand_PriceRange"
            else (tab, "written", count, total, False)
        )
        for tab, count, total in baseline_totals
    ]
    assert_same_rows([(*row[:-1], bool(row[-1])) for row in rows(result_df)], expected)


def test_stream_deduplication_keeps_one_row_per_duplicate_group(spark, data_dir, duck):
    deduplicated_rows = rows(streams.stream_drop_repeats(spark, data_dir))
    source_rows = (
        duck.sql(build_statement("blank_to_null"))
        .select("row_id", *TEXT_COLUMNS)
        .fetchall()
    )

    assert set(deduplicated_rows) <= set(source_rows)
    assert_same_rows(
        [row[1:] for row in deduplicated_rows], {row[1:] for row in source_rows}
    )


def test_every_query_is_documented():
    page = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert re.findall(r"^\| `(\w+)` \|", page, re.MULTILINE) == list(all_queries())
