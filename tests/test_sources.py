"""Tests for sources and sinks, using synthetic values that exercise CSV edge cases."""

from __future__ import annotations

import csv
import io
import json
import random
from dataclasses import replace
from datetime import datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import (
    DEFAULT_LINE,
    SETTINGS,
    assert_same_rows,
    track_rows_read,
    get_query_plan,
    rows,
    table,
)
from tillbook.plans.ingest import ingest_exports
from tillbook.plans.worksheets import sheet_skus
from tillbook.queries.ingestion import read_csv_exports
from tillbook.schema import TEXT_COLUMNS
from tillbook.session import temporary_conf_defaults
from tillbook.sources.exports import read_export_files
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.raw import InputError, read_raw
from tillbook.sources.sinks import read_report, render_text, write_report
from tillbook.sources.tables import TABLE_SCHEMAS, read_table
from tillbook.sources.worksheets import load_worksheets, read_json_grids

CELL_FRAGMENTS = [
    "a",
    "007",
    "NaN",
    " ",
    "\t",
    ",",
    '"',
    '""',
    "\\",
    "\n",
    "\r\n",
    "\r",
    "#",
    "é🧸",
    "\0",
]


def generate_edge_case_cells(rng, count):
    return [
        "".join(rng.choices(CELL_FRAGMENTS, k=rng.randint(0, 4))) for _ in range(count)
    ]


def to_csv_text(records, **dialect):
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def parse_exports_with_python(files):
    """Yield the well-formed records of CSV exports, parsed with Python's csv module."""
    for file_id, content in files:
        text = io.StringIO((content or "").removeprefix("\ufeff"), newline="")
        records = [record for record in csv.reader(text) if record]
        for record in records[1:]:
            if len(record) == len(records[0]):
                cells = {
                    name.strip(): cell
                    for name, cell in reversed([*zip(records[0], record)])
                }
                yield (file_id, *[cells.get(name) or None for name in TEXT_COLUMNS])


class TestReadRaw:
    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    @pytest.mark.parametrize("told", [False, True])
    def test_preserves_exact_cell_values(self, spark, tmp_path, line_end, told):
        rng = random.Random(2)
        records = [
            [str(number), *generate_edge_case_cells(rng, 3)] for number in range(600)
        ]
        for part in range(3):
            content = [[" id", " brand ", "name\t", "Code"], *records[part::3]]
            text = to_csv_text(content, lineterminator=line_end)
            (tmp_path / f"{part}.csv").write_text(text, encoding="utf-8", newline="")

        loaded_df = read_raw(spark, str(tmp_path), line_end=line_end if told else None)

        assert loaded_df.columns == ["id", "brand", "name", "Code"]
        assert_same_rows(
            rows(loaded_df), [tuple(cell or None for cell in row) for row in records]
        )

    def test_line_endings_may_differ_between_files(self, spark, tmp_path):
        (tmp_path / "a.csv").write_bytes(b'brand,name\na,"x\ny"\n')
        (tmp_path / "b.csv").write_bytes(b'brand,name\r\n"x\r\ny",b\r\n')
        assert sorted(rows(read_raw(spark, str(tmp_path)))) == [
            ("a", "x\ny"),
            ("x\r\ny", "b"),
        ]

    def test_multiline_file_does_not_prevent_splitting_other_files(
        self, spark, tmp_path
    ):
        single_line_rows = [('5" nail', 'a, "b"')] * 2_000
        multiline_rows = [("c", "d\ne")] * 2_000
        for name, records in (
            ("a [1] 50%.csv", single_line_rows),
            ("b.csv", multiline_rows),
        ):
            (tmp_path / name).write_text(
                to_csv_text([("brand", "name"), *records]), newline=""
            )

        with temporary_conf_defaults(
            spark, {"spark.sql.files.maxPartitionBytes": "8k"}
        ):
            loaded_rows = rows(
                read_raw(spark, str(tmp_path)).withColumn(
                    "task", F.spark_partition_id()
                )
            )

        assert_same_rows(
            [row[:2] for row in loaded_rows], single_line_rows + multiline_rows
        )
        assert (
            len(
                {partition_id for brand, _, partition_id in loaded_rows if brand != "c"}
            )
            > 4
        )

    @pytest.mark.parametrize("line_end", ["\n", "\r\n"])
    def test_splits_large_multiline_file_across_partitions(
        self, spark, tmp_path, monkeypatch, many_partitions, line_end
    ):
        monkeypatch.setattr("tillbook.sources.raw.WHOLE_FILE_BYTES", 10_000)
        rng = random.Random(5)
        header = ["id", " brand ", f"two{line_end}lines"]
        records = [
            [str(number), *generate_edge_case_cells(rng, 2)] for number in range(3_000)
        ]
        records[700][1], records[900][2] = "no quote,\n\n" * 3_000, '"\n",\r\n' * 3_000
        # Synthetic malformed input: stray quote, blank line, short row, long row, unclosed quote.
        malformed = ['a,5" nail,"x\ny"', "", "b", 'c,"",d,e', 'f,"open\ncell']
        extra_rows = [("a", '5" nail', "x\ny"), ("b", None, None), ("c", None, "d")]
        extra_rows += [("f", "open\ncell", None), ("g", "small\nfile", "h")]
        large_csv = "\ufeff" + to_csv_text([header, *records], lineterminator=line_end)
        small_csv = to_csv_text([header, extra_rows[-1]], lineterminator=line_end)
        for name, text in (
            ("a.csv", small_csv),
            ("b [1].csv", large_csv + line_end.join(malformed)),
        ):
            (tmp_path / name).write_text(text, encoding="utf-8", newline="")

        with temporary_conf_defaults(
            spark, {"spark.sql.files.maxPartitionBytes": "8k"}
        ):
            loaded_rows = rows(
                read_raw(spark, str(tmp_path)).withColumn(
                    "task", F.spark_partition_id()
                )
            )

        expected = [tuple(cell or None for cell in row) for row in records] + extra_rows
        assert_same_rows([row[:3] for row in loaded_rows], expected)
        assert len({row[3] for row in loaded_rows}) > 4

    def test_rejects_large_files_with_mismatched_headers(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr("tillbook.sources.raw.WHOLE_FILE_BYTES", 10_000)
        for header in ("brand,name", "name,brand"):
            (tmp_path / f"{header[0]}.csv").write_text(
                f"{header}\n" + 'a,"b\nc"\n' * 2_000
            )
        with temporary_conf_defaults(
            spark, {"spark.sql.files.maxPartitionBytes": "8k"}
        ):
            with pytest.raises(InputError, match="header"):
                read_raw(spark, str(tmp_path))

    @pytest.mark.parametrize("content", [None, "", "date,brand\n"])
    def test_rejects_directory_without_data_rows(self, spark, tmp_path, content):
        if content is not None:
            (tmp_path / "sales.csv").write_text(content)
        with pytest.raises(InputError, match="no data rows"):
            read_raw(spark, str(tmp_path))

    def test_casts_known_parquet_columns_to_string(self, spark, tmp_path):
        sold_at = datetime(2024, 3, 1, 3, 30, tzinfo=timezone.utc)
        typed_df = table(
            spark, "date timestamp, quantity int, other int", [(sold_at, 2, 3)]
        )
        typed_df.write.parquet(str(tmp_path / "sheet"))
        loaded_df = read_raw(spark, str(tmp_path / "sheet"), "parquet")
        assert rows(loaded_df) == [("2024-03-01 03:30:00", "2", 3)]


class TestExports:
    def ingest(self, spark, tmp_path, files):
        return ingest_exports(
            table(spark, TABLE_SCHEMAS["csv_exports"], files), str(tmp_path)
        )

    def test_random_layouts_match_python_csv_reader(self, spark, tmp_path):
        rng = random.Random(3)
        files = [
            (-1, None),
            (-2, ""),
            (-3, "brand,name"),
            (-4, "\ufeff\n\r\nbrand\nx\n\n \n"),
        ]
        for file_id in range(60):
            header = rng.choices(
                [*TEXT_COLUMNS, " brand\xa0", "Name", ""], k=rng.randint(1, 15)
            )
            field_counts = rng.choices(
                [len(header)] * 5 + [0, 1, len(header) + 1], k=12
            )
            text = to_csv_text(
                [
                    header,
                    *[generate_edge_case_cells(rng, count) for count in field_counts],
                ],
                lineterminator=rng.choice(["\n", "\r\n"]),
                quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
            )
            bom = rng.choice(["", "\ufeff"])
            files.append((file_id, bom + rng.choice([text, text.rstrip("\r\n")])))

        assert_same_rows(
            rows(self.ingest(spark, tmp_path, files)), parse_exports_with_python(files)
        )

    def test_sample_exports_match_python_csv_reader(self, spark, data_root):
        data_dir = str(data_root / "sf0.01")
        files = rows(read_table(spark, data_dir, "csv_exports"))
        assert_same_rows(
            rows(read_csv_exports(spark, data_dir)), parse_exports_with_python(files)
        )

    def test_quarantines_malformed_records_and_tolerates_stray_quotes(
        self, spark, tmp_path
    ):
        files = [
            (1, "brand,name\na,b\nfooter\nc,d,e\n"),
            (2, 'brand,name\n"open,x"y\n5" nail,"'),
        ]
        valid_df = self.ingest(spark, tmp_path, files).filter("file_id = 1")
        malformed_df = read_report(spark, str(tmp_path), "DamagedRecords").filter(
            "file_id = 1"
        )

        assert rows(valid_df, "brand", "name") == [("a", "b")]
        assert sorted(rows(malformed_df, "record_no", "fields", "damaged_record")) == [
            (2, 1, "footer"),
            (3, 3, "c,d,e"),
        ]

    def test_reads_long_fields_and_files_once_without_truncation(self, spark, tmp_path):
        long_name = 'x",\n' * 100_000
        records = [["brand", "name"], ["a", long_name], *[["b", "c"]] * 50_000]
        (tmp_path / "till.csv").write_text(to_csv_text(records), newline="")

        files_df, rows_read = track_rows_read(
            read_export_files(spark, str(tmp_path / "till.csv"))
        )
        valid_df = ingest_exports(files_df, str(tmp_path / "out"))

        assert (valid_df.count(), rows_read.value) == (50_001, 1)
        assert rows(valid_df.filter("brand = 'a'"), "name") == [(long_name,)]


class TestWorksheets:
    def grid(self, spark, sheets):
        worksheet_rows = [
            (sheet_id, 10 + row_no, row)
            for sheet_id, content in enumerate(sheets)
            for row_no, row in enumerate(content)
        ]
        return table(spark, TABLE_SCHEMAS["worksheet_rows"], reversed(worksheet_rows))

    @pytest.mark.usefixtures("many_partitions", "hot_keys")
    def test_parses_each_sheet_with_its_own_header(self, spark):
        sheets = [
            [
                ["name", "\xa0brand", "brand", None],
                ["n", "b", "x", "y", "z"],
                [" "],
                [],
                ["", "b"],
            ],
            [["Brand", "name"], ["b", "n"]],
            [["brand", "name"]],
        ]
        loaded_df = load_worksheets(self.grid(spark, sheets)).rows
        assert sorted(rows(loaded_df, "sheet_id", "row_no", "brand", "name")) == [
            (0, 11, "b", "n"),
            (0, 12, None, " "),
            (0, 13, None, None),
            (0, 14, "b", None),
            (1, 11, None, "n"),
        ]

    def test_loads_json_sheets_and_treats_malformed_json_as_empty(
        self, spark, tmp_path
    ):
        tab = {
            "range": "A:B",
            "values": [["name", "quantity"], ["007", 1.5], [], [" "]],
        }
        (tmp_path / "sales.json").write_text(json.dumps(tab, indent=1))
        (tmp_path / "blank.json").write_text("{}")
        (tmp_path / "cut.json").write_text('{"values": [["name"], ["x')

        sheets = load_worksheets(read_json_grids(spark, str(tmp_path)))

        assert sorted(rows(sheets.rows, "row_no", "name", "quantity")) == [
            (2, "007", "1.5"),
            (3, None, None),
            (4, " ", None),
        ]
        assert rows(sheets.headers.orderBy("sheet_id"), "has_rows") == [
            (False,),
            (False,),
            (True,),
        ]

    def test_sheet_without_date_column_yields_no_skus(self, spark):
        undated_line = {
            name: cell for name, cell in DEFAULT_LINE.items() if name != "date"
        }
        sheets = [
            [list(line), list(line.values())] for line in (undated_line, DEFAULT_LINE)
        ]
        skus_df = sheet_skus(load_worksheets(self.grid(spark, sheets)), SETTINGS)
        assert rows(skus_df) == [(1, 11, "code", "1")]


class TestSinks:
    def test_renders_cells_as_spreadsheet_text(self, spark):
        schema = "text string, exact decimal(18,4), inexact double, time timestamp_ntz, count long"
        records = [
            (
                "\xa0None ",
                Decimal("1200"),
                float("nan"),
                datetime(2024, 3, 1, 9, 0, 0, 5),
                10,
            ),
            ("NONE", Decimal("-0.5"), 12_000_000.5, None, None),
            (None, None, float("-inf"), None, 0),
        ]
        assert rows(render_text(table(spark, schema, records))) == [
            ("", "1200", "", "2024-03-01 09:00:00", "10"),
            ("NONE", "-0.5", "12000000.5", "", ""),
            ("", "", "", "", "0"),
        ]

    def test_csv_export_overwrites_previous_output_and_round_trips(
        self, spark, tmp_path
    ):
        rng = random.Random(4)
        records = [
            (f"<{a}>", f"<{b}>")
            for a, b in (generate_edge_case_cells(rng, 2) for _ in range(300))
        ]
        records += [("", ""), ("a", "b"), ('"', '""')]
        report_df = table(spark, "a string, b string", records)

        write_report(report_df.repartition(5), str(tmp_path), "Report", "csv")
        assert write_report(
            report_df.repartition(2), str(tmp_path), "Report", "csv"
        ) == len(records)

        assert_same_rows(
            rows(read_report(spark, str(tmp_path), "Report", "csv")), records
        )

    @pytest.mark.parametrize("name", ["", "..", "a/../.."])
    def test_rejects_path_traversal_in_table_name(self, spark, tmp_path, name):
        with pytest.raises(ValueError):
            write_report(spark.range(1), str(tmp_path), name)


class TestKeyedTable:
    @pytest.fixture
    def keyed(self, spark, tmp_path):
        return KeyedTable(
            spark, str(tmp_path), "key int, value int", ["key"], compact_after=3
        )

    def merge(self, keyed, version, changes):
        keyed.merge(
            table(keyed.spark, keyed.schema, changes.items()),
            version,
            F.isnull("value"),
        )

    def test_upserts_and_deletes_match_dict_across_compactions(self, keyed):
        rng, expected = random.Random(5), {}
        for version in range(7):
            changes = {rng.randrange(8): rng.choice([None, version]) for _ in range(4)}
            previous = expected
            expected = {
                k: v for k, v in {**previous, **changes}.items() if v is not None
            }
            self.merge(keyed, keyed.next_version(), changes)
            assert sorted(rows(keyed.read())) == sorted(expected.items())
            assert sorted(rows(keyed.read(before=version))) == sorted(previous.items())

    def test_lookups_and_compaction_skip_unrelated_buckets(self, keyed):
        keyed.replace(
            table(keyed.spark, keyed.schema, [(key, 0) for key in range(200)]), 0
        )
        files_before = set(keyed.read().inputFiles())
        bucket_df = keyed.read(near=keyed.spark.range(7, 8).toDF("key"))
        assert (7, 0) in rows(bucket_df) and len(bucket_df.inputFiles()) == 1

        for version in (1, 2, 3):
            self.merge(keyed, version, {7: version})

        files_after = set(keyed.read().inputFiles())
        assert len(files_before - files_after) == len(files_after - files_before) == 1
        assert dict(rows(keyed.read())) == dict.fromkeys(range(200), 0) | {7: 3}

    def test_insert_only_read_has_no_duplicates_or_shuffle_after_compaction(
        self, keyed
    ):
        keyed = replace(keyed, insert_only=True)
        for version in (0, 1, 2, 2, 3, 4):
            self.merge(keyed, version, {version: 1})
        assert sorted(rows(keyed.read())) == [(key, 1) for key in range(5)]
        assert "Exchange" not in get_query_plan(keyed.read())

    def test_retried_version_overwrites_first_attempt(self, keyed):
        for version in range(3):
            self.merge(keyed, version, {version: 1})
            self.merge(keyed, version, {version: 2})
        assert sorted(rows(keyed.read())) == [(0, 2), (1, 2), (2, 2)]

    def test_failed_write_leaves_table_unchanged(self, spark, keyed):
        self.merge(keyed, 0, {1: 1})
        failing_df = spark.range(4).selectExpr(
            "id AS key", "if(id < 3, 7, raise_error('lost')) value"
        )
        with pytest.raises(Exception, match="lost"):
            keyed.merge(failing_df, 1)
        assert (rows(keyed.read()), keyed.next_version()) == ([(1, 1)], 1)
