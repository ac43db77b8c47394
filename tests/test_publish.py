from __future__ import annotations

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.edge_sheet import EDGE_CASE_CSV, EDGE_CASE_REPORTS, make_edge_case_sheet
from tests.support import (
    DEFAULT_LINE,
    SETTINGS,
    make_edit,
    edits,
    track_rows_read,
    rows,
    sheet,
    table,
)
from tillbook import Settings, cli
from tillbook.operators.cleaning import clean_lines
from tillbook.plans import bulk, drills
from tillbook.plans.publish import IncompleteRunError, publish_reports
from tillbook.reports.price_bands import beauty_price_bands, category_price_range
from tillbook.sources.raw import InputError
from tillbook.sources.sinks import write_report
from tillbook.sources.tables import TABLE_SCHEMAS

RUN_AT = "2024-03-04 00:30:00"
EDGE_CASE_COLUMN_COUNTS = [6, 5, 6, 8, 9, 3, 3, 3, 3, 4, 4, 5]


def read_stored_rows(root: Path, name: str) -> list[tuple]:
    """Read the rows of a Parquet table in file name order."""
    parts = [pq.read_table(file) for file in sorted((root / name).glob("*.parquet"))]
    return [tuple(row.values()) for part in parts for row in part.to_pylist()]


def list_published_reports(root: Path) -> list[str]:
    return [tab for tab, *_ in read_stored_rows(root, "RunMetadata")][1:]


@pytest.mark.usefixtures("many_partitions")
def test_restart_after_interruption_publishes_all_reports_in_order(spark, tmp_path):
    drills.simulate_interrupted_run(
        make_edge_case_sheet(spark), str(tmp_path), SETTINGS, RUN_AT, tables=3
    )
    assert len(list(tmp_path.iterdir())) == 3
    assert not (tmp_path / "RunMetadata").exists()

    publish_reports(make_edge_case_sheet(spark), str(tmp_path), SETTINGS, RUN_AT)

    assert {
        name: read_stored_rows(tmp_path, name) for name in EDGE_CASE_REPORTS
    } == EDGE_CASE_REPORTS
    shapes = zip(EDGE_CASE_REPORTS.items(), EDGE_CASE_COLUMN_COUNTS)
    assert read_stored_rows(tmp_path, "RunMetadata") == [
        ("RunMetadata", RUN_AT, None, None),
        *[
            (name, RUN_AT, len(report), column_count)
            for (name, report), column_count in shapes
        ],
    ]


def test_rerun_clears_stale_reports(spark, tmp_path):
    unrelated_file = tmp_path / "notes.txt"
    unrelated_file.write_text("not a table")
    publish_reports(make_edge_case_sheet(spark), str(tmp_path), SETTINGS, RUN_AT)

    without_beauty_or_bills = sheet(spark, [{"category": "bag"}]).drop("number")
    outcomes = publish_reports(without_beauty_or_bills, str(tmp_path), SETTINGS, RUN_AT)

    skipped = {
        outcome.tab: outcome.detail
        for outcome in outcomes
        if outcome.status == "skipped"
    }
    assert skipped["Time_Analysis_Summary"] == "missing:number"
    assert skipped["Top5_Skincare_Value"] == "no_focus_lines"
    assert list_published_reports(tmp_path) == list(EDGE_CASE_REPORTS)[:5]
    assert all(read_stored_rows(tmp_path, name) == [] for name in skipped)
    assert read_stored_rows(tmp_path, "Product_PriceRange") == [
        ("Bags", "Aura", "Serum", "[100, 100)", 100, 1)
    ]
    assert unrelated_file.exists()


def test_interrupted_run_clears_previous_manifest(spark, tmp_path):
    publish_reports(make_edge_case_sheet(spark), str(tmp_path), SETTINGS, RUN_AT)
    drills.simulate_interrupted_run(
        sheet(spark, [{}]), str(tmp_path), SETTINGS, RUN_AT, tables=3
    )
    assert read_stored_rows(tmp_path, "RunMetadata") == []


def test_publishes_empty_ranking_when_only_other_focus_category_has_sales(
    spark, tmp_path
):
    outcomes = publish_reports(
        sheet(spark, [{}]), str(tmp_path), SETTINGS, write=drills.dry_run_writer
    )
    row_counts = {outcome.tab: outcome.rows for outcome in outcomes}
    assert (row_counts["Top5_Skincare_Value"], row_counts["Top5_Cosmetics_Value"]) == (
        1,
        0,
    )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "spoil, message",
    [
        (lambda raw_df: raw_df.limit(0), "no data rows"),
        (
            lambda raw_df: raw_df.drop("saleUnitPrice"),
            "saleUnitPrice; it has: .*billed_by",
        ),
        (lambda raw_df: raw_df.filter("billed_by <> 'till-1'"), "survives cleaning"),
    ],
)
def test_invalid_input_fails_before_any_write(spark, tmp_path, spoil, message):
    with pytest.raises(InputError, match=message):
        publish_reports(spoil(make_edge_case_sheet(spark)), str(tmp_path), SETTINGS)
    assert not list(tmp_path.iterdir())


def test_logs_row_counts_without_rescanning_input(spark, tmp_path, caplog):
    dropped = [
        {"billed_by": "x"},
        {"brand": ""},
        {"saleUnitPrice": "?"},
        {"category": "tyres"},
    ]
    raw_df, rows_read = track_rows_read(
        sheet(spark, [{}, {"date": "14/05/2024 10:00"}, {"date": ""}, *dropped])
    )
    publish_reports(raw_df, str(tmp_path), SETTINGS)

    assert read_stored_rows(tmp_path, "SheetLog") == [
        ("sales", raw_df.columns, [], 7, 6, 4, 3, 2, 1)
    ]
    assert "2 of 3 clean lines have no time" in caplog.text
    assert rows_read.value < 2 * 7


def test_logs_rejected_input_when_enabled(spark, tmp_path):
    raw_df = table(spark, "` name ` string, Brand string", [("a", "b")] * 2)
    with pytest.raises(InputError):
        publish_reports(raw_df, str(tmp_path), SETTINGS, log_refusal=True)
    missing_columns = ["date", "billed_by", "brand", "category", "saleUnitPrice"]
    assert read_stored_rows(tmp_path, "SheetLog") == [
        ("sales", ["name", "Brand"], missing_columns, 2, *[None] * 5)
    ]


def test_task_failure_preserves_previous_table(spark, tmp_path):
    name = "Brand_PriceRange"
    write_report(spark.range(3), str(tmp_path), name)

    def write_with_task_failure(report, root, tab):
        output_df = (
            report.filter("boolean(raise_error('lost'))") if tab == name else report
        )
        return write_report(output_df, root, tab)

    with pytest.raises(IncompleteRunError, match=name):
        publish_reports(
            sheet(spark, [{}]), str(tmp_path), SETTINGS, write=write_with_task_failure
        )
    assert read_stored_rows(tmp_path, name) == [(0,), (1,), (2,)]
    assert name not in list_published_reports(tmp_path)


def test_shared_summary_supports_unaligned_band_widths(spark, tmp_path):
    settings = Settings("till-1", band_width=30, focus_band_width=45, top_customers=2)
    raw_df = sheet(
        spark, [{"saleUnitPrice": str(price / 2)} for price in range(-4, 400, 7)]
    )
    publish_reports(raw_df, str(tmp_path), settings)

    lines_df = clean_lines(raw_df, settings)
    assert read_stored_rows(tmp_path, "Category_PriceRange") == rows(
        category_price_range(lines_df, settings)
    )
    assert read_stored_rows(tmp_path, "Cosmetics_PriceBands") == rows(
        beauty_price_bands(lines_df, settings)
    )
    assert "Top2_Skincare_Value" in list_published_reports(tmp_path)


class TestCommandLine:
    @pytest.fixture
    def publish(self, spark, tmp_path):
        source = tmp_path / "sales.csv"
        source.write_text(EDGE_CASE_CSV)
        path_args = [
            "--input",
            str(source),
            "--input-format",
            "csv",
            "--output",
            str(tmp_path / "out"),
        ]
        return lambda *options: cli.main(
            ["publish", *path_args, "--run-at", RUN_AT, *options]
        )

    def test_publishes_csv_from_csv_input(self, publish, tmp_path):
        assert publish("--cashier", "till-1", "--output-format", "csv") == 0
        [summary] = (tmp_path / "out" / "Time_Analysis_Summary").glob("*.csv")
        assert summary.read_text().splitlines() == [
            "time_segment,transactions,total_sales,avg_order_value",
            "07PM-06AM,1,1000,1000",
            "09AM-07PM,3,450,150",
        ]

    def test_report_failure_is_logged_and_exits_with_error(
        self, publish, tmp_path, monkeypatch
    ):
        failing_writer = drills.make_failing_writer("Category_PriceRange")
        monkeypatch.setattr(
            cli, "write_report", lambda *args, file_format: failing_writer(*args)
        )

        assert publish("--cashier", "till-1") == cli.EXIT_REPORT_FAILED

        expected = dict(EDGE_CASE_REPORTS)
        del expected["Category_PriceRange"]
        assert {
            name: read_stored_rows(tmp_path / "out", name)
            for name in list_published_reports(tmp_path / "out")
        } == expected
        [failure] = [
            entry
            for entry in read_stored_rows(tmp_path / "out", "RunLog")
            if "failed" in entry
        ]
        assert "cannot be written" in failure[-1]

    def test_rejects_unknown_cashier(self, publish):
        assert publish("--cashier", "nobody") == cli.EXIT_INVALID_INPUT

    @pytest.mark.parametrize(
        "text",
        [
            "",
            'cashier = "x"\nbandwidth = 5',
            'cashier = "x"\ntime_zone = "IST"',
            "cashier",
        ],
    )
    def test_rejects_invalid_settings(self, publish, tmp_path, text):
        (tmp_path / "rules.toml").write_text(text)
        assert (
            publish("--settings", str(tmp_path / "rules.toml"))
            == cli.EXIT_INVALID_INPUT
        )
        assert not (tmp_path / "out").exists()

    def test_rejects_invalid_path_schema_or_date_format(self, spark, publish, tmp_path):
        sales_path = str(tmp_path / "sales")
        sheet(spark, [{}]).write.parquet(sales_path)
        invalid_options = [
            ("--input", str(tmp_path / "nowhere")),
            ("--input", sales_path, "--input-format", "parquet", "--edits", sales_path),
            ("--date-format", "dd/QQQQQQ"),
        ]
        for options in invalid_options:
            assert publish("--cashier", "till-1", *options) == cli.EXIT_INVALID_INPUT
        assert not (tmp_path / "out").exists()

    def test_publish_chain_with_edits_and_settings_file(self, spark, tmp_path):
        cashiers = [
            ("till-1", "Main", None),
            ("till-2", None, "UTC"),
            ("till-3", "Idle", None),
        ]
        inputs = {
            "input": sheet(spark, [{}, {}, {"billed_by": "stranger"}]).drop(
                "customerName"
            ),
            "edits": edits(
                spark, [make_edit(1, 2, 9, billed_by="till-2", totalAmount="70")]
            ),
            "cashiers": table(spark, TABLE_SCHEMAS["cashiers"], cashiers),
        }
        for name, df in inputs.items():
            df.write.parquet(str(tmp_path / name))
        (tmp_path / "settings").write_text(
            'night = {start = 19, end = 7}\ncategory_rules = [{pattern = "skin", label = "Care"}]'
        )
        path_args = [
            f"--{name}={tmp_path / name}" for name in [*inputs, "settings", "output"]
        ]

        assert cli.main(["publish-chain", *path_args]) == 0

        assert read_stored_rows(tmp_path / "output", "Time_Analysis_Bill_Level") == [
            ("till-1", "B1", "2024-03-01 12:00:00", 100, "09AM-07PM"),
            ("till-2", "B1", "2024-03-01 06:30:00", 70, "07PM-07AM"),
        ]
        assert {
            ("till-2", "Cosmetics_PriceBands", "no_focus_lines"),
            ("till-3", "Product_PriceRange", "no_clean_lines"),
        } <= set(read_stored_rows(tmp_path / "output", "SkippedReports"))

    def test_publish_worksheets_continues_after_report_failure(
        self, spark, tmp_path, monkeypatch
    ):
        input_path = tmp_path / "tab.json"
        output_dir = tmp_path / "out"
        original_store = bulk.store
        input_path.write_text(
            json.dumps({"values": [list(DEFAULT_LINE), list(DEFAULT_LINE.values())]})
        )
        options = [
            f"--input={input_path}",
            "--input-format=json",
            f"--output={output_dir}",
            "--cashier=till-1",
        ]
        assert cli.main(["publish-worksheets", *options]) == 0
        baseline_manifest = read_stored_rows(output_dir, "RunMetadata")
        manifest_snapshots = []

        def failing_store(report, root, name):
            if name == "Brand_PriceRange":
                manifest_snapshots.append(read_stored_rows(output_dir, "RunMetadata"))
                raise OSError("disk full")
            return original_store(report, root, name)

        monkeypatch.setattr(bulk, "store", failing_store)
        assert cli.main(["publish-worksheets", *options]) == cli.EXIT_REPORT_FAILED

        expected = [row for row in baseline_manifest if "Brand_PriceRange" not in row]
        assert (len(expected), manifest_snapshots) == (11, [[]])
        assert sorted(read_stored_rows(output_dir, "RunMetadata")) == sorted(expected)

    def test_lists_available_queries(self, capsys):
        assert cli.main(["list"]) == 0
        assert "hourly_traffic" in capsys.readouterr().out
