"""Tests for source consolidation and line recovery, with synthetic rows and hand-computed results."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime, timedelta

import pytest

from tests.support import (
    DEFAULT_LINE,
    SETTINGS,
    make_date_cell,
    make_edit,
    edits,
    get_query_plan,
    rows,
    sheet,
    table,
)
from tillbook.operators.running import with_previous
from tillbook.plans.consolidation import consolidate_sources, consolidated_totals
from tillbook.plans.recovery import recover_lines
from tillbook.sources.sinks import read_report
from tillbook.sources.tables import TABLE_SCHEMAS


def test_consolidates_sources_into_one_bill_and_reports_excluded_records(
    spark, tmp_path
):
    root = str(tmp_path)
    header = list(DEFAULT_LINE)
    line = [cell or "" for cell in DEFAULT_LINE.values()]
    export = "\n".join([",".join(header), ",".join(line), ",".join(line), "footer"])
    consolidate_sources(
        sheet(spark, [{}, {}]),
        edits(
            spark, [make_edit(1, 1, 9, totalAmount="7"), make_edit(2, 2, 9, "format")]
        ),
        table(spark, TABLE_SCHEMAS["worksheet_rows"], [(1, 1, header)]),
        table(spark, TABLE_SCHEMAS["csv_exports"], [(5, export), (4, export)]),
        root,
        SETTINGS,
    )

    totals = {
        item: metrics
        for _, item, *metrics in rows(consolidated_totals(spark, root, SETTINGS))
    }
    assert [totals["sheet"], totals["worksheets"]] == [[2, 107], [0, 0]]
    assert totals["exports"] == [2, 200]
    assert (
        totals["Time_Analysis_Bill_Level"] == totals["Product_PriceRange"] == [1, 307]
    )
    lineage = rows(read_report(spark, root, "Sales"), "source", "row_id", "file_id")
    assert set(lineage) == {
        ("sheet", 1, None),
        ("sheet", 2, None),
        ("exports", None, 4),
    }
    assert rows(read_report(spark, root, "ResentExports"), "file_id") == [(5,)]
    assert rows(read_report(spark, root, "UnknownEdits"), "edit_id") == [(2,)]
    assert rows(read_report(spark, root, "DamagedRecords"), "damaged_record") == [
        ("footer",)
    ]


def test_imputes_missing_values_from_nearest_matching_donor(spark, tmp_path):
    donors = [
        {"date": "2024-03-05", "saleUnitPrice": "120"},
        {"date": "2024-03-01", "code": "001.0"},
        {"date": "2024-03-02", "name": "Mask", "saleUnitPrice": "30"},
    ]
    incomplete = [
        {"date": "2024-03-02", "saleUnitPrice": "?"},
        {"date": "2024-03-03", "saleUnitPrice": ""},
        {"date": "2024-03-03", "name": None, "category": ""},
        {"date": "2024-03-01", "brand": "", "category": "tyres"},
        {"date": None, "brand": None},
        {"date": "2024-03-01", "brand": None, "code": "2"},
    ]
    result_df = recover_lines(
        sheet(spark, donors + incomplete), str(tmp_path), SETTINGS
    )
    assert sorted(
        rows(result_df, "row_id", "donor_row_id", "name", "saleUnitPrice", "recovered")
    ) == [
        (4, 2, "Serum", 100, True),
        (5, 1, "Serum", 120, True),
        (6, 3, "Mask", 100, True),
        (7, 2, "Serum", 100, False),
        (8, None, "Serum", 100, False),
        (9, None, "Serum", 100, False),
    ]
    assert read_report(spark, str(tmp_path), "SalesWithRecovered").count() == 6
    unrecovered_df = read_report(spark, str(tmp_path), "UnrecoveredLines")
    assert sorted(rows(unrecovered_df, "row_id", "brand")) == [
        (7, ""),
        (8, None),
        (9, None),
    ]


@pytest.mark.usefixtures("many_partitions", "hot_keys")
def test_prunes_donor_candidates_before_sorting_by_time(spark, tmp_path, monkeypatch):
    row_counts = []

    def spy_with_previous(events, *args, **kwargs):
        row_counts.append(events.count())
        return with_previous(events, *args, **kwargs)

    def make_line(hour, **cells):
        return {
            "date": make_date_cell(str(datetime(2024, 1, 1) + timedelta(hours=hour))),
            **cells,
        }

    monkeypatch.setattr("tillbook.plans.recovery.with_previous", spy_with_previous)
    monkeypatch.setattr("tillbook.operators.joins.MAX_BROADCAST_BYTES", -1)
    sales = [(hour, "Serum") for hour in range(0, 4_000, 8)]
    sales = [*sales, *[(hour, "Mask") for hour in range(2, 4_000, 200)]] * 2
    targets = [
        (-99, "Serum"),
        (1_004, "Serum"),
        (1_102, "Mask"),
        (2_003, None),
        (9_000, "Mask"),
    ]
    donors = [make_line(hour, name=name) for hour, name in sales]
    incomplete = [make_line(hour, name=name, brand=None) for hour, name in targets]

    def find_nearest_donor(hour, name):
        candidates = [
            n for n, (_, donor_name) in enumerate(sales) if name in (donor_name, None)
        ]
        return (1 + min(candidates, key=lambda n: abs(sales[n][0] - hour)),)

    result_df = recover_lines(
        sheet(spark, donors + incomplete), str(tmp_path), SETTINGS
    )
    assert rows(result_df.orderBy("row_id"), "donor_row_id") == [
        find_nearest_donor(*target) for target in targets
    ]
    assert max(row_counts) < 50


def test_donor_search_scan_avoids_sort_and_prunes_columns(spark, tmp_path, monkeypatch):
    plans = []

    def spy_with_previous(events, *args, **kwargs):
        plans.append(get_query_plan(events))
        return with_previous(events, *args, **kwargs)

    monkeypatch.setattr("tillbook.plans.recovery.with_previous", spy_with_previous)
    result_df = recover_lines(
        sheet(spark, [{}, {"brand": None}]), str(tmp_path), SETTINGS
    )

    assert rows(result_df, "donor_row_id", "brand") == [(1, "Aura")]
    assert "HashAggregate" in plans[0] and not re.search(
        r"\) Sort|saleUnitPrice", plans[0]
    )


@pytest.mark.usefixtures("many_partitions", "hot_keys")
def test_donor_search_handles_duplicate_and_null_ids(spark, tmp_path):
    def make_line(row_id, day, price, **cells):
        return {
            "row_id": row_id,
            "date": f"2024-03-{day:02d}",
            "saleUnitPrice": price,
            **cells,
        }

    donors = [
        make_line(1, 1, "20"),
        make_line(1, 1, "10"),
        make_line(1, 5, "5"),
        make_line(None, 20, "30"),
    ]
    donors += [make_line(0, 1, "99", name="Mask"), make_line(2, 1, "99", code=None)]
    incomplete = [
        make_line(7, 3, ""),
        make_line(8, 5, ""),
        make_line(8, 5, ""),
        make_line(None, 1, ""),
    ]
    incomplete += [
        make_line(9, 19, ""),
        make_line(9, 19, "", code="2"),
        make_line(10, 1, "", code=None),
    ]
    result_df = recover_lines(
        sheet(spark, donors + incomplete), str(tmp_path), SETTINGS
    )
    assert Counter(rows(result_df, "row_id", "donor_row_id", "saleUnitPrice")) == {
        (7, 1, 10): 1,
        (8, 1, 5): 4,
        (None, None, None): 1,
        (9, None, 30): 2,
        (9, None, None): 2,
        (10, None, None): 1,
    }


def test_recover_lines_handles_empty_input(spark, tmp_path):
    assert rows(recover_lines(sheet(spark, []), str(tmp_path), SETTINGS)) == []
