"""Tests for sales audit controls, with synthetic rows and hand-computed results."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tests.support import (
    SETTINGS,
    assert_same_rows,
    make_edit,
    edits,
    make_clean_lines,
    rows,
    sheet,
    table,
)
from tillbook.analytics.completeness import (
    bill_number_gaps,
    resent_exports,
    till_activity,
)
from tillbook.analytics.history import line_history, sales_restatements, valid_at
from tillbook.analytics.losses import cashier_audit, match_returns
from tillbook.operators.edits import apply_edits, get_latest_edits
from tillbook.sources.tables import TABLE_SCHEMAS

pytestmark = pytest.mark.usefixtures("many_partitions", "hot_keys")


def utc_datetime(*fields):
    return datetime(*fields, tzinfo=timezone.utc)


def test_detects_bill_number_gaps_per_series(spark):
    numbers = [
        "B1",
        " b2",
        "B2",
        "B005",
        "B9",
        "B10",
        "7",
        "9",
        "B3x",
        "B" + "9" * 19,
        "",
        None,
    ]
    gaps_df = bill_number_gaps(sheet(spark, [{"number": number} for number in numbers]))
    assert sorted(rows(gaps_df)) == [("", 8, 8, 1), ("B", 3, 4, 2), ("B", 6, 8, 3)]


def test_gap_detection_handles_digits_in_prefix_and_long_serials(spark):
    long_prefix = "4" * 20
    numbers = [
        "T1-001",
        "T1-005",
        "INV/2024/1",
        "INV/2024/9",
        f"{long_prefix}1",
        f"{long_prefix}3",
    ]
    gaps_df = bill_number_gaps(sheet(spark, [{"number": number} for number in numbers]))
    missing_serial = int(f"{long_prefix[3:]}2")
    assert sorted(rows(gaps_df)) == [
        ("444", missing_serial, missing_serial, 1),
        ("INV/2024/", 2, 8, 7),
        ("T1-", 2, 4, 3),
    ]


def test_inactive_till_remains_flagged(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(30)]
    raw_df = sheet(
        spark, [{"date": str(day)} for day in mondays[:5] for _ in range(30)]
    )
    inactive_df = till_activity(raw_df, mondays[-1], SETTINGS).filter("lines = 0")
    assert sorted(rows(inactive_df)) == [
        ("till-1", day, 0, 30, "low") for day in mondays[5:]
    ]


def test_flags_till_volume_drops_and_spikes(spark):
    mondays = [date(2024, 1, 1) + timedelta(weeks=week) for week in range(7)]
    counts = [30, 30, 30, 30, 0, 90, 25]
    sales = [
        {"date": str(day)} for day, count in zip(mondays, counts) for _ in range(count)
    ]
    raw_df = sheet(spark, [*sales, {"date": "junk"}, {"billed_by": None}])

    activity = sorted(rows(till_activity(raw_df, mondays[-1], SETTINGS)))

    assert [day[1:3] for day in activity] == list(zip(mondays, counts))
    assert [day[3:] for day in activity[:4]] == [(0, None)] * 4
    assert [day[3:] for day in activity[4:]] == [
        (30, "low"),
        (30, "high"),
        (30, "normal"),
    ]


def test_resent_exports_reference_first_delivery(spark):
    contents = ["a,b\n", "a,b\r\n", *["a,b\n"] * 3, "", "", None, None]
    exports_df = table(spark, TABLE_SCHEMAS["csv_exports"], enumerate(contents))
    assert sorted(rows(resent_exports(exports_df))) == [
        (2, 0, 4, 4),
        (3, 0, 4, 4),
        (4, 0, 4, 4),
    ]


def test_returns_match_latest_purchase_as_of_return_time(spark):
    def make_return(**cells):
        return {"quantity": "-1", **cells}

    sales = [
        {"date": "2024-03-01", "saleUnitPrice": "120"},
        make_return(date="2024-03-05", saleUnitPrice="80"),
        {"date": "2024-03-05", "saleUnitPrice": "80"},
        make_return(date="2024-03-04"),
        make_return(date="2024-03-09"),
        make_return(date="2024-02-01"),
        make_return(date="2024-03-09", name="Mask"),
        make_return(date=None),
        {"date": "2024-03-01", "customerName": None, "customerMobile": None},
        make_return(date="2024-03-09", customerName=None, customerMobile=None),
    ]
    returns_df = match_returns(make_clean_lines(spark, sales))
    assert sorted(
        rows(returns_df, "row_id", "sale_row_id", "days_held", "verdict")
    ) == [
        (2, 3, 0, "matched"),
        (4, 1, 3, "matched"),
        (5, 3, 4, "overpaid"),
        (6, None, None, "no_purchase"),
        (7, None, None, "no_purchase"),
        (8, None, None, "untraceable"),
        (10, None, None, "untraceable"),
    ]


def test_flags_returns_exceeding_purchased_quantity(spark):
    quantities = ["-2", "1", "-1", "-1", "-50"]
    sales = [
        {"date": f"2024-03-0{day + 1}", "quantity": q}
        for day, q in enumerate(quantities)
    ]
    assert sorted(
        rows(
            match_returns(make_clean_lines(spark, sales)),
            "row_id",
            "units_left",
            "verdict",
        )
    ) == [
        (1, None, "no_purchase"),
        (3, 0, "matched"),
        (4, -1, "over_returned"),
        (5, -51, "over_returned"),
    ]


def test_cashier_audit_detects_high_void_rate(spark):
    raw_df = sheet(
        spark, [{"billed_by": "till-2"}] * 4 + [{}] * 4 + [{"billed_by": None}]
    )
    voids = [make_edit(row_id, row_id, 9, "delete") for row_id in range(1, 6)]
    audit_df = cashier_audit(
        raw_df, edits(spark, [*voids, *voids, make_edit(9, 5, 10)]), SETTINGS
    )

    assert sorted(rows(audit_df.filter("signal = 'voided'").drop("signal"))) == [
        ("till-1", 4, 0, 0, 0.5, -2),
        ("till-2", 4, 4, 1, 0.5, 2),
    ]
    assert (
        rows(audit_df.filter("signal <> 'voided'"), "cases", "z_score")
        == [(0, None)] * 6
    )


def test_history_reconstructs_point_in_time_snapshots(spark):
    raw_df = sheet(spark, [{}, {"name": "Mask"}, {"name": "Toner"}])
    edits_df = edits(
        spark,
        [
            *[make_edit(1, 1, 8, name="Gel")] * 2,
            make_edit(2, 1, 10, "delete"),
            make_edit(3, 1, 11, name="Revived"),
            make_edit(5, 2, 9, name="Wins the tie"),
            make_edit(4, 2, 9, name="Never in force"),
            make_edit(6, 3, 9, "format"),
            make_edit(7, 9, 10, "insert"),
        ],
    )
    history_df = line_history(raw_df, edits_df)

    assert history_df.count() == 7
    for as_of in [utc_datetime(2024, 6, 1, hour) for hour in (7, 9, 10, 11)]:
        expected_df = apply_edits(
            raw_df, get_latest_edits(edits_df.filter(F.col("edited_at") <= as_of))
        )
        snapshot_df = history_df.filter(valid_at(F.lit(as_of)))
        assert_same_rows(rows(snapshot_df, *expected_df.columns), rows(expected_df))


def test_restatements_split_into_late_arriving_lines_and_edits(spark):
    period_close = utc_datetime(2024, 4, 1, 0, 30)
    late_line = {
        "loaded_at": period_close + timedelta(microseconds=1),
        "totalAmount": "7",
    }
    raw_df = sheet(spark, [{"loaded_at": period_close}, {"loaded_at": None}, late_line])
    history_df = line_history(
        raw_df, edits(spark, [make_edit(1, 2, 9, category="bag", totalAmount="90")])
    )
    assert sorted(rows(sales_restatements(history_df, SETTINGS))) == [
        ("2024-03", "Bags", 0, 0, 90, 90),
        ("2024-03", "Skincare", 200, 7, -100, 107),
    ]
