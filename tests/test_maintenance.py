"""Tests for in-place updates to stored tables."""

from __future__ import annotations

import re
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    SETTINGS,
    assert_same_rows,
    make_date_cell,
    make_edit,
    edits,
    make_clean_lines,
    track_rows_read,
    get_query_plan,
    rows,
    sheet,
)
from tillbook.plans.corrections import StoredBrandReport, StoredSheet
from tillbook.plans.daily_facts import DailyFacts
from tillbook.plans.erasure import RetainedSales
from tillbook.plans.mart import BrokenReferenceError, SalesMart
from tillbook.reports.catalog import get_top_list_name
from tillbook.workspace import get_shared_folder, stage


def test_applying_edits_is_order_independent_and_idempotent(spark, tmp_path):
    newer = [
        make_edit(1, 1, 9, name="Latest"),
        make_edit(2, 2, 9, "delete"),
        make_edit(4, 7, 9, name="Higher id"),
    ]
    older = [
        make_edit(5, 1, 8, name="Stale"),
        make_edit(6, 2, 8, name="Revived"),
        make_edit(3, 7, 9, "insert"),
    ]
    invalid = [make_edit(7, 3, 9, "DELETE"), make_edit(8, 3, 9, None)]
    stored_sheet = StoredSheet(spark, str(tmp_path))
    stored_sheet.load(sheet(spark, [{}, {}, {"name": ""}]))

    for batch in (newer + newer + invalid + invalid, older, newer + older + invalid):
        stored_sheet.apply(edits(spark, batch))
        assert sorted(rows(stored_sheet.read(), "row_id", "name", "edit_id")) == [
            (1, "Latest", 1),
            (3, "", None),
            (7, "Higher id", 4),
        ]
    assert sorted(rows(stored_sheet.ledger.quarantine.read(), "edit_id")) == [
        (7,),
        (8,),
    ]


def test_brand_report_refresh_rewrites_only_changed_rows(spark, tmp_path):
    raw_df = sheet(
        spark, [{}, {"saleUnitPrice": "10"}, {"brand": "Belle"}, {"brand": "Knot"}]
    )
    edits_df = edits(
        spark,
        [
            make_edit(1, 2, 9, saleUnitPrice="60", totalAmount="0"),
            make_edit(2, 3, 9, billed_by="till-2"),
        ],
    )
    report = StoredBrandReport(spark, str(tmp_path), SETTINGS)
    report.build(raw_df)

    first_diff_df = report.refresh(raw_df, edits_df)
    second_diff_df = report.refresh(raw_df, edits_df)

    assert_same_rows(
        rows(first_diff_df, "brand", "price_range", "top_price_range", "change"),
        [
            ("Aura", "[0, 50)", None, "removed"),
            ("Aura", "[50, 100)", "[100, 150)", "added"),
            ("Aura", "[100, 150)", "[100, 150)", "changed"),
            ("Belle", "[100, 150)", None, "removed"),
            ("Knot", "[100, 150)", "[100, 150)", "same"),
        ],
    )
    assert rows(second_diff_df, "change") == [("same",)] * 3
    assert rows(report.read(), "brand", "price_range", "total_sales") == [
        ("Aura", "[50, 100)", 0),
        ("Aura", "[100, 150)", 100),
        ("Knot", "[100, 150)", 100),
    ]


def test_brand_report_accumulates_edit_batches_until_rebuilt(spark, tmp_path):
    def read_band_sales():
        return rows(report.read(), "brand", "total_sales")

    zero_sale = {"quantity": "0", "totalAmount": None}
    raw_df = sheet(spark, [zero_sale, {"brand": "Belle"}])
    first_batch_df = edits(
        spark,
        [make_edit(1, 7, 9, "insert", **zero_sale), make_edit(2, 2, 9, brand="Knot")],
    )
    second_batch_df = edits(
        spark, [make_edit(3, 1, 9, "delete"), make_edit(4, 2, 10, brand="Mode")]
    )
    report = StoredBrandReport(spark, str(tmp_path), SETTINGS)
    report.build(raw_df)

    report.refresh(raw_df, first_batch_df)
    report.refresh(raw_df, second_batch_df)
    assert read_band_sales() == [("Aura", 0), ("Mode", 100)]

    report.build(raw_df)
    report.refresh(raw_df, first_batch_df)
    assert read_band_sales() == [("Aura", 0), ("Knot", 100)]


def test_merge_rewrites_only_affected_date_partitions(spark, tmp_path):
    first_batch = [
        {"date": make_date_cell("2024-03-01 00:00")},
        {"date": make_date_cell("2024-03-02 23:59")},
        {"date": "junk"},
    ]
    second_batch = [
        {"row_id": 8, "date": make_date_cell("2024-03-02 10:00"), "category": "bag"},
        {"row_id": 9, "date": make_date_cell("2024-03-03 10:00")},
    ]
    facts = DailyFacts(spark, str(tmp_path))
    facts.merge(make_clean_lines(spark, first_batch), load=1)
    unaffected_partition = Path(facts.path, "sale_date=2024-03-01")
    files_before = sorted(unaffected_partition.iterdir())

    for _ in range(2):
        facts.merge(make_clean_lines(spark, second_batch), load=2)
        assert sorted(
            rows(facts.daily_sales(), "sale_date", "category", "lines", "last_load")
        ) == [
            (date(2024, 3, 1), "Skincare", 1, 1),
            (date(2024, 3, 2), "Bags", 1, 2),
            (date(2024, 3, 2), "Skincare", 1, 2),
            (date(2024, 3, 3), "Skincare", 1, 2),
        ]
    assert sorted(unaffected_partition.iterdir()) == files_before
    assert rows(facts.undated.read(), "row_id") == [(3,)]


def test_merge_reads_batch_once_and_accepts_sentinel_date(spark, tmp_path):
    sentinel_line = {"date": "9999-12-31T23:59:59Z"}
    facts = DailyFacts(spark, str(tmp_path))
    facts.merge(make_clean_lines(spark, [{}, sentinel_line]), load=1)
    batch_df, rows_read = track_rows_read(
        make_clean_lines(spark, [{"row_id": 8}, {"row_id": 9, **sentinel_line}])
    )
    facts.merge(batch_df, load=2)

    daily_df = facts.daily_sales().selectExpr("string(sale_date)", "lines")
    assert (sorted(rows(daily_df)), rows_read.value) == (
        [("+10000-01-01", 2), ("2024-03-01", 2)],
        2,
    )


def test_mart_surrogate_keys_are_stable_across_repeated_loads(spark, tmp_path):
    anonymous_customer = {"customerName": None, "customerMobile": None}
    second_batch_df = make_clean_lines(
        spark,
        [
            {"row_id": 8, "name": "Balm", **anonymous_customer},
            {"row_id": 9, "date": None},
        ],
    )
    mart = SalesMart(spark, str(tmp_path))
    mart.load(make_clean_lines(spark, [{}]), 1)
    for _ in range(2):
        mart.load(second_batch_df, 2)
        stored_rows = rows(
            mart.read(), "row_id", "product_key", "product_load", "customer_display"
        )
        assert sorted(stored_rows) == [
            (1, 1, 1, "asha - 5550001"),
            (8, 2, 2, "unknown"),
            (9, 1, 1, "asha - 5550001"),
        ]

    with pytest.raises(ValueError, match="older"):
        mart.load(second_batch_df, 1)
    product_dim = mart.dimensions["product"]
    product_dim.replace(product_dim.read().filter("name = 'Balm'"), 3)
    with pytest.raises(BrokenReferenceError, match="product"):
        mart.check()


@pytest.mark.usefixtures("many_partitions", "hot_keys")
def test_erasure_removes_customer_from_all_parquet_files(spark, tmp_path):
    def find_stored_phone_numbers():
        tables = [
            pq.read_table(file).to_pydict() for file in tmp_path.rglob("*.parquet")
        ]
        return set(re.findall(r"555000\d", str(tables)))

    active_customer = {"customerName": "Dev", "customerMobile": "5550002"}
    raw_df = sheet(
        spark,
        [
            {"date": "2024-08-01"},
            *[{}] * 4,
            active_customer,
            {**active_customer, "customerName": ""},
        ],
    )
    changes = [
        make_edit(1, 1, 9),
        *[
            make_edit(
                2,
                9,
                9,
                "insert",
                date=make_date_cell("2024-07-01 00:00"),
                **active_customer,
            )
        ]
        * 2,
    ]
    sales = RetainedSales(spark, str(tmp_path), SETTINGS)
    sales.store(raw_df, edits(spark, changes))
    assert find_stored_phone_numbers() == {"5550001", "5550002"}

    for _ in range(2):
        sales.erase_lapsed(date(2024, 7, 1))
        assert find_stored_phone_numbers() == {"5550002"}
        assert rows(sales.read("pos_lines").filter("NOT erased"), "row_id") == [(6,)]
        assert (sales.read("pos_lines").count(), sales.read("line_edits").count()) == (
            7,
            3,
        )


@pytest.mark.usefixtures("many_partitions")
def test_top_lists_share_one_column_pruned_shuffle_of_raw_lines(
    spark, tmp_path, monkeypatch
):
    plans = []

    def capture_plan_and_stage(df):
        plans.append(get_query_plan(df))
        return stage(df)

    monkeypatch.setattr("tillbook.plans.erasure.stage", capture_plan_and_stage)
    raw_df = sheet(spark, [{}, {}, {}, {"category": "Bags"}])
    changes = [
        make_edit(1, 2, 9, "delete"),
        make_edit(2, 3, 9, category="Bags"),
        make_edit(3, 4, 9, quantity="5"),
    ]
    sales = RetainedSales(spark, str(tmp_path), SETTINGS)
    sales.store(raw_df, edits(spark, changes))

    assert rows(
        sales.read(get_top_list_name("Skincare", "volume", SETTINGS)), "total_units"
    ) == [(6,)]
    [plan] = plans
    raw_exchange = re.search(r"\) Exchange\nInput.*", plan)[0]
    assert "customerName#" in raw_exchange and "brand#" not in raw_exchange


def test_erasure_scans_lines_once_to_find_lapsed_and_once_to_rewrite(
    spark, tmp_path, monkeypatch
):
    sales = RetainedSales(spark, str(tmp_path), SETTINGS)
    sales.store(
        sheet(spark, [{"date": "2024-08-01"}] * 10), edits(spark, [make_edit(1, 1, 9)])
    )
    read_counters, original_read = [], sales.read

    def read_with_tracking(name):
        tracked_df, rows_read = track_rows_read(original_read(name))
        read_counters.append((name, rows_read))
        return tracked_df

    monkeypatch.setattr(sales, "read", read_with_tracking)
    staging_dirs_before = set(Path(get_shared_folder(spark)).glob("tillbook/stage-*"))
    sales.erase_lapsed(date(2024, 7, 1))

    assert (
        sum(rows_read.value for name, rows_read in read_counters if name == "pos_lines")
        == 20
    )
    assert (
        set(Path(get_shared_folder(spark)).glob("tillbook/stage-*"))
        == staging_dirs_before
    )


@pytest.mark.usefixtures("many_partitions", "hot_keys")
def test_top_lists_after_erasure_match_full_rebuild(spark, tmp_path):
    # The customer names are synthetic.
    def make_purchase(name, **overrides):
        return {"customerName": name, "customerMobile": None, **overrides}

    recent = {"date": make_date_cell("2024-07-01 00:00")}
    raw_lines = [
        make_purchase("Asha", totalAmount="7", quantity=None),
        make_purchase("Asha", billed_by=None, **recent),
        make_purchase(
            "Dev", totalAmount="900", date=make_date_cell("2024-06-30 23:59")
        ),
        make_purchase("Dev", **recent),
        *[make_purchase("Ira", row_id=5, date=None, totalAmount="1")] * 2,
        make_purchase("Ira", row_id=None, category="Cosmetics", **recent),
        make_purchase("Om", brand="", **recent),
        *[make_purchase(name, **recent) for name in ("Unknown", " ", "", None)],
    ]
    changes = [
        make_edit(1, 4, 9, "delete"),
        make_edit(2, 3, 9, None, **make_purchase("Dev", **recent)),
    ]
    sales, rebuilt_sales = (
        RetainedSales(spark, str(tmp_path / name), SETTINGS) for name in "ab"
    )
    sales.store(sheet(spark, raw_lines).drop("sku"), edits(spark, changes))
    sales.erase_lapsed(date(2024, 7, 1))
    rebuilt_sales.store(sales.read("pos_lines"), sales.read("line_edits"))

    erased_df = sales.read("pos_lines").filter("erased").orderBy("row_id")
    assert rows(erased_df, "row_id") == [(3,), (4,), (9,), (10,)]
    assert rows(sales.read("line_edits").filter("erased"), "edit_id") == [(2,)]
    for category, ranking, expected in [
        ("Skincare", "value", [("asha", 7), ("ira", 2)]),
        ("Skincare", "volume", [("ira", 2), ("asha", 0)]),
        ("Cosmetics", "value", [("ira", 100)]),
        ("Cosmetics", "volume", [("ira", 1)]),
    ]:
        name = get_top_list_name(category, ranking, SETTINGS)
        updated_df = sales.read(name)
        rebuilt_df = rebuilt_sales.read(name)
        assert (
            rows(updated_df)
            == rows(rebuilt_df)
            == [(category, *entry) for entry in expected]
        )
        assert updated_df.schema == rebuilt_df.schema


def test_erasure_handles_empty_input(spark, tmp_path):
    sales = RetainedSales(spark, str(tmp_path), SETTINGS)
    sales.store(sheet(spark, []), edits(spark, []))
    sales.erase_lapsed(date(2024, 7, 1))
    for name in (
        "pos_lines",
        "line_edits",
        get_top_list_name("Skincare", "value", SETTINGS),
    ):
        assert rows(sales.read(name)) == []
