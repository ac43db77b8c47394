from __future__ import annotations

import logging
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.edge_sheet import make_edge_case_sheet
from tests.support import SETTINGS, rows, sheet, table
from tillbook import CategoryRule, Daypart, Settings
from tillbook.operators.cleaning import clean_sales, cleaning_funnel
from tillbook.operators.columns import trim_headers
from tillbook.operators.filters import filter_known_customers
from tillbook.plans.ingest import quarantine_rejects
from tillbook.plans.validation import validate_sheet, validate_and_clean_sales
from tillbook.sources.raw import InputError


def test_edge_case_lines_are_cast_and_labelled(spark):
    clean_df = clean_sales(make_edge_case_sheet(spark), SETTINGS)
    assert rows(
        clean_df, "id", "date", "day_night", "category", "price_range", "sku"
    ) == [
        ("1", datetime(2024, 3, 1, 9), "DAY", "Skincare", 100, "123"),
        ("2", datetime(2024, 3, 1, 18, 59, 59), "DAY", "Skincare", 0, ""),
        ("3", datetime(2024, 3, 1, 19), "NIGHT", "Skincare", 50, "10.00"),
        ("4", datetime(2024, 3, 2, 5, 59, 59), "NIGHT", "Cosmetics", 1000, "A01"),
        ("5", datetime(2024, 3, 2, 6), "OTHER", "Cosmetics", 250, ""),
        ("6", datetime(2024, 3, 2, 8, 59, 59), "OTHER", "Bags", 12000, "6"),
        ("7", datetime(2024, 3, 2, 9), "DAY", "Beverages", 0, "7"),
        ("8", None, "OTHER", "Skincare", None, "8"),
        ("9", datetime(2024, 3, 2, 12), "DAY", "Style Studio", 50, "9"),
        ("10", datetime(2024, 3, 3), "NIGHT", "Cosmetics", 0, "10"),
    ]
    assert rows(filter_known_customers(clean_df), "id", "customer_display") == [
        ("1", "asha - 5550001"),
        ("2", "asha - 5550001"),
        ("3", "asha"),
        ("4", "mr - 5550002"),
        ("5", "5550003"),
        ("10", "5550004"),
    ]


def test_funnel_and_quarantine_account_for_every_dropped_row(spark, tmp_path):
    raw_df = make_edge_case_sheet(spark)
    assert rows(cleaning_funnel(raw_df, SETTINGS)) == [(14, 13, 11, 10)]
    assert rows(cleaning_funnel(raw_df.limit(0), SETTINGS)) == [(0, 0, 0, 0)]

    rejected_df = quarantine_rejects(raw_df, str(tmp_path), SETTINGS)
    assert sorted(rows(rejected_df, "id", "reason", "saleUnitPrice", "amount")) == [
        ("11", "other_cashier", "100", 100),
        ("12", "bad_price", "1,200", 1200),
        ("13", "no_brand", "100", 100),
        ("14", "unlisted_category", "20", 20),
    ]


@pytest.mark.parametrize("clean", [clean_sales, validate_and_clean_sales])
def test_any_valid_sku_disables_code_fallback_for_all_lines(spark, clean):
    raw_df = sheet(spark, [{"sku": "0S1"}, {"code": "2"}])
    assert rows(clean(raw_df, SETTINGS), "sku") == [("S1",), ("",)]
    assert rows(clean(raw_df.drop("sku"), SETTINGS), "sku") == [("1",), ("2",)]
    assert "sku" not in clean(raw_df.drop("sku", "code"), SETTINGS).columns


def test_revenue_requires_quantity_column(spark):
    assert (
        "revenue"
        not in clean_sales(sheet(spark, [{}]).drop("quantity"), SETTINGS).columns
    )


def test_ignores_header_padding_and_unknown_columns(spark):
    raw_df = make_edge_case_sheet(spark).withColumn("pay.mode", F.lit("cash"))
    padded_df = raw_df.toDF(*[f"\t{name} " for name in raw_df.columns])
    assert rows(clean_sales(padded_df, SETTINGS)) == rows(clean_sales(raw_df, SETTINGS))


def test_keeps_leftmost_duplicate_header(spark):
    trimmed_df = trim_headers(table(spark, "`a ` int, b int, a int", [(1, 2, 3)]))
    assert trimmed_df.first().asDict() == {"a": 1, "b": 2}


def test_cleaning_rules_are_configurable(spark):
    settings = Settings(
        cashier=None,
        time_zone="Europe/London",
        date_formats=("MM/dd/yyyy HH:mm",),
        category_rules=(CategoryRule("tea", "Tea"), CategoryRule("cake", "Cake")),
        allowed_categories=("Tea",),
        band_width=30,
        day=Daypart(6, 12),
    )
    tea_line = {"billed_by": "x", "category": "Iced tea", "date": "07/01/2024 05:30"}
    raw_df = sheet(spark, [tea_line, {"category": "cake"}])
    assert rows(
        clean_sales(raw_df, settings), "category", "date", "day_night", "price_range"
    ) == [("Tea", datetime(2024, 7, 1, 6, 30), "DAY", 90)]


def test_validation_logs_funnel_and_reports_missing_columns_or_rows(spark, caplog):
    raw_df = make_edge_case_sheet(spark)
    with caplog.at_level(logging.INFO, "tillbook"):
        assert validate_and_clean_sales(raw_df, SETTINGS).count() == 10
    assert "'after_cashier': 13" in caplog.text

    assert validate_sheet(raw_df.drop("number")) == ["number"]
    with pytest.raises(InputError, match="billed_by"):
        validate_and_clean_sales(raw_df.drop("billed_by"), SETTINGS)
    with pytest.raises(InputError, match="no data rows"):
        validate_and_clean_sales(raw_df.limit(0), SETTINGS)
