"""Tests for price, product, brand and customer analytics against hand-calculated results."""

from __future__ import annotations

from datetime import date, timedelta

import pytest

from tests.support import SETTINGS, make_clean_lines, rows
from tillbook.analytics.brands import brand_switching, merged_brand_price_range
from tillbook.analytics.customers import repurchase_curve
from tillbook.analytics.prices import offer_weeks, price_index
from tillbook.analytics.products import selling_gaps
from tillbook.analytics.sales import brand_discounts, sales_bridge

NEW_YEAR = date(2024, 1, 1)


def make_sale(day_offset, price=100, units=1, **overrides):
    numeric_fields = {
        "saleUnitPrice": price,
        "quantity": units,
        "totalAmount": price * units,
    }
    sale_date = NEW_YEAR + timedelta(days=day_offset)
    return {
        "date": str(sale_date),
        **{name: str(value) for name, value in numeric_fields.items()},
        **overrides,
    }


def test_sales_bridge_decomposes_month_over_month_change(spark):
    january = [
        make_sale(0, 100, 10),
        make_sale(0, 30, name="Dropped"),
        make_sale(0, 20, name="Returned"),
    ]
    february = [
        make_sale(31, 110, 12),
        make_sale(31, 50, name="New"),
        make_sale(31, 20, -1, name="Returned"),
    ]
    after_empty_month = [make_sale(100)]
    bridge_df = sales_bridge(
        make_clean_lines(spark, january + february + after_empty_month)
    )
    assert rows(bridge_df) == [
        ("Skincare", "2024-02", 1050, 120, 200 - 40, 50, -30, 1350)
    ]


def test_price_index_uses_only_like_for_like_prices(spark):
    serum_sales = [make_sale(0, 100), make_sale(31, 110), make_sale(60, 121)]
    excluded_sales = [
        make_sale(31, 900, name="New"),
        make_sale(0, 10, name="Typo"),
        make_sale(31, 100, name="Typo"),
    ]
    assert sorted(
        rows(
            price_index(make_clean_lines(spark, serum_sales + excluded_sales)).drop(
                "category"
            )
        )
    ) == [
        ("2024-02", 1, pytest.approx(1.1), pytest.approx(110), "2024-01"),
        ("2024-03", 1, pytest.approx(1.1), pytest.approx(121), "2024-01"),
    ]


def test_price_index_chains_across_empty_month_and_rebases_on_new_assortment(spark):
    serum_sales = [
        make_sale(0, 100),
        make_sale(31, 100),
        make_sale(91, 200),
        make_sale(121, 200),
    ]
    new_product_sales = [make_sale(152, 50, name="New"), make_sale(182, 60, name="New")]
    misdated_sale = {**make_sale(0, 90), "date": "2000-01-01"}
    index_df = price_index(
        make_clean_lines(spark, [*serum_sales, *new_product_sales, misdated_sale])
    )
    assert sorted(rows(index_df, "month", "base_month", "price_index")) == [
        ("2024-02", "2024-01", 100),
        ("2024-04", "2024-01", 200),
        ("2024-05", "2024-01", 200),
        ("2024-07", "2024-06", pytest.approx(120)),
    ]


def test_discounts_do_not_overflow_on_max_valid_values(spark):
    max_value_line = {"saleUnitPrice": "9" * 14, "quantity": "9" * 14}
    totals_df = brand_discounts(make_clean_lines(spark, [max_value_line] * 120))
    assert rows(totals_df, "revenue", "discount_rate") == [
        (pytest.approx(1.2e30), pytest.approx(1))
    ]


def test_repurchase_curve_right_censors_recent_purchases(spark):
    purchase_days = {"Asha": [0, 2, 2, 9], "Dev": [1], "Mira": [6]}
    sales = [
        make_sale(day, customerName=name)
        for name, days in purchase_days.items()
        for day in days
    ]
    curve_df = repurchase_curve(
        make_clean_lines(spark, sales), NEW_YEAR, date(2024, 1, 10)
    )
    assert sorted(rows(curve_df.drop("category"))) == [
        (2, 4, 1, 0.25),
        (7, 2, 1, 0.625),
    ]


def test_offer_weeks_excludes_outliers_and_permanent_price_cuts(spark):
    weeks = [(100, 2), (80, 6), (100, 2), (10, 2), (100, 2), (100, 2), (90, 9), (90, 9)]
    sales = [
        make_sale(7 * week + 3, price, units)
        for week, (price, units) in enumerate(weeks)
    ]
    offers_df = offer_weeks(make_clean_lines(spark, sales)).drop(
        "category", "brand", "name"
    )
    assert rows(offers_df) == [(date(2024, 1, 8), 80, 100, 6, 2, 3)]


def test_selling_gaps_reports_only_regularly_sold_products(spark):
    sales = [
        *[make_sale(day, name="Paused") for day in range(31) if not 10 <= day < 20],
        make_sale(15, units=-1, name="Paused"),
        *[
            make_sale(day, name="Brief pause")
            for day in range(31)
            if not 10 <= day < 19
        ],
        *[make_sale(day, name="Gone") for day in range(12)],
        *[make_sale(day, name="Slow") for day in (0, 1, 30)],
    ]
    gaps_df = selling_gaps(make_clean_lines(spark, sales), NEW_YEAR, date(2024, 1, 31))
    assert sorted(rows(gaps_df.drop("category", "brand"))) == [
        ("Gone", date(2024, 1, 12), None, 19, 1900),
        ("Paused", date(2024, 1, 10), date(2024, 1, 21), 10, 1000),
    ]


@pytest.mark.usefixtures("many_partitions", "hot_keys")
def test_brand_switching_counts_transitions_between_top_spend_brands(spark):
    visits = [(0, "Aura"), (1, "Aura"), (9, "Belle"), (9, "Knot"), (20, "Aura")]
    sales = [make_sale(day, brand=brand) for day, brand in visits]
    sales += [
        make_sale(0, 5, brand="Mode"),
        make_sale(5, category="bag"),
        make_sale(5, customerName="Dev"),
    ]
    assert sorted(
        rows(brand_switching(make_clean_lines(spark, sales)).drop("category"))
    ) == [
        ("Aura", "Aura", 1, 0.5),
        ("Aura", "Belle", 1, 0.5),
        ("Belle", "Aura", 1, 1),
    ]


def test_merging_brand_spellings_can_change_top_price_band(spark):
    sales = [make_sale(0, 10, brand=brand) for brand in ["Belle"] * 4 + [" BELLE"]]
    report_df = merged_brand_price_range(
        make_clean_lines(spark, [*sales, make_sale(0, 60, brand="Bella")]), SETTINGS
    )
    assert rows(report_df.drop("category")) == [
        ("belle", "[0, 50)", 50, 5, "[50, 100)"),
        ("belle", "[50, 100)", 60, 1, "[50, 100)"),
    ]
