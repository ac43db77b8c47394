"""Tests that compare sketch estimates and samples with exact results."""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from tests.support import SETTINGS, assert_same_rows, make_clean_lines, rows
from tillbook.analytics.estimates import (
    estimate_reach,
    frequent_products,
    reach_sketches,
    sample_bills,
)
from tillbook.operators.columns import with_customer_label, with_first_name
from tillbook.queries import estimates, reports
from tillbook.queries.common import main_store_lines
from tillbook.reports.bills import build_segmented_bills


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def all_bills(spark, data_dir):
    return rows(reports.bill_level(spark, data_dir))


def test_reach_is_within_five_percent_at_every_rollup_level(spark, data_dir):
    labelled_df = with_customer_label(
        with_first_name(main_store_lines(spark, data_dir))
    )
    lines_by_group = defaultdict(list)
    for category, timestamp, *ids in rows(
        labelled_df, "category", "date", "customer_display", "number"
    ):
        for group in (category, "ALL") if timestamp else ():
            lines_by_group[group, f"{timestamp:%Y-%m}"].append(ids)
            lines_by_group[group, "ALL"].append(ids)

    result = rows(estimates.approx_distinct_reach(spark, data_dir))

    assert sorted(row[:2] for row in result) == sorted(lines_by_group)
    for category, month, count, *estimated in result:
        customers, bills = map(set, zip(*lines_by_group[category, month]))
        exact = [len(customers - {"unknown"}), len(bills - {None})]
        assert count == len(lines_by_group[category, month])
        assert estimated == pytest.approx(exact, rel=0.05, abs=2)


def test_reach_without_customers_or_bills_is_zero(spark):
    anonymous_line = {"number": "", "customerName": "Unknown", "customerMobile": None}
    reach_df = estimate_reach(
        reach_sketches(make_clean_lines(spark, [anonymous_line, {"date": "junk"}]))
    )
    assert rows(reach_df, "lines", "customers", "bills") == [(1, 0, 0)] * 4


def test_quantiles_are_observed_totals_within_rank_tolerance(
    spark, data_dir, all_bills
):
    result = rows(estimates.approx_bill_quantiles(spark, data_dir))
    assert len(result) == 12
    for segment, percent, count, value in result:
        totals = sorted(bill[2] for bill in all_bills if bill[3] == segment)
        target_rank = count * percent / 100
        tolerance = 0.005 * count + 1
        assert count == len(totals) and value in totals
        first_rank = bisect_left(totals, value) + 1
        last_rank = bisect_right(totals, value)
        assert first_rank - tolerance <= target_rank <= last_rank + tolerance


def assert_frequent_within_bounds(sales_df, result_df):
    exact = {
        row[:4]: row[4]
        for row in rows(sales_df.groupBy(*result_df.columns[:4]).count())
    }
    sizes = dict(rows(sales_df.groupBy("day_night").count()))
    reported = {row[:4]: row[4:] for row in rows(result_df)}

    assert {
        key for key, count in exact.items() if count >= 0.005 * sizes[key[0]]
    } <= set(reported)
    for key, (estimate, size) in reported.items():
        assert size == sizes[key[0]]
        assert exact[key] >= 0.003 * size
        assert abs(estimate - exact[key]) <= 0.001 * size


def test_frequent_products_within_bounds_on_sample_data(spark, data_dir):
    result_df = estimates.approx_frequent_products(spark, data_dir)
    assert_frequent_within_bounds(main_store_lines(spark, data_dir), result_df)


def test_frequent_products_within_bounds_above_sketch_capacity(spark):
    sales_df = spark.range(120_000, numPartitions=4).selectExpr(
        "'DAY' AS day_night",
        "'Bags' AS category",
        """'a"\\\\, \\n🧸' AS brand""",
        "string(if(id < 30000, -floor(sqrt(id) / 3), id)) AS name",
    )
    assert_frequent_within_bounds(sales_df, frequent_products(sales_df))


def test_sample_has_exact_quota_per_stratum(spark, data_dir, all_bills):
    def get_stratum(bill):
        return bill[1][:7], bill[3]

    sample = rows(estimates.audit_sample_bills(spark, data_dir))
    sizes = Counter(map(get_stratum, all_bills))
    quotas = {key: math.ceil(size / 50) for key, size in sizes.items()}

    assert len({bill[:4] for bill in sample} & set(all_bills)) == len(sample)
    assert Counter(map(get_stratum, sample)) == quotas
    assert all(
        bill[4] == sizes[get_stratum(bill)] / quotas[get_stratum(bill)]
        for bill in sample
    )
    for amount in (200, 1000, 3000):
        exact_share = sum(bill[2] <= amount for bill in all_bills) / len(all_bills)
        estimated_share = sum(bill[4] for bill in sample if bill[2] <= amount) / len(
            all_bills
        )
        assert abs(estimated_share - exact_share) <= 3 / math.sqrt(len(sample))


def test_sample_depends_on_seed_but_not_partitioning(spark):
    bills_df = build_segmented_bills(
        make_clean_lines(spark, [{"number": f"B{n}"} for n in range(501)]), SETTINGS
    )
    sample = rows(sample_bills(bills_df, seed=1))
    assert len(sample) == 11
    assert_same_rows(rows(sample_bills(bills_df.repartition(5), seed=1)), sample)
    assert set(rows(sample_bills(bills_df, seed=2))) != set(sample)
