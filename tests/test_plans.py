"""Tests for physical plan properties that determine job performance on large inputs."""

from __future__ import annotations

import re

import pytest

from tests.support import SETTINGS, make_clean_lines, get_query_plan
from tillbook.operators.filters import filter_known_customers
from tillbook.queries import reports
from tillbook.queries.common import main_store_lines
from tillbook.reports.catalog import build_daily_reports
from tillbook.reports.summaries import summarize
from tillbook.streaming.visits import CustomerVisits


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


def operators(df):
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


def test_scan_pushes_down_cashier_filter_and_prunes_columns(spark, data_dir):
    plan = get_query_plan(main_store_lines(spark, data_dir).groupBy("category").count())
    assert "EqualTo(billed_by,till-1)" in plan
    assert "customerName" not in plan and "date#" not in plan


@pytest.mark.parametrize(
    "report",
    [
        reports.product_price_range,
        reports.brand_price_range,
        reports.brand_day_night,
        reports.beauty_price_bands,
        reports.bill_level,
        reports.top_skincare_by_value,
    ],
)
def test_report_scans_once_and_aggregates_before_shuffle(spark, data_dir, report):
    plan_nodes = operators(report(spark, data_dir))
    assert plan_nodes.count("Scan") == 1
    assert plan_nodes.count("Exchange") <= 2
    assert plan_nodes[plan_nodes.index("Exchange") - 1] == "HashAggregate"
    assert not [node for node in plan_nodes if "Join" in node or "Python" in node]


def test_daily_reports_read_summary_partitions_without_rescanning_source(
    spark, data_dir
):
    summaries = summarize(main_store_lines(spark, data_dir), SETTINGS)
    for report in build_daily_reports(SETTINGS):
        plan = get_query_plan(report.build(summaries))
        assert "pos_lines" not in plan
        assert re.search(r"PartitionFilters: .*grain#\d+ = ", plan)


def test_day_filter_is_pushed_down_to_every_visits_scan(spark, tmp_path):
    job = CustomerVisits(spark, str(tmp_path), SETTINGS)
    for batch_id in range(2):
        job.merge_batch(filter_known_customers(make_clean_lines(spark, [{}])), batch_id)
    job.table.replace(job.table.read(), version=2)
    for batch_id in (3, 4):
        job.merge_batch(filter_known_customers(make_clean_lines(spark, [{}])), batch_id)

    filtered_df = job.table.read().filter("filed_day IN (7, 8)")
    assert (
        get_query_plan(filtered_df).count("In(filed_day, [7,8])")
        == operators(filtered_df).count("Scan")
        == 3
    )
