"""Tests for the streaming jobs, restarting each job between predefined input batches."""

from __future__ import annotations

import json
import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    SETTINGS,
    make_date_cell,
    make_edit,
    edits,
    track_rows_read,
    get_query_plan,
    rows,
    sheet,
)
from tillbook.schema import TEXT_COLUMNS
from tillbook.sources.keyed_table import KeyedTable
from tillbook.streaming.edited_products import EditedProductTotals
from tillbook.streaming.landing import CleanSales, DistinctLines
from tillbook.streaming.live_table import read_file_stream
from tillbook.streaming.replay import replay_table
from tillbook.streaming.reports import (
    BillLevel,
    BrandDayNight,
    HourlySales,
    TopConsumers,
)
from tillbook.streaming.visits import CustomerVisits


class StreamHarness:
    """Writes rows to an input directory and processes them with a new instance of the job."""

    def __init__(self, spark, base_dir, kind):
        self.spark = spark
        self.folder = base_dir
        self.kind = kind

    def job(self):
        return self.kind(self.spark, str(self.folder / "job"), SETTINGS)

    def deliver(self, *records):
        build_df = edits if self.kind.source == "line_edits" else sheet
        build_df(self.spark, records).write.mode("append").parquet(
            str(self.folder / "inbox")
        )
        return self.resume()

    def resume(self):
        job = self.job()
        job.catch_up(
            read_file_stream(self.spark, str(self.folder / "inbox"), job.source)
        )
        return job.read()


@pytest.fixture
def feed(spark, tmp_path):
    return lambda kind: StreamHarness(spark, tmp_path, kind)


def test_deduplicates_across_restarts(feed):
    harness = feed(DistinctLines)
    harness.deliver({"sku": ""}, {"sku": ""}, {"quantity": "1.0"})
    result_df = harness.deliver(
        {"row_id": 8, "sku": None}, {"row_id": 9, "brand": "Aura "}
    )
    assert sorted(rows(result_df, "brand", "quantity", "sku")) == [
        ("Aura", "1", None),
        ("Aura", "1.0", None),
        ("Aura ", "1", None),
    ]


@pytest.mark.parametrize("limit, compared", [(2, [2, 3]), (1, [2, 23])])
def test_shuffles_only_candidate_duplicates(spark, feed, monkeypatch, limit, compared):
    dataframe_cls = type(spark.range(0))
    row_counts = []
    original_drop_duplicates = dataframe_cls.dropDuplicates

    def drop_duplicates_spy(df, keys):
        row_counts.append(df.count())
        return original_drop_duplicates(df, keys)

    monkeypatch.setattr(dataframe_cls, "dropDuplicates", drop_duplicates_spy)
    monkeypatch.setattr("tillbook.streaming.landing.MAX_BROADCAST_HASHES", limit)
    harness = feed(DistinctLines)
    for bill_numbers in ([*range(20), 0], [*range(20, 41), 1, 40]):
        result_df = harness.deliver(
            *[{"row_id": 1, "number": str(n)} for n in bill_numbers]
        )

    assert sorted(int(number) for (number,) in rows(result_df, "number")) == list(
        range(41)
    )
    assert row_counts == compared
    assert "Exchange" not in get_query_plan(result_df)


@pytest.mark.parametrize("limit", [0, 10])
def test_batch_scans_stored_lines_once(feed, monkeypatch, limit):
    read_counters, original_read = [], KeyedTable.read

    def read_spy(table, **kwargs):
        stored_df, rows_read = track_rows_read(original_read(table, **kwargs))
        read_counters.append(rows_read)
        return stored_df

    harness = feed(DistinctLines)
    harness.deliver(*[{"number": str(n)} for n in range(5)])
    monkeypatch.setattr(KeyedTable, "read", read_spy)
    monkeypatch.setattr("tillbook.streaming.landing.MAX_BROADCAST_HASHES", limit)
    result_df = harness.deliver({"number": "4"}, {"number": "5"}, {"number": "5"})

    assert sum(counter.value for counter in read_counters) == 5
    assert sorted(rows(result_df, "number")) == [(str(n),) for n in range(6)]


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("colliding", [False, True])
def test_deduplicates_by_content_regardless_of_ids_and_hash_collisions(
    feed, monkeypatch, colliding
):
    if colliding:
        monkeypatch.setattr(
            F, "xxhash64", lambda content: F.length(content).cast("long")
        )
    null_row = dict.fromkeys(["row_id", *TEXT_COLUMNS])
    blank_row = dict.fromkeys(TEXT_COLUMNS, "")
    row_a, row_b = ({"row_id": 1, "number": number} for number in "AB")
    harness = feed(DistinctLines)
    assert rows(harness.deliver()) == []
    harness.deliver(null_row, row_a)
    harness.deliver()
    result_df = harness.deliver(blank_row, row_a, row_b, row_b)
    assert rows(result_df.orderBy("number"), "row_id", "number") == [
        (None, None),
        (1, "A"),
        (1, "B"),
    ]


def test_late_lines_can_remove_and_restore_a_bill(feed):
    harness = feed(BillLevel)
    assert rows(
        harness.deliver({"date": make_date_cell("2024-03-01 09:00")}, {"date": None})
    ) == [("B1", "2024-03-01 09:00:00", 200, "09AM-07PM")]
    assert rows(harness.deliver({"date": make_date_cell("2024-03-01 08:59")})) == []
    assert rows(harness.deliver({"date": make_date_cell("2023-01-01 05:00")})) == [
        ("B1", "2023-01-01 05:00:00", 400, "07PM-06AM")
    ]


def test_processes_files_with_old_modification_times(spark, feed, tmp_path):
    harness = feed(BillLevel)
    harness.deliver({})
    sheet(spark, [{"row_id": 2}]).write.parquet(str(tmp_path / "inbox" / "restored"))
    for file in (tmp_path / "inbox" / "restored").iterdir():
        os.utime(file, (10**9, 10**9))
    assert rows(harness.resume(), "totalAmount") == [(200,)]


def test_new_top_price_band_propagates_to_rows_outside_batch(feed):
    harness = feed(BrandDayNight)
    harness.deliver({}, {"brand": "Belle"})
    result_df = harness.deliver({"saleUnitPrice": "500", "totalAmount": "500"})
    assert rows(result_df, "brand", "price_range", "top_price_range") == [
        ("Aura", "[100, 150)", "[500, 550)"),
        ("Aura", "[500, 550)", "[500, 550)"),
        ("Belle", "[100, 150)", "[100, 150)"),
    ]


def test_refund_promotes_customer_with_no_new_purchases(feed):
    def make_purchase(name, amount):
        return {
            "customerName": name,
            "customerMobile": None,
            "totalAmount": str(amount),
        }

    def get_value_ranking(rankings_df):
        ranked_df = rankings_df.filter("ranked_by = 'value'").orderBy("position")
        return "".join(name for (name,) in rows(ranked_df, "customer_display"))

    harness = feed(TopConsumers)
    initial_sales = [
        make_purchase(name, 70 - 10 * n) for n, name in enumerate("abcdefg")
    ]
    assert get_value_ranking(harness.deliver(*initial_sales)) == "abcde"
    assert get_value_ranking(harness.deliver(make_purchase("a", -65))) == "bcdef"
    assert (
        get_value_ranking(
            harness.deliver(make_purchase("g", 45), make_purchase("h", 1))
        )
        == "bgcde"
    )


def test_lines_are_late_only_after_a_full_day(feed):
    lateness_cutoff = datetime(2024, 3, 2, 6, 30, tzinfo=timezone.utc)
    harness = feed(HourlySales)
    harness.deliver({"loaded_at": lateness_cutoff}, {"loaded_at": None})
    result_df = harness.deliver(
        {"row_id": 9, "loaded_at": lateness_cutoff + timedelta(microseconds=1)}
    )
    assert rows(result_df) == [(datetime(2024, 3, 1, 12), "Skincare", 2, 200, 2, 1)]
    assert rows(harness.job().late_lines(), "row_id") == [(9,)]


def test_late_lines_merge_visits_or_move_start_time_earlier(feed):
    harness = feed(CustomerVisits)
    times = ["10:00", "11:00", "15:00", "20:00"]
    assert (
        harness.deliver(
            *[{"date": make_date_cell(f"2024-03-01 {time}")} for time in times]
        ).count()
        == 4
    )

    late_lines = [
        {"date": make_date_cell(f"2024-03-01 {time}")}
        for time in ("10:00", "10:30", "14:45")
    ]
    assert sorted(
        rows(harness.deliver(*late_lines), "first_time", "last_time", "lines")
    ) == [
        (datetime(2024, 3, 1, 10), datetime(2024, 3, 1, 11), 4),
        (datetime(2024, 3, 1, 14, 45), datetime(2024, 3, 1, 15), 2),
        (datetime(2024, 3, 1, 20), datetime(2024, 3, 1, 20), 1),
    ]


def test_visits_extend_and_merge_across_midnight(feed):
    def process_batch(*times):
        result_df = harness.deliver(
            *[{"date": make_date_cell(f"2024-03-{time}")} for time in times]
        )
        visits = rows(result_df, "first_time", "last_time", "lines")
        return sorted(
            (f"{first:%d %H:%M}", f"{last:%d %H:%M}", n) for first, last, n in visits
        )

    harness = feed(CustomerVisits)
    long_visit_times = [
        datetime(2024, 3, 10, 12) + timedelta(minutes=30 * n) for n in range(97)
    ]
    process_batch(
        "01 23:50", "05 00:10", *[f"{time:%d %H:%M}" for time in long_visit_times]
    )
    assert process_batch("02 00:15", "04 23:45", "11 12:10", "02 01:00") == [
        ("01 23:50", "02 00:15", 2),
        ("02 01:00", "02 01:00", 1),
        ("04 23:45", "05 00:10", 2),
        ("10 12:00", "12 12:00", 98),
    ]
    assert process_batch("02 00:40")[:2] == [
        ("01 23:50", "02 01:00", 4),
        ("04 23:45", "05 00:10", 2),
    ]


def test_product_totals_apply_updates_and_deletes_and_ignore_stale_edits(spark, feed):
    def collect_products(report_df):
        return sorted(rows(report_df, "name", "price_range", "total_sales"))

    raw_df = sheet(spark, [{}, {"saleUnitPrice": "900"}, {"name": "Mask"}])
    harness = feed(EditedProductTotals)
    harness.job().load(raw_df)
    initial_df = harness.job().read()
    assert collect_products(initial_df) == [
        ("Mask", "[100, 100)", 100),
        ("Serum", "[100, 900)", 200),
    ]

    first_result_df = harness.deliver(
        make_edit(1, 2, 9, name="Toner"), make_edit(2, 3, 9, "delete")
    )
    assert collect_products(first_result_df) == [
        ("Serum", "[100, 100)", 100),
        ("Toner", "[100, 100)", 100),
    ]

    harness.job().load(raw_df)
    late_edits = [
        make_edit(3, 3, 8, name="Mask"),
        make_edit(1, 2, 9, name="Toner"),
        make_edit(4, 1, 9, "format"),
    ]
    second_result_df = harness.deliver(
        *late_edits, make_edit(5, 2, 10, saleUnitPrice="10")
    )
    assert collect_products(second_result_df) == [("Serum", "[0, 100)", 200)]
    assert rows(harness.job().ledger.quarantine.read(), "edit_id") == [(4,)]


@pytest.mark.parametrize(
    "kind, measure",
    [(CustomerVisits, "total_sales"), (BrandDayNight, "total_sales_combined")],
)
def test_batch_retry_after_write_is_idempotent(feed, monkeypatch, kind, measure):
    harness = feed(kind)
    original_merge_batch = kind.merge_batch
    harness.deliver({})

    def merge_then_fail(job, batch_df, batch_id):
        original_merge_batch(job, batch_df, batch_id)
        raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(kind, "merge_batch", merge_then_fail)
        harness.deliver({"row_id": 2})

    assert rows(harness.resume(), measure) == [(200,)]


@pytest.mark.parametrize("kind", [CleanSales, BillLevel])
def test_replay_of_empty_history_returns_empty_table(spark, tmp_path, kind):
    history_path = str(tmp_path / "history")
    sheet(spark, []).write.parquet(history_path)
    assert (
        rows(replay_table(history_path, kind(spark, str(tmp_path / "job"), SETTINGS)))
        == []
    )


@pytest.mark.parametrize("files", [1, 60])
def test_replay_processes_each_row_exactly_once_across_batches(
    spark, tmp_path, monkeypatch, files
):
    history_path = str(tmp_path / "sales history")
    bill_numbers = [f"B{n:03d}" for n in range(120)]
    sheet(spark, [{"number": n} for n in bill_numbers]).repartition(
        files
    ).write.parquet(history_path)
    job = BillLevel(spark, str(tmp_path / "job"), SETTINGS)
    started_queries, original_start = [], job.start

    def start_spy(stream_df, **trigger):
        started_queries.extend(queries := original_start(stream_df, **trigger))
        return queries

    monkeypatch.setattr(job, "start", start_spy)
    assert rows(replay_table(history_path, job), "number", "totalAmount") == [
        (n, 100) for n in bill_numbers
    ]
    assert job.table.next_version() == 3
    assert all(
        0 < job.table.changes(batch_id).count() < len(bill_numbers)
        for batch_id in range(3)
    )
    batch_metrics = [
        json.loads(progress.json)
        for query in started_queries
        for progress in query.recentProgress
    ]
    assert sum(metrics["numInputRows"] for metrics in batch_metrics) == len(
        bill_numbers
    )


def test_resumed_replay_ignores_source_table_changes(spark, tmp_path, monkeypatch):
    history_path = str(tmp_path / "history")
    sales_df = sheet(spark, [{}] * 30)
    sales_df.write.parquet(history_path)
    job = HourlySales(spark, str(tmp_path / "job"), SETTINGS)
    original_merge_batch = job.merge_batch

    def fail_after_second_batch(batch_df, batch_id):
        original_merge_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(job, "merge_batch", fail_after_second_batch)
        replay_table(history_path, job)
    sales_df.repartition(30).write.parquet(history_path, "overwrite")

    assert rows(replay_table(history_path, job), "lines") == [(30,)]
