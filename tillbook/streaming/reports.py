"""Streaming reports that are updated incrementally as new sales arrive.

The groups that a batch changes are upserted into the stored table under the batch id. This makes
writes idempotent: a batch that is retried after a failure overwrites its previous attempt.
"""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillbook.functions.numbers import total
from tillbook.functions.times import truncate_to_hour, to_local_time
from tillbook.operators.aggregates import aggregate_bills, pivot_dayparts
from tillbook.operators.cleaning import clean_lines, lines_with_timestamp
from tillbook.operators.filters import has_rows
from tillbook.operators.ranking import attach_top_band
from tillbook.reports.bills import format_bill_level, with_time_segment
from tillbook.reports.consumers import (
    aggregate_focus_customers,
    build_leaderboards,
    unpivot_rankings,
)
from tillbook.reports.price_bands import format_band_report
from tillbook.schema import BRAND_KEYS, CUSTOMER_KEY, NUMERIC_TYPE, TOTAL_TYPE
from tillbook.sources.keyed_table import KeyedTable
from tillbook.streaming.live_table import LiveTable
from tillbook.workspace import cached

LATENESS_THRESHOLD = timedelta(hours=24)


class BrandDayNight(LiveTable):
    """The brand day-and-night report. The top price band is recomputed for brands with new sales."""

    @cached_property
    def table(self) -> KeyedTable:
        schema = f"""
            category string, brand string, price_range long,
            total_sales_day {TOTAL_TYPE}, total_sales_night {TOTAL_TYPE},
            units_sold_day {TOTAL_TYPE}, units_sold_night {TOTAL_TYPE},
            total_sales_combined {TOTAL_TYPE}, top_price_range long
        """
        return self.keyed_table(
            "brand_day_night", schema, [*BRAND_KEYS, "price_range"], BRAND_KEYS
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        totals = pivot_dayparts(clean_lines(stream_df, self.settings), self.table.keys)
        return {
            "bands": totals.writeStream.outputMode("update").foreachBatch(
                self.merge_batch
            )
        }

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        with cached(updates):
            unchanged_bands = (
                self.table.read(before=batch_id, near=updates)
                .join(updates, list(BRAND_KEYS), "left_semi")
                .join(updates, list(self.table.keys), "left_anti")
            )
            bands = unchanged_bands.drop("top_price_range").unionByName(updates)
            upserts = attach_top_band(
                bands, BRAND_KEYS, "price_range", "total_sales_combined"
            )
            self.table.merge(upserts, batch_id)

    def read(self) -> DataFrame:
        return format_band_report(
            self.table.read(), BRAND_KEYS, self.settings.band_width
        )


class BillLevel(LiveTable):
    """The bill-level report. A late line can change a bill's time segment or remove the bill."""

    @cached_property
    def table(self) -> KeyedTable:
        schema = f"number string, date timestamp_ntz, totalAmount {TOTAL_TYPE}, time_segment string"
        return self.keyed_table("bill_level", schema, ["number"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        bills = aggregate_bills(clean_lines(stream_df, self.settings))
        return {
            "bills": bills.writeStream.outputMode("update").foreachBatch(
                self.merge_batch
            )
        }

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        bills = with_time_segment(updates, self.settings)
        self.table.merge(bills, batch_id, delete_where=F.isnull("time_segment"))

    def read(self) -> DataFrame:
        return format_bill_level(self.table.read())


class TopConsumers(LiveTable):
    """The top-customer leaderboards of the focus categories.

    Unless a leader's total decreases, only customers in the current batch can enter a leaderboard.
    After a decrease any customer may move up, so all totals are stored to allow a full re-ranking.
    """

    @cached_property
    def totals(self) -> KeyedTable:
        schema = f"category string, {CUSTOMER_KEY} string, total_value {TOTAL_TYPE}, total_units {TOTAL_TYPE}"
        return self.keyed_table("customer_totals", schema, ["category", CUSTOMER_KEY])

    @cached_property
    def lists(self) -> KeyedTable:
        schema = f"category string, ranked_by string, position long, {CUSTOMER_KEY} string, total {TOTAL_TYPE}"
        return self.keyed_table(
            "top_consumers", schema, ["category", "ranked_by", "position"]
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        totals = aggregate_focus_customers(
            clean_lines(stream_df, self.settings), self.settings
        )
        return {
            "totals": totals.writeStream.outputMode("update").foreachBatch(
                self.merge_batch
            )
        }

    def merge_batch(self, updates: DataFrame, batch_id: int) -> None:
        self.totals.merge(updates, batch_id)
        top_n = self.settings.top_customers
        leaders = build_leaderboards(self._contenders(batch_id), ["category"], top_n)
        self.lists.replace(leaders, batch_id)

    def read(self) -> DataFrame:
        return self.lists.read()

    def _contenders(self, batch_id: int) -> DataFrame:
        keys = ["category", "ranked_by", CUSTOMER_KEY]
        updates = unpivot_rankings(self.totals.changes(batch_id)).select(*keys, "total")
        leaders = self.lists.read(before=batch_id).select(*keys, "total")
        decreased_totals = updates.join(
            leaders.withColumnRenamed("total", "was"), keys
        ).filter("total < was")
        if has_rows(decreased_totals):
            return unpivot_rankings(self.totals.read())
        return updates.union(leaders).groupBy(*keys).agg(F.max("total").alias("total"))


class HourlySales(LiveTable):
    """Sales per local hour and category. Lines loaded over a day late go to ``late_lines``.

    Lateness depends on each line's timestamps, not on a watermark, so it is the same in every replay.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = f"""
            hour_start timestamp_ntz, category string,
            lines long, total_sales {TOTAL_TYPE}, units_sold {TOTAL_TYPE}, late_lines long
        """
        return self.keyed_table(
            "hourly_sales", schema, ["hour_start", "category"], ["hour_start"]
        )

    @cached_property
    def late(self) -> KeyedTable:
        schema = f"""
            row_id long, sold_at timestamp, loaded_at timestamp, number string,
            category string, brand string, name string, quantity {NUMERIC_TYPE}, totalAmount {NUMERIC_TYPE}
        """
        return self.keyed_table("late_lines", schema, ["row_id"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        lines = lines_with_timestamp(stream_df, self.settings)
        projected_lines = lines.select(*StructType.fromDDL(self.late.schema).names)
        return {"hours": projected_lines.writeStream.foreachBatch(self.merge_batch)}

    def merge_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert late lines into their own table, and add the batch's totals to the affected hours."""
        delay_micros = F.unix_micros("loaded_at") - F.unix_micros("sold_at")
        is_late = (
            delay_micros > LATENESS_THRESHOLD // timedelta(microseconds=1)
        ).eqNullSafe(True)
        measures = {
            "lines": F.count_if(~is_late),
            "total_sales": total("totalAmount", ~is_late),
            "units_sold": total("quantity", ~is_late),
            "late_lines": F.count_if(is_late),
        }
        hour = truncate_to_hour(
            to_local_time("sold_at", self.settings.time_zone)
        ).alias("hour_start")
        keys = list(self.table.keys)
        with cached(lines):
            self.late.merge(lines.filter(is_late), batch_id)
            deltas = (
                lines.groupBy(hour, "category")
                .agg(*measures.values())
                .toDF(*keys, *measures)
            )
            stored = self.table.read(before=batch_id, near=deltas).join(
                deltas, keys, "left_semi"
            )
            sum_exprs = [F.sum(name).alias(name) for name in measures]
            self.table.merge(
                stored.unionByName(deltas).groupBy(keys).agg(*sum_exprs), batch_id
            )

    def read(self) -> DataFrame:
        return self.table.read()

    def late_lines(self) -> DataFrame:
        """Return the cleaned lines that were excluded from the hourly totals for arriving late."""
        return self.late.read()
