"""Incrementally sessionize known customers' lines into store visits, allowing out-of-order data."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.cleaning import clean_lines
from tillbook.operators.filters import filter_dated_lines, filter_known_customers
from tillbook.operators.sessions import number_sessions, aggregate_time_slots
from tillbook.schema import CUSTOMER_KEY, TOTAL_TYPE
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.tables import create_literal_table
from tillbook.streaming.live_table import LiveTable
from tillbook.workspace import cached

VISIT_GAP = timedelta(minutes=30)

# Sentinel partition value for visits that span midnight. No valid date has this epoch day.
_OVERNIGHT_PARTITION = -(2**30)


class CustomerVisits(LiveTable):
    """One row per visit: a session of a customer's lines with no gap longer than 30 minutes.

    Spark's session windows close with a watermark, but here an arbitrarily late line can still extend
    a visit or merge two. The stored visits therefore act as the state, and each batch is merged into
    them. They are partitioned by day, so a batch reads only the affected days and the overnight visits.
    """

    @cached_property
    def table(self) -> KeyedTable:
        schema = f"""
            filed_day int, {CUSTOMER_KEY} string, first_time timestamp_ntz, last_time timestamp_ntz,
            lines long, total_sales {TOTAL_TYPE}
        """
        keys = ["filed_day", CUSTOMER_KEY, "first_time"]
        return self.keyed_table("customer_visits", schema, keys, ["filed_day"])

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        lines = filter_known_customers(
            filter_dated_lines(clean_lines(stream_df, self.settings))
        )
        purchases = lines.select(CUSTOMER_KEY, "date", "totalAmount")
        return {"visits": purchases.writeStream.foreachBatch(self.merge_batch)}

    def merge_batch(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert the visits that the lines start or extend, and delete the superseded visits."""
        with cached(
            aggregate_time_slots(lines, [CUSTOMER_KEY], VISIT_GAP)
        ) as new_spans:
            days = [_OVERNIGHT_PARTITION, *_get_candidate_days(new_spans)]
            days_df = create_literal_table(
                self.spark, [{"filed_day": day} for day in days], "filed_day int"
            )
            stored = self.table.read(before=batch_id, near=days_df)
            stored = stored.filter(F.col("filed_day").isin(days))
            changes = _build_visit_changes(
                stored.join(new_spans, CUSTOMER_KEY, "left_semi"), new_spans
            )
            self.table.merge(changes, batch_id, delete_where=~F.col("is_upsert"))

    def read(self) -> DataFrame:
        return self.table.read().drop("filed_day")


def _to_epoch_day(timestamp: Column) -> Column:
    return F.unix_date(F.to_date(timestamp))


def _get_candidate_days(spans: DataFrame) -> list[int]:
    """Return the epoch days on which a visit could merge with one of the spans.

    There is at most one row per calendar day, so the result is safe to collect to the driver.
    """
    gap = F.lit(VISIT_GAP)
    boundary_days = F.array(
        _to_epoch_day(F.col("first_time") - gap),
        _to_epoch_day(F.col("last_time") + gap),
    )
    return [
        day for (day,) in spans.select(F.explode(boundary_days)).distinct().collect()
    ]


def _build_visit_changes(stored: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return an upsert for each visit with a new span, and a delete for each superseded stored key."""
    spans = stored.unionByName(new_spans, allowMissingColumns=True)
    new_first_window = Window.partitionBy(CUSTOMER_KEY, "session").orderBy(
        F.asc_nulls_first("filed_day")
    )
    visit_window = new_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    start = F.min("first_time").over(visit_window)
    end = F.max("last_time").over(visit_window)
    day = F.when(
        _to_epoch_day(start) == _to_epoch_day(end), _to_epoch_day(start)
    ).otherwise(_OVERNIGHT_PARTITION)
    merged = number_sessions(spans, [CUSTOMER_KEY], VISIT_GAP).select(
        CUSTOMER_KEY,
        F.when(F.isnotnull("filed_day"), F.struct("filed_day", "first_time")).alias(
            "old_key"
        ),
        F.struct(day.alias("filed_day"), start.alias("first_time")).alias("new_key"),
        end.alias("last_time"),
        F.sum("lines").over(visit_window).alias("lines"),
        F.sum("total_sales").over(visit_window).alias("total_sales"),
        (F.isnull("filed_day") & (F.row_number().over(new_first_window) == 1)).alias(
            "is_upsert"
        ),
    )
    changes = merged.filter("is_upsert OR old_key <> new_key")
    return changes.withColumn("key", F.expr("IF(is_upsert, new_key, old_key)")).select(
        "*", "key.*"
    )
