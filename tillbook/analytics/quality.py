"""Data quality checks for the sales sheet, and the impact of bad data on the reports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.categories import category_label
from tillbook.functions.numbers import parse_number, total
from tillbook.functions.text import fingerprint, is_padded
from tillbook.functions.times import OTHER, parse_instant
from tillbook.operators.cleaning import clean_lines, lines_with_timestamp
from tillbook.reports.bills import with_time_segment
from tillbook.schema import NUMERIC_COLUMNS, TEXT_COLUMNS
from tillbook.settings import Settings
from tillbook.sources.tables import create_literal_table

# Start time of the daily run, as an offset from midnight UTC.
RUN_START = timedelta(minutes=30)


def column_profile(raw: DataFrame, settings: Settings) -> DataFrame:
    """Count missing, padded, distinct and unparseable values per sales column in a single scan.

    Values are grouped first, so each distinct string is measured and parsed only once.
    """
    value_counts = (
        raw.unpivot([], list(TEXT_COLUMNS), "column_name", "cell")
        .groupBy("column_name", "cell")
        .agg(F.count("*").alias("cells"))
    )
    zero_counts = create_literal_table(
        raw.sparkSession,
        [{"column_name": name, "cells": 0} for name in TEXT_COLUMNS],
        "column_name string, cell string, cells long",
    )
    column_name = F.col("column_name")
    is_present = F.coalesce(F.col("cell") != "", F.lit(False))
    is_unparseable = (
        F.when(
            column_name == "date", parse_instant("cell", settings.date_formats).isNull()
        )
        .when(column_name.isin(*NUMERIC_COLUMNS), parse_number("cell").isNull())
        .when(
            column_name == "category",
            category_label("cell", settings.category_rules).isNull(),
        )
    )
    is_typed = column_name.isin("date", "category", *NUMERIC_COLUMNS)
    return (
        value_counts.unionByName(zero_counts)
        .groupBy("column_name")
        .agg(
            total("cells", ~is_present).alias("missing"),
            total("cells", is_present).alias("present"),
            total("cells", is_padded(F.col("cell"))).alias("padded"),
            F.count_if(is_present).alias("distinct_values"),
            F.max(F.when(is_present, F.length("cell")))
            .cast("long")
            .alias("max_length"),
            F.when(is_typed, total("cells", is_present & is_unparseable)).alias(
                "unreadable"
            ),
        )
    )


def repeated_lines(raw: DataFrame, settings: Settings) -> DataFrame:
    """Group cleaned lines with identical raw values and report the duplicated sales and units."""
    lines = clean_lines(raw.withColumn("content", fingerprint(*TEXT_COLUMNS)), settings)
    fingerprint_counts = lines.groupBy("content", "totalAmount", "quantity").agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("copies"),
    )
    return fingerprint_counts.filter("copies > 1").selectExpr(
        "first_row_id",
        "last_row_id",
        "copies",
        "coalesce(totalAmount, 0) * (copies - 1) AS extra_sales",
        "coalesce(quantity, 0) * (copies - 1) AS extra_units",
    )


def late_lines_per_run(
    raw: DataFrame, settings: Settings, run_start: timedelta = RUN_START
) -> DataFrame:
    """Count the newly loaded lines in each daily run and how many of them arrived late."""
    microsecond = timedelta(microseconds=1)

    def next_run_day(timestamp_col: str) -> Column:
        micros_per_day = timedelta(days=1) // microsecond
        shifted_micros = F.unix_micros(timestamp_col) - run_start // microsecond
        return (
            (shifted_micros - F.pmod(shifted_micros, micros_per_day)) / micros_per_day
        ).cast("int") + 1

    lines = lines_with_timestamp(raw, settings).filter(F.isnotnull("loaded_at"))
    with_run_date = lines.select(
        F.date_from_unix_date(next_run_day("loaded_at")).alias("run_date"),
        F.greatest(next_run_day("loaded_at") - next_run_day("sold_at"), F.lit(0)).alias(
            "missed"
        ),
        "totalAmount",
    )
    is_late = F.col("missed") > 0
    return with_run_date.groupBy("run_date").agg(
        F.count("*").alias("lines"),
        F.count_if(is_late).alias("late_lines"),
        total("totalAmount", is_late).alias("late_sales"),
        F.max("missed").cast("long").alias("max_missed"),
    )


def report_reconciliation(lines: DataFrame, settings: Settings) -> DataFrame:
    """Reconcile category sales across the four report types and break down the differences."""
    has_price_band = F.isnotnull("price_range")
    is_off_hours = F.col("day_night") == OTHER
    bill_category_totals = lines.groupBy("number", "category").agg(
        F.min("date").alias("date"),
        total("totalAmount").alias("sales"),
        total("totalAmount", ~has_price_band).alias("unbanded"),
        total("totalAmount", has_price_band & is_off_hours).alias("off_hours"),
    )
    # Each bill now has one row per category, so window partitions stay small even for large bills.
    with_bill_start = bill_category_totals.withColumn(
        "date", F.min("date").over(Window.partitionBy("number"))
    )
    has_bill_number = F.isnotnull("number")
    has_time_segment = F.isnotnull("time_segment")
    band_sales = F.col("sales") - F.col("unbanded")
    return (
        with_time_segment(with_bill_start, settings)
        .groupBy("category")
        .agg(
            total("sales").alias("product_sales"),
            total(band_sales).alias("band_sales"),
            total(band_sales - F.col("off_hours")).alias("day_night_sales"),
            total("sales", has_bill_number & has_time_segment).alias("bill_sales"),
            total("unbanded").alias("negative_price_sales"),
            total("off_hours").alias("other_daypart_sales"),
            total("sales", ~has_bill_number).alias("no_number_sales"),
            total("sales", has_bill_number & ~has_time_segment).alias(
                "dropped_bill_sales"
            ),
        )
    )
