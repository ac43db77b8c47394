"""Erase the names and phone numbers of customers with no purchase in the retention period."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.functions.identifiers import UNKNOWN_CUSTOMER
from tillbook.functions.numbers import total
from tillbook.operators import joins
from tillbook.operators.cleaning import clean_lines, classify_lines
from tillbook.operators.columns import (
    localize_time,
    with_customer_label,
    with_first_name,
)
from tillbook.operators.edits import apply_edits, get_latest_edits
from tillbook.operators.filters import filter_dated_lines, exclude_value, keep_values
from tillbook.plans.publish import publish_top_lists_from_totals, publish_top_lists
from tillbook.plans.validation import with_all_columns
from tillbook.reports.consumers import RANKING_COLUMNS
from tillbook.schema import CUSTOMER_KEY
from tillbook.settings import Settings
from tillbook.sources.sinks import read_report, write_report
from tillbook.workspace import scratch_scope, stage

SHEET, EDIT_LOG = "pos_lines", "line_edits"
PERSONAL_COLUMNS = ("customerName", "customerMobile")

_SALE_COLUMNS = ("category", "totalAmount", "quantity")


class RetainedSales:
    """A folder of all tables with customer PII: the sheet, its edit log and the top-customer lists.

    The sheet and the log have an extra ``erased`` column that flags rows whose PII was ever removed.
    Tables are fully overwritten, so no earlier version remains in the folder.
    """

    def __init__(self, spark: SparkSession, root: str, settings: Settings) -> None:
        self._spark = spark
        self._root = root
        self._settings = settings

    def store(self, sheet: DataFrame, edits: DataFrame) -> None:
        """Write the unredacted sheet and edit log, and publish the edited sheet's top customers."""
        for name, df in ((SHEET, sheet), (EDIT_LOG, edits)):
            write_report(df.withColumn("erased", F.lit(False)), self._root, name)
        self._publish_lists()

    def erase_lapsed(self, cutoff_date: date) -> None:
        """Null out the name and phone of customers with no sale on or after ``cutoff_date``.

        Any row of the edited sheet counts as a sale, clean or not. Values that do not identify a
        customer are nulled too. No rows are deleted, and the operation is idempotent.
        """
        has_pii = F.concat_ws("", *PERSONAL_COLUMNS) != ""
        updates = {
            name: F.when(F.col("active"), F.col(name)) for name in PERSONAL_COLUMNS
        }
        updates["erased"] = F.col("erased") | (F.isnull("active") & has_pii)

        # Salting needs row counts. The sums include the sheet's, so only the edit log is counted.
        join_by_table = {
            SHEET: partial(joins.salted_join, weight="_rows"),
            EDIT_LOG: joins.count_and_salt_join,
        }

        # The staged sums contain PII of lapsed customers, so they must be deleted afterwards.
        with scratch_scope(self._spark):
            sums = stage(self._customer_sums())
            # Use a shuffle hash join on the customers to avoid sorting either side.
            customers = stage(_find_active_or_hot_labels(sums, cutoff_date)).hint(
                "shuffle_hash"
            )
            for name, join in join_by_table.items():
                df = self.read(name)
                labelled = with_customer_label(with_first_name(df))
                joined = join(
                    labelled,
                    customers,
                    [CUSTOMER_KEY],
                    spread_by=df.columns,
                    how="left",
                )
                write_report(
                    joined.withColumns(updates).select(df.columns), self._root, name
                )

            # Erasure is all-or-nothing per customer, so the sums of active customers remain valid.
            focus_sums = keep_values(sums, "category", self._settings.focus_categories)
            totals = focus_sums.join(
                customers.filter("active"), CUSTOMER_KEY, "left_semi"
            )
            publish_top_lists_from_totals(
                totals, self._root, list(RANKING_COLUMNS), self._settings
            )

    def read(self, name: str) -> DataFrame:
        """Read a table from the folder by name."""
        return read_report(self._spark, self._root, name)

    def _customer_sums(self) -> DataFrame:
        """Return row count, latest local ``date`` and totals by customer label and focus category.

        Edits are applied first. Rejected rows and non-focus rows are grouped under a null category.
        """
        settings = self._settings
        is_focus_category = F.col("category").isin(*settings.focus_categories)
        sale_columns = [
            F.when(is_focus_category, F.col(name)).alias(name) for name in _SALE_COLUMNS
        ]

        def extract_purchases(df: DataFrame) -> DataFrame:
            timestamped = df.withColumn("time", F.col("date"))
            timestamped = localize_time(
                timestamped, "time", settings.time_zone, settings.date_formats
            )
            labelled = with_customer_label(with_first_name(timestamped))
            lines = classify_lines(with_all_columns(labelled), settings)
            return lines.select(
                "row_id", CUSTOMER_KEY, F.to_date("time").alias("date"), *sale_columns
            )

        latest_edits = stage(get_latest_edits(self.read(EDIT_LOG))).hint("shuffle_hash")
        edited = apply_edits(self.read(SHEET), latest_edits, extract_purchases)
        return edited.groupBy(CUSTOMER_KEY, "category").agg(
            F.count("*").alias("_rows"),
            F.max("date").alias("date"),
            total("totalAmount").alias("total_value"),
            total("quantity").alias("total_units"),
        )

    def _publish_lists(self) -> None:
        def extract_focus_sales(df: DataFrame) -> DataFrame:
            lines = clean_lines(df, self._settings)
            focus_lines = keep_values(
                lines, "category", self._settings.focus_categories
            )
            return focus_lines.select("row_id", *PERSONAL_COLUMNS, *_SALE_COLUMNS)

        edited = apply_edits(
            self.read(SHEET), get_latest_edits(self.read(EDIT_LOG)), extract_focus_sales
        )
        with scratch_scope(self._spark):
            sales = stage(edited.drop("row_id"))
            publish_top_lists(sales, self._root, list(RANKING_COLUMNS), self._settings)


def _find_active_or_hot_labels(sums: DataFrame, cutoff_date: date) -> DataFrame:
    """Return customer labels that are ``active`` or are hot keys (by ``_rows``) that need salting.

    ``active`` is true or null.
    """
    known_customers = exclude_value(sums, CUSTOMER_KEY, UNKNOWN_CUSTOMER)
    active_customers = (
        filter_dated_lines(known_customers)
        .filter(F.col("date") >= cutoff_date)
        .selectExpr(CUSTOMER_KEY, "true AS active")
    )
    combined = sums.select(CUSTOMER_KEY, "_rows").unionByName(
        active_customers, allowMissingColumns=True
    )
    labels = combined.groupBy(CUSTOMER_KEY).agg(
        F.bool_or("active").alias("active"), F.sum("_rows").alias("_rows")
    )
    return labels.filter(F.col("active") | (F.col("_rows") > joins.HOT_KEY_ROWS))
