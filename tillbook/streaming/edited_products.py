"""Incrementally maintain the product report from a stream of sheet updates and deletes."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillbook.operators.aggregates import sales_totals_with_price_range
from tillbook.operators.cleaning import clean_lines
from tillbook.operators.edits import aggregate_deltas
from tillbook.schema import NUMERIC_TYPE, NUMERIC_COLUMNS, PRODUCT_KEYS, TOTAL_TYPE
from tillbook.sources.keyed_table import KeyedTable
from tillbook.sources.ledger import EditLedger
from tillbook.streaming.live_table import LiveTable
from tillbook.workspace import cached

_PRODUCT_SCHEMA = "category string, brand string, name string"
_PRODUCT_PRICE_KEYS = [*PRODUCT_KEYS, "saleUnitPrice"]


class EditedProductTotals(LiveTable):
    """The product price-range report with sheet edits applied.

    An edit retracts its row's previous values from the totals and adds the new ones. Totals are
    stored per product and price, so a price range can shrink without rescanning the product's
    lines, even for a high-volume product. Version 0 is the initial load; batch n writes version
    n + 1.
    """

    source = "line_edits"
    id_column = "edit_id"

    @cached_property
    def ledger(self) -> EditLedger:
        return EditLedger(self.spark, self.folder, self.buckets)

    @cached_property
    def loaded_lines(self) -> KeyedTable:
        numeric_fields = ", ".join(f"{name} {NUMERIC_TYPE}" for name in NUMERIC_COLUMNS)
        schema = f"row_id long, {_PRODUCT_SCHEMA}, {numeric_fields}"
        return self.keyed_table("loaded_lines", schema, ["row_id"])

    @cached_property
    def price_totals(self) -> KeyedTable:
        schema = f"""
            {_PRODUCT_SCHEMA}, saleUnitPrice {NUMERIC_TYPE},
            lines long, totalAmount {TOTAL_TYPE}, quantity {TOTAL_TYPE}
        """
        return self.keyed_table(
            "price_totals", schema, _PRODUCT_PRICE_KEYS, PRODUCT_KEYS
        )

    @cached_property
    def report(self) -> KeyedTable:
        schema = f"{_PRODUCT_SCHEMA}, price_range string, total_sales {TOTAL_TYPE}, units_sold {TOTAL_TYPE}"
        return self.keyed_table("product_price_range", schema, PRODUCT_KEYS)

    def load(self, sheet_df: DataFrame) -> None:
        """Initialize the report from the unedited sheet. No-op if the report already exists."""
        if self.report.next_version() > 0:
            return
        self.loaded_lines.replace(clean_lines(sheet_df, self.settings), 0)
        initial_df = self.loaded_lines.read().withColumn("lines", F.lit(1))
        self.price_totals.replace(aggregate_deltas(initial_df, _PRODUCT_PRICE_KEYS), 0)
        self.report.replace(self._envelopes(self.price_totals.read()), 0)

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"edits": stream_df.writeStream.foreachBatch(self.merge_batch)}

    def merge_batch(self, edits_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch of edits to the totals, then recompute the affected report rows."""
        version = batch_id + 1
        with cached(edits_df):
            self.ledger.record(edits_df, version)
        base_df = self.loaded_lines.read(near=self.ledger.standing.changes(version))
        deltas_df = self.ledger.postings(version, base_df, self.settings)
        with cached(aggregate_deltas(deltas_df, _PRODUCT_PRICE_KEYS)) as net_deltas_df:
            existing_df = self.price_totals.read(before=version, near=net_deltas_df)
            affected_df = existing_df.join(
                net_deltas_df, list(PRODUCT_KEYS), "left_semi"
            )
            updated_df = aggregate_deltas(
                affected_df.unionByName(net_deltas_df), _PRODUCT_PRICE_KEYS
            )
            self.price_totals.merge(
                updated_df, version, delete_where=F.col("lines") == 0
            )

        products_df = self._envelopes(self.price_totals.changes(version))
        self.report.merge(products_df, version, delete_where=F.isnull("price_range"))

    def read(self) -> DataFrame:
        return self.report.read()

    def _envelopes(self, price_totals_df: DataFrame) -> DataFrame:
        """Build one report row per product. ``price_range`` is null if it has no lines left."""
        active_price = F.when(F.col("lines") > 0, F.col("saleUnitPrice"))
        masked_df = price_totals_df.withColumn("saleUnitPrice", active_price)
        return sales_totals_with_price_range(
            masked_df, PRODUCT_KEYS, self.settings.band_width
        )
