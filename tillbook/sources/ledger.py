"""A persistent ledger of sales sheet edits, used to apply them idempotently."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.operators.cleaning import clean_lines
from tillbook.operators.edits import (
    is_delete,
    filter_newer_edits,
    filter_unknown_edits,
    get_latest_edits,
)
from tillbook.schema import NUMERIC_COLUMNS, PRODUCT_KEYS
from tillbook.settings import Settings
from tillbook.sources.keyed_table import NUM_BUCKETS, KeyedTable
from tillbook.sources.tables import TABLE_SCHEMAS


class EditLedger:
    """Tracks the latest edit for each sheet row and quarantines edits of an unknown kind.

    Deletes are kept as tombstones so that an older, late-arriving edit cannot restore a row.
    """

    def __init__(
        self, spark: SparkSession, folder: str, buckets: int = NUM_BUCKETS
    ) -> None:
        schema = TABLE_SCHEMAS["line_edits"]
        self.standing = KeyedTable(
            spark, f"{folder}/standing_edits", schema, ["row_id"], buckets=buckets
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/unknown_edits", schema, ["edit_id"]
        )

    def record(self, edits_df: DataFrame, version: int) -> None:
        """Merge a batch as ``version``. Only edits newer than a row's current edit are applied."""
        self.quarantine.merge(filter_unknown_edits(edits_df).distinct(), version)
        existing_df = self.standing.read(before=version, near=edits_df)
        self.standing.merge(
            filter_newer_edits(get_latest_edits(edits_df), existing_df), version
        )

    def postings(
        self, version: int, base_df: DataFrame, settings: Settings
    ) -> DataFrame:
        """Return the signed deltas that a recorded batch contributes to sums over the clean lines.

        Args:
            version: The version of the recorded batch.
            base_df: The sheet's clean lines before any edits.
            settings: The settings used to clean those lines.

        Returns:
            The product and price of each affected line. Added lines have ``lines`` = 1. Replaced or
            deleted lines have ``lines`` = -1 and a negated quantity and amount.
        """
        applied_df = self.standing.changes(version)
        existing_df = self.standing.read(before=version, near=applied_df)
        superseded_df = existing_df.join(applied_df, "row_id", "left_semi")
        first_edits_df = applied_df.join(superseded_df, "row_id", "left_anti")
        retracted_df = _with_sign(
            base_df.join(first_edits_df, "row_id", "left_semi"), -1
        )
        upserts_df = (
            _with_sign(applied_df, 1)
            .unionByName(_with_sign(superseded_df, -1))
            .filter(~is_delete())
        )

        columns = ["lines", *PRODUCT_KEYS, *NUMERIC_COLUMNS]
        deltas_df = retracted_df.select(*columns).union(
            clean_lines(upserts_df, settings).select(*columns)
        )
        measures = ("quantity", "totalAmount")
        return deltas_df.withColumns(
            {name: F.col(name) * F.col("lines") for name in measures}
        )


def _with_sign(df: DataFrame, sign: int) -> DataFrame:
    return df.withColumn("lines", F.lit(sign))
