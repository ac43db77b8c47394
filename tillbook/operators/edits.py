"""Change data capture for the sales sheet: validate, deduplicate and apply edits."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import total
from tillbook.schema import TEXT_COLUMNS

EDIT_KINDS = ("insert", "update", "delete")


def filter_known_edits(edits: DataFrame) -> DataFrame:
    """Keep only inserts, updates and deletes."""
    return edits.filter(_is_known_edit_kind())


def filter_unknown_edits(edits: DataFrame) -> DataFrame:
    """Keep edits whose ``edit_kind`` does not exactly match one of ``EDIT_KINDS``."""
    return edits.filter(~_is_known_edit_kind())


def get_latest_edits(edits: DataFrame) -> DataFrame:
    """Return the latest known edit per ``row_id``, by ``edited_at`` and then highest ``edit_id``.

    Duplicate or out-of-order delivery does not affect the result. Each task keeps only its latest
    edit per row before the shuffle, so frequently edited rows do not cause skew.
    """
    latest_first = Window.partitionBy("row_id").orderBy(
        F.desc("edited_at"), F.desc("edit_id")
    )
    ranked = filter_known_edits(edits).withColumn(
        "_age", F.row_number().over(latest_first)
    )
    return ranked.filter(F.col("_age") == 1).drop("_age")


def filter_newer_edits(latest_edits: DataFrame, applied_edits: DataFrame) -> DataFrame:
    """Keep edits that are newer than the edit already applied to their row, if any."""
    version = F.struct("edited_at", "edit_id")
    applied_versions = applied_edits.select("row_id", version.alias("_applied"))
    joined = latest_edits.join(applied_versions, "row_id", "left")
    return joined.filter(F.isnull("_applied") | (version > F.col("_applied"))).drop(
        "_applied"
    )


def apply_edits(
    sheet: DataFrame,
    latest_edits: DataFrame,
    preprocess: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Apply the latest upserts and deletes to the sheet. ``edit_id`` is null on unchanged rows.

    ``preprocess`` selects or derives what the caller needs before the sheet is shuffled. It must
    process each row independently and preserve ``row_id``.
    """
    data_cols = [name for name in TEXT_COLUMNS if name in sheet.columns]
    unchanged = preprocess(sheet.select("row_id", *data_cols)).join(
        latest_edits, "row_id", "left_anti"
    )
    upserts = preprocess(
        latest_edits.filter(~is_delete()).select("row_id", *data_cols, "edit_id")
    )
    return unchanged.unionByName(upserts, allowMissingColumns=True)


def aggregate_deltas(deltas: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum ``lines``, amounts and quantities per group. Zero lines means the group was deleted."""
    sums = [total(name).alias(name) for name in ("lines", "totalAmount", "quantity")]
    return deltas.groupBy(*keys).agg(*sums)


def is_delete() -> Column:
    """Return a predicate that matches delete edits."""
    return F.col("edit_kind").eqNullSafe("delete")


def _is_known_edit_kind() -> Column:
    return F.coalesce(F.col("edit_kind").isin(*EDIT_KINDS), F.lit(False))
