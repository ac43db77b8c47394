"""Top price bands, top-k rankings and report ordering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_band(
    totals: DataFrame,
    keys: Sequence[str],
    band: str,
    measure: str,
    out: str = "top_price_range",
) -> DataFrame:
    """Return each group's top band, its measure as ``band_sales`` and the number of ``bands``.

    ``totals`` has one row per group and band. Ties resolve to the lowest band.
    """
    return totals.groupBy(*keys).agg(
        F.max_by(band, F.struct(measure, -F.col(band))).alias(out),
        F.max(measure).alias("band_sales"),
        F.count("*").alias("bands"),
    )


def attach_top_band(
    totals: DataFrame,
    keys: Sequence[str],
    band: str,
    measure: str,
    out: str = "top_price_range",
) -> DataFrame:
    """Add each group's top band to all its rows. Ties resolve to the lowest band.

    ``totals`` has one row per group and band, so window size depends on bands, not sale lines.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(measure), band)
    return totals.withColumn(out, F.first(band).over(rank_window))


def top_k(
    df: DataFrame, keys: Sequence[str], measure: str, k: int, tiebreak: Sequence[str]
) -> DataFrame:
    """Return the top ``k`` rows per group by ``measure``, with their rank as ``position``.

    Spark also applies the limit before the shuffle, so each task emits up to ``k`` rows per group.
    """
    rank_window = Window.partitionBy(*keys).orderBy(F.desc(measure), *tiebreak)
    ranked = df.withColumn("position", F.row_number().over(rank_window))
    return ranked.filter(F.col("position") <= k).withColumn(
        "position", F.expr("bigint(position)")
    )


def order_report(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort a report for publishing: strings by code point and unlabelled bands numerically."""
    return report.orderBy(*keys)
