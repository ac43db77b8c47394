"""Brand analytics: canonical spellings, sales by canonical brand and brand switching."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.functions.numbers import safe_divide
from tillbook.functions.text import strip
from tillbook.operators.filters import (
    filter_dated_lines,
    has_rows,
    filter_known_customers,
)
from tillbook.operators.joins import count_and_salt_join, salted_join
from tillbook.operators.running import with_position
from tillbook.reports.price_bands import brand_price_range
from tillbook.schema import BRAND_KEYS, CUSTOMER_KEY
from tillbook.settings import Settings
from tillbook.workspace import checkpoint, stage

# A spelling counts as a typo of one at least this many times as frequent, unless either is short.
TYPO_WEIGHT_RATIO = 5
MIN_SPELLING_LENGTH = 5


def merge_brand_spellings(lines: DataFrame) -> DataFrame:
    """Map each brand to a ``canonical`` spelling, fixing case, padding and one-character typos."""
    return _map_canonical_spellings(
        lines.groupBy("brand").agg(F.count("*").alias("lines"))
    )


def merged_brand_price_range(lines: DataFrame, settings: Settings) -> DataFrame:
    """Build the brand price-band report, grouped by canonical brand spelling."""
    sums = [F.sum(name).alias(name) for name in ("totalAmount", "quantity")]
    bands = checkpoint(
        lines.groupBy(*BRAND_KEYS, "price_range").agg(
            F.count("*").alias("lines"), *sums
        )
    )
    spellings = _map_canonical_spellings(
        bands.groupBy("brand").agg(F.sum("lines").alias("lines"))
    )
    joined = bands.join(spellings.select("brand", "canonical"), "brand")
    return brand_price_range(joined.withColumn("brand", F.col("canonical")), settings)


def brand_switching(lines: DataFrame) -> DataFrame:
    """Count brand transitions between known customers' successive purchase days in a category.

    Each day is assigned the customer's highest-spend brand, with ties broken by ascending name.
    ``moves`` is the transition count, including repeat purchases of the same brand, and ``share``
    is its fraction of all transitions from ``from_brand``.
    """
    partition_keys = [CUSTOMER_KEY, "category"]
    daily_top_brands = (
        filter_known_customers(filter_dated_lines(lines.filter("totalAmount > 0")))
        .groupBy(*partition_keys, F.to_date("date").alias("day"), "brand")
        .agg(F.sum("totalAmount").alias("spent"))
        .groupBy(*partition_keys, "day")
        .agg(F.min_by("brand", F.struct(-F.col("spent"), "brand")).alias("to_brand"))
    )
    previous_brand = F.lag("to_brand").over(
        Window.partitionBy(*partition_keys).orderBy("day")
    )
    source_keys = ["category", "from_brand"]
    transitions = checkpoint(
        daily_top_brands.withColumn("from_brand", previous_brand)
        .filter(F.isnotnull("from_brand"))
        .groupBy(*source_keys, "to_brand")
        .agg(F.count("*").alias("moves"))
    )
    totals = checkpoint(
        transitions.groupBy(*source_keys).agg(
            F.sum("moves").alias("all_moves"), F.count("*").alias("targets")
        )
    )
    joined = salted_join(
        transitions, totals, source_keys, weight="targets", spread_by=["to_brand"]
    )
    return joined.select(
        *transitions.columns, safe_divide("moves", "all_moves").alias("share")
    )


def _map_canonical_spellings(brand_counts: DataFrame) -> DataFrame:
    brands = checkpoint(brand_counts.withColumn("spelling", F.lower(strip("brand"))))
    weights = brands.groupBy("spelling").agg(F.sum("lines").alias("weight"))
    roots = _resolve_roots(_find_typo_parents(weights))
    canonical = F.coalesce("parent", "spelling").alias("canonical")
    return brands.join(roots, "spelling", "left").select(
        "brand", "spelling", canonical, "lines"
    )


def _find_typo_parents(weights: DataFrame) -> DataFrame:
    """Map each typo to its ``parent``, the most frequent spelling at edit distance 1.

    The parent must meet ``TYPO_WEIGHT_RATIO``. Each spelling is expanded into all patterns with one
    wildcard substituted or inserted. Two spellings are one edit apart exactly when they share a
    pattern, so only the most frequent spelling per pattern is needed. The number of spellings per
    pattern is bounded by the alphabet size.
    """
    remainder_expr = (
        "concat(left(spelling, cut DIV 2), substring(spelling, (cut + 1) DIV 2 + 1))"
    )
    # Use ranks and hashes instead of text to avoid shuffling a long spelling once per character.
    eligible = weights.filter(F.length("spelling") >= MIN_SPELLING_LENGTH)
    ranked = checkpoint(with_position(eligible, [F.desc("weight"), "spelling"]))
    exploded = ranked.selectExpr(
        "*", "explode(sequence(0, 2 * length(spelling))) AS cut"
    )
    patterns = exploded.selectExpr(
        "position",
        "weight",
        "cut DIV 2 AS blank_at",
        f"unhex(md5({remainder_expr})) AS rest",
    )
    most_frequent = F.min(F.struct("position", "weight")).over(
        Window.partitionBy("blank_at", "rest")
    )
    typos = stage(
        patterns.withColumn("best", most_frequent)
        .filter(F.col("best.weight") >= F.col("weight") * TYPO_WEIGHT_RATIO)
        .groupBy("position")
        .agg(F.min("best.position").alias("original"))
    )
    parent_lookup = ranked.selectExpr("position AS original", "spelling AS parent")
    joined = count_and_salt_join(
        typos, parent_lookup, ["original"], spread_by=["position"]
    )
    return joined.join(ranked, "position").select("spelling", "parent")


def _resolve_roots(parents: DataFrame) -> DataFrame:
    """Resolve each ``parent`` to its root by pointer jumping, doubling the distance each pass."""
    parents = stage(parents)
    while True:
        ancestors = parents.join(
            parents.toDF("parent", "grandparent"), "parent", "left"
        )
        if not has_rows(ancestors.filter(F.isnotnull("grandparent"))):
            return parents
        parents = stage(
            ancestors.selectExpr("spelling", "coalesce(grandparent, parent) AS parent")
        )
