"""Exact co-occurrence counts for frequent item pairs, without enumerating all pairs.

If two items share ``k`` baskets, the smallest of those is not among the ``k - 1`` largest baskets
of either item. Each item's largest baskets can therefore be deferred during candidate generation
and checked only for candidate pairs. This is prefix filtering (Chaudhuri, Ganti and Kaushik, 2006).
A basket containing the whole catalogue costs a few lookups per candidate instead of a quadratic
self-join, and no frequent pair is missed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import count_and_salt_join, salted_join
from tillbook.operators.ranking import top_k
from tillbook.session import get_shuffle_partitions
from tillbook.workspace import stage

# Baskets are split into blocks of about this many items to spread the self-join across tasks.
BLOCK_ITEMS = 256

# Approximate cost of looking up a candidate in a basket, relative to one self-join match.
_LOOKUP_COST = 4


def frequent_pairs(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Find item pairs that co-occur in at least ``min_support`` baskets.

    Args:
        basket_items: One row per ``basket`` and ``item``, with the basket's ``size``. It is read
            several times, so it should be checkpointed.
        min_support: The minimum number of shared baskets.

    Returns:
        Pairs with ``item_a`` < ``item_b`` and their number of shared ``baskets``.
    """
    items = stage(_with_deferred_baskets(basket_items, min_support - 1))
    with_deferred = salted_join(
        basket_items, items, ["item"], weight="memberships", spread_by=["basket"]
    )
    prefix_rows = with_deferred.filter("NOT array_contains(deferred, basket)")
    matches = _count_matches(prefix_rows.withColumn("slack", F.size("deferred")))
    candidates = stage(matches.filter(F.col("baskets") + F.col("slack") >= min_support))
    deferred = items.select("item", F.explode("deferred").alias("basket"))

    def build_lookups(item_col: str, other_col: str) -> DataFrame:
        baskets = deferred.withColumnRenamed("item", item_col)
        to_verify = count_and_salt_join(
            candidates.filter("slack > 0"), baskets, [item_col], spread_by=[other_col]
        )
        return to_verify.select(
            "item_a", "item_b", "basket", F.col(other_col).alias("item")
        )

    confirmed = (
        build_lookups("item_a", "item_b")
        .union(build_lookups("item_b", "item_a"))
        .join(basket_items, ["basket", "item"], "left_semi")
        .select("item_a", "item_b", "basket")
        .distinct()
        .select("item_a", "item_b", F.lit(1).alias("baskets"))
    )
    return (
        candidates.drop("slack")
        .unionByName(confirmed)
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def _with_deferred_baskets(basket_items: DataFrame, limit: int) -> DataFrame:
    """Select up to ``limit`` of each item's largest baskets to defer.

    A basket is deferred only if it is much larger than the item's remaining baskets combined.
    Those bound the item's candidate count, so only then are lookups cheaper than the self-join.
    """
    items = basket_items.groupBy("item").agg(
        F.count("*").alias("memberships"), F.sum("size").alias("reach")
    )
    largest = (
        top_k(basket_items, ["item"], "size", limit, ["basket"])
        .groupBy("item")
        .agg(
            F.collect_list(F.struct("basket", "size")).alias("top"),
            F.sum("size").alias("bulk"),
        )
    )
    remaining_size = F.col("reach") - F.col("bulk")
    oversized = F.filter(
        "top", lambda basket: basket["size"] > remaining_size * _LOOKUP_COST
    )
    deferred = F.coalesce(oversized["basket"], F.array()).alias("deferred")
    return items.join(largest, "item", "left").select("item", "memberships", deferred)


def _count_matches(basket_items: DataFrame) -> DataFrame:
    """Count shared ``baskets`` per pair. ``slack`` sums both items' deferred basket counts."""
    num_blocks = F.ceil(F.col("size") / BLOCK_ITEMS)
    # The join output is much larger than its input, so AQE must not coalesce by input size.
    num_partitions = get_shuffle_partitions(basket_items.sparkSession)

    def build_join_side(name: str, block: Column) -> DataFrame:
        rows = basket_items.select("basket", block.alias("block"), "item", "slack")
        return rows.repartition(num_partitions, "basket", "block").alias(name)

    indexed = build_join_side("a", F.pmod(F.xxhash64("item"), num_blocks))
    probes = build_join_side("b", F.explode(F.sequence(F.lit(0), num_blocks - 1)))
    return (
        indexed.join(probes, ["basket", "block"])
        .filter("a.item < b.item")
        .selectExpr(
            "a.item AS item_a", "b.item AS item_b", "a.slack + b.slack AS slack"
        )
        .groupBy("item_a", "item_b", "slack")
        .agg(F.count("*").alias("baskets"))
    )
